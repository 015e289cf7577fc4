"""Text templates for common licenses and license notices."""

from __future__ import annotations

from typing import NamedTuple


class Template(NamedTuple):
    """A license text variant. A match must include the ``required`` words that distinguish it."""

    license: str
    text: str
    required: str = ""


_MIT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction,
including without limitation the rights to use, copy, modify, merge, publish, distribute,
sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions: The above copyright notice and this
permission notice shall be included in all copies or substantial portions of the Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM,
DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT
OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""

_ISC = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without
fee is hereby granted, provided that the above copyright notice and this permission notice appear
in all copies. THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD
TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS.
"""

_BSD = """
Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions
and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of
conditions and the following disclaimer in the documentation and/or other materials provided with
the distribution.
"""

_BSD_THIRD_CLAUSE = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission.
"""

_APACHE = """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at
http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License
is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or
implied. See the License for the specific language governing permissions and limitations under the
License.
"""

_MPL = """
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.
"""

_UNLICENSE = """
This is free and unencumbered software released into the public domain. Anyone is free to copy,
modify, publish, use, compile, sell, or distribute this software, either in source code form or as
a compiled binary, for any purpose, commercial or non-commercial, and by any means.
"""

_GNU_HEADER = """
This program is free software: you can redistribute it and/or modify it under the terms of the
{name} as published by the Free Software Foundation, either version {version} of the License, or
(at your option) any later version.
"""

_GNU_LICENSES = {
    "GPL-2.0": ("GNU General Public License", "2"),
    "GPL-3.0": ("GNU General Public License", "3"),
    "LGPL-2.1": ("GNU Lesser General Public License", "2.1"),
    "LGPL-3.0": ("GNU Lesser General Public License", "3"),
    "AGPL-3.0": ("GNU Affero General Public License", "3"),
}

_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}


def standard_templates() -> list[Template]:
    """Return templates for full texts, headers, one-line notices and SPDX tags, named by SPDX ID."""
    templates = [
        Template("MIT", _MIT),
        Template("ISC", _ISC),
        Template("BSD-2-Clause", _BSD),
        Template("BSD-3-Clause", _BSD + _BSD_THIRD_CLAUSE, "endorse"),
        Template("Apache-2.0", _APACHE, "Apache"),
        Template("MPL-2.0", _MPL, "Mozilla"),
        Template("Unlicense", _UNLICENSE),
    ]
    notices = [
        ("MIT", "MIT License"),
        ("ISC", "ISC License"),
        ("BSD-2-Clause", "BSD 2-Clause"),
        ("BSD-3-Clause", "BSD 3-Clause"),
        ("Apache-2.0", "Apache License, Version 2.0"),
        ("Apache-2.0", "Apache License 2.0"),
        ("MPL-2.0", "Mozilla Public License 2.0"),
        ("CC0-1.0", "CC0 1.0"),
    ]
    for license_id, (name, version) in _GNU_LICENSES.items():
        header = _GNU_HEADER.format(name=name, version=version)
        templates.append(Template(license_id, header, f"{name} {version}"))
        notices += [
            (license_id, f"{name}, version {version}"),
            (license_id, f"{name} v{version}"),
        ]
    for variant, name in _CREATIVE_COMMONS.items():
        for version in ("3.0", "4.0"):
            notice_texts = (
                f"CC {variant} {version}",
                f"Creative Commons {name} {version}",
            )
            notices += [(f"CC-{variant}-{version}", text) for text in notice_texts]
    notices += [
        (license_id, f"SPDX-License-Identifier: {license_id}")
        for license_id in dict(notices)
    ]
    notices.append(("All-Rights-Reserved", "All rights reserved"))
    return templates + [
        Template(license_id, text, text) for license_id, text in notices
    ]
