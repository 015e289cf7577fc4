"""A durable log of completed steps, used to resume an interrupted job."""

from __future__ import annotations

import json
import re
from typing import Any

from dialrank.sources.files import Location

_SUFFIX = ".json"
_STEP_NAME_PATTERN = re.compile(r"[A-Za-z0-9][A-Za-z0-9._-]*")


class Ledger:
    """Stores one small, immutable JSON file per completed step. Assumes a single writer."""

    def __init__(self, folder: Location) -> None:
        self._folder = folder

    def _file(self, step: str) -> Location:
        if not _STEP_NAME_PATTERN.fullmatch(step):
            raise ValueError(
                f"{step!r} cannot name a file; use letters, digits, '.', '_' and '-'"
            )
        return self._folder / (step + _SUFFIX)

    def __contains__(self, step: str) -> bool:
        return self._file(step).exists()

    def __getitem__(self, step: str) -> dict[str, Any]:
        return json.loads(self._file(step).read_text())

    def steps(self) -> list[str]:
        """Return the names of the recorded steps."""
        names = self._folder.names()
        return [name.removesuffix(_SUFFIX) for name in names if name.endswith(_SUFFIX)]

    def record(self, step: str, **details: Any) -> None:
        """Mark ``step`` as completed. Call this only after its output is fully written."""
        self._file(step).create_text(json.dumps(details))
