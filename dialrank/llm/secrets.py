"""Credential detection and redaction.

Three kinds are detected by regex alone: values assigned to a sensitive name, access key ids and
long hexadecimal strings. All other candidates are decoded from base64 or hex and reported only if
they parse as a private key, a signed token, Basic auth credentials, or text containing one of these.

The scan needs no shuffle. A single-pass regex prefilter selects the few texts that need a full scan.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dialrank.llm.batches import temp_column_name, sanitize_utf8, with_arrow_columns
from dialrank.llm.key_formats import (
    decode_base64,
    detect_private_key_format,
    detect_token_format,
)
from dialrank.operators.tasks import Columns

_SECRET_NAME_PATTERN = "(?i:password|passwd|secret|token|api_?key)"
# Maps each kind to a regex that captures the secret value, and that value's minimum length.
_PATTERNS = {
    "assign": (
        re.compile(
            _SECRET_NAME_PATTERN + r"""["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            re.ASCII,
        ),
        6,
    ),
    "access": (re.compile("(AKIA[A-Z0-9]+)"), 20),
    "hex": (re.compile("([0-9a-f]{24,})"), 24),
}
PATTERN_KINDS = tuple(_PATTERNS)
KINDS = (*PATTERN_KINDS, "private_key", "signed_token", "basic_auth", "encoded")

_PEM_BLOCK = re.compile(
    r"-----BEGIN [A-Z0-9 ]+-----([^-]*(?:-[^-]+)*)-----END [A-Z0-9 ]+-----"
)
_CIPHER_HEADER = re.compile(
    r"Proc-Type: *4,ENCRYPTED\s+DEK-Info: *[A-Z0-9-]+,[0-9A-Fa-f]+"
)
_TOKEN = re.compile(r"(?<![\w-])e[wy][\w-]{8,}(?:\.[\w-]*){2,4}", re.ASCII)
_BASIC_AUTH = re.compile(r"\bBasic ([A-Za-z0-9+/]{8,}={0,2})")
_LOGIN = re.compile(rb"[!-9;-~]+:[ -~]+")
_BASE64_LINES = re.compile(
    r"[\w+/-]{40,}(?:\r?\n[\w+/-]{40,})*(\r?\n[\w+/-]+)?={0,2}", re.ASCII
)
_BASE64 = re.compile(r"[\w+/-]{40,}={0,2}", re.ASCII)
_HEX = re.compile("(?:[0-9a-fA-F]{2}){20,}")
_PREFILTER_PATTERN = (
    _SECRET_NAME_PATTERN
    + r"|AKIA|[0-9a-f]{24}|-----BEGIN|e[wy][\w-]{8,}\.[\w-]*\.|Basic |[\w+/-]{40}"
)

_FINDINGS_TYPE = "array<struct<kind: string, start: long, end: long, value_start: long, format: string>>"


class Finding(NamedTuple):
    """A match with code point offsets (end exclusive) and its validated ``format``, if any."""

    kind: str
    start: int
    end: int
    value_start: int
    format: str | None = None


def scan_secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``secrets``: every ``Finding`` in the full text, sorted by start, then ``KINDS`` order.

    Findings of different kinds may overlap. Null and empty texts have none. Rows are scanned
    independently, so duplicates are preserved and empty input returns no rows. An existing
    ``secrets`` column is replaced.
    """

    def scan(texts: pa.Array) -> Columns:
        findings_by_row = {
            row: findings for row, _, findings in _iter_rows_with_findings(texts)
        }
        return {"secrets": [findings_by_row.get(row, []) for row in range(len(texts))]}

    return with_arrow_columns(
        docs, scan, f"secrets {_FINDINGS_TYPE}", sanitize_utf8(text)
    )


def redact_secrets(
    docs: DataFrame,
    text: str = "text",
    mask: str = "[REDACTED]",
    length: str | None = None,
) -> DataFrame:
    """Replace each secret's value, but not its name, with ``mask``, keeping all rows and columns.

    ``length`` optionally names a character count column to update. Rows without a secret, including
    those with null text, are unchanged.
    """
    redacted_col = temp_column_name()

    def redact(texts: pa.Array) -> Columns:
        redacted = {
            row: _mask_findings(raw, findings, mask)
            for row, raw, findings in _iter_rows_with_findings(texts)
        }
        return {redacted_col: [redacted.get(row) for row in range(len(texts))]}

    df = with_arrow_columns(docs, redact, f"{redacted_col} string", sanitize_utf8(text))
    if length:
        df = df.withColumn(length, F.coalesce(F.length(redacted_col), length))
    return df.withColumn(text, F.coalesce(redacted_col, text)).drop(redacted_col)


def find_secrets(text: str) -> list[Finding]:
    """Return all findings in a single text."""
    findings = [
        Finding(kind, *match.span(), match.start(1))
        for kind, (pattern, min_length) in _PATTERNS.items()
        for match in pattern.finditer(text)
        if len(match[1]) >= min_length
    ]
    last_end = 0
    for start, end, kind, format_name in sorted(
        _find_validated_secrets(text), key=lambda span: (span[0], -span[1])
    ):
        if end > last_end:
            findings.append(Finding(kind, start, end, start, format_name))
            last_end = end
    return sorted(
        findings, key=lambda finding: (finding.start, KINDS.index(finding.kind))
    )


def _iter_rows_with_findings(
    texts: pa.Array,
) -> Iterator[tuple[int, str, list[Finding]]]:
    for row in np.flatnonzero(
        pc.match_substring_regex(texts, _PREFILTER_PATTERN).fill_null(False)
    ):
        text = texts[row].as_py()
        if findings := find_secrets(text):
            yield row, text, findings


def _find_validated_secrets(text: str) -> Iterator[tuple[int, int, str, str]]:
    """Yield the start, end, kind and format of each candidate that passes structural validation."""
    for match in _PEM_BLOCK.finditer(text):
        if format_name := _detect_pem_format(match[1]):
            yield *match.span(), "private_key", format_name
    for match in _TOKEN.finditer(text):
        parts = match[0].split(".")
        if token_format := detect_token_format(parts):
            format_name, n_parts = token_format
            yield match.start(), match.start() + len(
                ".".join(parts[:n_parts])
            ), "signed_token", format_name
    for match in _BASIC_AUTH.finditer(text):
        if _LOGIN.fullmatch(decode_base64(match[1])):
            yield *match.span(1), "basic_auth", "login"
    for start, end, data in _decode_candidates(text):
        if format_name := detect_private_key_format(data):
            yield start, end, "private_key", format_name
        elif data.isascii() and (
            nested := next(_find_validated_secrets(data.decode()), None)
        ):
            yield start, end, "encoded", nested[-1]


def _detect_pem_format(body: str) -> str | None:
    """Detect the key format of a PEM body, allowing JSON-escaped line breaks.

    Encrypted bodies can only be checked for cipher block alignment.
    """
    body = re.sub(r"\\+[rn]", "\n", body)
    body, is_encrypted = _CIPHER_HEADER.subn("", body)
    data = decode_base64("".join(body.split()))
    if is_encrypted:
        return "pem-encrypted" if data and len(data) % 8 == 0 else None
    return detect_private_key_format(data)


def _decode_candidates(text: str) -> Iterator[tuple[int, int, bytes]]:
    """Yield the span and decoded bytes of each hex or base64 candidate.

    Line-wrapped base64 is tried with and without its short last line, which may be unrelated text.
    """
    for match in _HEX.finditer(text):
        yield *match.span(), bytes.fromhex(match[0])
    spans = {match.span() for match in _BASE64.finditer(text)}
    for match in _BASE64_LINES.finditer(text):
        spans |= {
            match.span(),
            (match.start(), match.start(1) if match[1] else match.end()),
        }
    for start, end in sorted(spans):
        yield start, end, decode_base64("".join(text[start:end].split()))


def _mask_findings(text: str, findings: list[Finding], mask: str) -> str:
    parts, last_end = [], 0
    for start, end in sorted(
        (finding.value_start, finding.end) for finding in findings
    ):
        if start >= last_end:
            parts += [text[last_end:start], mask]
        last_end = max(last_end, end)
    return "".join(parts) + text[last_end:]
