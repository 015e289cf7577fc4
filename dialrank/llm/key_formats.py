"""Detect private keys and JSON Web Tokens by validating their structure."""

from __future__ import annotations

import base64
import json

# DER tags.
_INTEGER = 0x02
_OCTETS = 0x04
_OBJECT_ID = 0x06
_SEQUENCE = 0x30
_CONSTRUCTED = 0x20
# OID prefixes for password-based encryption in PKCS #5 and PKCS #12.
_ENCRYPTION_IDS = (bytes.fromhex("2a864886f70d0105"), bytes.fromhex("2a864886f70d010c"))
_OPENSSH_MAGIC = b"openssh-key-v1\0"

_MAX_NESTING = 16
_MIN_SIGNATURE_BYTES = 16


def decode_base64(text: str) -> bytes:
    """Decode standard or URL-safe base64, padded or not. Return empty bytes for invalid input."""
    text = text.rstrip("=")
    try:
        return base64.b64decode(text + "=" * (-len(text) % 4), b"-_", validate=True)
    except ValueError:
        return b""


def detect_private_key_format(data: bytes) -> str | None:
    """Return the format name if ``data`` is exactly one private key, otherwise None.

    Public keys and certificates are rejected by structure, and corrupt keys by inconsistent lengths.
    """
    try:
        return (
            _detect_openssh_format(data)
            if data.startswith(_OPENSSH_MAGIC)
            else _detect_der_format(data)
        )
    except (ValueError, IndexError):
        return None


def detect_token_format(segments: list[str]) -> tuple[str, int] | None:
    """Return the JWT type and segment count if the dot-separated segments start with a JWS or JWE."""
    try:
        header = json.loads(decode_base64(segments[0]))
    except (ValueError, RecursionError):
        return None
    algorithm = header.get("alg") if isinstance(header, dict) else None
    if not isinstance(algorithm, str) or algorithm.lower() == "none":
        return None
    token_type, n_segments = ("jwe", 5) if "enc" in header else ("jws", 3)
    is_signed = (
        len(segments) >= n_segments
        and len(decode_base64(segments[n_segments - 1])) >= _MIN_SIGNATURE_BYTES
    )
    return (token_type, n_segments) if is_signed else None


def _parse_der(data: bytes, depth: int = 0) -> list[tuple[int, bytes | list]]:
    """Recursively parse ``data`` into (tag, value) pairs. Raise if any length is inconsistent."""
    items, offset = [], 0
    while offset < len(data):
        tag, length = data[offset], data[offset + 1]
        offset += 2
        if length & 0x80:
            n_length_bytes = length & 0x7F
            length = int.from_bytes(data[offset : offset + n_length_bytes], "big")
            offset = offset + n_length_bytes
        content = data[offset : offset + length]
        offset = offset + length
        if offset > len(data) or depth > _MAX_NESTING:
            raise ValueError("not a DER value")
        items.append(
            (tag, _parse_der(content, depth + 1) if tag & _CONSTRUCTED else content)
        )
    return items


def _detect_der_format(data: bytes) -> str | None:
    if data[0] != _SEQUENCE:
        return None
    [(_, fields)] = _parse_der(data)
    tags, values = zip(*fields)
    if tags == (_SEQUENCE, _OCTETS):
        tag, algorithm = values[0][0]
        is_encrypted = tag == _OBJECT_ID and algorithm.startswith(_ENCRYPTION_IDS)
        return "pkcs8-encrypted" if is_encrypted else None
    if tags[0] != _INTEGER or values[0] not in (b"\0", b"\1"):
        return None
    if tags[1:3] == (_SEQUENCE, _OCTETS):
        return (
            "pkcs8" if values[1][0][0] == _OBJECT_ID and _parse_der(values[2]) else None
        )
    if tags[1] == _OCTETS:
        return "sec1" if values[0] == b"\1" and set(tags[2:]) <= {0xA0, 0xA1} else None
    return {(_INTEGER,) * 9: "pkcs1", (_INTEGER,) * 6: "dsa"}.get(tags[:9])


def _detect_openssh_format(data: bytes) -> str | None:
    """Validate the OpenSSH layout: cipher, KDF, KDF options, key count, public keys, private keys."""

    def read_uint32(offset: int) -> int:
        if offset + 4 > len(data):
            raise ValueError("the key ends early")
        return int.from_bytes(data[offset : offset + 4], "big")

    def skip_strings(n_strings: int, offset: int) -> int:
        for _ in range(n_strings):
            offset += 4 + read_uint32(offset)
        return offset

    offset = skip_strings(3, len(_OPENSSH_MAGIC))
    return (
        "openssh"
        if read_uint32(offset)
        and skip_strings(read_uint32(offset) + 1, offset + 4) == len(data)
        else None
    )
