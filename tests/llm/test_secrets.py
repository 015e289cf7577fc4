"""Tests for secret detection and redaction. All keys, tokens and passwords are synthetic test data."""

from __future__ import annotations

import base64
import hashlib
import json
import re
from random import Random

import pytest

from dialrank.llm import queries
from dialrank.llm.key_formats import detect_private_key_format
from dialrank.llm.secrets import find_secrets, redact_secrets, scan_secrets
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_document_row,
    make_documents_df,
    collect_sorted,
    with_conflicting_columns,
    write_corpus,
)

RANDOM_BYTES = Random(1).randbytes


def encode_der(tag, *parts):
    content = b"".join(parts)
    size = len(content)
    length_bytes = bytes([size]) if size < 128 else b"\x82" + size.to_bytes(2, "big")
    return bytes([tag]) + length_bytes + content


def encode_ssh_strings(*strings):
    return b"".join(len(string).to_bytes(4, "big") + string for string in strings)


def encode_pem(data, label="PRIVATE KEY"):
    return f"-----BEGIN {label}-----\n{base64.encodebytes(data).decode()}-----END {label}-----"


def token(header, *parts):
    encoded = map(base64.urlsafe_b64encode, (json.dumps(header).encode(), *parts))
    return b".".join(encoded).decode().replace("=", "")


ALGORITHM = encode_der(
    0x30, encode_der(6, bytes.fromhex("2a864886f70d010101")), encode_der(5)
)
CIPHER = encode_der(0x30, encode_der(6, bytes.fromhex("2a864886f70d01050d")))
RSA = encode_der(
    0x30, encode_der(2, b"\0"), *(encode_der(2, RANDOM_BYTES(40)) for _ in range(8))
)
KEYS = {
    "pkcs1": RSA,
    "pkcs8": encode_der(0x30, encode_der(2, b"\0"), ALGORITHM, encode_der(4, RSA)),
    "pkcs8-encrypted": encode_der(0x30, CIPHER, encode_der(4, RANDOM_BYTES(320))),
    "sec1": encode_der(
        0x30,
        encode_der(2, b"\1"),
        encode_der(4, RANDOM_BYTES(32)),
        encode_der(0xA0, encode_der(6, RANDOM_BYTES(8))),
    ),
    "openssh": b"openssh-key-v1\0"
    + encode_ssh_strings(b"none", b"none", b"")
    + b"\0\0\0\1"
    + encode_ssh_strings(RANDOM_BYTES(51), RANDOM_BYTES(96)),
}
SIGNED_JWT = token({"alg": "HS256"}, b'{"sub": "nobody"}', RANDOM_BYTES(32))
CONFIRMED_SECRETS = {
    **{encode_pem(key): name for name, key in KEYS.items()},
    encode_pem(RSA).replace("\n", "\\n"): "pkcs1",
    base64.b64encode(KEYS["sec1"]).decode(): "sec1",
    base64.encodebytes(RSA).decode().strip(): "pkcs1",
    KEYS["pkcs8"].hex().upper(): "pkcs8",
    base64.b64encode(encode_pem(RSA).encode()).decode(): "pkcs1",
    SIGNED_JWT: "jws",
    token(
        {"alg": "dir", "enc": "A256GCM"},
        b"",
        RANDOM_BYTES(12),
        RANDOM_BYTES(20),
        RANDOM_BYTES(16),
    ): "jwe",
}
NON_SECRETS = [
    encode_pem(RANDOM_BYTES(300)),
    encode_pem(RSA[:-3]),
    encode_pem(
        encode_der(0x30, ALGORITHM, encode_der(3, RANDOM_BYTES(64))), "PUBLIC KEY"
    ),
    base64.b64encode(RANDOM_BYTES(90)).decode(),
    token({"alg": "none"}, b"{}", b""),
    token({"note": "no algorithm"}, b"{}", RANDOM_BYTES(32)),
    "Basic understanding of everything.else.matters",
]


def test_only_parseable_candidates_are_confirmed(spark):
    texts = [
        f"é😀 {candidate}. Next" for candidate in [*CONFIRMED_SECRETS, *NON_SECRETS]
    ]
    rows = collect_sorted(
        scan_secrets(
            with_conflicting_columns(make_documents_df(spark, texts), "secrets")
        )
    )
    actual = [
        [(s.start, s.end, s.format) for s in row.secrets if s.format] for row in rows
    ]
    expected = [
        [(3, 3 + len(candidate), name)] for candidate, name in CONFIRMED_SECRETS.items()
    ]
    assert actual == expected + [[]] * len(NON_SECRETS)


def test_basic_auth_header_is_confirmed_by_decoding():
    [finding] = find_secrets(
        "Authorization: Basic " + base64.b64encode(b"ann:made-up").decode()
    )
    assert (finding.kind, finding.start) == ("basic_auth", 21)


@pytest.mark.parametrize("name", KEYS)
def test_parser_handles_truncated_and_corrupted_keys(name):
    key, rng = KEYS[name], Random(2)
    assert all(
        detect_private_key_format(key[:length]) is None for length in range(len(key))
    )
    for _ in range(500):
        offset = rng.randrange(30)
        detect_private_key_format(key[:offset] + rng.randbytes(1) + key[offset + 1 :])


def test_pattern_findings_match_brute_force(spark, tmp_path):
    rng = Random(3)
    fragments = (
        "Token|PASSWD|apikey|api_Key|secret|=|:| |'|\"|AKIA|0123456789|abcdef|Q|é|\n"
    )
    texts = ["".join(rng.choices(fragments.split("|"), k=60)) for _ in range(400)]
    texts += [
        *EDGE_CASE_TEXTS,
        "token=token=abcdef",
        "token:token:abcdef",
        "token='" + "a1" * 12,
    ] * 2
    keyword_pattern = "(?i:password|passwd|secret|token|api_?key)"
    patterns = {
        "assign": (keyword_pattern + r"""["']? *[:=] *["']?([\w+/.=-]+)""", 6),
        "access": ("(AKIA[A-Z0-9]+)", 20),
        "hex": ("([0-9a-f]+)", 24),
    }
    data_dir = write_corpus(
        tmp_path, [make_document_row(*record) for record in enumerate(texts)]
    )
    rows = collect_sorted(queries.secret_scan(spark, data_dir))
    for text, row in zip(texts, rows, strict=True):
        spans = sorted(
            (match.start(), pattern_index, f"{kind}:{match.start()}:{match.end()}")
            for pattern_index, (kind, (pattern, min_length)) in enumerate(
                patterns.items()
            )
            for match in re.finditer(pattern, text or "", re.ASCII)
            if len(match[1]) >= min_length
        )
        expected_spans = ",".join(span for *_, span in spans)
        assert (row.spans, row.base_sha256) == (
            expected_spans,
            hashlib.sha256(expected_spans.encode()).hexdigest(),
        )
        assert [row[f"n_{kind}"] for kind in patterns] == [
            expected_spans.count(kind) for kind in patterns
        ]
    assert all(any(row[f"n_{kind}"] for row in rows) for kind in patterns)


def test_redaction_masks_all_secrets_and_preserves_other_content(spark):
    texts = [
        f'é token = "{"a1" * 20}" and {encode_pem(RSA)}, {SIGNED_JWT}.',
        *EDGE_CASE_TEXTS,
    ]
    docs_df = make_documents_df(spark, texts)
    redacted_df = redact_secrets(docs_df, length="n_chars")
    expected_text = 'é token = "[REDACTED]" and [REDACTED], [REDACTED].'
    assert redacted_df.schema == docs_df.schema
    assert collect_sorted(redacted_df) == collect_sorted(
        make_documents_df(spark, [expected_text, *EDGE_CASE_TEXTS])
    )
    assert find_secrets(expected_text) == []
