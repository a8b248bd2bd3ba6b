"""Test secret scanning. All keys, tokens and passwords are fake, built from sequential bytes."""

import base64
import json
import textwrap
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import collect_dicts, collect_tuples
from tests.llm import plain
from tests.llm.corpus import (
    add_conflicting_columns,
    create_documents_df,
    read_document_texts,
)
from tickloom.llm.queries import secret_report
from tickloom.llm.secret_scan import (
    PATTERN_KINDS,
    find_secrets,
    redact_secrets,
    scan_secrets,
)


def make_filler_bytes(size: int) -> bytes:
    return bytes(n % 127 + 1 for n in range(size))


def encode_der(tag: int, *parts: bytes) -> bytes:
    body = b"".join(parts)
    length = bytes([len(body)]) if len(body) < 128 else b"\x82" + len(body).to_bytes(2)
    return bytes([tag]) + length + body


def encode_base64(data: bytes) -> str:
    return base64.b64encode(data).decode()


def make_jwt(header: object, *segments: bytes) -> str:
    parts = (json.dumps(header).encode(), *segments)
    return ".".join(
        base64.urlsafe_b64encode(part).decode().rstrip("=") for part in parts
    )


def find_validated_secrets(text: str) -> list[tuple[str, str]]:
    return [
        (kind, text[start:end])
        for kind, start, end in find_secrets(text)
        if kind not in PATTERN_KINDS
    ]


def encode_algorithm_identifier(oid_suffix: str) -> bytes:
    return encode_der(
        0x30, encode_der(6, bytes.fromhex(f"2a864886f70d01{oid_suffix}")), encode_der(5)
    )


def encode_ssh_strings(*values: bytes) -> bytes:
    return b"".join(len(value).to_bytes(4) + value for value in values)


RSA_KEY = encode_der(
    0x30,
    encode_der(2, b"\0"),
    *(encode_der(2, make_filler_bytes(size)) for size in [128, 3, 128] + [64] * 5),
)
PRIVATE_KEYS = {
    "rsa": RSA_KEY,
    "elliptic": encode_der(
        0x30,
        encode_der(2, b"\1"),
        encode_der(4, make_filler_bytes(32)),
        encode_der(0xA0, encode_der(6, make_filler_bytes(8))),
    ),
    "pkcs8": encode_der(
        0x30,
        encode_der(2, b"\0"),
        encode_algorithm_identifier("0101"),
        encode_der(4, RSA_KEY),
    ),
    "encrypted": encode_der(
        0x30, encode_algorithm_identifier("050d"), encode_der(4, make_filler_bytes(200))
    ),
    "openssh": b"openssh-key-v1\0"
    + encode_ssh_strings(b"none", b"none", b"")
    + (1).to_bytes(4)
    + encode_ssh_strings(make_filler_bytes(51), make_filler_bytes(144)),
}


@pytest.mark.parametrize("key", PRIVATE_KEYS.values(), ids=PRIVATE_KEYS)
def test_detects_exact_private_key_span_in_every_encoding(key):
    lines = textwrap.wrap(encode_base64(key), 64)
    for body in (
        encode_base64(key),
        key.hex().upper(),
        *(separator.join(lines) for separator in ("\r\n", "\\n", " ")),
    ):
        assert find_validated_secrets(f"é -----BEGIN KEY-----\n{body}\n-----END") == [
            ("private_key", body)
        ]
        assert find_validated_secrets(f"blob={body}\nand more words") == [
            ("private_key", body)
        ]


def test_ignores_public_and_malformed_keys():
    public_key = encode_der(
        0x30, encode_algorithm_identifier("0101"), encode_der(3, make_filler_bytes(140))
    )
    bad_inner_length_key = RSA_KEY[:9] + b"\1" + RSA_KEY[10:]
    for data in (
        public_key,
        RSA_KEY[:-5],
        bad_inner_length_key,
        PRIVATE_KEYS["openssh"][:-9],
        b"0" + make_filler_bytes(300),
    ):
        assert (
            find_validated_secrets(
                f"-----BEGIN PRIVATE KEY-----\n{encode_base64(data)}\n-----END"
            )
            == []
        )


def test_jwt_detection_requires_header_consistent_with_signature():
    signed_token = make_jwt({"alg": "HS256"}, b"{}", make_filler_bytes(32))
    encrypted_token = make_jwt(
        {"alg": "dir", "enc": "A256GCM"},
        b"",
        make_filler_bytes(12),
        make_filler_bytes(40),
        make_filler_bytes(16),
    )
    text = f"Bearer {signed_token}. Or {encrypted_token}"
    assert find_validated_secrets(text) == [
        ("signed_token", signed_token),
        ("signed_token", encrypted_token),
    ]
    for header in (
        {"alg": "HS512"},
        {"alg": "none"},
        {"alg": ["HS256"]},
        {"typ": "JWT"},
    ):
        assert (
            find_validated_secrets(make_jwt(header, b"{}", make_filler_bytes(32))) == []
        )


def test_detects_secrets_in_nested_encodings():
    encoded = encode_base64(b"db password=made-up-for-test")
    double_encoded = encode_base64(encoded.encode())
    basic_auth = encode_base64(b"someone:made-up")
    text = f"{encoded} {double_encoded} {encode_base64(b'nothing to see in these words')} Basic {basic_auth} Basic training"
    assert find_validated_secrets(text) == [
        ("encoded", encoded),
        ("encoded", double_encoded),
        ("encoded", basic_auth),
    ]


TEXT_FRAGMENTS = [
    "token",
    "API_key",
    "paſſword",
    "=",
    ": ",
    '"',
    " ",
    "AKIA",
    "B7" * 6,
    "0x",
    "0a" * 8,
    "é",
]


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from([*TEXT_FRAGMENTS, "eyJ", ".", "-", "MII", "\n"]), max_size=25
    ).map("".join)
)
def test_pattern_findings_match_reference(text):
    assert [
        f for f in find_secrets(text) if f[0] in PATTERN_KINDS
    ] == plain.match_secret_patterns(text)


@pytest.mark.parametrize(
    "unit", ["a", "eyJ", "eyJa.", "token ", "M" * 24 + "\n", "30" * 12 + " "]
)
def test_scans_adversarial_input_in_linear_time(unit):
    start_time = time.process_time()
    find_secrets(unit * (500_000 // len(unit)) + "=")
    assert time.process_time() - start_time < 5


def test_secret_report_matches_reference_on_recorded_documents(spark, data_root):
    texts = read_document_texts(data_root / "sf0.01")
    rows = collect_dicts(secret_report(spark, str(data_root / "sf0.01")))
    assert len(rows) == len(texts) and any(row["spans"] for row in rows)
    for row in rows:
        spans = plain.match_secret_patterns(texts[row["doc_id"]])
        assert row["base_sha256"] == plain.hash_spans(spans)
        assert all(
            row[f"n_{kind}"] == [s[0] for s in spans].count(kind)
            for kind in PATTERN_KINDS
        )


def test_handles_edge_case_rows(spark):
    text_with_secret = f'😀 token = "{"ab" * 20}" end'
    docs_df = add_conflicting_columns(
        create_documents_df(
            spark,
            [(1, None), (2, ""), (None, text_with_secret), (None, text_with_secret)],
        )
    )
    starts = [
        start for (start,) in collect_tuples(scan_secrets(docs_df), "secrets.start")
    ]
    assert sorted(starts) == [[], [], [2, 11], [2, 11]]
    redacted_df = redact_secrets(docs_df)
    assert redacted_df.columns == docs_df.columns
    assert (
        sorted(collect_tuples(redacted_df, "text"))
        == [("",)] * 2 + [('😀 [REDACTED]" end',)] * 2
    )
