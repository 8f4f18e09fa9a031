"""Tests for secret scanning. All keys, tokens and passwords here are fake and grant no access."""

import base64
import json
import textwrap
import time

import pytest

from conclave.llm import secret_scan
from tests.llm.samples import by_id, documents, make_edge_case_texts


def encode_der(tag: int, *parts: bytes) -> bytes:
    content = b"".join(parts)
    length = (
        bytes([len(content)])
        if len(content) < 128
        else b"\x82" + len(content).to_bytes(2)
    )
    return bytes([tag]) + length + content


def integers(*numbers: int) -> bytes:
    return b"".join(
        encode_der(2, number.to_bytes(number.bit_length() // 8 + 1))
        for number in numbers
    )


def strings(*parts: bytes) -> bytes:
    return b"".join(len(part).to_bytes(4) + part for part in parts)


def encode_base64(data: bytes) -> str:
    return base64.b64encode(data).decode()


def encode_pem(label: str, data: bytes, headers: str = "") -> str:
    return f"-----BEGIN {label}-----\n{headers}{textwrap.fill(encode_base64(data), 64)}\n-----END {label}-----"


def token(header, signature_length: int) -> str:
    parts = (
        json.dumps(header).encode(),
        b'{"sub":"nobody"}',
        bytes(range(200, 200 + signature_length)),
    )
    return ".".join(
        base64.urlsafe_b64encode(part).decode().rstrip("=") for part in parts
    )


P, Q = 2**521 - 1, 2**607 - 1
RSA = encode_der(0x30, integers(0, P * Q, 65537, 3**700, P, Q, 5, 7, 11))
ALGORITHM_IDENTIFIER = encode_der(0x30, encode_der(6, bytes.fromhex("2b6570")))
PKCS8 = encode_der(
    0x30,
    integers(0),
    ALGORITHM_IDENTIFIER,
    encode_der(4, encode_der(4, bytes(range(32)))),
)
EC = encode_der(
    0x30,
    integers(1),
    encode_der(4, bytes(range(32))),
    encode_der(0xA0, encode_der(6, b"\x2b\x81\x04\x00\x0a")),
)
ENCRYPTED_PKCS8 = encode_der(
    0x30,
    encode_der(0x30, encode_der(6, bytes.fromhex("2a864886f70d01050d"))),
    encode_der(4, bytes(48)),
)
OPENSSH = b"openssh-key-v1\0" + strings(b"none", b"none", b"") + (1).to_bytes(4)
OPENSSH += strings(strings(b"ssh-ed25519", bytes(32)), b"samesame" + bytes(64))
LEGACY_HEADERS = "Proc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC," + "AB" * 16 + "\n\n"

VALID_SECRETS = [
    ("rsa_key", encode_pem("RSA PRIVATE KEY", RSA)),
    ("rsa_key", encode_pem("RSA PRIVATE KEY", RSA).replace("\n", "\\n")),
    ("rsa_key", encode_pem("RSA PRIVATE KEY", RSA).replace("\n", '\\n" +\n  "')),
    ("rsa_key", textwrap.fill(encode_base64(RSA), 76)),
    ("dsa_key", encode_base64(encode_der(0x30, integers(0, 2 * P + 1, P, 2, 3, 5)))),
    ("ec_key", EC.hex().upper()),
    ("pkcs8_key", encode_base64(PKCS8)),
    ("openssh_key", encode_pem("OPENSSH PRIVATE KEY", OPENSSH)),
    ("encrypted_key", encode_pem("ENCRYPTED PRIVATE KEY", ENCRYPTED_PKCS8)),
    ("encrypted_key", encode_pem("RSA PRIVATE KEY", bytes(range(96)), LEGACY_HEADERS)),
    ("signed_token", token({"alg": "HS256"}, 32)),
    (
        "encoded_pkcs8_key",
        encode_base64(
            encode_base64(encode_pem("PRIVATE KEY", PKCS8).encode()).encode()
        ),
    ),
    ("encoded_signed_token", token({"alg": "HS384"}, 48).encode().hex().upper()),
]
INVALID_SECRETS = [
    encode_pem("RSA PRIVATE KEY", RSA[:-3]),
    encode_pem("RSA PRIVATE KEY", RSA + b"\0\0\0"),
    encode_pem(
        "RSA PRIVATE KEY",
        encode_der(0x30, integers(0, P * Q + 2, 65537, 3, P, Q, 5, 7, 11)),
    ),
    encode_pem(
        "PUBLIC KEY", encode_der(0x30, ALGORITHM_IDENTIFIER, encode_der(3, bytes(33)))
    ),
    encode_pem("OPENSSH PRIVATE KEY", OPENSSH.replace(b"samesame", b"not same")),
    "-----BEGIN PRIVATE KEY-----\nyour key here\n-----END PRIVATE KEY-----",
    token({"alg": "HS256"}, 31),
    token({"alg": ["HS256"]}, 32),
    token({"typ": "JWT"}, 32),
    encode_base64(bytes(range(256))),
    "Basic understanding",
]


def find_confirmed_secrets(text):
    spans = (
        span
        for span in secret_scan.find_secret_spans(text)
        if span.kind not in secret_scan.PATTERN_KINDS
    )
    return [(kind, text[start:end]) for kind, start, end in spans]


@pytest.mark.parametrize("kind, secret", VALID_SECRETS, ids=lambda value: value[:20])
def test_detects_valid_secrets(kind, secret):
    assert find_confirmed_secrets(f"😀 see {secret}\nand more") == [(kind, secret)]


@pytest.mark.parametrize("text", INVALID_SECRETS, ids=range(len(INVALID_SECRETS)))
def test_ignores_invalid_secrets(text):
    assert find_confirmed_secrets(text) == []


def test_pattern_spans_cover_only_the_secret_value():
    text = f"😀 API_KEY' : \"{'ab12' * 8}\" token=short ſecret=12345678 AKIA{'Z' * 12} AKIA{'Z' * 11} {'f' * 31}"
    assert secret_scan.find_secret_spans(text) == [
        ("assign", 14, 46),
        ("hex", 14, 46),
        ("access", 76, 92),
    ]


@pytest.mark.parametrize(
    "unit",
    [
        "a",
        "A/",
        "ey",
        "eyJhbGciOiJ9.",
        "-----BEGIN A-----",
        "token=",
        "G" * 39 + " ",
        "G" * 40 + " ",
        "Basic ",
    ],
)
def test_scans_adversarial_inputs_in_linear_time(unit):
    start = time.process_time()
    secret_scan.find_secret_spans(unit * (300_000 // len(unit)))
    assert time.process_time() - start < 3


def test_dataframe_scan_matches_single_text_scan():
    auth_header = "Authorization: Basic " + encode_base64(b"user:pw")
    texts = (
        dict(
            enumerate(
                [
                    *(secret for _, secret in VALID_SECRETS),
                    *INVALID_SECRETS,
                    auth_header,
                    "PassWd:hunter22",
                ]
            )
        )
        | make_edge_case_texts()
    )
    results = by_id(secret_scan.find_secrets(documents(texts)))
    assert {
        doc_id: [tuple(span.values()) for span in row["spans"]]
        for doc_id, row in results.items()
    } == {
        doc_id: secret_scan.find_secret_spans(text or "")
        for doc_id, text in texts.items()
    }
    assert find_confirmed_secrets(auth_header) == [("login", encode_base64(b"user:pw"))]
    assert secret_scan.find_secrets(documents([])).count() == 0


def test_redaction_replaces_only_secrets():
    text_with_secrets = f'é token = "{"0a" * 20}", {VALID_SECRETS[0][1]}.'
    docs = documents(
        [
            (1, text_with_secrets),
            (1, text_with_secrets),
            (None, "fine"),
            (2, None),
            (3, ""),
        ]
    ).selectExpr("*", "-1L AS n_chars")
    redacted_df = secret_scan.redact(docs, length_column="n_chars")
    expected_text = 'é token = "[SECRET]", [SECRET].'
    expected = [(expected_text, len(expected_text))] * 2 + [
        ("fine", -1),
        (None, -1),
        ("", -1),
    ]
    assert [(row.text, row.n_chars) for row in redacted_df.collect()] == expected
    assert redacted_df.dtypes == docs.dtypes and not secret_scan.find_secret_spans(
        expected_text
    )
