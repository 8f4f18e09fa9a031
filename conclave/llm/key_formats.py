"""Parse private keys and signed tokens to distinguish them from other high-entropy data."""

import base64
import binascii
import json
import re

# DER tags (X.690).
INTEGER = 0x02
OCTETS = 0x04
OBJECT_ID = 0x06
SEQUENCE = 0x30
# OID prefixes of the PKCS #5 and PKCS #12 password-based encryption schemes.
ENCRYPTION_SCHEMES = bytes.fromhex("2a864886f70d0105"), bytes.fromhex(
    "2a864886f70d010c01"
)
OPENSSH_MAGIC = b"openssh-key-v1\0"

# Valid signature sizes in bytes, keyed by the algorithm in the token header (RFC 7518, 8037 and 8812).
SIGNATURE_SIZES = {
    "HS256": [32],
    "HS384": [48],
    "HS512": [64],
    "ES256": [64],
    "ES256K": [64],
    "ES384": [96],
    "ES512": [132],
    "EdDSA": [64, 114],
} | dict.fromkeys(
    ["RS256", "RS384", "RS512", "PS256", "PS384", "PS512"], range(64, 2049)
)


def from_base64(text: str) -> bytes:
    """Decode standard or URL-safe base64, with or without padding. Return empty bytes for invalid base64."""
    text = text.rstrip("=")
    try:
        return base64.b64decode(text + "=" * (-len(text) % 4), b"-_", validate=True)
    except binascii.Error:
        return b""


def _parse_der_elements(data: bytes) -> list[tuple[int, bytes]]:
    """Parse DER elements into (tag, content) pairs. Return an empty list unless they span the input exactly."""
    elements, offset = [], 0
    while offset + 2 <= len(data):
        tag, length = data[offset : offset + 2]
        offset += 2
        if length >= 0x80:
            num_length_bytes = length - 0x80
            if not 1 <= num_length_bytes <= 4:
                return []
            length = int.from_bytes(data[offset : offset + num_length_bytes])
            offset += num_length_bytes
        elements.append((tag, data[offset : offset + length]))
        offset += length
    return elements if offset == len(data) else []


def _parse_der_sequence(data: bytes) -> tuple[list[int], list[bytes]]:
    outer = _parse_der_elements(data) if data[:1] == bytes([SEQUENCE]) else []
    inner = _parse_der_elements(outer[0][1]) if len(outer) == 1 else []
    return [tag for tag, _ in inner], [content for _, content in inner]


def _parse_algorithm_oid(identifier: bytes) -> bytes:
    elements = _parse_der_elements(identifier)
    return elements[0][1] if elements and elements[0][0] == OBJECT_ID else b""


def _classify_der_key(data: bytes) -> str | None:
    tags, fields = _parse_der_sequence(data)
    if tags == [SEQUENCE, OCTETS] and _parse_algorithm_oid(fields[0]).startswith(
        ENCRYPTION_SCHEMES
    ):
        return "encrypted_key"
    if tags[:1] != [INTEGER] or fields[0] not in (b"\0", b"\1"):
        return None
    integers = [
        int.from_bytes(field) for tag, field in zip(tags, fields) if tag == INTEGER
    ]
    if tags == [INTEGER] * 9 and integers[1] == integers[4] * integers[5] > 1:
        return "rsa_key"
    if tags == [INTEGER] * 6 and integers[2] > 1 and integers[1] % integers[2] == 1:
        return "dsa_key"
    if tags[:2] == [INTEGER, OCTETS] and integers == [1] and 20 <= len(fields[1]) <= 72:
        return "ec_key"
    if (
        tags[:3] == [INTEGER, SEQUENCE, OCTETS]
        and _parse_algorithm_oid(fields[1])
        and len(_parse_der_elements(fields[2])) == 1
    ):
        return "pkcs8_key"
    return None


def _read_length_prefixed_strings(data: bytes, count: int) -> tuple[list[bytes], bytes]:
    """Read up to ``count`` complete strings with 32-bit length prefixes. Return them and the remaining bytes."""
    strings = []
    while len(strings) < count and (end := 4 + int.from_bytes(data[:4])) <= len(data):
        strings.append(data[4:end])
        data = data[end:]
    return strings, data


def _classify_openssh_key(data: bytes) -> str | None:
    header, rest = _read_length_prefixed_strings(data.removeprefix(OPENSSH_MAGIC), 3)
    keys, trailing = _read_length_prefixed_strings(rest[4:], 2)
    if (
        len(header) < 3
        or int.from_bytes(rest[:4]) != 1
        or len(keys) < 2
        or not _read_length_prefixed_strings(keys[0], 1)[0]
    ):
        return None
    if header[0] != b"none":
        # AEAD ciphers append an authentication tag.
        return "encrypted_key" if len(trailing) in (0, 16) else None
    return (
        "openssh_key"
        if not trailing and len(keys[1]) > 8 and keys[1][:4] == keys[1][4:8]
        else None
    )


def classify_private_key(data: bytes) -> str | None:
    """Return the private key type, or None for other data, including public keys, certificates and truncated keys."""
    return (
        _classify_openssh_key(data)
        if data.startswith(OPENSSH_MAGIC)
        else _classify_der_key(data)
    )


def is_signed_token(token: str) -> bool:
    """Return whether a three-part token has a JSON header, a payload and a valid signature size for its algorithm."""
    header, payload, signature = map(from_base64, token.split("."))
    try:
        fields = json.loads(header)
    except (ValueError, RecursionError):
        return False
    algorithm = fields.get("alg") if isinstance(fields, dict) else None
    return (
        bool(payload)
        and isinstance(algorithm, str)
        and len(signature) in SIGNATURE_SIZES.get(algorithm, ())
    )


def is_basic_auth_credential(data: bytes) -> bool:
    """Return whether the bytes are a printable ASCII ``user:password`` pair."""
    return re.fullmatch(rb"[\x20-\x39\x3b-\x7e]+:[\x20-\x7e]+", data) is not None
