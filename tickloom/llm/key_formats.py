"""Structural detection of private keys and signed tokens."""

import base64
import binascii
import json
import re

_INTEGER = 0x02
_OCTETS = 0x04
_OID = 0x06
_SEQUENCE = 0x30
_CONSTRUCTED_BIT = 0x20
_MAX_NESTING = 12
# Object identifiers under 1.2.840.113549.1: PKCS #5 and #12 ciphers, and PKCS #7 content.
_PKCS_OID_PREFIX = bytes.fromhex("2a864886f70d01")
_PBE_OID_PREFIXES = (_PKCS_OID_PREFIX + b"\x05", _PKCS_OID_PREFIX + b"\x0c")
_PKCS7_OID_PREFIX = _PKCS_OID_PREFIX + b"\x07"

_OPENSSH_MAGIC = b"openssh-key-v1\0"
# Keys start with the OpenSSH magic bytes or a DER sequence that begins with a version or cipher.
_SEQUENCE_HEADER_PATTERN = rb"\x30(?:[\x00-\x7f]|\x81.|\x82..)"
KEY_HEADER_PATTERN = re.compile(
    rb"%b|%b(?:\x02\x01|%b\x06)"
    % (_OPENSSH_MAGIC, _SEQUENCE_HEADER_PATTERN, _SEQUENCE_HEADER_PATTERN),
    re.DOTALL,
)

# Signature sizes in bytes of the JSON Web Signature algorithms (RFC 7518, RFC 8037).
_SIGNATURE_SIZES = {
    "HS256": [32],
    "HS384": [48],
    "HS512": [64],
    "ES256": [64],
    "ES256K": [64],
    "ES384": [96],
    "ES512": [132],
    "EdDSA": [64, 114],
    **{
        f"{family}{bits}": range(128, 1025)
        for family in ("RS", "PS")
        for bits in (256, 384, 512)
    },
}

DerElement = tuple[int, bytes]


def from_base64(text: str) -> bytes:
    """Decode unpadded base64 or base64url, ignoring a final character that completes no byte."""
    return base64.urlsafe_b64decode((text[:-1] if len(text) % 4 == 1 else text) + "==")


def from_hex(text: str) -> bytes:
    """Decode the leading pairs of hex digits."""
    return binascii.unhexlify(re.match(r"(?:[0-9A-Fa-f]{2})*+", text)[0])


def private_key_size(data: bytes) -> int:
    """Return the size in bytes of the private key at the start of `data`, or 0 if there is none.

    Supports PKCS #1 (RSA), DSA, SEC 1 (elliptic curves), plain and encrypted PKCS #8, PKCS #12
    and OpenSSH. Returns 0 for certificates and public keys, which are not secrets.
    """
    try:
        if data.startswith(_OPENSSH_MAGIC):
            return _openssh_key_size(data)
        (tag, body), end = _parse_der_element(data, 0)
        return (
            end
            if tag == _SEQUENCE and _is_private_key(_parse_der_elements(body))
            else 0
        )
    except (ValueError, IndexError):
        return 0


def is_signed_token(parts: list[str]) -> bool:
    """Return whether base64 parts have the JWS or JWE structure that their header declares."""
    try:
        header = json.loads(from_base64(parts[0]))
    except (ValueError, RecursionError):
        return False
    if not isinstance(header, dict) or not isinstance(header.get("alg"), str):
        return False
    signature_or_tag_size = len(from_base64(parts[-1]))
    if len(parts) == 5:
        return "enc" in header and signature_or_tag_size in (16, 24, 32)
    return len(parts) == 3 and signature_or_tag_size in _SIGNATURE_SIZES.get(
        header["alg"], ()
    )


def _parse_der_element(data: bytes, offset: int) -> tuple[DerElement, int]:
    """Parse the DER element at `offset` and return it with its end offset."""
    tag = data[offset]
    size = data[offset + 1]
    start = offset + 2
    if size & 0x80:
        num_length_bytes = size & 0x7F
        if not 1 <= num_length_bytes <= 4:
            raise ValueError("not a definite length")
        size = int.from_bytes(data[start : start + num_length_bytes])
        start = start + num_length_bytes
    if start + size > len(data):
        raise ValueError("an element overruns its parent")
    return (tag, data[start : start + size]), start + size


def _parse_der_elements(data: bytes, depth: int = 0) -> list[DerElement]:
    """Parse all of `data` as consecutive DER elements, recursively validating constructed ones."""
    if depth > _MAX_NESTING:
        raise ValueError("nested deeper than any key")
    elements, offset = [], 0
    while offset < len(data):
        (tag, body), offset = _parse_der_element(data, offset)
        if tag & _CONSTRUCTED_BIT:
            _parse_der_elements(body, depth + 1)
        elements.append((tag, body))
    return elements


def _is_private_key(fields: list[DerElement]) -> bool:
    tags, bodies = zip(*fields)
    if tags in ((_INTEGER,) * 9, (_INTEGER,) * 6):
        return bodies[0] == b"\0"
    if tags[:2] == (_INTEGER, _OCTETS):
        return bodies[0] == b"\1" and 20 <= len(bodies[1]) <= 66
    if tags[:3] == (_INTEGER, _SEQUENCE, _OCTETS):
        wraps_key = (
            bool(_parse_algorithm_oid(bodies[1]))
            and len(_parse_der_elements(bodies[2])) == 1
        )
        return bodies[0] in (b"\0", b"\1") and wraps_key
    if tags[:2] == (_INTEGER, _SEQUENCE):
        return bodies[0] == b"\3" and _parse_algorithm_oid(bodies[1]).startswith(
            _PKCS7_OID_PREFIX
        )
    return tags == (_SEQUENCE, _OCTETS) and _parse_algorithm_oid(bodies[0]).startswith(
        _PBE_OID_PREFIXES
    )


def _parse_algorithm_oid(sequence: bytes) -> bytes:
    (tag, body), _ = _parse_der_element(sequence, 0)
    return body if tag == _OID else b""


def _openssh_key_size(data: bytes) -> int:
    def skip_strings(offset: int, count: int) -> int:
        for _ in range(count):
            offset += 4 + int.from_bytes(data[offset : offset + 4])
            if offset > len(data):
                raise ValueError("a string overruns the key")
        return offset

    # Layout: cipher name, KDF name, KDF options, key count, public keys, private key section.
    count_offset = skip_strings(len(_OPENSSH_MAGIC), 3)
    num_keys = int.from_bytes(data[count_offset : count_offset + 4])
    return skip_strings(count_offset + 4, num_keys + 1) if num_keys else 0
