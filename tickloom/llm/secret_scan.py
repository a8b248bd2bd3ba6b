"""Detect credentials in text by pattern matching and by decoding and parsing candidate strings.

Regexes detect the kinds `assign`, `access` and `hex`. Other strings that look encoded are reported
only after their structure is validated:

- `private_key`: single-line or wrapped base64 or hex whose nested length fields form a private key;
- `signed_token`: a JWT with a valid header and a signature of the size that the header implies;
- `encoded`: base64 or hex of text containing a credential, or of a Basic auth `user:password`.
"""

import math
import re
from collections.abc import Iterator

from pyspark.sql import DataFrame

from tickloom.llm.key_formats import (
    KEY_HEADER_PATTERN,
    from_base64,
    from_hex,
    is_signed_token,
    private_key_size,
)
from tickloom.llm.spans import FINDINGS_TYPE, Finding, redact_findings
from tickloom.llm.workers import decode_utf8, make_row_udf, encode_utf8

PATTERN_KINDS = ("assign", "access", "hex")
SECRET_KINDS = (*PATTERN_KINDS, "private_key", "signed_token", "encoded")

_ASSIGNMENT_PATTERN = re.compile(
    r"""(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
    re.ASCII | re.IGNORECASE,
)
_ACCESS_KEY_PATTERN = re.compile(r"AKIA[A-Z0-9]+")
_HEX_PATTERN = re.compile(r"[0-9a-f]{32,}")

_CANDIDATE_PATTERN = re.compile(
    r"(?<![A-Za-z0-9+/_-])(?:0x)?([A-Za-z0-9+/_-]{20,})={0,2}"
)
# Matches the next line of a wrapped block, after a newline, an escaped newline or a space.
_CONTINUATION_LINE_PATTERN = re.compile(
    r"(?:\s|\\[rn]){1,80}(?!-----)([A-Za-z0-9+/_-]+)={0,2}"
)
_JWT_PATTERN = re.compile(
    r"eyJ(?<![A-Za-z0-9_-]...)[A-Za-z0-9_-]++(?:\.[A-Za-z0-9_-]*+){2,4}"
)
_BASIC_AUTH_PATTERN = re.compile(r"Basic (([A-Za-z0-9+/]{8,})={0,2})")
_CREDENTIALS_PATTERN = re.compile(rb"[!-9;-~]+:[ -~]+")

# (decoder, bits per encoded character) pairs.
_ENCODINGS = ((from_hex, 4), (from_base64, 6))
_MAX_KEY_CHARS = 2**15
_MAX_ENCODING_LAYERS = 3


def scan_secrets(docs: DataFrame) -> DataFrame:
    """Add a `secrets` column of (kind, start, end) findings, with offsets in code points.

    Findings are sorted by start, then in `SECRET_KINDS` order. Rows are scanned independently, so
    duplicates are preserved and ids are ignored. Null text is treated as empty. Other columns are
    preserved, but an existing `secrets` column is overwritten.
    """
    scan_udf = make_row_udf(lambda text: find_secrets(decode_utf8(text)), FINDINGS_TYPE)
    return docs.withColumn("secrets", scan_udf(encode_utf8()))


def redact_secrets(docs: DataFrame, mask: str = "[REDACTED]") -> DataFrame:
    """Replace the findings of `scan_secrets` in `text` with `mask`. Null text becomes empty."""

    def redact(data: bytes) -> str:
        text = decode_utf8(data)
        return redact_findings(text, find_secrets(text), mask)

    return docs.withColumn("text", make_row_udf(redact, "string")(encode_utf8()))


def find_secrets(text: str, max_depth: int = _MAX_ENCODING_LAYERS) -> list[Finding]:
    """Find the secrets in `text`, decoding at most `max_depth` nested encodings."""
    candidates = list(_CANDIDATE_PATTERN.finditer(text))
    findings = {
        *_find_pattern_matches(text, candidates),
        *_find_private_keys(text, candidates),
        *_find_signed_tokens(text),
        *(_find_encoded_secrets(text, candidates, max_depth) if max_depth else ()),
    }
    return sorted(
        findings,
        key=lambda finding: (finding[1], SECRET_KINDS.index(finding[0]), finding[2]),
    )


def _find_pattern_matches(text: str, candidates: list[re.Match]) -> Iterator[Finding]:
    if ":" in text or "=" in text:
        yield from (
            ("assign", *m.span())
            for m in _ASSIGNMENT_PATTERN.finditer(text)
            if len(m[1]) >= 8
        )
    yield from (
        ("access", *m.span())
        for m in _ACCESS_KEY_PATTERN.finditer(text)
        if len(m[0]) >= 16
    )
    for candidate in candidates:
        yield from (
            ("hex", *m.span()) for m in _HEX_PATTERN.finditer(text, *candidate.span())
        )


def _find_private_keys(text: str, candidates: list[re.Match]) -> Iterator[Finding]:
    end = 0
    for candidate in candidates:
        for decode, bits_per_char in _ENCODINGS:
            if candidate.start() < end or not KEY_HEADER_PATTERN.match(
                decode(candidate[1][:32])
            ):
                continue
            lines = _match_wrapped_lines(text, candidate)
            if key_size := private_key_size(decode("".join(line[1] for line in lines))):
                end = _find_encoded_end_offset(
                    lines, math.ceil(8 * key_size / bits_per_char)
                )
                yield "private_key", candidate.start(), end


def _match_wrapped_lines(text: str, first_line: re.Match) -> list[re.Match]:
    lines = [first_line]
    while (
        len(lines[-1][1]) >= len(first_line[1])
        and lines[-1].end() - first_line.start() < _MAX_KEY_CHARS
        and (line := _CONTINUATION_LINE_PATTERN.match(text, lines[-1].end()))
    ):
        lines.append(line)
    return lines


def _find_encoded_end_offset(lines: list[re.Match], n_chars: int) -> int:
    """Return the text offset just past `n_chars` encoded characters and their padding."""
    for line in lines:
        if n_chars <= len(line[1]):
            break
        n_chars -= len(line[1])
    return line.end() if n_chars == len(line[1]) else line.start(1) + n_chars


def _find_signed_tokens(text: str) -> Iterator[Finding]:
    for match in _JWT_PATTERN.finditer(text):
        parts = match[0].split(".")
        # A signed token may be followed by a full stop and more words.
        token = next(
            (token for token in (parts, parts[:3]) if is_signed_token(token)), None
        )
        if token:
            yield "signed_token", match.start(), match.start() + len(".".join(token))


def _find_encoded_secrets(
    text: str, candidates: list[re.Match], max_depth: int
) -> Iterator[Finding]:
    for match in _BASIC_AUTH_PATTERN.finditer(text):
        if _CREDENTIALS_PATTERN.fullmatch(from_base64(match[2])):
            yield "encoded", *match.span(1)
    for candidate in candidates:
        for decode, _ in _ENCODINGS:
            nested_findings = find_secrets(
                decode_utf8(decode(candidate[1])), max_depth - 1
            )
            if any(kind != "hex" for kind, _, _ in nested_findings):
                yield "encoded", *candidate.span()
