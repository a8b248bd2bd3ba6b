"""Detect email addresses, IP addresses, card numbers and phone numbers, including obfuscated ones.

Each text is scanned as is, and again after a chain of transducers has normalised homoglyphs,
spelled-out digits and substitutions such as "[at]" and "dot". Each transducer records its edits, so
a match in the normalised text maps back to its exact span in the original.
"""

import re
import string
from array import array
from bisect import bisect_right
from collections.abc import Callable, Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tickloom.llm.homoglyphs import LazyTranslationTable, plain_form
from tickloom.llm.spans import FINDINGS_TYPE, Finding, redact_findings
from tickloom.llm.workers import decode_utf8, make_row_udf, encode_utf8

PII_KINDS = ("email", "ip", "card", "phone")

_EMAIL_LOCAL_CHARS = string.ascii_letters + string.digits + "._%+-"
_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)++")
_IP_PATTERN = re.compile(r"[0-9](?<![0-9].)[0-9]*+(?:\.[0-9]++){3}")
_CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# The digits from 0 to 9 in English, German, French and Spanish.
_DIGIT_WORDS = (
    "zero one two three four five six seven eight nine",
    "null eins zwei drei vier fünf sechs sieben acht neun",
    "zéro un deux trois quatre cinq six sept huit neuf",
    "cero uno dos tres cuatro cinco seis siete ocho nueve",
)
_WORD_TO_DIGIT = {
    word: str(digit)
    for words in _DIGIT_WORDS
    for digit, word in enumerate(words.split())
}
# TLDs distinguish "ann at example dot org" from prose; any two letters count as a country code.
_TLD_PATTERN = "com|org|net|edu|gov|mil|int|info|biz|name|dev|app|example|test|[a-z]{2}"
_WORD_BREAK_TABLE = bytes(c if c > 127 or chr(c).isalpha() else 32 for c in range(256))
_SYMBOL_CUES = {"@": b"@", **dict.fromkeys("([{<", b"(")}


class Alignment:
    """Maps character offsets in a transducer's output back to its input."""

    def __init__(self) -> None:
        self._starts = array("q", [0])
        self._ends = array("q", [0])
        self._source_starts = array("q", [0])
        self._source_ends = array("q", [0])

    def record(self, source_start: int, source_end: int, length: int) -> None:
        """Record the next edit, which replaced an input span with `length` characters."""
        start = source_start - self._source_ends[-1] + self._ends[-1]
        self._starts.append(start)
        self._ends.append(start + length)
        self._source_starts.append(source_start)
        self._source_ends.append(source_end)

    def source(self, start: int, end: int) -> tuple[int, int]:
        """Return the input span corresponding to an output span."""
        return self._origin(start)[0], self._origin(end - 1)[1]

    def _origin(self, offset: int) -> tuple[int, int]:
        edit_index = bisect_right(self._starts, offset) - 1
        if offset < self._ends[edit_index]:
            return self._source_starts[edit_index], self._source_ends[edit_index]
        source_offset = offset - self._ends[edit_index] + self._source_ends[edit_index]
        return source_offset, source_offset + 1


@dataclass(frozen=True)
class Transducer:
    """Rewrites each match of a pattern. Can be skipped if the text contains none of its `cues`."""

    pattern: re.Pattern
    rewrite: Callable[[str], str]
    cues: frozenset[bytes] = frozenset()

    def apply(self, text: str) -> tuple[str, Alignment]:
        alignment = Alignment()

        def replace_match(match: re.Match) -> str:
            replacement = self.rewrite(match[0])
            if not len(replacement) == len(match[0]) == 1:
                alignment.record(*match.span(), len(replacement))
            return replacement

        return self.pattern.sub(replace_match, text), alignment


def _make_transducer(
    pattern: str, rewrite: Callable[[str], str], cues: str
) -> Transducer:
    return Transducer(
        re.compile(pattern, re.IGNORECASE), rewrite, frozenset(cues.encode().split())
    )


def _bracketed_pattern(inner: str) -> str:
    return rf" {{0,3}}[(\[{{<] ?(?:{inner}) ?[)\]}}>] {{0,3}}"


def _words_to_digits(numerals: str) -> str:
    return "".join(
        _WORD_TO_DIGIT.get(word, word) for word in re.split("[ -]", numerals.lower())
    )


_NORMALISATION_TABLE = LazyTranslationTable(plain_form)
_DIGIT_WORD_PATTERN = f"(?:{'|'.join(_WORD_TO_DIGIT)})"
_AT_PATTERN = _bracketed_pattern("@|at|arroba|arobase")
_DOT_PATTERN = _bracketed_pattern(r"\.|dot|punkt|point|punto") + "| dot "
_OBFUSCATED_DOMAIN_PATTERN = (
    rf"(?:[a-z0-9.-]{{1,63}}(?:{_DOT_PATTERN})){{1,4}}(?:{_TLD_PATTERN})\b"
)

_CHARACTER_NORMALISER = Transducer(
    re.compile(r"[^\x00-\x7f\xc0-\xff]"), lambda c: _NORMALISATION_TABLE[ord(c)]
)
_DEOBFUSCATORS = (
    # A bare "at" is a common word, so only replace it when an obfuscated domain follows.
    _make_transducer(
        rf"{_AT_PATTERN}| @ | at (?={_OBFUSCATED_DOMAIN_PATTERN})",
        lambda _: "@",
        "( @ dot",
    ),
    _make_transducer(_DOT_PATTERN, lambda _: ".", "( dot"),
    _make_transducer(
        rf"\b{_DIGIT_WORD_PATTERN}\b(?:[ -]{_DIGIT_WORD_PATTERN}\b)*+",
        _words_to_digits,
        " ".join(_WORD_TO_DIGIT),
    ),
    _make_transducer(r"\bplus ?(?=[0-9])", lambda _: "+", "plus"),
)


def scan_pii(docs: DataFrame) -> DataFrame:
    """Add a `pii` column of (kind, start, end) findings, with offsets in code points.

    `pii.plain` holds matches in the original text, and `pii.all` also includes obfuscated ones.
    Findings are sorted by kind in `PII_KINDS` order, then by start.

    Rows are processed independently, so duplicates are kept and ids are ignored. Null text is
    treated as empty. Other columns are preserved, but an existing `pii` column is replaced.
    """
    scan_udf = make_row_udf(
        lambda text: find_pii(decode_utf8(text)),
        f"plain {FINDINGS_TYPE}, all {FINDINGS_TYPE}",
    )
    return docs.withColumn("pii", scan_udf(encode_utf8()))


def redact_pii(docs: DataFrame, mask: str = "[REDACTED]") -> DataFrame:
    """Replace each `scan_pii` finding in `text` with `mask`. Null text becomes an empty string."""

    def redact(data: bytes) -> str:
        text = decode_utf8(data)
        return redact_findings(text, find_pii(text)[1], mask)

    return docs.withColumn("text", make_row_udf(redact, "string")(encode_utf8()))


def find_pii(text: str) -> tuple[list[Finding], list[Finding]]:
    """Return (plain findings, all findings including obfuscated ones) for a text."""
    plain_findings = list(_match_pii_patterns(text))
    normalised, alignments = normalise(text)
    if normalised == text:
        return plain_findings, plain_findings
    # A plain numeric match is complete, so an adjacent word such as "one" must not extend it.
    boundaries = {
        (kind, offset)
        for kind, *span in plain_findings
        if kind != "email"
        for offset in span
    }
    findings = set(plain_findings)
    for kind, start, end in _match_pii_patterns(normalised):
        for alignment in reversed(alignments):
            start, end = alignment.source(start, end)
        if (
            boundaries.isdisjoint({(kind, start), (kind, end)})
            or not text[start:end].isascii()
        ):
            findings.add((kind, start, end))
    return plain_findings, sorted(
        findings, key=lambda finding: (PII_KINDS.index(finding[0]), *finding[1:])
    )


def normalise(text: str) -> tuple[str, list[Alignment]]:
    """Return the deobfuscated text and the alignment from each transducer applied."""
    text, alignment = _CHARACTER_NORMALISER.apply(text)
    alignments = [alignment]
    cues = set(text.lower().encode().translate(_WORD_BREAK_TABLE).split())
    cues.update(cue for symbol, cue in _SYMBOL_CUES.items() if symbol in text)
    for transducer in _DEOBFUSCATORS:
        if not transducer.cues.isdisjoint(cues):
            text, alignment = transducer.apply(text)
            alignments.append(alignment)
    return text, alignments


def _match_pii_patterns(text: str) -> Iterator[Finding]:
    yield from _find_emails(text)
    for match in _IP_PATTERN.finditer(text):
        if all(_is_valid_octet(octet) for octet in match[0].split(".")):
            yield "ip", *match.span()
    for match in _CARD_PATTERN.finditer(text):
        if 16 <= len(digits := _extract_digits(match[0])) <= 19 and _passes_luhn(
            digits
        ):
            yield "card", *match.span()
    for match in _PHONE_PATTERN.finditer(text):
        if 8 <= len(_extract_digits(match[0])) <= 15:
            yield "phone", *match.span()


def _find_emails(text: str) -> Iterator[Finding]:
    """Find emails by expanding from each "@"; a left-to-right scan is quadratic on long words."""
    min_start = 0
    for domain in _DOMAIN_PATTERN.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_EMAIL_LOCAL_CHARS)
        )
        if start < domain.start():
            yield "email", start, domain.end()
            min_start = domain.end()
        else:
            min_start = domain.start()


def _extract_digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _is_valid_octet(octet: str) -> bool:
    digits = octet.lstrip("0")
    return (len(digits), digits) <= (3, "255")


def _passes_luhn(digits: str) -> bool:
    doubled_sum = sum(sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (doubled_sum + sum(map(int, digits[::-2]))) % 10 == 0
