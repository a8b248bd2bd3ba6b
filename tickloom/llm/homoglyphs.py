"""Normalization of Unicode homoglyphs to ASCII."""

import unicodedata
from collections.abc import Callable

# Maps Cyrillic letters, Greek letters and punctuation to the ASCII characters they resemble.
_HOMOGLYPHS = {
    **dict(
        zip("АВЕКМНОРСТУХЅІЈавекмнорстухѕіјһԁԛԝ", "ABEKMHOPCTYXSIJabekmhopctyxsijhdqw")
    ),
    **dict(zip("ΑΒΕΖΗΙΚΜΝΟΡΤΥΧαεικνορτυχ", "ABEZHIKMNOPTYXaeikvoptux")),
    **dict(zip("ıɑɡ‐‑‒–—−·。", "iag------..")),
}


class LazyTranslationTable(dict):
    """A `str.translate` table that computes and caches each character's mapping on first lookup."""

    def __init__(self, rule: Callable[[str], str]) -> None:
        super().__init__()
        self._rule = rule

    def __missing__(self, code_point: int) -> str:
        self[code_point] = self._rule(chr(code_point))
        return self[code_point]


def plain_form(character: str) -> str:
    """Return a character's ASCII equivalent, or the character itself if it has none.

    Invisible format characters map to the empty string.
    """
    if unicodedata.category(character) == "Cf":
        return ""
    if character.isdecimal():
        return str(unicodedata.decimal(character))
    normalized = "".join(
        _HOMOGLYPHS.get(c, c) for c in unicodedata.normalize("NFKC", character)
    )
    return normalized if normalized.isascii() else character
