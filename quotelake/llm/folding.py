"""Normalise words obfuscated to evade filters: `1d10t`, `ÍDÏÖT`, Cyrillic `іdіоt`."""

import re
import unicodedata

# Maps Latin letters to their lowercase Cyrillic, Greek and Latin homoglyphs.
# `l` is folded to `i` because `I` and `1` are used as substitutes for both.
HOMOGLYPHS = {
    "a": "аαɑ",
    "b": "вβ",
    "c": "с",
    "d": "ԁ",
    "e": "еε",
    "g": "ɡ",
    "h": "нһ",
    "i": "іӏιıl",
    "j": "ј",
    "k": "кκ",
    "m": "мμ",
    "n": "пη",
    "o": "оοø",
    "p": "рρ",
    "s": "ѕ",
    "t": "тτ",
    "u": "υ",
    "v": "ν",
    "w": "ԝω",
    "x": "хχ",
    "y": "уγ",
}

# Digits and symbols used as substitutes for letters.
LEETSPEAK_MAP = dict(zip("01345789@$!", "oieastbgasi", strict=True))

_HOMOGLYPH_TO_LATIN = {
    glyph: letter for letter, glyphs in HOMOGLYPHS.items() for glyph in glyphs
}
_PUNCTUATION = re.compile(r"(?<![@$!])[@$!]++(?![^ ])|(?<![^ ])[@!]+")
_NUMBER = re.compile(r"(?<![^ ])\$?[0-9]++(?![^ ])")


class _LazyTranslationTable(dict):
    """A translation table that computes and caches each character's mapping on first lookup."""

    def __missing__(self, code_point: int) -> str:
        normalised = unicodedata.normalize("NFKD", chr(code_point)).casefold()
        self[code_point] = "".join(map(self._folded, normalised))
        return self[code_point]

    @staticmethod
    def _folded(char: str) -> str:
        if unicodedata.category(char) in ("Mn", "Mc", "Me", "Cf"):
            return ""
        if not (char.isalnum() or char in LEETSPEAK_MAP):
            return " "
        if unicodedata.east_asian_width(char) == "W":
            return f" {char} "
        return _HOMOGLYPH_TO_LATIN.get(char, char)


_TRANSLATION_TABLE = _LazyTranslationTable()


def folded_words(text: str) -> list[str]:
    """Tokenise `text`, normalising case, accents, invisible characters, homoglyphs and leetspeak.

    Trailing symbols are treated as punctuation, standalone numbers become `#`, and each East Asian
    character is a separate word.
    """
    text = text.translate(_TRANSLATION_TABLE)
    if any(symbol in text for symbol in "@$!"):
        text = _PUNCTUATION.sub(" ", text)
    if any(digit in text for digit in "0123456789"):
        text = _NUMBER.sub("#", text)
    for leet_char, letter in LEETSPEAK_MAP.items():
        text = text.replace(leet_char, letter)
    return text.split()
