"""Normalise obfuscated spellings used to evade filters: homoglyphs, leetspeak and invisible characters."""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Mapping
from functools import cache

# Cyrillic and Greek homoglyphs of each Latin letter.
HOMOGLYPHS = {
    "a": "аАαΑ",
    "b": "ВΒ",
    "c": "сС",
    "d": "ԁ",
    "e": "еЕεΕ",
    "h": "һНΗ",
    "i": "іІιΙ",
    "j": "јЈ",
    "k": "кКκΚ",
    "m": "мМΜ",
    "n": "ηΝ",
    "o": "оОοΟ",
    "p": "рРρΡ",
    "s": "ѕЅ",
    "t": "тТτΤ",
    "u": "υ",
    "v": "ν",
    "w": "ԝω",
    "x": "хХχΧ",
    "y": "уУΥ",
    "z": "Ζ",
}
# Maps leetspeak digits and symbols to the letters they replace.
SUBSTITUTIONS = dict(zip("01345789@$!", "oieastbgasi"))
# "1" and "!" are ambiguous: they can replace "l" as well as "i".
ALTERNATE_SUBSTITUTIONS = SUBSTITUTIONS | dict.fromkeys("1!", "l")

_COMBINING_ACCENTS = range(0x300, 0x370)
_NON_LATIN1_PATTERN = re.compile(r"[^\x00-\x7fÀ-ÖØ-öø-ÿ]")
_LEETSPEAK_PATTERN = re.compile(r"[0-9@$!][0-9@$!]*")
_WORD_BYTE_TABLE = bytes(
    code if code > 127 or chr(code).isalnum() else ord(" ") for code in range(256)
)


def to_skeleton(normalized_text: str) -> str:
    """Replace "l" with "i" in normalised text, so that both substitution tables give the same result."""
    return normalized_text.replace("l", "i")


class TextNormalizer:
    """Normalises text to lowercase words with one space around each. Accents on Latin-1 letters are preserved."""

    def __init__(self, substitutions: Mapping[str, str] = SUBSTITUTIONS):
        self._latin = {
            ord(glyph): letter
            for letter, glyphs in HOMOGLYPHS.items()
            for glyph in glyphs
        }
        self._letters = str.maketrans(dict(substitutions))
        self._plain = cache(self._plain_character)

    def _plain_character(self, character: str) -> str:
        category = unicodedata.category(character)
        if category == "Cf" or ord(character) in _COMBINING_ACCENTS:
            return ""
        normalized = unicodedata.normalize("NFKC", character).translate(self._latin)
        return normalized if normalized.isalnum() or category.startswith("M") else " "

    def _spell_out(self, match: re.Match) -> str:
        """Decode leetspeak digits and symbols that are part of a word, leaving numbers and punctuation unchanged."""
        prev_char = match.string[match.start() - 1 : match.start()]
        next_char = match.string[match.end() : match.end() + 1]
        symbols = match[0] if prev_char.isalpha() else match[0].lstrip("!")
        symbols = symbols if next_char.isalpha() else symbols.rstrip("!")
        is_punctuation = len(symbols) > 2 and not any(map(str.isdigit, symbols))
        in_word = (
            (prev_char.isalpha() or next_char.isalpha())
            and symbols
            and not is_punctuation
        )
        return (
            match[0].replace(symbols, symbols.translate(self._letters))
            if in_word
            else match[0]
        )

    def fold(self, text: str) -> tuple[str, int]:
        """Return the normalised text and its word count."""
        if not text.isascii():
            text = _NON_LATIN1_PATTERN.sub(
                lambda match: self._plain(match[0]), unicodedata.normalize("NFC", text)
            )
        words = (
            _LEETSPEAK_PATTERN.sub(self._spell_out, text)
            .lower()
            .encode()
            .translate(_WORD_BYTE_TABLE)
            .split()
        )
        return b" ".join([b"", *words, b""]).decode(), len(words)
