"""Normalize obfuscated spellings (homoglyphs and leetspeak), so that `1D!0T` matches `idiot`."""

import sys
import unicodedata

import numpy as np

from askledger.llm.arrays import lengths_to_offsets, find_runs

# The Cyrillic, Greek and Latin letters and the digits that resemble each Latin letter. A `1` can
# represent either `i` or `l`, so both letters are normalized to `i`.
HOMOGLYPHS = {
    "a": "аАαΑɑ4",
    "b": "вВβΒь8",
    "c": "сС",
    "d": "ԁ",
    "e": "еЕεΕ3",
    "g": "ɡ9",
    "h": "һнНΗ",
    "i": "іІιΙıӏl1",
    "j": "јЈ",
    "k": "кКκΚ",
    "m": "мМΜ",
    "n": "ηΝп",
    "o": "оОοΟ0",
    "p": "рРρΡ",
    "r": "г",
    "s": "ѕЅ5",
    "t": "тТτΤ7",
    "u": "υ",
    "v": "ν",
    "w": "ԝω",
    "x": "хХχΧ",
    "y": "уУγΥ",
    "z": "Ζ2",
}
# Symbols treated as letters when adjacent to a letter, or only when between two, respectively.
LETTER_ADJACENT_SYMBOLS = {"@": "a", "$": "s", "€": "e"}
WORD_INTERNAL_SYMBOLS = {"!": "i", "|": "i", "+": "t"}

_SPACE = ord(" ")
_BREAK = ord("\n")
_INVISIBLE = 1
_UNSEEN = 0
_MAX_SYMBOL_RUN = 2
# A symbol is temporarily encoded as its letter plus this value per required adjacent letter.
_SYMBOL_FLAG = 1 << 24


class TextNormalizer:
    """Normalizes texts to lower-case words separated by single spaces.

    Accents are preserved because they distinguish real words. Invisible characters are dropped,
    and all other non-alphanumeric characters are word separators.
    """

    def __init__(self) -> None:
        self._latin = {
            glyph: latin for latin, glyphs in HOMOGLYPHS.items() for glyph in glyphs
        }
        self._table = np.full(sys.maxunicode + 1, _UNSEEN, np.uint32)
        for min_neighbours, symbols in enumerate(
            (LETTER_ADJACENT_SYMBOLS, WORD_INTERNAL_SYMBOLS), 1
        ):
            for symbol, letter in symbols.items():
                self._table[ord(symbol)] = min_neighbours * _SYMBOL_FLAG + ord(letter)

    def fold(self, text: str) -> str:
        return self.fold_all([text])[0].strip()

    def fold_all(self, texts: list[str]) -> tuple[str, np.ndarray, np.ndarray]:
        """Return a string with one normalized text per line, the line offsets and the word counts.

        Every word has a space on both sides, and every line ends with a newline.
        """
        lines = [f" {unicodedata.normalize('NFC', text)}  " for text in texts]
        code_points = np.frombuffer("".join(lines).encode("utf-32-le"), "<u4")
        codes = self._table.take(code_points)
        if codes.min() == _UNSEEN:
            for code_point in np.unique(code_points[codes == _UNSEEN]).tolist():
                self._table[code_point] = self._fold_character(chr(code_point))
            codes = self._table.take(code_points)
        codes[lengths_to_offsets([len(line) for line in lines])[1:] - 1] = _BREAK
        codes = _normalize_symbols(codes[codes != _INVISIBLE])
        is_space = codes == _SPACE
        codes = codes[np.append(True, ~(is_space[1:] & is_space[:-1]))]
        line_offsets = np.append(0, np.flatnonzero(codes == _BREAK) + 1)
        word_counts = (
            np.diff(np.searchsorted(np.flatnonzero(codes == _SPACE), line_offsets)) - 1
        )
        return (
            codes.astype("<u4", copy=False).tobytes().decode("utf-32-le"),
            line_offsets,
            word_counts,
        )

    def _fold_character(self, character: str) -> int:
        normalized = unicodedata.normalize("NFKC", character)
        character = normalized if len(normalized) == 1 else character
        category = unicodedata.category(character)
        if category == "Cf" or unicodedata.name(character, "").startswith("COMBINING"):
            return _INVISIBLE
        if category[0] not in "LMN":
            return _SPACE
        lower = self._latin.get(character, character.lower()[0])
        return ord(self._latin.get(lower, lower))


def _normalize_symbols(codes: np.ndarray) -> np.ndarray:
    """Replace short symbol runs that are part of a word with letters, and the rest with spaces."""
    symbol_idx = np.flatnonzero(codes >= _SYMBOL_FLAG)
    run_starts, run_lengths = find_runs(symbol_idx - np.arange(len(symbol_idx)))
    after_letter = codes[symbol_idx[run_starts] - 1] != _SPACE
    before_letter = codes[symbol_idx[run_starts] + run_lengths] != _SPACE
    neighbour_counts = (after_letter.astype(int) + before_letter) * (
        run_lengths <= _MAX_SYMBOL_RUN
    )
    min_neighbours, letters = np.divmod(codes[symbol_idx], _SYMBOL_FLAG)
    codes[symbol_idx] = np.where(
        np.repeat(neighbour_counts, run_lengths) >= min_neighbours, letters, _SPACE
    )
    return codes
