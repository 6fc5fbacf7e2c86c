"""Single-pass matching of a weighted lexicon against text normalised to undo obfuscation."""

import re
import unicodedata
from collections.abc import Iterable, Mapping

import ahocorasick

# Substitutes for each Latin letter: leetspeak digits and symbols, then Cyrillic, Greek and other
# homoglyphs. The letter l is mapped to i because 1 can stand for either.
HOMOGLYPHS = {
    "a": "4@аАαΑɑ",
    "b": "8вВьβΒ",
    "c": "¢сСϲ",
    "d": "ԁđ",
    "e": "3еЕєεΕ",
    "g": "9ɡ",
    "h": "нНһΗ",
    "i": "1!lLіІӏιΙıł",
    "j": "јЈ",
    "k": "кКκΚ",
    "m": "мМΜ",
    "n": "пηΝ",
    "o": "0оОοΟσø",
    "p": "рРρΡ",
    "s": "5$ѕЅ",
    "t": "7тТτΤ",
    "u": "υμ",
    "v": "ν",
    "w": "ԝω",
    "x": "хХχΧ",
    "y": "уУγΥ",
    "z": "Ζ",
}

_HOMOGLYPH_TO_LETTER = {
    glyph: letter for letter, glyphs in HOMOGLYPHS.items() for glyph in glyphs
}

# Standalone numbers, and @ or ! at either end of a word, are not treated as leetspeak.
_NON_LEETSPEAK_PATTERN = re.compile(
    r"[0-9@!](?:(?<=[0-9])(?<!\w.)[0-9]*(?!\w)|(?<=[@!])(?:(?<!\w.)|(?!\w)))"
)

# Smoothing term added to the word count, so a single match in a short text has less impact.
_PRIOR_WORDS = 50


class _NormalisationTable(dict):
    """A ``str.translate`` table that computes and caches each character's mapping on first use."""

    def __missing__(self, code_point: int) -> str:
        decomposed = (
            chr(code_point)
            if chr(code_point) in _HOMOGLYPH_TO_LETTER
            else unicodedata.normalize("NFKD", chr(code_point))
        )
        self[code_point] = "".join(map(self._fold, decomposed))
        return self[code_point]

    @staticmethod
    def _fold(character: str) -> str:
        if unicodedata.category(character) in (
            "Mn",
            "Me",
            "Cf",
        ):  # Accents and invisible marks.
            return ""
        if (
            unicodedata.category(character)[0] in "LMN"
            or character in _HOMOGLYPH_TO_LETTER
        ):
            return _HOMOGLYPH_TO_LETTER.get(character) or _HOMOGLYPH_TO_LETTER.get(
                character.lower(), character.lower()
            )
        return " "


_NORMALISATION_TABLE = _NormalisationTable()


def normalise_words(text: str) -> list[str]:
    """Split text into words, normalising case, accents, homoglyphs and leetspeak."""
    return _NON_LEETSPEAK_PATTERN.sub(" ", text).translate(_NORMALISATION_TABLE).split()


class Lexicon:
    """An Aho-Corasick automaton over weighted terms and exception phrases that suppress matches.

    A term is a word or phrase, or a prefix if it ends in ``*``. Terms are normalised like texts.
    """

    def __init__(self, weights: Mapping[str, float], exceptions: Iterable[str] = ()):
        self._automaton = ahocorasick.Automaton()
        entries = [*sorted(weights.items(), key=lambda entry: entry[1])]
        for term, weight in [*entries, *((phrase, None) for phrase in exceptions)]:
            if words := normalise_words(term):
                pattern = f" {' '.join(words)}{'' if term.endswith('*') else ' '}"
                self._automaton.add_word(pattern, (len(pattern), weight))
        self._automaton.make_automaton()

    def density(self, text: str) -> float:
        """Return the total matched weight divided by the smoothed word count to the power 3/4.

        Only the highest-weighted term starting at each word counts, and matches inside an
        exception phrase are ignored. The sublinear exponent discounts isolated matches in a long
        text without masking a dense run of them.
        """
        if not len(self._automaton):
            return 0.0
        words = normalise_words(text)
        matches = self._automaton.iter(f" {' '.join(words)} ")
        sorted_matches = sorted(
            (end - length, weight is not None, end, weight)
            for end, (length, weight) in matches
        )
        max_weight_by_start, exception_end = {}, -1
        for start, is_term, end, weight in sorted_matches:
            if not is_term:
                exception_end = max(exception_end, end)
            elif end > exception_end:
                max_weight_by_start[start] = max(
                    weight, max_weight_by_start.get(start, 0.0)
                )
        return sum(max_weight_by_start.values()) / (len(words) + _PRIOR_WORDS) ** 0.75
