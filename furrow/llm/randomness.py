"""Statistical tests of whether a token could be uniformly random over its encoding's alphabet.

Each test returns a p-value: the probability of a result at least as extreme for a random token of
the same length.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise
from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np


@dataclass(frozen=True)
class Encoding:
    """An encoding's alphabet, split into character classes."""

    name: str
    classes: tuple[str, ...]

    @property
    def alphabet(self) -> str:
        """All characters, ordered by class."""
        return "".join(self.classes)


_VOWELS = "aeiouy"
_CONSONANTS = "bcdfghjklmnpqrstvwxz"

# Sorted by ascending alphabet size.
ENCODINGS = (
    Encoding("hex", (digits, "abcdef")),
    Encoding("hex", (digits, "ABCDEF")),
    Encoding("base26", (_VOWELS, _CONSONANTS)),
    Encoding("base26", (_VOWELS.upper(), _CONSONANTS.upper())),
    Encoding("base32", (ascii_uppercase, "234567")),
    Encoding("base32", (ascii_lowercase, "234567")),
    Encoding("base36", (digits, ascii_uppercase)),
    Encoding("base36", (digits, ascii_lowercase)),
    Encoding("base62", (digits, ascii_uppercase, ascii_lowercase)),
    Encoding("base64", (ascii_uppercase, ascii_lowercase, digits, "+/")),
    Encoding("base64url", (ascii_uppercase, ascii_lowercase, digits, "-_")),
)

# Separator-delimited numbers and lowercase, uppercase or capitalized words.
_NATURAL_TEXT_PATTERN = re.compile(
    r"(?:(?>[0-9]+|[A-Z]?[a-z]+|[A-Z]+)?(?:[-_+/]|\Z))++"
)

# Approximate frequencies of a to z per thousand letters in Latin-script languages.
_LETTER_FREQS_PER_MILLE = (
    *(85, 16, 32, 42, 125, 15, 20, 32, 75, 8, 16, 46, 28),
    *(72, 68, 23, 4, 64, 65, 72, 36, 14, 15, 2, 14, 11),
)
_LETTER_ODDS = {
    letter: 26 * n / 1000 for letter, n in zip(ascii_lowercase, _LETTER_FREQS_PER_MILLE)
}
# Natural text alternates vowels and consonants more often than letter frequencies alone predict.
_CHANGE_ODDS, _STAY_ODDS = 1.3, 0.7
# Pseudocount that weights these prior odds against letter counts from a token's context.
_PRIOR_LETTERS = 10

# Approximate character class transition probabilities in names and identifiers. Columns are the
# next class (lowercase, uppercase, digit, separator); rows are the previous class or two capitals.
_SMALL, _CAPITAL, _DIGIT, _SEPARATOR, _CAPITALS = range(5)
_CLASS_TRANSITION_PROBS = (
    (0.80, 0.12, 0.03, 0.05),
    (0.75, 0.19, 0.03, 0.03),
    (0.12, 0.23, 0.50, 0.15),
    (0.45, 0.40, 0.10, 0.05),
    (0.15, 0.75, 0.04, 0.06),
)


def count_letter_bigrams(text: str, longest: int) -> Counter:
    """Count letter bigrams and their first letters in words of up to ``longest`` characters."""
    words = re.findall(rf"\b[^\W\d_]{{2,{longest}}}\b", text.lower())
    return Counter(
        ngram for word in words for a, b in pairwise(word) for ngram in (a, a + b)
    )


def _letter_odds(prev_letter: str, letter: str) -> float:
    same_class = (prev_letter in _VOWELS) == (letter in _VOWELS)
    return _LETTER_ODDS[letter] * (_STAY_ODDS if same_class else _CHANGE_ODDS)


def _matches_bigram_model(letters: str, bigram_counts: Counter) -> bool:
    """Check whether lowercase letters are more likely under the bigram model than a uniform one."""
    log_odds = math.log(_LETTER_ODDS[letters[0]])
    for a, b in pairwise(letters):
        prior_odds = _letter_odds(a, b)
        odds = (26 * bigram_counts[a + b] + _PRIOR_LETTERS * prior_odds) / (
            bigram_counts[a] + _PRIOR_LETTERS
        )
        log_odds += math.log(odds)
    return log_odds > 0


def _is_natural_text(token: str, get_bigrams: Callable[[], Counter]) -> bool:
    """Check for natural text, using letter bigrams to tell single-case words from random keys."""
    if token.isascii() and token.isalpha() and (token.islower() or token.isupper()):
        return _matches_bigram_model(token.lower(), Counter()) or _matches_bigram_model(
            token.lower(), get_bigrams()
        )
    return bool(_NATURAL_TEXT_PATTERN.fullmatch(token))


def _is_likely_identifier(token: str, alphabet_size: int) -> bool:
    """Check whether a token is more likely a mixed-case identifier than uniformly random."""
    log_odds, state = 0.0, _SEPARATOR
    for prev_char, char in pairwise(f"-{token}"):
        if char.isalpha():
            char_class = _CAPITAL if char.isupper() else _SMALL
            continues_word = prev_char.isupper() or (
                prev_char.islower() and char_class == _SMALL
            )
            bigram = prev_char.lower(), char.lower()
            char_prob = (
                _letter_odds(*bigram) if continues_word else _LETTER_ODDS[bigram[1]]
            ) / 26
        else:
            char_class, char_prob = (
                (_DIGIT, 1 / 10) if char.isdigit() else (_SEPARATOR, 1 / 2)
            )
        log_odds += math.log(
            _CLASS_TRANSITION_PROBS[state][char_class] * char_prob * alphabet_size
        )
        state = (
            _CAPITALS if char_class == _CAPITAL and prev_char.isupper() else char_class
        )
    return log_odds > 0


def infer_encoding(
    token: str, get_bigrams: Callable[[], Counter] = Counter
) -> Encoding | None:
    """Return the smallest encoding that covers the token, or None for text, numbers or identifiers.

    ``get_bigrams`` returns :func:`count_letter_bigrams` for the surrounding text, and is called
    only for ambiguous tokens.
    """
    if _is_natural_text(token, get_bigrams):
        return None
    chars = set(token)
    encoding = next(
        (encoding for encoding in ENCODINGS if chars.issubset(encoding.alphabet)), None
    )
    if (
        encoding
        and encoding.name != "base26"
        and _is_likely_identifier(token, len(encoding.alphabet))
    ):
        return None
    return encoding


def chi_squared_tail(statistic: float, dof: float) -> float:
    """Approximate the chi-squared upper tail probability with the Wilson-Hilferty transform."""
    variance = 2 / (9 * dof)
    z = (math.cbrt(statistic / dof) - 1 + variance) / math.sqrt(variance)
    return math.erfc(z / math.sqrt(2)) / 2


def _two_tailed_p_value(z: float) -> float:
    return math.erfc(abs(z) / math.sqrt(2))


def symbol_uniformity(symbols: np.ndarray, alphabet_size: int) -> float:
    """Return the p-value of Pearson's chi-squared test that all symbols are equally likely.

    Tokens are often shorter than their alphabet, so the usual degrees of freedom do not apply. The
    statistic is instead compared with a chi-squared distribution matching its first three moments.
    """
    n = len(symbols)
    statistic = alphabet_size / n * float(np.square(np.bincount(symbols)).sum()) - n
    variance = 2 * (alphabet_size - 1) * (n - 1) / n
    third_moment = (
        4 * (alphabet_size - 1) * (n - 1) * (alphabet_size + 2 * n - 6) / n**2
    )
    dof = 8 * variance**3 / third_moment**2
    adjusted_statistic = dof + (statistic - alphabet_size + 1) * math.sqrt(
        2 * dof / variance
    )
    return chi_squared_tail(adjusted_statistic, dof)


def class_uniformity(classes: np.ndarray, class_probs: np.ndarray) -> float:
    """Return the p-value of Pearson's test that character class frequencies match the alphabet."""
    expected = len(classes) * class_probs
    residuals = np.bincount(classes, minlength=len(class_probs)) - expected
    return chi_squared_tail(
        float((residuals**2 / expected).sum()), len(class_probs) - 1
    )


def runs(classes: np.ndarray, class_probs: np.ndarray) -> float:
    """Return the p-value of a runs test for too few or too many character class changes."""
    n_pairs = len(classes) - 1
    p_same = (class_probs**2).sum()
    variance = n_pairs * p_same * (1 - p_same) + 2 * (n_pairs - 1) * (
        (class_probs**3).sum() - p_same**2
    )
    n_changes = np.count_nonzero(np.diff(classes))
    return _two_tailed_p_value(
        (n_changes - n_pairs * (1 - p_same)) / math.sqrt(variance)
    )


def serial_correlation(symbols: np.ndarray, alphabet_size: int) -> float:
    """Return the p-value of a lag-1 autocorrelation test on the symbols' alphabet indices."""
    standardized = (symbols - (alphabet_size - 1) / 2) / math.sqrt(
        (alphabet_size**2 - 1) / 12
    )
    return _two_tailed_p_value(
        standardized[:-1] @ standardized[1:] / math.sqrt(len(symbols) - 1)
    )


def randomness_p_value(token: str, encoding: Encoding) -> float:
    """Combine all tests with Fisher's method. A small p-value suggests the token is not random."""
    alphabet = encoding.alphabet
    class_sizes = np.array([len(chars) for chars in encoding.classes])
    char_to_index = bytes.maketrans(alphabet.encode(), bytes(range(len(alphabet))))
    symbols = np.frombuffer(token.encode().translate(char_to_index), np.uint8)
    classes = np.repeat(np.arange(len(class_sizes)), class_sizes)[symbols]
    class_probs = class_sizes / len(alphabet)
    p_values = (
        symbol_uniformity(symbols, len(alphabet)),
        class_uniformity(classes, class_probs),
        runs(classes, class_probs),
        serial_correlation(symbols, len(alphabet)),
    )
    fisher_statistic = -2 * sum(math.log(max(p, 1e-300)) for p in p_values)
    return chi_squared_tail(fisher_statistic, 2 * len(p_values))
