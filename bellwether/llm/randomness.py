"""Statistical randomness tests for short strings, as column expressions.

A string is decoded into digits using the smallest alphabet that contains all its characters. Three tests each
produce a score that is approximately standard normal for random digits: chi-squared uniformity, runs above and
below the alphabet's midpoint, and serial correlation. For structured strings, the scores grow with the square
root of the length.
"""

from math import sqrt

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    btrim,
    cbrt,
    ceil,
    coalesce,
    create_map,
    floor,
    greatest,
    hypot,
    least,
    lit,
    position,
    signum,
    size,
    split,
    transform,
    when,
)

from bellwether.llm.columns import indices, let, named_struct, array_sum

# Letters ordered by English frequency. The order has no effect on random strings, but it skews words and
# identifiers toward one end of the alphabet, which all three tests detect.
_LETTERS = "etaoinsrhldcumfpgwybvkxjqz"
_DIGITS = "0123456789"

# Ordered from smallest to largest alphabet.
ALPHABETS = {
    "hex": "eadcfb" + _DIGITS,
    "upper-hex": "EADCFB" + _DIGITS,
    "base32": _LETTERS.upper() + "234567",
    "base36": _LETTERS + _DIGITS,
    "upper-base36": _LETTERS.upper() + _DIGITS,
    "base62": _LETTERS + _LETTERS.upper() + _DIGITS,
    "base64": "/" + _LETTERS + _LETTERS.upper() + _DIGITS + "+",
    "base64url": "_-" + _LETTERS + _LETTERS.upper() + _DIGITS,
}

# Chi-squared bins are pooled to reach this expected count per bin.
MIN_EXPECTED = 4
MAX_CELLS = 16

# Correlation between the runs score and the serial score for uniform digits.
_SHARED = 0.75


def detect_encoding(token: Column) -> Column:
    """Return the name of the first alphabet that contains every character of `token`, or null."""
    matches = [
        when(btrim(token, lit(alphabet)) == "", name)
        for name, alphabet in ALPHABETS.items()
    ]
    return coalesce(*matches)


def _uniformity_score(digits: Column, base: Column) -> Column:
    """Compute Pearson's chi-squared over equal-width bins, normalized with the Wilson-Hilferty transform."""
    length = size(digits)
    num_bins = greatest(least(floor(length / MIN_EXPECTED), lit(MAX_CELLS)), lit(2))

    def count_between(bounds: Column) -> Column:
        return size(F.filter(digits, lambda digit: digit.between(bounds[0], bounds[1])))

    def chi_squared_term(bin_index: Column) -> Column:
        start = ceil(bin_index * base / num_bins)
        end = ceil((bin_index + 1) * base / num_bins)
        expected = length * (end - start) / base
        observed = let(array(start, end - 1), count_between)
        return F.pow(observed - expected, 2) / expected

    variance = 2 / (9 * (num_bins - 1))
    return (
        cbrt(array_sum(indices(num_bins), chi_squared_term, "double") / (num_bins - 1))
        - 1
        + variance
    ) / F.sqrt(variance)


def _score_digits(digits: Column, base: Column) -> Column:
    num_pairs = size(digits) - 1
    midpoint = (base - 1) / 2
    products = transform(
        indices(num_pairs),
        lambda i: (digits[i] - midpoint) * (digits[i + 1] - midpoint),
    )
    return named_struct(
        uniformity=_uniformity_score(digits, base),
        # A product is negative where a run ends, so a high score means few runs.
        runs=array_sum(products, lambda product: signum(product), "double")
        / F.sqrt(num_pairs),
        serial=array_sum(products, lambda product: product, "double")
        / ((base * base - 1) / 12)
        / F.sqrt(num_pairs),
    )


def randomness_scores(token: Column) -> Column:
    """Return `uniformity`, `runs` and `serial` scores for a token of two or more characters in a known encoding."""
    alphabets = create_map(
        *(lit(part) for entry in ALPHABETS.items() for part in entry)
    )

    def score_token(alphabet: Column) -> Column:
        digits = transform(
            split(token, ""), lambda character: position(character, alphabet) - 1
        )
        return let(digits, lambda arr: _score_digits(arr, F.length(alphabet)))

    return let(alphabets[detect_encoding(token)], score_token)


def nonrandomness_score(token: Column) -> Column:
    """Combine the scores into one, whose square is roughly chi-squared (3 degrees of freedom) for a random token."""

    def combine_scores(scores: Column) -> Column:
        decorrelated_serial = (scores.serial - _SHARED * scores.runs) / sqrt(
            1 - _SHARED**2
        )
        return hypot(hypot(scores.uniformity, scores.runs), decorrelated_serial)

    return let(randomness_scores(token), combine_scores)
