"""Statistical tests of whether a string was drawn at random from its alphabet, implemented as column expressions."""

from __future__ import annotations

import math
import string
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskmart.llm.expressions import index_range, let, make_struct, total


@dataclass(frozen=True)
class Encoding:
    """A named alphabet, with the assumed per-character contribution of ordinary text to the combined test statistic."""

    name: str
    alphabet: str
    structure: float


# A string is assigned the first encoding that contains all its characters. Words and identifiers use only a small part
# of a large alphabet, so they are easier to detect there. The structure values are deliberately low, since
# underestimating them only reduces statistical power.
ENCODINGS = (
    Encoding("decimal", string.digits, 0.25),
    Encoding("hex", string.digits + "abcdef", 0.75),
    Encoding("hex", string.digits + "ABCDEF", 0.75),
    Encoding("letters", string.ascii_lowercase, 0.5),
    Encoding("letters", string.ascii_uppercase, 0.5),
    Encoding("base32", "234567" + string.ascii_uppercase, 0.75),
    Encoding("base36", string.digits + string.ascii_lowercase, 0.75),
    Encoding("base36", string.digits + string.ascii_uppercase, 0.75),
    Encoding(
        "base62", string.digits + string.ascii_uppercase + string.ascii_lowercase, 1.25
    ),
    Encoding(
        "base64",
        "+/" + string.digits + string.ascii_uppercase + string.ascii_lowercase,
        1.25,
    ),
    Encoding(
        "base64url",
        "-_" + string.digits + string.ascii_uppercase + string.ascii_lowercase,
        1.25,
    ),
)
# Classes for the pooled test: the nine most common letters in Latin-script prose and the remaining letters (each split
# by case), digits, and symbols.
_CHARACTER_CLASSES = (
    "[etaoinshr]",
    "[a-z&&[^etaoinshr]]",
    "[ETAOINSHR]",
    "[A-Z&&[^ETAOINSHR]]",
    "[0-9]",
    "[^A-Za-z0-9]",
)
_NUM_TESTS = 3


def normal_tail(z: Column) -> Column:
    """Approximate P(Z > z) for a standard normal Z, with a relative error under 0.3% (Borjesson and Sundberg, 1979)."""

    def tail_probability(x: Column) -> Column:
        upper_tail = (
            F.exp(-x * x / 2)
            / math.sqrt(2 * math.pi)
            / (0.661 * F.abs(x) + 0.339 * F.sqrt(x * x + 5.51))
        )
        return F.when(x >= 0, upper_tail).otherwise(1 - upper_tail)

    return let(z, tail_probability)


def chi_squared_tail(statistic: Column, dof: Column) -> Column:
    """Approximate P(X > statistic) for a chi-squared X using the Wilson-Hilferty cube-root transformation."""
    return let(
        dof,
        lambda d: normal_tail(
            (F.cbrt(statistic / d) - 1 + 2 / (9 * d)) / F.sqrt(2 / (9 * d))
        ),
    )


def _two_sided_p_value(z: Column) -> Column:
    return F.least(2 * normal_tail(F.abs(z)), F.lit(1.0))


def infer_encoding(value: Column) -> Column:
    """Return the ``name``, ``alphabet`` and ``structure`` of a string's encoding, or null if none matches."""
    encodings = F.array(
        *(
            make_struct(**{name: F.lit(attr) for name, attr in vars(encoding).items()})
            for encoding in ENCODINGS
        )
    )
    matches = (value.rlike(f"\\A[{encoding.alphabet}]+\\z") for encoding in ENCODINGS)
    return F.get(
        encodings,
        F.coalesce(
            *(F.when(is_match, index) for index, is_match in enumerate(matches))
        ),
    )


def uniformity_test(value: Column, alphabet: Column) -> Column:
    """Return the p-value for uniform frequencies, combining per-symbol and per-character-class chi-squared tests.

    The per-symbol test detects overrepresented symbols. The per-class test has power on strings shorter than their
    alphabet.
    """
    n = F.length(value).cast("double")
    k = F.length(alphabet)
    squared_counts = F.transform(
        F.split(alphabet, ""),
        lambda symbol: F.pow(n - F.length(F.replace(value, symbol)), 2),
    )
    symbol_p_value = chi_squared_tail(
        total(squared_counts, "double") * k / n - n, k - 1
    )

    def compute_class_p_value(classes: Column) -> Column:
        terms = F.transform(
            classes,
            lambda char_class: F.pow(char_class["seen"], 2) / char_class["symbols"],
        )
        return chi_squared_tail(
            total(terms, "double") * k / n - n, F.nullif(F.size(classes) - 1, F.lit(0))
        )

    class_counts = (
        make_struct(
            seen=F.regexp_count(value, F.lit(pattern)),
            symbols=F.regexp_count(alphabet, F.lit(pattern)),
        )
        for pattern in _CHARACTER_CLASSES
    )
    class_p_value = let(
        F.filter(F.array(*class_counts), lambda char_class: char_class["symbols"] > 0),
        compute_class_p_value,
    )
    return F.least(2 * symbol_p_value, 2 * class_p_value, F.lit(1.0))


def runs_test(codes: Column) -> Column:
    """Return the runs test p-value over the lower and upper halves of the alphabet. Codes must be centred on 0."""
    n_pairs = F.size(codes) - 1
    sign_changes = F.size(
        F.filter(index_range(n_pairs), lambda i: codes[i] * codes[i + 1] < 0)
    )
    continuity_corrected = F.greatest(F.abs(2 * sign_changes - n_pairs) - 1, F.lit(0))
    return _two_sided_p_value(F.try_divide(continuity_corrected, F.sqrt(n_pairs)))


def serial_test(codes: Column) -> Column:
    """Return the lag-1 autocorrelation p-value. Codes must have mean 0 and variance 1 under the null hypothesis."""
    n_pairs = F.size(codes) - 1
    product_sum = total(
        F.transform(index_range(n_pairs), lambda i: codes[i] * codes[i + 1]), "double"
    )
    return _two_sided_p_value(F.try_divide(product_sum, F.sqrt(n_pairs)))


def run_randomness_tests(value: Column) -> Column:
    """Return a string's ``encoding``, maximum entropy in ``bits`` and two p-values, or null if no encoding matches.

    The three tests are combined using Fisher's method. ``p_random`` is the probability that a random string scores at
    least as high. ``p_ordinary`` is the probability that ordinary text of the same length scores at least as low,
    taking the encoding's ``structure`` as the noncentrality per character. Short strings therefore cannot reach
    significance.
    """

    def run_tests(encoding: Column) -> Column:
        alphabet = encoding["alphabet"]
        n = F.length(value)
        k = F.length(encoding["alphabet"])

        def standardize(symbol: Column) -> Column:
            return (F.instr(alphabet, symbol) - (k + 1) / 2) / F.sqrt((k * k - 1) / 12)

        def build_result(fisher_stat: Column) -> Column:
            return make_struct(
                encoding=encoding["name"],
                bits=n * F.log2(k),
                p_random=chi_squared_tail(fisher_stat, F.lit(2 * _NUM_TESTS)),
                p_ordinary=normal_tail(
                    F.sqrt(n * encoding["structure"] + 2 * _NUM_TESTS - 1)
                    - F.sqrt(fisher_stat)
                ),
            )

        order_p_product = let(
            F.transform(F.split(value, ""), standardize),
            lambda codes: runs_test(codes) * serial_test(codes),
        )
        p_product = F.greatest(
            uniformity_test(value, alphabet) * order_p_product, F.lit(1e-300)
        )
        return F.when(encoding.isNotNull(), let(-2 * F.log(p_product), build_result))

    return let(infer_encoding(value), run_tests)
