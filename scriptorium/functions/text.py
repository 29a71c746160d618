"""Column expressions for splitting text into lines, tokens, n-grams and terms.

Every function here returns a ``Column`` built from Spark's built-in
expressions, so it runs inside whole-stage code generation with no Python
on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

STRING_ARRAY = "array<string>"

# A line ends at CRLF, CR or LF; CRLF is tried first so it counts once.
LINE_BREAK = r"\r\n|\r|\n"

# Terms and entity tokens: maximal runs of Unicode letters and digits.
LETTER_DIGIT_RUN = r"[\p{L}\p{N}]+"


def _empty_strings() -> Column:
    return F.array().cast(STRING_ARRAY)


def split_lines(body: Column) -> Column:
    """Split a text body into its lines.

    Lines end at CRLF, CR or LF and the terminators are dropped. A final line
    break adds no line and an empty body has no lines, as a line reader sees
    a file.
    """
    without_final_break = F.regexp_replace(body, r"(?:\r\n|\r|\n)\z", "")
    return F.when(body == "", _empty_strings()).otherwise(
        F.split(without_final_break, LINE_BREAK, -1)
    )


def space_tokens(line: Column) -> Column:
    """Split a line at every single U+0020, keeping case and punctuation.

    Leading and repeated spaces give empty tokens, which are kept; trailing
    empty tokens are dropped. An empty line is one empty token and a line of
    only spaces has no tokens. Tabs and other characters stay in tokens.
    """
    without_trailing = F.regexp_replace(line, r" +\z", "")
    return (
        F.when(line == "", F.array(F.lit("")))
        .when(without_trailing == "", _empty_strings())
        .otherwise(F.split(without_trailing, " ", -1))
    )


def ngram_array(tokens: Column, n: int) -> Column:
    """All runs of ``n`` adjacent tokens, each joined by one space, in order.

    A token array shorter than ``n`` gives an empty array.
    """
    if n < 1:
        raise ValueError(f"n must be at least 1, got {n}")
    if n == 1:
        return tokens
    last_start = F.size(tokens) - n + 1
    return F.when(
        F.size(tokens) >= n,
        F.transform(
            F.sequence(F.lit(1), last_start),
            lambda i: F.array_join(F.slice(tokens, i, n), " "),
        ),
    ).otherwise(_empty_strings())


def letter_digit_tokens(text: Column) -> Column:
    """Maximal runs of Unicode letters and digits, case kept."""
    return F.regexp_extract_all(text, F.lit(LETTER_DIGIT_RUN), 0)


def search_terms(text: Column) -> Column:
    """Lower-cased letter and digit runs: the terms a field or query holds."""
    return letter_digit_tokens(F.lower(text))


def strip_control(text: Column) -> Column:
    """Delete every character below U+0020 without replacing it."""
    return F.regexp_replace(text, r"[\x00-\x1F]", "")


def strip_control_all(items: Column) -> Column:
    """``strip_control`` applied to every element of a string array."""
    return F.transform(items, strip_control)
