"""Column expressions that turn amount text into numbers.

All parsing is JVM-side (regex guard + cast), so it stays inside whole-stage
codegen. The regex guard matters: Spark's cast accepts forms such as '1d' or
'Infinity' that are not plain numbers.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from finpanel.functions.text import unicode_trim

# A plain decimal literal: optional sign, digits with an optional fraction (or a
# bare fraction), optional exponent. Anchored with \A and \z: Java's `$` would
# also accept a trailing line break.
DECIMAL_LITERAL = r"\A[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\z"


def parse_literal(text: Column) -> Column:
    """The value of `text` when it is exactly a decimal literal, else null."""
    return F.when(text.rlike(DECIMAL_LITERAL), text.cast("double"))


def strict_amount(value: Column) -> Column:
    """Strict amount: trim Unicode white space, delete commas, then a decimal
    literal or null. '(1,234)', '1.234.567', '-', 'N/A' and '1d' are null."""
    cleaned = F.regexp_replace(unicode_trim(value), ",", "")
    return parse_literal(cleaned)


def lenient_amount(value: Column) -> Column:
    """Lenient amount as the panel load reads it: null is 0; a trimmed decimal
    literal is its value; otherwise keep only digits, '.' and '-' and parse that,
    else 0. So '(1,234)' is 1234 and '1.234.567' is 0."""
    trimmed = unicode_trim(value)
    kept = F.regexp_replace(value, r"[^0-9.\-]", "")
    return (
        F.when(value.isNull(), F.lit(0.0))
        .when(trimmed.rlike(DECIMAL_LITERAL), trimmed.cast("double"))
        .when(kept.rlike(DECIMAL_LITERAL), kept.cast("double"))
        .otherwise(F.lit(0.0))
    )


def money_amount(value: Column) -> Column:
    """Dated-statement money text: delete ',' and '₫', trim, then a decimal
    literal or null."""
    cleaned = unicode_trim(F.translate(value, ",₫", ""))
    return parse_literal(cleaned)
