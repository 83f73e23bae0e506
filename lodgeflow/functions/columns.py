"""Column expressions for parsing file text, keys and exact rounding.

All helpers return ``Column`` objects built from Spark's built-in functions, so they stay
inside whole-stage code generation and never call back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lodgeflow.functions.schemas import MONEY, OPEN_END

# Spellings that mean "no value" in exported listing text.
MISSING_TOKENS = ["NaN", "NaT", "NA", "N/A"]

# Date layouts of listing files, tried in this order: ISO first, then day first; each
# with the text shape it accepts.
DATE_FORMATS = [("yyyy-MM-dd", r"^\d{4}-\d{2}-\d{2}$"), ("d/M/yyyy", r"^\d{1,2}/\d{1,2}/\d{4}$")]

# Text that reads as a true or false flag, compared after lower-casing.
TRUE_WORDS = ["t", "true"]
FALSE_WORDS = ["f", "false"]

# Token written for a NULL part of a surrogate key.
NULL_KEY_PART = "_null_"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing_text(c: str | Column) -> Column:
    """True when text is NULL, blank after trimming, or a missing-value spelling."""
    c = _col(c)
    return c.isNull() | (F.trim(c) == "") | c.isin(MISSING_TOKENS)


def clean_text(c: str | Column) -> Column:
    """Text with missing spellings turned into NULL; other text unchanged."""
    c = _col(c)
    return F.when(~is_missing_text(c), c)


def parse_date(c: str | Column) -> Column:
    """Mixed date text to a date: ISO, else day first; impossible dates become NULL.

    A cheap shape test picks the layout first, so the date parser only sees text of
    its own layout and rarely has to reject a value.
    """
    t = F.trim(_col(c))
    parsed = None
    for fmt, shape in DATE_FORMATS:
        parsed = (F.when(t.rlike(shape), F.try_to_date(t, fmt)) if parsed is None
                  else parsed.when(t.rlike(shape), F.try_to_date(t, fmt)))
    return parsed


def parse_flag(c: str | Column) -> Column:
    """``t``/``true`` and ``f``/``false`` in any case to a boolean, else NULL."""
    t = F.lower(_col(c))
    return F.when(t.isin(TRUE_WORDS), F.lit(True)).when(t.isin(FALSE_WORDS), F.lit(False))


def nan_to_null(c: str | Column) -> Column:
    """Floating NaN to NULL."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


def to_money(c: str | Column, dtype: T.DataType) -> Column:
    """A price or score as decimal(18,2), half away from zero; NaN, overflow and text without a number give NULL."""
    c = _col(c)
    return (c.try_cast(T.DoubleType()) if isinstance(dtype, T.StringType) else c).try_cast(MONEY)


def to_whole_number(c: str | Column, dtype: T.DataType, target: T.DataType) -> Column:
    """Digits or scientific notation to the whole number they denote, else NULL.

    ``2.02005E+13`` becomes 20200500000000; ``3.0`` becomes 3; ``2.5`` and junk are NULL.
    """
    c = _col(c)
    if isinstance(dtype, (T.LongType, T.IntegerType, T.ShortType, T.ByteType)):
        return c.cast(target)
    d = c.try_cast(T.DecimalType(38, 6))
    return F.when(d == F.floor(d), d.try_cast(target))


def surrogate_key(*cols: str | Column) -> Column:
    """Lower-case hex MD5 of the parts as text joined by ``-``; NULL parts become ``_null_``.

    Dates render as ``yyyy-MM-dd`` and integers as plain digits.
    """
    parts = [F.coalesce(_col(c).cast("string"), F.lit(NULL_KEY_PART)) for c in cols]
    return F.md5(F.concat_ws("-", *parts))


def census_code(c: str | Column) -> Column:
    """Census area code without its leading letters L, G and A (``LGA10050`` -> ``10050``)."""
    return F.regexp_replace(_col(c), "^[LGA]+", "")


def fold(c: str | Column) -> Column:
    """Lower-cased text, for joins that ignore case."""
    return F.lower(_col(c))


def norm_key(c: str | Column) -> Column:
    """Lower-cased and trimmed text key."""
    return F.lower(F.trim(_col(c)))


def month_start(c: str | Column) -> Column:
    """First day of the date's month, as a date."""
    return F.trunc(_col(c), "month")


def open_end() -> Column:
    """The date that closes an open validity interval."""
    return F.lit(OPEN_END).cast("date")


def exact_mean(c: str | Column) -> Column:
    """Mean of the non-NULL values as a decimal quotient (sum over count) with 18 places, so
    that later rounding and ranking see more digits than any group's size can hide."""
    c = _col(c)
    total = F.sum(c).cast(T.DecimalType(38, 18))
    return F.try_divide(total, F.count(c).cast(T.DecimalType(20, 0)))


def round_to(c: Column, scale: int, precision: int) -> Column:
    """Round half away from zero and type as decimal(precision, scale)."""
    return F.round(c, scale).try_cast(T.DecimalType(precision, scale))


def percent(num: Column, den: Column, scale: int = 2, precision: int = 5) -> Column:
    """``100 * num / den`` rounded half away from zero; NULL when ``den`` is 0 or NULL or the result
    doesn't fit. Takes values of up to 19 digits before the point and 3 after it."""
    exact = T.DecimalType(22, 3)
    q = F.try_divide(num.try_cast(exact) * F.lit(100), F.when(den != 0, den).try_cast(exact))
    return round_to(q, scale, precision)


def pct_change(current: Column, previous: Column) -> Column:
    """``100 * (current - previous) / previous`` to 2 places; NULL without a non-zero previous."""
    return percent(current - previous, previous, 2, 12)
