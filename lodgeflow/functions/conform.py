"""Conform listing rows of any input typing to the declared typed listing columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lodgeflow.functions import columns as C
from lodgeflow.functions.schemas import LISTING_COLUMNS, TYPED_LISTING


def _typed(name: str, dtype: T.DataType) -> Column:
    target = TYPED_LISTING[name]
    c = F.col(name)
    if isinstance(target, T.StringType):
        return C.clean_text(c.cast("string")) if not isinstance(dtype, T.StringType) else C.clean_text(c)
    if isinstance(target, T.DateType):
        return C.parse_date(c.cast("string")) if not isinstance(dtype, T.DateType) else c
    if isinstance(target, T.BooleanType):
        return C.parse_flag(c.cast("string")) if not isinstance(dtype, T.BooleanType) else c
    if isinstance(target, T.DecimalType):
        return C.to_money(c, dtype)
    return C.to_whole_number(c, dtype, target)


def typed_listing_columns(df: DataFrame) -> list[Column]:
    """The 22 listing columns parsed and typed; absent columns become typed NULLs.

    Missing spellings become NULL, dates are read ISO or day first, flags from
    t/true/f/false, prices and scores as decimal(18,2). An unparsed ``scraped_date``
    stays NULL here; defaulting it is the silver layer's choice.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    out = []
    for name in LISTING_COLUMNS:
        if name in types:
            out.append(_typed(name, types[name]).cast(TYPED_LISTING[name]).alias(name))
        else:
            out.append(F.lit(None).cast(TYPED_LISTING[name]).alias(name))
    return out
