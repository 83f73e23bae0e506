"""Several analyses as one long report of named values."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def long_report(analyses: dict[str, tuple[DataFrame, list[str]]]) -> DataFrame:
    """One row (analysis, item, measure, value) per analysis, row and column that is not part of its key.

    ``analyses`` gives each result with its key columns. ``item`` joins the key's values by a bar,
    with ``_null_`` for NULL; it is empty for a result of one row without a key.
    """
    parts = []
    for name, (rows, keys) in analyses.items():
        measures = [c for c in rows.columns if c not in keys]
        item = F.concat_ws("|", *[F.coalesce(F.col(k).cast("string"), F.lit("_null_")) for k in keys])
        values = rows.select(item.alias("item"), *[F.col(m).cast("string").alias(m) for m in measures])
        parts.append(values.unpivot("item", measures, "measure", "value").select(F.lit(name).alias("analysis"), "item", "measure", "value"))
    return reduce(DataFrame.unionByName, parts)
