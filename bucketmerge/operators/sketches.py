"""Bounded-memory summaries: heavy hitters, distinct counts, quantiles."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def heavy_hitters(df: DataFrame, column: str, share: float, k: int) -> DataFrame:
    """Items holding at least ``share`` of the non-null values of ``column``.

    One aggregation over ``df`` counts the values and keeps a frequent-items
    sketch of up to ``k`` items, so memory is bounded whatever the data. With
    more than ``k`` distinct items an estimate may be too high by a small part
    (about 1/k) of the values. Columns: ``column``, ``estimated_rows``.
    """
    most = math.ceil(1 / share) + 1
    summary = df.where(F.col(column).isNotNull()).agg(
        F.expr(f"approx_top_k(`{column}`, {most}, {max(k, most)})").alias("top"), F.count(F.lit(1)).alias("n")
    )
    items = summary.select("n", F.explode("top").alias("top"))
    return items.where(F.col("top.count") >= F.col("n") * share).select(
        F.col("top.item").alias(column), F.col("top.count").alias("estimated_rows")
    )


def column_profile(df: DataFrame, table_name: str, exact: bool = True, rsd: float = 0.01) -> DataFrame:
    """Rows, nulls and distinct non-null values of every column, in one
    aggregation.  ``exact=False`` counts distinct values with HyperLogLog++
    (relative standard deviation ``rsd``) in bounded memory."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for c in df.columns:
        aggs.append(F.count(F.when(F.col(c).isNull(), 1)).alias(f"n_{c}"))
        if exact:
            aggs.append(F.count_distinct(F.col(c)).alias(f"d_{c}"))
        else:
            aggs.append(F.approx_count_distinct(F.col(c), rsd).alias(f"d_{c}"))
    wide = df.agg(*aggs)
    per_column = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(c).alias("column_name"),
                    F.col(f"n_{c}").cast("bigint").alias("nulls"),
                    F.col(f"d_{c}").alias("distinct"),
                )
                for c in df.columns
            ]
        )
    )
    return wide.select(F.lit(table_name).alias("table_name"), F.col("_rows").alias("rows"), per_column.alias("c")).select(
        "table_name", "c.column_name", "rows", "c.nulls", "c.distinct"
    )
