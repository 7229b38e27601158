"""Counting exact copies of rows in tables of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

#: Rows that one task is meant to compare, and the most tasks: with more, Spark sorts the rows in memory before it deals them out.
TASK_ROWS, MOST_TASKS = 250_000, 200
#: A group of more rows than this has its copies combined before they are dealt out.
CROWD = 100_000


def count_copies(df: DataFrame, group: str, copies: str = "copies") -> DataFrame:
    """Each distinct row of ``df`` with its number of ``copies``; nulls are equal.

    Rows are dealt out by ``group`` as they are, since most have no copy and
    combining them first would keep whole input splits in memory.  Only groups
    that are too large for a task, as after loads that ran very often, are
    combined first.  The result stays dealt out by ``group``, so that grouping
    by it and further columns moves no row again.
    """
    sizes = df.groupBy(group).agg(F.count(F.lit(1)).alias("n"))
    found = sizes.agg(F.sum("n").alias("rows"), F.collect_list(F.when(F.col("n") > CROWD, F.struct(F.col(group).alias("key")))).alias("crowded")).first()
    crowded = [r.key for r in found.crowded]
    rows = df.withColumn(copies, F.lit(1).cast("bigint"))
    if crowded:
        among = F.coalesce(F.col(group).isin([k for k in crowded if k is not None]), F.lit(None in crowded))
        combined = df.where(among).groupBy(*df.columns).agg(F.count(F.lit(1)).alias(copies))
        rows = rows.where(~among).unionByName(combined)
    tasks = max(df.sparkSession.sparkContext.defaultParallelism, (found.rows or 0) // TASK_ROWS)
    return rows.repartition(min(tasks, MOST_TASKS), group).groupBy(*df.columns).agg(F.sum(copies).alias(copies))


def without_copies(df: DataFrame, group: str) -> DataFrame:
    """The distinct rows of ``df``, dealt out by ``group``."""
    return count_copies(df, group).select(*df.columns)
