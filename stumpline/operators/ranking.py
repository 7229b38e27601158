"""Ranks within groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from stumpline.session import shared_root


def rank_in_group(df: DataFrame, group_cols: list[str], value_col: str, rank_col: str = "rank") -> DataFrame:
    """``df`` with each row's rank in its group: 1 plus the rows there with a larger value.

    Equals ``rank()`` over ``value_col DESC NULLS FIRST``: ties share a rank, the
    next one is skipped, and null counts as the largest value.  Rows are first
    counted by value.  The counts are range-partitioned by group and value, summed
    up within each partition, and raised by what earlier partitions hold of the
    same group, so a group that has a third of all rows is spread over many tasks.
    """
    shared_root(df.sparkSession)
    group = [F.col(f"`{c}`").alias(f"_g{i}") for i, c in enumerate(group_cols)]
    names, value = [f"_g{i}" for i in range(len(group))], F.col("_v").desc_nulls_first()
    counts = df.select(*group, F.col(f"`{value_col}`").alias("_v")).groupBy(*names, "_v").agg(F.count(F.lit(1)).alias("n"))
    placed = (counts.repartitionByRange(*names, value).sortWithinPartitions(*names, value)
              .withColumn("part", F.spark_partition_id()).checkpoint())
    above = lambda *by: Window.partitionBy(*by).rowsBetween(Window.unboundedPreceding, -1)
    # One row for each group in each partition.
    earlier = placed.groupBy(*names, "part").agg(F.sum("n").alias("n")).select(
        *[F.col(c).alias(f"_e{c}") for c in names], F.col("part").alias("e_part"),
        F.coalesce(F.sum("n").over(above(*names).orderBy("part")), F.lit(0)).alias("before"))
    within = placed.withColumn("higher", F.coalesce(F.sum("n").over(above(*names, "part").orderBy(value)), F.lit(0)))
    same = [F.col(c).eqNullSafe(F.col(f"_e{c}")) for c in names] + [F.col("part") == F.col("e_part")]
    ranks = within.join(earlier, same).select(*names, "_v", (F.col("before") + F.col("higher") + 1).cast("bigint").alias("_rank"))
    back = [F.col(f"`{c}`").eqNullSafe(F.col(n)) for c, n in zip([*group_cols, value_col], [*names, "_v"])]
    return df.join(ranks, back).select(*[F.col(f"`{c}`") for c in df.columns], F.col("_rank").alias(rank_col))
