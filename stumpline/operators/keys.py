"""Surrogate keys for new dimension rows.

Parquet tables have no sequences.  New rows get ids ``start_after + 1 ...
start_after + n`` computed in parallel: the rows are checkpointed first (so
their partitioning and order are fixed even if a task is re-run), each
partition's row count gives it an offset, and a row's id is its partition
offset plus its position in the partition.  Only one row per partition ever
meets on one task.  Id values carry no meaning beyond uniqueness.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from stumpline.session import shared_root


def assign_surrogate_keys(df: DataFrame, id_col: str, start_after: int = 0) -> DataFrame:
    """``df`` with a new unique bigint column ``id_col`` placed first, above ``start_after``."""
    shared_root(df.sparkSession)
    base = df.checkpoint(eager=True)
    cols = [F.col(f"`{c}`") for c in df.columns]
    tagged = base.select(*cols, F.spark_partition_id().alias("_part"),
                         F.monotonically_increasing_id().alias("_mono"))
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    # This window sees one row per partition (a few thousand at most), never data rows.
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    position = F.col("_mono") - F.shiftleft(F.col("_part").cast("bigint"), 33)
    new_id = (F.lit(int(start_after)) + F.col("_offset") + position + 1).cast("bigint")
    return tagged.join(F.broadcast(offsets), "_part").select(new_id.alias(id_col), *cols)


def max_id(df: DataFrame, id_col: str) -> int:
    """The largest existing id (0 for an empty table)."""
    top = df.agg(F.max(id_col)).first()[0]
    return 0 if top is None else int(top)
