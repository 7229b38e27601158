"""Group leaders and top-k reports without funnelling a group through one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F


def group_leaders(df: DataFrame, group_cols: list[str], value_col: str) -> DataFrame:
    """Rows of ``df`` whose ``value_col`` is the largest in their group, ties all kept.

    Equivalent to keeping ``rank() = 1`` over ``value_col DESC NULLS FIRST``
    (a NULL value ranks first).  Instead of a window, which would put a hot
    group on one task, the best value per group is found with a map-side
    combined aggregate and joined back on (group, value), so a large group's
    rows stay spread by value.
    """
    v = F.col(value_col)
    # max() and a NULL flag hash-aggregate map-side; the target is then the
    # NULL value when the group has one, else the maximum.
    best = (df.groupBy(*group_cols)
            .agg(F.max(v).alias("_max"), F.max(v.isNull().cast("int")).alias("_has_null"))
            .select(*[F.col(c).alias(f"_g{i}") for i, c in enumerate(group_cols)],
                    (F.col("_has_null") == 1).alias("_best_null"),
                    F.when(F.col("_has_null") == 0, F.col("_max")).alias("_best_value")))
    cond = [F.col(c).eqNullSafe(F.col(f"_g{i}")) for i, c in enumerate(group_cols)]
    cond.append(v.isNull() == F.col("_best_null"))
    cond.append(v.eqNullSafe(F.col("_best_value")))
    joined = df.join(best, cond, "inner")
    return joined.select(*[F.col(f"`{c}`") for c in df.columns])

def top_k(df: DataFrame, order: list[Column], k: int) -> DataFrame:
    """The first ``k`` rows in ``order``; each task keeps its own top ``k`` before merging."""
    return df.orderBy(*order).limit(k)
