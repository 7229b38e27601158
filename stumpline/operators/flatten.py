"""Flattening nested arrays and objects into rows.

Every flatten here is an inner one: a missing or empty collection yields no
row.  Flattens are narrow (no shuffle); drop large columns before them so
that they are not copied to every produced row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F


def flatten_with_index(df: DataFrame, array: Column, index: str, value: str,
                       keep: list[str] | None = None) -> DataFrame:
    """One row per element of ``array``, with its 0-based position in ``index``.

    Only the ``keep`` columns of the parent are carried along (all when None).
    """
    parent = [F.col(f"`{c}`") for c in (keep if keep is not None else df.columns)]
    return df.select(*parent, F.posexplode(array).alias(index, value))


def flatten_object(df: DataFrame, obj: Column, key: str, value: str,
                   keep: list[str] | None = None) -> DataFrame:
    """One row per member of a map-typed object, as (key, value)."""
    parent = [F.col(f"`{c}`") for c in (keep if keep is not None else df.columns)]
    return df.select(*parent, F.explode(obj).alias(key, value))
