"""Size-checked broadcast of lookup tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

#: Lookups whose values take more bytes than this are left to a shuffle join.
BROADCAST_BYTES = 64 << 20


def small_lookup(df: DataFrame, max_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """``df`` marked for broadcast when its values take at most ``max_bytes``.

    Its size is summed up first, in parallel; a larger table is returned
    unmarked, so the join falls back to a shuffle join (or to a broadcast AQE
    picks from the runtime size).  Each value counts its text and 16 bytes.
    """
    size = sum((F.coalesce(F.octet_length(F.col(f"`{c}`").cast("string")), F.lit(0)).cast("bigint") + 16
                for c in df.columns), F.lit(0))
    total = df.agg(F.sum(size)).first()[0] or 0
    return F.broadcast(df) if total <= max_bytes else df
