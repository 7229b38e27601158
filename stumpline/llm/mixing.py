"""Mixing sources to target weights by pivotal dependent rounding.

A source's target over its size says how often each of its documents should be
taken, for example 1.4 times.  The whole part is taken for sure; the rest is a
probability.  Pairs of documents trade their probable words at random until
one of the two is in or out for good, which keeps every document's chance and
leaves each source's word total unchanged but for the last open document.
Groups of documents settle in parallel; the one document that each group
leaves open goes on to the next level of a reduction tree.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from stumpline.llm.tables import numbered, read, small_batches, stored
from stumpline.llm.texts import chunks, spans, uniform, SPACES

LEAF_ROWS = 20_000
FAN_IN = 64
_UNIT = ["doc_id", "source", "text_crc32"]


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part, data, offsets in chunks(batch, "text"):
            starts, _ = spans(data, offsets, SPACES)
            count = np.searchsorted(starts, offsets[1:]) - np.searchsorted(starts, offsets[:-1])
            yield pa.RecordBatch.from_arrays([*(part.column(c) for c in _UNIT), pa.array(count.astype(np.int64))],
                                             [*_UNIT, "size"])


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5,
                   most: float = 2.0) -> DataFrame:
    """``source, source_size, target`` from ``source, source_size``.

    Sources in code-point order, null last, take the weights in turn, from the
    start again when they run out.  Together they get ``share`` times all
    words.  A source gets ``most`` times its own words at most; what is over
    goes to the others by weight.  The table has one row per source.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    weighted = (sizes.withColumn("_n", F.row_number().over(order) - 1)
                .withColumn("_w", F.element_at(F.array(*(F.lit(float(w)) for w in weights)),
                                               (F.col("_n") % len(weights) + 1).cast("int")))
                .withColumn("_cap", F.col("source_size") * F.lit(float(most))))
    # With the sources sorted by the level at which they fill up, find the level that spends all words.
    by_level = Window.orderBy("_level", "_n")
    before = by_level.rowsBetween(Window.unboundedPreceding, -1)
    after = by_level.rowsBetween(0, Window.unboundedFollowing)
    levels = (weighted.withColumn("_level", F.col("_cap") / F.col("_w"))
              .withColumn("_all", F.sum("source_size").over(Window.partitionBy()))
              .withColumn("_even", (F.col("_all") * share - F.coalesce(F.sum("_cap").over(before), F.lit(0.0)))
                          / F.sum("_w").over(after)))
    level = levels.agg(F.min(F.when(F.col("_even") <= F.col("_level"), F.struct("_level", "_even"))).alias("_x"))
    return weighted.crossJoin(level).select(  # one row
        "source", "source_size",
        F.least("_cap", F.coalesce(F.col("_x._even") * F.col("_w"), F.col("_cap"))).alias("target"))


def settle(mass: np.ndarray, chance: np.ndarray, draw: np.ndarray) -> np.ndarray:
    """Rounds ``chance`` to 0 or 1 pair by pair, keeping the sum of ``mass * chance``; one entry may stay open."""
    chance = chance.copy()
    i = -1
    for j in np.flatnonzero((chance > 0) & (chance < 1)):
        if i < 0:
            i = j
            continue
        p, q, a, b = chance[i], chance[j], mass[i], mass[j]
        rise, fall = min((1 - p) * a, q * b), min(p * a, (1 - q) * b)
        if draw[j] * (rise + fall) < fall:  # words move from j to i
            chance[i] = 1.0 if rise == (1 - p) * a else p + rise / a
            chance[j] = 0.0 if rise == q * b else q - rise / b
        else:
            chance[i] = 0.0 if fall == p * a else p - fall / a
            chance[j] = 1.0 if fall == (1 - q) * b else q + fall / b
        i = j if 0 < chance[j] < 1 else i if 0 < chance[i] < 1 else -1
    return chance


def _level(units: DataFrame, seed: int, last: bool) -> DataFrame:
    """Settles each group of units; at the last level the open one is drawn by its chance."""

    def settled(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["mass", "key"], ascending=[False, True], kind="stable")  # the last open one is small
        draw = uniform(group["key"].to_numpy().astype(np.int64).view(np.uint64) ^ np.uint64(seed))
        chance = settle(group["mass"].to_numpy(float), group["chance"].to_numpy(float), draw)
        if last:
            open_ = (chance > 0) & (chance < 1)
            again = uniform(group["key"].to_numpy().astype(np.int64).view(np.uint64) + np.uint64(seed + 1))
            chance[open_] = again[open_] < chance[open_]
        return group.assign(chance=chance)

    return units.groupBy("source", "leaf").applyInPandas(settled, units.schema)


def mix(documents: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, most: float = 2.0,
        seed: int = 17) -> DataFrame:
    """How often to take each document: ``doc_id, source, text_crc32, n_rows, size, source_size, target, copies``.

    One row for each distinct id, source and text; ``n_rows`` counts its
    repeated rows, which are all taken ``copies`` times.  ``size`` is the
    text's words (null: 0).  A document without words is taken as its source's
    whole share says.  The same rows and seed give the same mix, in any order.
    """
    small_batches(documents.sparkSession)
    slim = documents.select("doc_id", "source", F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
                            F.col("text").cast("string").alias("text"))
    counted = slim.mapInArrow(_word_counts, f"doc_id {slim.schema['doc_id'].dataType.simpleString()}, "
                              f"source string, text_crc32 long, size long")
    units = stored(counted.groupBy(*_UNIT).agg(F.count("*").alias("n_rows"), F.max("size").alias("size")), "mix")
    sizes = units.groupBy("source").agg(F.sum(F.col("n_rows") * F.col("size")).alias("source_size"),
                                        F.count("*").alias("_units"))
    targets = stored(source_targets(sizes, weights, share, most).join(
        sizes.select(F.col("source").alias("_s"), "_units"), F.col("source").eqNullSafe(F.col("_s"))).drop("_s"), "targets")
    widest = targets.agg(F.max("_units")).first()[0] or 0
    depth = 0
    while LEAF_ROWS * FAN_IN**depth < widest:
        depth += 1
    times = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    leaves = F.pow(F.lit(float(FAN_IN)), F.greatest(F.lit(0.0), F.ceil(F.log(F.col("_units") / LEAF_ROWS) / F.log(F.lit(float(FAN_IN))))))
    named = (units.join(targets.withColumnRenamed("source", "_s"), F.col("source").eqNullSafe(F.col("_s"))).drop("_s")
             .withColumn("_times", F.round(times, 12))
             .withColumn("key", F.xxhash64(F.lit(seed), *_UNIT))
             .withColumn("chance", F.col("_times") - F.floor("_times"))
             .withColumn("mass", (F.col("n_rows") * F.col("size")).cast("double"))
             .withColumn("leaf", F.pmod(F.col("key"), leaves.cast("long"))))
    work = ["source", "leaf", "key", "mass", "chance"]
    done, now = None, named.where("mass > 0").select(*work)
    for level in range(depth + 1):
        out = stored(_level(now, seed + 2 * level, last=level == depth), "mix-level")
        closed = out.where("chance = 0 or chance = 1")
        done = closed if done is None else done.unionByName(closed)
        now = out.where("chance > 0 and chance < 1").withColumn("leaf", F.floor(F.col("leaf") / FAN_IN).cast("long"))
    taken = done.where("chance = 1").select("key", F.lit(1).alias("_up")).distinct()
    return named.join(taken, "key", "left").select(
        *_UNIT, "n_rows", "size", "source_size", "target",
        (F.floor("_times") + F.coalesce("_up", F.lit(0))).cast("int").alias("copies"))


def mixed_rows(documents: DataFrame, **options) -> DataFrame:
    """The mix itself: every document as many times as it is taken, with its own columns."""
    taken = mix(documents, **options).where("copies > 0").select(
        *(F.col(c).alias(f"_{c}") for c in _UNIT), F.col("copies").alias("_copies"))
    columns, _, back = numbered(documents, documents.columns)
    rows = documents.select(*columns, F.col("doc_id").alias("_id"), F.col("source").alias("_from"),
                            F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("_crc"))
    same = (F.col("_id").eqNullSafe(F.col("_doc_id")) & F.col("_from").eqNullSafe(F.col("_source"))
            & (F.col("_crc") == F.col("_text_crc32")))
    return rows.join(taken, same).withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies")))).select(*back)


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its source's target and the words that the mix takes of it."""
    mixed = mix(read(spark, folder, "documents"))
    return (mixed.withColumn("_row", F.explode(F.sequence(F.lit(1), F.col("n_rows").cast("int"))))
            .select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source"))
