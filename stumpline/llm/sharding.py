"""Sharding through virtual slots, with column functions only.

Records hash into thousands of fixed slots.  Only the slots' sizes decide
which shard holds which slot, and that assignment is a small versioned table.
When shards have grown apart, or their number changes, a new version moves as
few slots as it takes; records never hash anew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from stumpline.llm.tables import read, stored

SLOTS = 8192
MAP_SCHEMA = "version int, virtual_slot int, shard int, bytes long, rows long"


def slot_of(*keys: Column, slots: int = SLOTS) -> Column:
    """The virtual slot of a record; a record whose keys are all null has one too."""
    return F.pmod(F.xxhash64(*keys), F.lit(slots)).cast("int")


def slot_sizes(records: DataFrame, slots: int = SLOTS) -> DataFrame:
    """Bytes and rows of every slot, empty ones included, from records with ``virtual_slot`` and ``size``."""
    every = records.sparkSession.range(slots).select(F.col("id").cast("int").alias("virtual_slot"))
    found = records.groupBy("virtual_slot").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
    return every.join(found, "virtual_slot", "left").na.fill(0, ["bytes", "rows"])


def assign_slots(sizes: DataFrame, shards: int, previous: DataFrame | None = None, slack: float = 0.01) -> DataFrame:
    """The next version of the slot-to-shard map, for slots with ``bytes`` and ``rows``.

    A shard of the previous version keeps its slots, smallest first, as long as
    they fit its fair share plus ``slack``.  The other slots, and all slots when
    there is no previous version, go one by one, largest first, to the shard
    that holds least; empty slots are dealt out in turn.  The work grows with the number of slots, not with the data.
    """
    spark = sizes.sparkSession
    if previous is None:
        previous = spark.createDataFrame([], MAP_SCHEMA)
    last = previous.agg(F.coalesce(F.max("version"), F.lit(0)).alias("last"))
    # Every slot has a place in the map, those without records too.
    slots = sizes.select("virtual_slot", "bytes", "rows")
    old = (previous.join(last, F.col("version") == F.col("last"))
           .select(F.col("virtual_slot"), F.col("shard").alias("old")))
    known = slots.join(old, "virtual_slot", "full").na.fill(0, ["bytes", "rows"])
    fair = known.agg((F.coalesce(F.sum("bytes"), F.lit(0)) / shards * (1 + slack)).alias("fair"))
    held = Window.partitionBy("old").orderBy("bytes", "virtual_slot")
    known = (known.crossJoin(F.broadcast(fair))  # one row
             .withColumn("stays", F.coalesce((F.col("old") < shards) & (F.sum("bytes").over(held) <= F.col("fair")),
                                             F.lit(False))))
    kept = known.where("stays").select("virtual_slot", F.col("old").alias("shard"), "bytes", "rows")
    loads = known.agg(*(F.coalesce(F.sum(F.when(F.col("stays") & (F.col("old") == s), F.col("bytes"))), F.lit(0))
                        .alias(f"s{s}") for s in range(shards)))
    loads = loads.select(F.array(*loads.columns).alias("loads"))
    free = known.where(~F.col("stays")).agg(F.sort_array(F.collect_list(
        F.struct("bytes", "virtual_slot", "rows")), asc=False).alias("free"))  # one entry a slot at most

    def place(state: Column, slot: Column) -> Column:
        least = F.array_position(state["loads"], F.array_min(state["loads"])).cast("int") - 1
        least = F.when(slot["bytes"] == 0, F.pmod(slot["virtual_slot"], F.lit(shards)).cast("int")).otherwise(least)
        return F.struct(
            F.transform(state["loads"], lambda x, i: x + F.when(i == least, slot["bytes"]).otherwise(F.lit(0)))
            .alias("loads"),
            F.concat(state["placed"], F.array(least)).alias("placed"))

    begin = F.struct(F.col("loads"), F.array().cast("array<int>").alias("placed"))
    placed = (free.crossJoin(loads)  # one row each
              .select(F.explode(F.arrays_zip("free", F.aggregate("free", begin, place, lambda s: s["placed"])
                                             .alias("placed"))).alias("x"))
              .select("x.free.virtual_slot", F.col("x.placed").alias("shard"), "x.free.bytes", "x.free.rows"))
    return (kept.unionByName(placed).crossJoin(last)
            .select((F.col("last") + 1).cast("int").alias("version"), F.col("virtual_slot").cast("int"),
                    F.col("shard").cast("int"), "bytes", "rows"))


def shard_records(records: DataFrame, slot_map: DataFrame) -> DataFrame:
    """Adds each record's ``shard`` and ``slot``, its place in the shard, gapless from 0.

    Records have ``virtual_slot``; they are ordered by slot, then by ``doc_id``
    and ``text_crc32``.  Places follow the records given, also with a map that was
    made for others.  Rows meet by virtual slot only, so no task sees a whole shard.
    """
    held = records.groupBy("virtual_slot").agg(F.count("*").alias("rows"))
    now = (slot_map.where(F.col("version") == slot_map.agg(F.max("version")).first()[0]).drop("rows")
           .join(held, "virtual_slot", "left").na.fill(0, ["rows"]))
    before = Window.partitionBy("shard").orderBy("virtual_slot").rowsBetween(Window.unboundedPreceding, -1)
    places = now.select("virtual_slot", "shard", "version", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("_from"))
    own = Window.partitionBy("virtual_slot").orderBy("doc_id", "text_crc32", "size")
    return (records.withColumn("_at", F.row_number().over(own))
            .join(F.broadcast(places), "virtual_slot")  # one row a slot
            .withColumn("slot", (F.col("_from") + F.col("_at") - 1).cast("long")).drop("_from", "_at"))


def shard_documents(documents: DataFrame, shards: int = 16, slots: int = SLOTS) -> DataFrame:
    """Spreads documents over ``shards`` so that the shards' sizes are near equal.

    A document's size is its text's UTF-8 bytes plus 1 (a missing text: 1).
    Returns one row per input row, repeated rows included: ``doc_id, size,
    text_crc32, law, shard, slot, grown_shard, virtual_slot, map_version``.
    Slots hash the id and the text's checksum, so rows without an id spread as
    well.  ``grown_shard`` is null: slots follow sizes, not keys alone.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    slim = documents.select("doc_id", (F.octet_length(text) + F.lit(1)).cast("long").alias("size"),
                            F.crc32(text.cast("binary")).alias("text_crc32"))
    slim = stored(slim.withColumn("virtual_slot", slot_of(F.col("doc_id"), F.col("text_crc32"), slots=slots)), "shards")
    slot_map = stored(assign_slots(slot_sizes(slim, slots), shards), "slot-map")
    return shard_records(slim, slot_map).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "virtual_slot", F.col("version").alias("map_version"))


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents over 16 shards of near equal size."""
    return shard_documents(read(spark, folder, "documents"))
