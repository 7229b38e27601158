"""Near-duplicate documents by fast similarity sketches, banding and exact checks.

A sketch has a fixed number of bins.  In each round every shingle is hashed
into one bin with a value that grows with the round, and a bin keeps its
smallest value; rounds go on until all bins are filled, which takes one or two
for a long text.  Should bins still be empty after as many rounds as there are
bins, each further round fills one named bin with all shingles, so every bin is
filled in the end.  Two sets agree in a bin with a chance of their Jaccard
similarity, as with separate minimum hashes, at a fraction of the hashing.

Documents with the same set of shingles are one node from the start.  Bands of
bins suggest which nodes may be similar; nodes connected by suggestions form a
cluster, and each cluster's full shingle sets are compared exactly.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from stumpline.llm.components import connected_components
from stumpline.llm.tables import read, small_batches, stored
from stumpline.llm.texts import chunks, mix, shingles, words

BAND_ROWS = 6
#: Chance that a pair of exactly the threshold's similarity shares no band.
MISS = 1e-4
#: Shingles that one comparing task takes from each side.
BLOCK_SHINGLES = 1_000_000
#: Size of the bitmap that tells which texts need comparing: 32 MB.
BITMAP_BITS = 1 << 28


def band_count(threshold: float, rows: int = BAND_ROWS, miss: float = MISS) -> int:
    """Bands needed to find a pair of the threshold's similarity but for a chance of ``miss``."""
    return math.ceil(math.log(miss) / math.log(1 - threshold**rows))


def sketch(values: np.ndarray, offsets: np.ndarray, bins: int) -> np.ndarray:
    """The sketches of sets of fingerprints: an array of rows x bins; empty sets keep the largest value."""
    n = len(offsets) - 1
    size = np.diff(offsets)
    empty = np.iinfo(np.uint64).max
    out = np.full(n * bins, empty, np.uint64)
    owner = np.repeat(np.arange(n), size)
    for turn in range(2 * bins):
        if len(values) == 0:
            break
        h = mix(values + np.uint64((turn + 1) * 0x9E3779B97F4A7C15 % 2**64))
        bin_ = ((h >> np.uint64(32)) * np.uint64(bins) >> np.uint64(32)).astype(np.int64) if turn < bins else turn - bins
        np.minimum.at(out, owner * bins + bin_, np.uint64(turn << 48) | (h & np.uint64(2**48 - 1)))
        open_ = (out.reshape(n, bins) == empty).any(axis=1)
        left = open_[owner]
        if not left.all():
            values, owner = values[left], owner[left]
    return out.reshape(n, bins)


def _sketches(size: int, bands: int, rows: int):
    """A task function: each row's number of shingles, a digest of its set, and its band keys."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, offsets in chunks(batch, "text"):
                values, at = shingles(words(data, offsets), size)
                bins = sketch(values, at, bands * rows).reshape(part.num_rows, bands, rows)
                keys = np.broadcast_to(np.arange(bands, dtype=np.uint64), bins.shape[:2])
                for r in range(rows):
                    keys = mix(keys * np.uint64(31) + bins[:, :, r])
                count = np.diff(at)
                raw = memoryview(values.tobytes())
                digests = [hashlib.md5(raw[8 * a : 8 * b], usedforsecurity=False).digest() if b > a else None
                           for a, b in zip(at[:-1].tolist(), at[1:].tolist())]
                lists = pa.ListArray.from_arrays(pa.array(np.arange(part.num_rows + 1) * bands, pa.int32()),
                                                 pa.array(keys.reshape(-1).view(np.int64)))
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), pa.array(count), pa.array(digests, pa.binary()), lists],
                    ["id", "n_shingles", "digest", "bands"])

    return run


def linked_sets(values: np.ndarray, offsets: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links that join up all sets connected by pairs with ``100 * intersection >= percent * union``.

    Searches breadth first: each set counts what it shares with the sets not
    reached yet, through an index from fingerprint to sets that is built again
    whenever half of its sets have been reached.
    """
    size = np.diff(offsets)
    n = len(size)
    _, values = np.unique(values, return_inverse=True)
    waiting = np.ones(n, bool)
    index: tuple | None = None
    links = []

    def build() -> tuple:
        alive = np.repeat(waiting, size)
        owner, value = np.repeat(np.arange(n), size)[alive], values[alive]
        order = np.argsort(value, kind="stable")
        return owner[order], np.searchsorted(value[order], np.arange(values.max(initial=-1) + 2)), int(waiting.sum())

    for root in range(n):
        if not waiting[root]:
            continue
        waiting[root] = False
        queue = [root]
        while queue:
            if index is None or 2 * waiting.sum() < index[2]:
                index = build()
            owners, heads, _ = index
            i = queue.pop()
            own = values[offsets[i] : offsets[i + 1]]
            starts, stops = heads[own], heads[own + 1]
            length = stops - starts
            total = int(length.sum())
            if total == 0:
                continue
            at = np.arange(total) - np.repeat(np.cumsum(length) - length, length) + np.repeat(starts, length)
            shared = np.bincount(owners[at], minlength=n)
            near = np.flatnonzero(waiting & (shared > 0) & (100 * shared >= percent * (size[i] + size - shared)))
            waiting[near] = False
            links += [(i, int(j)) for j in near]
            queue += near.tolist()
    return links


def _compare(size: int, percent: int):
    """A group function: links between the documents of one block, from their texts."""

    def run(table: pa.Table) -> pa.Table:
        ids, sets, sizes = [], [], []
        for batch in table.combine_chunks().to_batches():
            for part, data, offsets in chunks(batch, "text"):
                values, at = shingles(words(data, offsets), size)
                ids.append(np.asarray(part.column("id")))
                sets.append(values)
                sizes.append(np.diff(at))
        ids = np.concatenate(ids)
        links = linked_sets(np.concatenate(sets), np.concatenate([[0], np.cumsum(np.concatenate(sizes))]), percent)
        a, b = (np.array([x[k] for x in links], np.int64) for k in (0, 1))
        return pa.table({"a": ids[a], "b": ids[b]})

    return run


def _likely(rows: DataFrame, wanted: DataFrame) -> DataFrame:
    """``rows`` without most of those whose ``id`` is not in ``wanted``, so that their texts are not shuffled.

    A bitmap of hashed ids, never over ``BITMAP_BITS``, goes to every task.  It
    lets a few others pass; the exact join that follows drops them.
    """
    place = F.pmod(F.xxhash64("id"), F.lit(BITMAP_BITS))
    bitmap = (wanted.select(place.alias("place")).groupBy(F.bitmap_bucket_number("place").alias("bucket"))
              .agg(F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits")))
    bit = F.bitmap_bit_position(place)
    byte = F.conv(F.hex(F.substring("bits", F.floor(bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    is_set = F.floor(byte / F.pow(F.lit(2), bit % 8)) % 2 == 1
    return (rows.join(F.broadcast(bitmap), F.bitmap_bucket_number(place) == F.col("bucket")).where(is_set)
            .select(*rows.columns))


def near_groups(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 5,
                percent: int = 80) -> DataFrame:
    """``id, n_shingles, component`` for each row.

    Two documents are linked when their sets of distinct ``size``-word
    shingles (A-Z lower-cased) have ``100 * intersection >= percent * union``;
    ``component`` is the smallest id reachable over links, the row's own
    included.  A text with fewer words has its whole sequence as its one
    shingle.  Without words (or text) a document links with nothing.  Rows that
    share an id count as one document with all their links.  A row without an
    id has a null component and links with nothing.
    """
    small_batches(documents.sparkSession)
    bands = band_count(percent / 100)
    rows = documents.select(F.col(f"`{id_col}`").cast("long").alias("id"), F.col(f"`{text_col}`").alias("text"))
    sketches = stored(rows.mapInArrow(_sketches(size, bands, BAND_ROWS),
                                      "id long, n_shingles long, digest binary, bands array<long>"), "sketches")
    # Documents with equal sets are one node, named by the smallest id.
    nodes = stored(sketches.where("id is not null and digest is not null").groupBy("digest")
                   .agg(F.min(F.struct("id", "n_shingles", "bands")).alias("x"))
                   .select("digest", F.col("x.id").alias("node"), "x.n_shingles", "x.bands"), "nodes")
    keys = nodes.select("node", F.explode("bands").alias("key"))
    shared = keys.groupBy("key").agg(F.min("node").alias("first"), F.max("node").alias("last")).where("first < last")
    suggested = (keys.join(shared, "key").where("node != first")
                 .select(F.col("first").alias("a"), F.col("node").alias("b")).distinct())
    clusters = stored(connected_components(suggested).join(
        nodes.groupBy("node").agg(F.sum("n_shingles").alias("n")), "node"), "clusters")
    # A cluster is compared in blocks of bounded size: every block with itself and with every other one.
    blocks = clusters.groupBy("component").agg(F.ceil(F.sum("n") / BLOCK_SHINGLES).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    placed = (clusters.join(blocks, "component").withColumn("own", own)
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .select(F.col("node").alias("id"), "component", F.least("own", "other").alias("i"),
                      F.greatest("own", "other").alias("j")))
    links = _likely(rows, placed).join(placed, "id").groupBy("component", "i", "j").applyInArrow(_compare(size, percent), "a long, b long")
    # Rows with one id but different texts are one document.
    same = (sketches.where("id is not null and digest is not null")
            .join(nodes.select("digest", "node"), "digest").select(F.col("id").alias("a"), F.col("node").alias("b"), "digest"))
    found = connected_components(stored(links.unionByName(same.where("a != b").select("a", "b")), "links"))
    return (sketches.join(found, sketches["id"] == found["node"], "left")
            .select("id", "n_shingles", F.coalesce("component", "id").alias("component")))


def without_near_duplicates(documents: DataFrame, **options) -> DataFrame:
    """One document of each group of near duplicates, that with the smallest id; rows without an id stay."""
    gone = near_groups(documents, **options).where("component != id").select(F.col("id").alias("_gone")).distinct()
    return documents.join(gone, documents["doc_id"] == gone["_gone"], "left_anti")


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 85 % of their three-word shingles."""
    return near_groups(read(spark, folder, "documents"), size=3, percent=85).select(
        F.col("id").alias("doc_id"), "n_shingles", F.col("component").alias("component_id"),
        F.col("component").eqNullSafe(F.col("id")).alias("kept"))
