"""Near-duplicate embeddings by sorted projection passes.

Each pass gives every vector a 64-bit key, the signs of 64 random projections,
and sorts all vectors by it.  Similar vectors share long key prefixes and so
end up close together; each vector is compared with a bounded window of those
that follow it.  Pairs verified in any pass are united into components.  Where
more vectors share a key prefix than a window holds, all of them are compared
in blocks, except within the component that most of them already belong to; so
neither a vector's number of partners nor a crowded direction limits what is
found.  Every link lies inside a component, so each vector's links are then
counted exactly by comparing the vectors of each component in blocks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from stumpline.llm.components import connected_components
from stumpline.llm.tables import read, stored
from stumpline.operators.keys import assign_surrogate_keys

WINDOW = 48
#: Vectors whose neighbours one task call searches, or compares with another block.
BLOCK = 2048
#: Chance that no pass brings a pair at the threshold into one window.
MISS = 1e-4


def prefix_bits(rows: int, window: int = WINDOW) -> int:
    """Length of the key prefix that about half a window of ``rows`` evenly spread vectors have in common."""
    return max(1, math.ceil(math.log2(max(2.0, 2 * rows / window))))


def pass_count(rows: int, cosine: float, window: int = WINDOW, miss: float = MISS) -> int:
    """Passes for ``rows`` vectors, so that the chance to miss a pair is alike at every size.

    Two vectors meet in a pass if they share the prefix of :func:`prefix_bits`,
    however many others do; each bit agrees with a chance of ``1 - angle / pi``.
    """
    meet = (1 - math.acos(cosine) / math.pi) ** prefix_bits(rows, window)
    return math.ceil(math.log(miss) / math.log(1 - meet))


def _units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Vectors of length 1 as bytes of doubles; null for those that cannot be compared."""
    for batch in batches:
        out = []
        for value in batch.column("vector"):
            x = np.array([np.nan if v is None else v for v in value.as_py()], float) if value.is_valid else np.zeros(0)
            top = np.abs(x).max(initial=0.0)
            if not np.isfinite(x).all() or top == 0:
                out.append(None)
                continue
            x = x / top  # so that the length neither overflows nor vanishes
            out.append((x / np.linalg.norm(x)).tobytes())
        yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(out, pa.binary())], ["id", "unit"])


def _matrix(column: pa.Array | pa.ChunkedArray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Positions and matrix of the vectors of each dimension; vectors of different dimensions do not compare."""
    raw = column.to_pylist()
    size = np.array([len(x) for x in raw], np.int64)
    return [(at, np.frombuffer(b"".join(raw[i] for i in at), float).reshape(len(at), -1))
            for at in (np.flatnonzero(size == s) for s in np.unique(size))]


def _keys(passes: int, seed: int):
    """A task function: a row for each vector and pass with its sort key."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.uint64(1) << np.arange(63, -1, -1, dtype=np.uint64)
        for batch in batches:
            ids = np.asarray(batch.column("id"))
            for at, x in _matrix(batch.column("unit")):
                for turn in range(passes):
                    draw = np.random.Generator(np.random.PCG64([seed, turn, x.shape[1]]))
                    signs = x @ draw.standard_normal((x.shape[1], 64)) > 0
                    key = (signs * bits).sum(axis=1, dtype=np.uint64) ^ np.uint64(1 << 63)  # keeps the order as signed
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(at), turn, np.int32)), pa.array(key.view(np.int64)), pa.array(ids[at])],
                        ["turn", "key", "id"])

    return run


def _search(window: int, cosine: float):
    """A group function: links between each vector of a block and the ``window`` ones after it."""

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by("place")
        ids, turn = np.asarray(table.column("id")), np.asarray(table.column("turn"))
        own = np.asarray(table.column("own"))
        a, b = [], []
        for at, x in _matrix(table.column("unit")):
            for i in range(0, len(at), 256):
                near = x[i : i + 256] @ x[i : i + 256 + window].T >= cosine
                p, q = np.nonzero(near)
                fit = (q > p) & (q - p <= window)
                p, q = at[i + p[fit]], at[i + q[fit]]
                fit = (turn[p] == turn[q]) & own[p]
                a.append(ids[p[fit]])
                b.append(ids[q[fit]])
        return pa.table({"a": np.concatenate(a), "b": np.concatenate(b)})

    return run


def _across(cosine: float):
    """A group function: the pairs of components that links between block ``i`` and block ``j`` unite."""

    def run(table: pa.Table) -> pa.Table:
        component, block = np.asarray(table.column("component")), np.asarray(table.column("block"))
        first, second = block == table.column("i")[0].as_py(), block == table.column("j")[0].as_py()
        found = [np.zeros((0, 2), np.int64)]
        for at, x in _matrix(table.column("unit")):
            left, right = np.flatnonzero(first[at]), np.flatnonzero(second[at])
            for k in range(0, len(left), 512):
                p, q = np.nonzero(x[left[k : k + 512]] @ x[right].T >= cosine)
                a, b = component[at[left[k + p]]], component[at[right[q]]]
                found.append(np.unique(np.stack([a, b], axis=1)[a != b], axis=0))
        a, b = np.concatenate(found).T
        return pa.table({"a": a, "b": b})

    return run


def _crowded(places: DataFrame, components: DataFrame, units: DataFrame, window: int, cosine: float) -> DataFrame:
    """``a, b``: components that links unite among vectors whose ``prefix`` more share than a window holds.

    Vectors of a run's largest component are compared with the others only.
    """
    run = ["turn", "prefix"]
    full = places.groupBy(run).agg(F.count("*").alias("rows")).where(F.col("rows") > window + 1)
    members = (places.select(*run, "id").join(full.select(run), run)
               .join(components.withColumnRenamed("node", "id"), "id", "left").withColumn("component", F.coalesce("component", "id")))
    members = stored(members, "crowded-vectors")
    largest = (members.groupBy(*run, "component").agg(F.count("*").alias("n")).groupBy(run)
               .agg(F.sum("n").alias("rows"), F.max(F.struct("n", "component")).alias("top")).where("rows > top.n")
               .select(*run, F.col("top.component").alias("main"), F.ceil((F.col("rows") - F.col("top.n")) / BLOCK).cast("int").alias("others"),
                       F.ceil(F.col("top.n") / BLOCK).cast("int").alias("mains")))
    # Blocks of the others come first; each meets itself and all blocks after it.
    inside, spread = F.col("component") == F.col("main"), F.xxhash64("id")
    placed = (members.join(largest, run)
              .withColumn("block", F.when(inside, F.col("others") + F.pmod(spread, F.col("mains"))).otherwise(F.pmod(spread, F.col("others"))).cast("int"))
              .withColumn("with", F.explode(F.sequence(F.lit(0), F.col("others") - 1 + F.when(inside, 0).otherwise(F.col("mains"))))))
    pairs = placed.select(*run, "id", "component", "block", F.least("block", "with").alias("i"), F.greatest("block", "with").alias("j"))
    return pairs.join(units, "id").groupBy(*run, "i", "j").applyInArrow(_across(cosine), "a long, b long").distinct()


def _count(cosine: float):
    """A group function: how many vectors of the other block each vector is linked with."""

    def run(table: pa.Table) -> pa.Table:
        ids, left = np.asarray(table.column("id")), np.asarray(table.column("left"))
        right, links, copies = np.asarray(table.column("right")), np.zeros(table.num_rows, np.int64), np.asarray(table.column("copies"))
        for at, x in _matrix(table.column("unit")):
            r = np.flatnonzero(right[at])
            for part in np.array_split(np.flatnonzero(left[at]), max(1, left.sum() // 512)):
                near = x[part] @ x[r].T >= cosine
                same = ids[at[part]][:, None] == ids[at[r]][None, :]
                links[at[part]] += (near * copies[at[r]] - same).sum(axis=1)  # all but the vector itself
        return pa.table({"id": ids[left], "links": links[left]})

    return run


def embedding_links(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", cosine: float = 0.95,
                    window: int = WINDOW, seed: int = 11) -> DataFrame:
    """``id, n_links, component`` for each row.

    Two vectors are linked when their cosine, in double precision, is at least
    ``cosine``; ``n_links`` counts the other vectors linked directly,
    ``component`` is the smallest id reachable.  Null or zero vectors, and those
    with null or non-finite components, link with nothing, nor do vectors of
    different dimensions or rows without an id.  Rows that share an id are one
    vector: the first of them in byte order.
    """
    rows = vectors.select(F.col(f"`{id_col}`").cast("long").alias("id"), F.col(f"`{vector_col}`").alias("vector"))
    owners = stored(rows.where("id is not null").mapInArrow(_units, "id long, unit binary")
                    .groupBy("id").agg(F.min("unit").alias("unit")).where("unit is not null"), "units")
    # Equal vectors are one, named by the smallest id, and count as often as they occur.
    units = stored(owners.groupBy("unit").agg(F.min("id").alias("id"), F.count("*").alias("copies")), "distinct-units")
    size = units.count()
    passes = pass_count(size, cosine, window)
    parts = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = (units.select("id", "unit").mapInArrow(_keys(passes, seed), "turn int, key long, id long")
               .repartitionByRange(parts, "turn", "key", "id").sortWithinPartitions("turn", "key", "id"))
    places = assign_surrogate_keys(ordered, "place", start_after=-1).select(
        "place", "turn", F.shiftright("key", 64 - prefix_bits(size, window)).alias("prefix"), "id")
    # Each block of places also gets the first ones of the next block, as neighbours only.
    block = F.floor(F.col("place") / BLOCK)
    blocks = places.select("place", "turn", "id", F.explode(F.when(
        (F.col("place") % BLOCK < window) & (block > 0), F.array(F.struct(block.alias("block"), F.lit(True).alias("own")),
                                                                 F.struct((block - 1).alias("block"), F.lit(False).alias("own"))))
        .otherwise(F.array(F.struct(block.alias("block"), F.lit(True).alias("own"))))).alias("x"))
    found = (blocks.select("place", "turn", "id", "x.block", "x.own").join(units, "id")
             .groupBy("block").applyInArrow(_search(window, cosine), "a long, b long"))
    components = stored(connected_components(found), "vector-groups")
    united = stored(_crowded(places, components, units, window, cosine), "united-groups")
    if not united.isEmpty():
        links = components.select(F.col("node").alias("a"), F.col("component").alias("b")).union(united)
        components = stored(connected_components(links), "vector-groups")
    # All links of a vector lie in its component: compare every block of it with itself and each other one.
    sizes = components.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    placed = (components.join(sizes, "component")
              .withColumn("own", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))))
    side = lambda i, j, left, right: F.struct(i.alias("i"), j.alias("j"), left.alias("left"), right.alias("right"))
    both, yes, no = F.col("own") == F.col("other"), F.lit(True), F.lit(False)
    placed = placed.select(F.col("node").alias("id"), "component", F.explode(
        F.when(both, F.array(side(F.col("own"), F.col("own"), yes, yes)))
        .otherwise(F.array(side(F.col("own"), F.col("other"), yes, no), side(F.col("other"), F.col("own"), no, yes)))).alias("x"))
    links = (placed.select("id", "component", "x.*").join(units, "id").groupBy("component", "i", "j")
             .applyInArrow(_count(cosine), "id long, links long").groupBy("id").agg(F.sum("links").alias("n_links")))
    found = components.join(links, components["node"] == links["id"]).select("node", "component", "n_links")
    known = (units.join(found, F.col("id") == F.col("node"), "left")
             .select("unit", F.coalesce("component", "id").alias("component"), F.coalesce("n_links", F.col("copies") - 1).alias("n_links"))
             .join(owners, "unit").select(F.col("id").alias("node"), "component", "n_links"))
    return rows.select("id").join(known, F.col("id") == F.col("node"), "left").select(
        "id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component", "id").alias("component"))


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector with its number of links and its group; the smallest id of a group stays."""
    return embedding_links(read(spark, folder, "embeddings")).select(
        F.col("id").alias("vec_id"), "n_links", F.col("component").alias("component_id"),
        F.col("component").eqNullSafe(F.col("id")).alias("kept"))
