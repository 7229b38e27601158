"""Exact duplicates by sorting whole texts.

Rows are range-partitioned by the start, the length and the id of their text's
row: Spark samples the splitters.  Each partition is sorted by the whole
normalised text, on disk where it must be, so that equal texts are neighbours,
and neighbours are compared byte by byte.  Because ids take part in the range,
a text with very many copies spreads over many partitions; what such a group
has in each partition is joined up afterwards through small summaries.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import BinaryType, BooleanType, LongType, StringType, StructField, StructType

from stumpline.llm.tables import numbered, read, small_batches, stored
from stumpline.llm.texts import LOWER, column_bytes

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _lower_case(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replaces ``_text`` by its bytes with A-Z in lower case."""
    for batch in batches:
        data, offsets = column_bytes(batch.column("_text"))
        text = pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1,
                                     [None, pa.py_buffer(np.ascontiguousarray(offsets)), pa.py_buffer(LOWER[data])])
        at = batch.schema.get_field_index("_text")
        yield batch.set_column(at, "_text", text.cast(pa.binary()))


class _Neighbours:
    """Compares each text with the one before it; rows come sorted, the largest id of a text first.

    With ``first_only`` each text's first row is handed on and its copies are
    just counted, so that memory does not grow with their number.
    """

    def __init__(self, carried: list[str], first_only: bool = False):
        self.carried, self.first_only = carried, first_only
        self.text: memoryview | bytes | None = None
        self.key: tuple | None = None
        self.sha = ""
        self.first_key = True
        self.held: list[pa.RecordBatch] = []  # carried columns of the rows with this key
        self.runs: list[tuple[str, int]] = []  # digest and rows of each text with this key

    def flush(self, last: bool) -> Iterator[pa.RecordBatch]:
        """The rows of one key, with what is known about their groups."""
        if not self.runs:
            return
        rows = pa.Table.from_batches(self.held).combine_chunks()
        ids = rows.column("_id").combine_chunks() if rows.num_rows else pa.array([], pa.int64())
        sizes = np.array([n for _, n in self.runs])
        starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
        which = np.repeat(np.arange(len(sizes)), sizes)
        if self.first_only:
            which = starts = np.arange(len(sizes))
        known = np.asarray(ids.is_valid())
        value = np.asarray(ids.fill_null(0))
        first = np.ones(len(value), bool)  # of the rows with this text and id
        first[1:] = (value[1:] != value[:-1]) | (known[1:] != known[:-1]) | (which[1:] != which[:-1])
        new = {
            "_sha": pa.array([s for s, _ in self.runs]).take(pa.array(which)),
            "_keep": ids.take(pa.array(starts[which])), "_size": pa.array(sizes[which]), "_own": ids, "_first": pa.array(first),
            "_open": pa.array(np.full(len(which), self.first_key or last)),
        }
        out = pa.table({c: rows.column(c) for c in self.carried} | new)
        yield from out.combine_chunks().to_batches()
        self.first_key = False
        self.held, self.runs = [], []

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = column_bytes(batch.column("_text").cast(pa.large_binary()).cast(pa.large_string()))
            raw, starts = memoryview(data.tobytes()), 0
            slim = batch.select(list(dict.fromkeys([*self.carried, "_id"])))
            heads, sizes = batch.column("_head").to_pylist(), np.diff(offsets)
            for i in range(batch.num_rows):
                text, key = raw[offsets[i] : offsets[i + 1]], (heads[i], int(sizes[i]))
                if self.first_only and key == self.key and text == self.text:
                    if i > starts:
                        self.held.append(slim.slice(starts, i - starts))
                    starts = i + 1  # the copy itself is left out
                if key != self.key:
                    if i > starts:
                        self.held.append(slim.slice(starts, i - starts))
                        starts = i
                    yield from self.flush(last=False)
                    self.key, self.text = key, None
                if self.text is not None and text == self.text:
                    self.runs[-1] = (self.runs[-1][0], self.runs[-1][1] + 1)
                else:
                    self.text = text
                    self.runs.append((hashlib.sha256(text).hexdigest(), 1))
            if batch.num_rows > starts:
                self.held.append(slim.slice(starts))
            self.text = bytes(self.text) if self.text is not None else None  # lets go of the batch
        yield from self.flush(last=True)


def _marked(df: DataFrame, id_col: str, text_col: str, carried: list[str], first_only: bool = False) -> DataFrame:
    """The carried columns as ``c0, c1, ...``, then ``keep_id, group_size, kept, text_sha256``.

    With ``first_only``, rows that cannot be the ones to stay may be missing.
    """
    small_batches(df.sparkSession)
    text = F.coalesce(F.col(f"`{text_col}`"), F.lit(""))
    columns, fields, _ = numbered(df, carried)
    rows = df.select(*columns, F.col(f"`{id_col}`").cast("long").alias("_id"),
                     F.translate(F.substring(text, 1, 24), _UPPER, _LOWER).alias("_head"),
                     F.octet_length(text).alias("_length"), text.alias("_text"))
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = rows.repartitionByRange(parts, "_head", "_length", F.desc_nulls_last("_id"))
    lower = StructType([f if f.name != "_text" else StructField("_text", BinaryType()) for f in ranged.schema])
    ordered = (ranged.mapInArrow(_lower_case, lower)
               .sortWithinPartitions("_head", "_length", "_text", F.desc_nulls_last("_id")))
    names = [f.name for f in fields]
    found = StructType([*fields, StructField("_sha", StringType()), StructField("_keep", LongType()), StructField("_size", LongType()),
                        StructField("_own", LongType()), StructField("_first", BooleanType()), StructField("_open", BooleanType())])
    marked = stored(ordered.mapInArrow(lambda batches: _Neighbours(names, first_only)(batches), found), "duplicates")
    # Texts at a partition's edge may go on in the next one: add up their parts.
    edges = (marked.where("_open").groupBy("_sha")
             .agg(F.max("_keep").alias("_most"), F.count("*").alias("_rows")))
    joined = marked.where("_open").join(edges, "_sha").withColumns({"_keep": F.col("_most"), "_size": F.col("_rows")})
    return marked.where("not _open").unionByName(joined.drop("_most", "_rows")).select(
        *names, F.col("_keep").alias("keep_id"), F.col("_size").alias("group_size"),
        (F.col("_first") & F.col("_own").eqNullSafe(F.col("_keep"))).alias("kept"), F.col("_sha").alias("text_sha256"))


def mark_duplicates(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Finds rows whose texts are identical after lower-casing A-Z.

    Returns one row per input row: ``id``, ``keep_id`` (the group's largest
    id), ``group_size`` (its rows), ``kept`` (true for exactly one row of each
    group, one that has the largest id) and ``text_sha256`` (hex digest of the
    lower-cased text).  A null text counts as empty.  Rows without an id come
    last: one stays only if no row of its group has an id.
    """
    return _marked(df, id_col, text_col, [id_col]).withColumnRenamed("c0", "id")


def without_duplicates(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One whole row of each group of equal texts, that with the largest id."""
    return _marked(df, id_col, text_col, df.columns, first_only=True).where("kept").select(*numbered(df, df.columns)[2])


def document_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the one that stays for its text, the group's size and the text's digest."""
    return mark_duplicates(read(spark, folder, "documents")).withColumnRenamed("id", "doc_id")
