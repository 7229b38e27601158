"""Sampled subword segmentations over a SentencePiece vocabulary, and decoding.

Forward filtering sums over all segmentations of a text; backward sampling then
draws one, piece by piece from the end, with its exact probability.  The draws
hash the row's key, the place in the text and a seed, so a row is always
segmented alike, in whatever task it is.  Decoding gives the text back byte by
byte: every byte has a piece.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from stumpline.llm.lattice import BLOCK_WORDS, Vocabulary, forward
from stumpline.llm.tables import read, small_batches
from stumpline.llm.texts import chunks, column_bytes, mix, uniform

MODEL_FILE = "piece_bpe_32k.model"


def piece_probabilities(vocabulary: Vocabulary, sharpness: float = 1.0) -> np.ndarray:
    """Zipf's law over the pieces' frequency ranks; a larger ``sharpness`` draws fewer rare pieces."""
    weight = (vocabulary.rank + 3.0) ** -sharpness * (vocabulary.size > 0)
    return weight / weight.sum()


def _with_space(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Puts a space before every row that has text, as SentencePiece does."""
    filled = np.diff(offsets) > 0
    at = offsets[:-1][filled]
    return np.insert(data, at, 32), offsets + np.concatenate([[0], np.cumsum(filled)])


def encode(vocabulary: Vocabulary, prob: np.ndarray, data: np.ndarray, offsets: np.ndarray, keys: np.ndarray,
           seed: int) -> tuple[np.ndarray, np.ndarray]:
    """One sampled segmentation of each row: piece ids, and their offsets by row."""
    data, offsets = _with_space(data, offsets)
    cuts = vocabulary.cuts(data, offsets)
    starts, ends = cuts[:-1], cuts[1:]
    if len(starts) == 0:
        return np.zeros(0, np.int32), np.zeros(len(offsets), np.int64)
    row = np.searchsorted(offsets, starts, side="right") - 1
    place = mix(keys[row] + np.uint64(seed)) + (starts - offsets[row]).astype(np.uint64) * np.uint64(0x632BE59BD9B4E019)
    # Equal parts share one lattice.
    texts = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(cuts.astype(np.int64)), pa.py_buffer(data)])
    coded = texts.dictionary_encode()
    words, word = coded.dictionary, np.asarray(coded.indices).astype(np.int64)
    flat, edges = column_bytes(_as_text(words))
    size = np.diff(edges)
    by_size = np.argsort(size, kind="stable")
    rank = np.empty(len(size), np.int64)
    rank[by_size] = np.arange(len(size))
    token_order = np.argsort(rank[word], kind="stable")
    bounds = np.searchsorted(rank[word][token_order], np.arange(0, len(size) + BLOCK_WORDS, BLOCK_WORDS))
    found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    count = np.zeros(len(starts), np.int64)
    for k, (lo, hi) in enumerate(zip(bounds[:-1], bounds[1:])):
        own = by_size[k * BLOCK_WORDS : (k + 1) * BLOCK_WORDS]
        lattice = forward(vocabulary, flat, edges[own], edges[own + 1], prob[:, None], keep=True)
        column = np.empty(len(own), np.int64)
        column[lattice.order] = np.arange(len(own))
        tokens = token_order[lo:hi]
        col, at = column[rank[word[tokens]] - k * BLOCK_WORDS], size[word[tokens]].copy()
        for p in range(len(lattice.steps), 0, -1):
            here = np.flatnonzero(at == p)
            if len(here) == 0:
                continue
            share, pieces = lattice.steps[p - 1]
            c, t = col[here], tokens[here]
            draw = uniform(place[t] + np.uint64(p)).astype(np.float32)
            summed = np.cumsum(share, axis=1)
            back = (summed[c] < draw[:, None] * summed[c, -1][:, None]).sum(axis=1)
            piece = pieces[c, back]
            found.append((t, count[t], piece))
            count[t] += 1
            at[here] = p - 1 - back
    first = np.concatenate([[0], np.cumsum(count)])
    out = np.empty(first[-1], np.int32)
    for t, step, piece in found:  # drawn from the end of each part
        out[first[t + 1] - 1 - step] = piece
    return out, first[np.searchsorted(starts, offsets)]


def _as_text(words: pa.Array) -> pa.Array:
    """Binary values seen as text, unchecked: parts may begin or end inside a character."""
    return pa.Array.from_buffers(pa.large_string(), len(words), words.buffers(), offset=words.offset)


def decode(vocabulary: Vocabulary, ids: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of each row's pieces, and their offsets."""
    size = vocabulary.size[ids]
    ends = np.concatenate([[0], np.cumsum(size)])
    at = np.arange(ends[-1]) + np.repeat(vocabulary.start[ids] - ends[:-1], size)
    data, rows = vocabulary.bytes[at], ends[offsets]
    filled = np.diff(rows) > 0
    return np.delete(data, rows[:-1][filled]), rows - np.concatenate([[0], np.cumsum(filled)])


def encode_documents(documents: DataFrame, model: str, id_col: str = "doc_id", text_col: str = "text",
                     seed: int = 5, sharpness: float = 1.0) -> DataFrame:
    """``id, pieces, n_pieces, lossless`` for each row: a sampled segmentation of the whole text.

    ``model`` is the path of a SentencePiece model with byte fallback, read on
    the driver.  ``lossless`` says that decoding the pieces gave the text back.
    An empty or null text has no pieces.  Rows with equal key and text are
    segmented alike.
    """
    small_batches(documents.sparkSession)
    vocabulary = Vocabulary.load(model)
    prob = piece_probabilities(vocabulary, sharpness)
    shared = documents.sparkSession.sparkContext.broadcast((vocabulary, prob))  # one vocabulary: a few megabytes

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, prob = shared.value
        for batch in batches:
            for part, data, offsets in chunks(batch, "text"):
                keys = np.asarray(part.column("key")).view(np.uint64)
                ids, rows = encode(vocabulary, prob, data, offsets, keys, seed)
                back, ends = decode(vocabulary, ids, rows)
                same = np.diff(ends) == np.diff(offsets)
                if not same.all() or not np.array_equal(back, data):
                    same &= [bytes(back[a:b]) == bytes(data[c:d]) for a, b, c, d in zip(ends, ends[1:], offsets, offsets[1:])]
                lists = pa.ListArray.from_arrays(pa.array(rows.astype(np.int32)), pa.array(ids))
                yield pa.RecordBatch.from_arrays([part.column("id"), lists, pa.array(np.diff(rows)), pa.array(same)],
                                                 ["id", "pieces", "n_pieces", "lossless"])

    rows = documents.select(F.col(f"`{id_col}`").alias("id"), F.xxhash64(F.col(f"`{id_col}`")).alias("key"),
                            F.col(f"`{text_col}`").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, pieces array<int>, n_pieces long, lossless boolean")


def decode_documents(encoded: DataFrame, model: str, id_col: str = "id", pieces_col: str = "pieces") -> DataFrame:
    """``id, text`` from rows of piece ids; a row without pieces has an empty text."""
    shared = encoded.sparkSession.sparkContext.broadcast(Vocabulary.load(model))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("pieces").fill_null([])
            ids = np.asarray(lists.flatten())
            rows = np.concatenate([[0], np.cumsum(np.asarray(lists.value_lengths()))]).astype(np.int64)
            data, ends = decode(shared.value, ids, rows)
            text = pa.Array.from_buffers(pa.large_string(), len(ends) - 1, [None, pa.py_buffer(ends), pa.py_buffer(data)])
            yield pa.RecordBatch.from_arrays([batch.column("id"), text.cast(pa.string())], ["id", "text"])

    rows = encoded.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{pieces_col}`").alias("pieces"))
    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, text string")


def model_path() -> str:
    """The vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)


def sampled_segmentations(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's sampled pieces, and whether they decode to its text."""
    return encode_documents(read(spark, folder, "documents"), model_path()).withColumnRenamed("id", "doc_id")
