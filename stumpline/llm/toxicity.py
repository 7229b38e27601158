"""Toxic passages as maximum-scoring segments.

Words get log-odds between toxic and clean texts, with a Dirichlet prior, and
all words without clear evidence share one slightly negative score.  A linear
scan finds every maximal segment of a text whose scores add up to something
positive.  How high the best segments of a clean text of some length come is
known from extreme-value theory, so a segment's score minus the logarithm of
the text's length says how surprising it is; labelled texts turn that into a
probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from stumpline.llm.language import held_out
from stumpline.llm.tables import read, small_batches, stored
from stumpline.llm.texts import LOWER, NON_LETTERS, Words, chunks, words

#: About how many labelled texts the model is fitted to.
FIT_TEXTS = 20_000
#: Pseudo-count of each word in both classes, and standard errors a word's log-odds must be away from 0.
PRIOR, CLEAR = 0.5, 2.9


@dataclass
class ToxicityModel:
    """Scores of telling words (sorted by fingerprint) and of any other word, and the calibration."""

    keys: np.ndarray
    score: np.ndarray
    other: float = -0.01
    scale: float = 1.0
    slope: float = 1.0
    shift: float = 0.0
    base: float = 0.0


def segments(place: np.ndarray, score: np.ndarray, other: float) -> list[tuple[int, int, float]]:
    """All maximal scoring segments (first word, last word, score), by a linear scan.

    ``place`` and ``score`` list the words that have a score of their own, in
    order; every word between them scores ``other``, which is negative.
    """
    stack: list[list[float]] = []  # first, last, sum before, sum after
    total, last = 0.0, -1
    for p, s in zip(place.tolist(), score.tolist()):
        total += other * (p - last - 1)
        last = p
        before = total
        total += s
        if s <= 0:
            continue
        new = [p, p, before, total]
        while True:
            j = len(stack) - 1
            while j >= 0 and stack[j][2] >= new[2]:
                j -= 1
            if j < 0 or stack[j][3] >= new[3]:
                break
            new = [stack[j][0], new[1], stack[j][2], new[3]]
            del stack[j:]
        stack.append(new)
    return [(int(a), int(b), after - before) for a, b, before, after in stack]


def _text_evidence(model: ToxicityModel, found: Words) -> tuple[np.ndarray, list[list[tuple[int, int, float]]]]:
    """Each row's surprise (nan without any positive word) and its segments."""
    out, passages = np.full(found.n_rows, np.nan), [[] for _ in range(found.n_rows)]
    if len(model.keys) == 0 or len(found.hash) == 0:
        return out, passages
    at = np.minimum(np.searchsorted(model.keys, found.hash), len(model.keys) - 1)
    hit = np.flatnonzero(model.keys[at] == found.hash)
    score, row = model.score[at[hit]], found.row[hit]
    count = found.counts()
    first = np.concatenate([[0], np.cumsum(count)])
    bounds = np.searchsorted(row, np.arange(found.n_rows + 1))
    for i in np.unique(row[score > 0]):
        a, b = bounds[i], bounds[i + 1]
        passages[i] = segments(hit[a:b] - first[i], score[a:b], model.other)
        surprise = np.array([s for _, _, s in passages[i]]) * model.scale - np.log(count[i])
        out[i] = max(surprise.max(), surprise[surprise > 0].sum())
    return out, passages


def _word_table(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many toxic and clean texts have each word."""
    for batch in batches:
        for part, data, offsets in chunks(batch, "text"):
            found = words(data, offsets, NON_LETTERS, LOWER)
            toxic = np.asarray(part.column("toxic"))
            pair = np.unique(np.stack([found.hash, found.row.astype(np.uint64)]), axis=1) if len(found.hash) else np.zeros((2, 0), np.uint64)
            keys, at = np.unique(pair[0], return_inverse=True)
            is_toxic = toxic[pair[1].astype(np.int64)] == 1
            n_toxic = np.bincount(at[is_toxic], minlength=len(keys))
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(n_toxic),
                                              pa.array(np.bincount(at, minlength=len(keys)) - n_toxic)], ["key", "toxic", "clean"])


def _scale(score: np.ndarray, share: np.ndarray, other: float) -> float:
    """The positive root of sum(share * exp(root * score)) = 1, for clean texts' words."""
    low, high = 1e-6, 50.0
    for _ in range(80):
        mid = (low + high) / 2
        value = (share * np.exp(np.minimum(mid * score, 700))).sum() + (1 - share.sum()) * np.exp(mid * other)
        low, high = (low, mid) if value > 1 else (mid, high)
    return low


def fit(labelled: DataFrame, texts: int = FIT_TEXTS) -> ToxicityModel:
    """A model from ``text`` and ``toxic`` (0 or 1), at most about ``texts`` rows; equal texts count once."""
    small_batches(labelled.sparkSession)
    sample = stored(labelled.where("toxic in (0, 1)").select(F.coalesce("text", F.lit("")).alias("text"), F.col("toxic").cast("int").alias("toxic"))
                    .withColumn("_key", F.xxhash64("text")).dropDuplicates(["_key", "toxic"]), "toxicity")
    sizes = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    model = ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), base=sizes.get(1, 0) / max(1, sum(sizes.values())))
    if len(sizes) < 2:
        return model
    table = sample.select("text", "toxic").mapInArrow(_word_table, "key long, toxic long, clean long").groupBy("key").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    table = stored(table, "toxicity-words")
    n = table.agg(F.sum("toxic"), F.sum("clean"), F.count("*")).first()
    n_toxic, n_clean = (float(x or 0) + PRIOR * n[2] for x in n[:2])
    a, b = F.col("toxic") + PRIOR, F.col("clean") + PRIOR
    odds = F.log(a / n_toxic) - F.log(b / n_clean)
    telling = (table.withColumn("score", odds).where(F.abs("score") > CLEAR * F.sqrt(1 / a + 1 / b))
               .select("key", "score", a.alias("a"), b.alias("b")).toPandas())  # bounded by the sample's words
    key = telling["key"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(key)
    model.keys, model.score = key[order], telling["score"].to_numpy(float)[order]
    share_toxic, share_clean = telling["a"].sum() / n_toxic, telling["b"].sum() / n_clean
    model.other = min(-0.01, float(np.log1p(-min(share_toxic, 0.99)) - np.log1p(-min(share_clean, 0.99))))
    if not (model.score > 0).any():
        return model
    model.scale = _scale(model.score, telling["b"].to_numpy(float)[order] / n_clean, model.other)

    def evidence(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, offsets in chunks(batch, "text"):
                found, _ = _text_evidence(model, words(data, offsets, NON_LETTERS, LOWER))
                yield pa.RecordBatch.from_arrays([pa.array(found), part.column("toxic")], ["x", "toxic"])

    seen = sample.select("text", "toxic").mapInArrow(evidence, "x double, toxic int").toPandas()  # two numbers a sampled text
    none = seen["x"].isna()
    model.base = float((seen["toxic"][none].sum() + 0.5) / (none.sum() + 1))
    x, y = seen["x"][~none].to_numpy(float), seen["toxic"][~none].to_numpy(float)
    theta = np.array([1.0, 0.0])
    design = np.stack([x, np.ones_like(x)], axis=1)
    for _ in range(30):  # Newton's method with a weak pull towards the start
        p = 1 / (1 + np.exp(-np.clip(design @ theta, -30, 30)))
        step = np.linalg.solve((design * (p * (1 - p))[:, None]).T @ design + np.eye(2) * 0.1,
                               design.T @ (y - p) - 0.1 * (theta - [1.0, 0.0]))
        theta = theta + np.clip(step, -2, 2)
    model.slope, model.shift = max(0.0, float(theta[0])), float(theta[1])
    return model


def score(documents: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, toxicity, passages`` for each row; a passage is ``first`` and ``last`` word (letter runs, from 0) and ``score``.

    A text without a telling word, an empty and a null one get the share of
    toxic texts among labelled texts of that kind.
    """
    small_batches(documents.sparkSession)
    shared = documents.sparkSession.sparkContext.broadcast(model)  # bounded by the sample it was fitted to
    kind = pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32()), ("score", pa.float64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            for part, data, offsets in chunks(batch, "text"):
                x, passages = _text_evidence(model, words(data, offsets, NON_LETTERS, LOWER))
                value = 1 / (1 + np.exp(-np.clip(model.slope * x + model.shift, -700, 700)))
                found = pa.array([[dict(zip(("first", "last", "score"), p)) for p in ps] for ps in passages], kind)
                yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(np.where(np.isnan(x), model.base, value)), found],
                                                 ["id", "toxicity", "passages"])

    rows = documents.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text"))
    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, toxicity double, "
                                "passages array<struct<first: int, last: int, score: double>>")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity, from a model that a fifth of the documents take no part in."""
    documents = read(spark, folder, "documents")
    labels = (read(spark, folder, "labels").where(F.col("doc_id").isNotNull() & F.col("toxic").isNotNull() & ~held_out("doc_id", 5, 0))
              .groupBy("doc_id").agg(F.max("toxic").alias("toxic")))
    share = min(1.0, FIT_TEXTS / max(1, labels.count()))
    part = F.pmod(F.xxhash64(F.lit("fit"), F.col("doc_id")), F.lit(1 << 20)) / float(1 << 20)
    chosen = F.broadcast(labels.where(part < share))  # about FIT_TEXTS rows
    model = fit(documents.select("doc_id", "text").join(chosen, "doc_id"))
    return score(documents, model).select(
        F.col("id").alias("doc_id"), held_out("id", 5, 0).alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"), "passages")
