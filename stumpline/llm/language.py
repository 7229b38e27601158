"""Language identification by unigram piece models that sum over all segmentations.

Each language has a probability for every piece of one fixed public vocabulary,
fitted to labelled texts by expectation maximisation.  A word's probability in a
language is the sum over all ways to cut it into pieces, so no single
segmentation has to be right, and a text's is the product over its words.

Which learned language fits best says nothing about whether it fits at all: for
that, a text's log probability per character is held against the range of
labelled texts that a model of other labelled texts has scored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.types import BooleanType, DoubleType, StringType, StructField, StructType

from stumpline.llm.lattice import BLOCK_WORDS, Vocabulary, expected_counts, forward
from stumpline.llm.segmentation import model_path
from stumpline.llm.tables import numbered, read, small_batches
from stumpline.llm.texts import LOWER, NON_LETTERS, Words, chunks, words

UNKNOWN = "und"
#: About how many labelled texts each language is fitted to.
TEXTS_PER_LANGUAGE = 600
_KEPT_WORDS = 150_000
#: Standard errors by which a text's mean may fall short by chance, and nats a character that every range spans below its median.
_ERRORS, _SPAN = 3.0, 1.25
#: A word counts as this many characters at most, so that one long key or address does not decide about a short text.
_LONGEST = 10


def lettered(text: Column) -> Column:
    """The text with a space for all signs beyond ASCII that are no letters, and for marks that follow no letter."""
    return F.regexp_replace(text, r"(?<![\p{L}\p{M}])\p{M}+|[^\x00-\x7F\p{L}\p{M}]+", " ")


def spaced_words(found: Words, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of some words, each after a space, and their offsets."""
    start, size = found.start[which], found.end[which] - found.start[which] + 1
    offsets = np.concatenate([[0], np.cumsum(size)])
    at = np.arange(offsets[-1]) + np.repeat(start - 1 - offsets[:-1], size)
    data = found.data[np.maximum(at, 0)]
    data[offsets[:-1]] = 32
    return data, offsets


@dataclass
class LanguageModel:
    """Piece probabilities (pieces x languages), the languages' shares, and their :func:`usual_range` (languages x 2)."""

    languages: list[str]
    prob: np.ndarray
    prior: np.ndarray
    usual: np.ndarray


def characters(found: Words) -> np.ndarray:
    """Characters of each word, with the space before it."""
    begun = np.concatenate([[0], np.cumsum((found.data & 0xC0) != 0x80)])
    return begun[found.end] - begun[found.start] + 1


def _reached(total: np.ndarray, size: np.ndarray, spread: np.ndarray | float) -> np.ndarray:
    """The highest log probability per character that texts of ``size`` characters may have but for chance."""
    size = np.maximum(size, 1)
    return total / size + _ERRORS * np.sqrt(spread / size)


def usual_range(log_prob: np.ndarray, size: np.ndarray, row: np.ndarray) -> tuple[float, float]:
    """How words' log probabilities spread per character, and the least that texts of the language reach.

    The range ends as far below the lowest hundredth of the texts as that lies
    below the median, so that a few mislabelled texts do not open it.
    """
    if not len(row):
        return 0.0, -np.inf
    log_prob, size = log_prob * np.minimum(1, _LONGEST / size), np.minimum(size, _LONGEST)
    spread = float(((log_prob - log_prob.sum() / size.sum() * size) ** 2).sum() / size.sum())
    _, at = np.unique(row, return_inverse=True)
    low, middle = np.quantile(_reached(np.bincount(at, log_prob), np.bincount(at, size), spread), [0.01, 0.5])
    return spread, float(min(2 * low - middle, middle - _SPAN))


def fit_pieces(vocabulary: Vocabulary, data: np.ndarray, offsets: np.ndarray, weight: np.ndarray, turns: int = 2,
               smoothing: float = 0.05) -> np.ndarray:
    """Piece probabilities for distinct words that occur ``weight`` times each."""
    usable = vocabulary.size > 0
    prob = usable / usable.sum()
    for _ in range(turns):
        count = np.zeros(len(prob))
        for i in range(0, len(weight), BLOCK_WORDS):
            a, b = offsets[i : i + BLOCK_WORDS + 1][:-1], offsets[i : i + BLOCK_WORDS + 1][1:]
            count += expected_counts(forward(vocabulary, data, a, b, prob[:, None], keep=True), b - a,
                                     weight[i : i + BLOCK_WORDS], len(prob))
        prob = (count + smoothing) * usable
        prob /= prob.sum()
    return prob


def fit(labelled: DataFrame, vocabulary: Vocabulary, text_col: str = "text", lang_col: str = "lang", key_col: str = "doc_id",
        texts: int = TEXTS_PER_LANGUAGE) -> LanguageModel:
    """A model from rows with a label; about ``texts`` of each language, chosen by hash, are enough."""
    rows = labelled.where(F.col(lang_col).isNotNull())
    counts = {r[0]: r[1] for r in rows.groupBy(lang_col).count().collect()}  # one row a language
    shared = rows.sparkSession.sparkContext.broadcast(vocabulary)
    share = rows.sparkSession.createDataFrame([(k, min(1.0, texts / n)) for k, n in counts.items()], "_lang string, _share double")
    part = F.pmod(F.xxhash64(F.lit("fit"), F.col(key_col)), F.lit(1 << 20)) / float(1 << 20)
    sample = rows.join(F.broadcast(share), F.col(lang_col) == F.col("_lang")).where(part < F.col("_share"))

    def one(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        batch = pa.RecordBatch.from_pandas(group[["text"]], pa.schema([("text", pa.string())]), preserve_index=False)
        data, offsets, weight, learned, tested, seen = [], [np.zeros(1, np.int64)], [], [], [], 0
        for part, raw, rows_ in chunks(batch, "text"):
            found = words(raw, rows_, NON_LETTERS, LOWER)
            _, first, at, n = np.unique(found.hash, return_index=True, return_inverse=True, return_counts=True)
            flat, edges = spaced_words(found, first)
            test = (found.row + seen) % 2 == 1
            tested.append((at[test] + sum(map(len, weight)), characters(found)[test], found.row[test] + seen))
            learned.append(n - np.bincount(at[test], minlength=len(n)))
            offsets.append(edges[1:] + offsets[-1][-1])
            data.append(flat)
            weight.append(n)
            seen += part.num_rows
        data, offsets = np.concatenate(data), np.concatenate(offsets)
        prob = fit_pieces(shared.value, data, offsets, np.concatenate(weight))
        # Every other text is scored by a model of the rest: texts that a model has learned fit it too well.
        half = fit_pieces(shared.value, data, offsets, np.concatenate(learned))
        word, size, row = map(np.concatenate, zip(*tested))
        log_prob = np.zeros(len(offsets) - 1)
        for i in range(0, len(log_prob), BLOCK_WORDS):
            edges = offsets[i : i + BLOCK_WORDS + 1]
            lattice = forward(shared.value, data, edges[:-1], edges[1:], half[:, None])
            log_prob[i + lattice.order] = lattice.log_prob[:, 0]
        return pd.DataFrame({"lang": [key[0]], "prob": [prob], "usual": [usual_range(log_prob[word], size, row)]})

    fitted = {r["lang"]: (np.array(r["prob"]), r["usual"]) for r in sample.select(F.col(lang_col).alias("lang"), lettered(F.col(text_col)).alias("text"))
              .groupBy("lang").applyInPandas(one, "lang string, prob array<double>, usual array<double>").collect()}  # a bounded row a language
    languages = sorted(fitted)
    prior = np.array([counts[k] for k in languages], float)
    return LanguageModel(languages, np.stack([fitted[k][0] for k in languages], axis=1) if languages else np.zeros((len(vocabulary.pieces), 0)),
                         prior / max(prior.sum(), 1.0), np.array([fitted[k][1] for k in languages], float).reshape(-1, 2))


class _WordScores:
    """Log probabilities of words in every language; those of recent words are remembered, up to a fixed number."""

    def __init__(self, vocabulary: Vocabulary, model: LanguageModel):
        self.vocabulary, self.model = vocabulary, model
        self.keys, self.values = np.zeros(0, np.uint64), np.zeros((0, len(model.languages)))

    def __call__(self, found: Words) -> tuple[np.ndarray, np.ndarray]:
        """Scores of the distinct words, and each word's place among them."""
        keys, first, inverse = np.unique(found.hash, return_index=True, return_inverse=True)
        at = np.minimum(np.searchsorted(self.keys, keys), max(len(self.keys) - 1, 0))
        known = self.keys[at] == keys if len(self.keys) else np.zeros(len(keys), bool)
        out = np.empty((len(keys), self.values.shape[1]))
        out[known] = self.values[at[known]]
        new = np.flatnonzero(~known)
        data, offsets = spaced_words(found, first[new])
        by_size = np.argsort(np.diff(offsets), kind="stable")
        for i in range(0, len(new), BLOCK_WORDS):
            own = by_size[i : i + BLOCK_WORDS]
            lattice = forward(self.vocabulary, data, offsets[own], offsets[own + 1], self.model.prob)
            out[new[own[lattice.order]]] = lattice.log_prob
        if len(self.keys) + len(new) > _KEPT_WORDS:
            self.keys, self.values = keys, out
        elif len(new):
            merged = np.concatenate([self.keys, keys[new]])
            order = np.argsort(merged, kind="stable")
            self.keys, self.values = merged[order], np.concatenate([self.values, out[new]])[order]
        return out, inverse


def _predicted(documents: DataFrame, vocabulary: Vocabulary, model: LanguageModel, text_col: str, carried: list[str]) -> DataFrame:
    """The carried columns as ``c0, c1, ...``, then ``lang_pred``, ``lang_score`` and ``usual``: whether that language fits."""
    small_batches(documents.sparkSession)
    shared = documents.sparkSession.sparkContext.broadcast((vocabulary, model))  # pieces x languages numbers
    columns, fields, _ = numbered(documents, carried)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scores, names = _WordScores(*shared.value), np.array([*shared.value[1].languages, UNKNOWN], object)
        prior = np.log(np.maximum(shared.value[1].prior, 1e-12))
        for batch in batches:
            for part, data, offsets in chunks(batch, "_text"):
                found = words(data, offsets, NON_LETTERS, LOWER)
                best, score = np.full(part.num_rows, len(names) - 1), np.zeros(part.num_rows)
                usual = np.zeros(part.num_rows, bool)
                has = found.counts() > 0
                if len(names) > 1 and has.any():
                    each, word = scores(found)
                    total = np.stack([np.bincount(found.row, each[word, k], part.num_rows) for k in range(len(prior))], axis=1) + prior
                    share = np.exp(total - total.max(axis=1, keepdims=True))
                    best[has] = total.argmax(axis=1)[has]
                    score[has] = (1 / share.sum(axis=1))[has]
                    spread, least = shared.value[1].usual[best[has]].T
                    size = characters(found)
                    own = each[word, best[found.row]] * np.minimum(1, _LONGEST / size)
                    own, size = (np.bincount(found.row, x, part.num_rows)[has] for x in (own, np.minimum(size, _LONGEST)))
                    usual[has] = _reached(own, size, spread) >= least
                yield pa.RecordBatch.from_arrays([*(part.column(f.name) for f in fields), pa.array(names[best], pa.string()), pa.array(score), pa.array(usual)],
                                                 [*(f.name for f in fields), "lang_pred", "lang_score", "usual"])

    rows = documents.select(*columns, lettered(F.col(f"`{text_col}`")).alias("_text"))
    return rows.mapInArrow(run, StructType([*fields, StructField("lang_pred", StringType()), StructField("lang_score", DoubleType()),
                                            StructField("usual", BooleanType())]))


def predict(documents: DataFrame, vocabulary: Vocabulary, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, lang_pred, lang_score`` for each row.

    ``lang_score`` is the language's probability given the text.  A text
    without letters, or null, is ``und`` with score 0, and so is every text if
    nothing was labelled.
    """
    return _predicted(documents, vocabulary, model, text_col, [id_col]).select(F.col("c0").alias("id"), "lang_pred", "lang_score")


def in_known_languages(documents: DataFrame, vocabulary: Vocabulary, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """The rows whose text is as probable in one of the model's languages as labelled texts are.

    Texts that several of the languages share stay.
    """
    found = _predicted(documents, vocabulary, model, text_col, documents.columns)
    return found.where("usual").select(*numbered(documents, documents.columns)[2])


def held_out(id_col: str, parts: int, part: int) -> Column:
    """Whether a row belongs to the part of the ids that no model learns from; ids that are null do not."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % parts == part, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's language, from models that a quarter of the documents take no part in."""
    documents = read(spark, folder, "documents")
    vocabulary = Vocabulary.load(model_path())
    model = fit(documents.where(~held_out("doc_id", 4, 2)), vocabulary)
    return predict(documents, vocabulary, model).select(
        F.col("id").alias("doc_id"), held_out("id", 4, 2).alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))
