"""Language-model scores from a hierarchical Pitman-Yor model.

Every word is a restaurant whose customers are the words that followed it in
training.  Its parent is the restaurant of the word's ending, whose customers are
the tables of all words ending so; the endings share one root.  The root's base is
diffuse over all possible words, so there each word has exactly one table.  Seatings
are drawn by Gibbs sampling: a sweep draws all tables given the totals that the sweep
before left.  After a burn-in, a text's score averages the predictive probabilities
of several seatings.  Draws depend on words alone, not on how the data is dealt out.

The data is dealt out by word.  Blocks of documents send each part of the
vocabulary the contexts and documents of its words as packed arrays; very
common words are dealt out by word and ending instead.  The parts then need the
totals of restaurants that they share.  Endings have a fixed number of them.  Those of
words grow with the corpus: each part sends its share of them to the tasks that add
them up, and finds the sums of its own contexts in a file of the shared folder.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyarrow import fs as pafs, parquet
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from stumpline.llm.language import held_out
from stumpline.llm.tables import read, small_batches, stored
from stumpline.llm.texts import Words, chunks, mix, uniform, words
from stumpline.session import scratch_folder

#: Restaurants of endings, that of a text's beginning included.
ENDINGS = 1024
#: Tokens and documents that a block sends out together.
BLOCK_TOKENS, BLOCK_DOCS = 1_000_000, 1 << 16
#: Contexts, counted once for each part that has them, whose totals one task adds up.
RANGE_CONTEXTS = 1_000_000
#: A word with this share of all tokens is dealt out by ending; at most 200 words can have it.
COMMON = 0.005
#: Counts up to here have their tables drawn exactly.
EXACT = 24
#: Sweeps that are thrown away, and sweeps whose seatings are averaged.
BURN_IN, KEPT = 1, 2
STRENGTH = 1.0
_END = np.uint64(0x5D0B1C9F3A7E2461)


def _endings(found: Words) -> np.ndarray:
    """The parent of each word's restaurant: its last three bytes, hashed."""
    out = np.zeros(len(found.end), np.uint64)
    for k in range(1, 4):
        at = found.end - k
        out = out * np.uint64(257) + np.where(at >= found.start, found.data[np.maximum(at, 0)].astype(np.uint64) + np.uint64(1), np.uint64(0))
    return (mix(out) % np.uint64(ENDINGS - 1) + np.uint64(1)).astype(np.uint32)


def packed(values: np.ndarray) -> bytes:
    """A compressed array: its length in bytes, then first bytes of all values, second bytes, and so on.

    Sorted words and numbers of documents differ little in their upper bytes,
    which shrink to almost nothing when they lie together.
    """
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize).T
    return values.nbytes.to_bytes(8, "little") + pa.compress(planes.tobytes(), "zstd", asbytes=True)


def unpacked(data: bytes, kind: type) -> np.ndarray:
    """The array that :func:`packed` made these bytes from."""
    size, width = int.from_bytes(data[:8], "little"), np.dtype(kind).itemsize
    planes = np.frombuffer(pa.decompress(data[8:], size, "zstd"), np.uint8) if size else np.zeros(0, np.uint8)
    return np.ascontiguousarray(planes.reshape(width, -1).T).reshape(-1).view(kind)


def _tokens(found: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Word, word before, its ending and row of every token, one end for each row included.

    The word before is half a fingerprint; together with the ending it has 42 bits.
    A text begins after word 0 with ending 0.
    """
    count = found.counts()
    n = len(found.hash)
    at = np.arange(n) + found.row  # places left for the ends before
    ends = np.cumsum(count + 1) - 1
    word, row = np.full(n + len(count), _END, np.uint64), np.repeat(np.arange(len(count)), count + 1)
    word[at] = found.hash
    before, ending = np.zeros((2, len(word) + 1), np.uint32)
    before[at + 1], ending[at + 1] = found.hash.astype(np.uint32), _endings(found)
    before[ends + 1] = ending[ends + 1] = 0
    return word, before[:-1], ending[:-1], row


def _parts_of(word: np.ndarray, ending: np.ndarray, common: np.ndarray, parts: int) -> np.ndarray:
    part = ((word >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)
    if len(common):
        at = np.minimum(np.searchsorted(common, word), len(common) - 1)
        hot = np.flatnonzero(common[at] == word)
        part[hot] = (mix(word[hot] + ending[hot]) % np.uint64(parts)).astype(np.int64)
    return part


_MESSAGE = "part long, block long, ids array<long>, sizes binary, words binary, runs binary, codes binary, befores binary"


def _blocks(parts: int, common: np.ndarray):
    """A task function: packed tokens of blocks of documents for each part, and a row about each block."""

    def send(block: int, held: list) -> Iterator[pa.RecordBatch]:
        *columns, keys = zip(*held)
        ids = pa.concat_arrays(keys)  # may hold nulls
        word, before, ending, row, train, size = map(np.concatenate, columns)
        code = ending | (row.astype(np.uint32) << np.uint32(10)) | (train[row].astype(np.uint32) << np.uint32(26))
        part = _parts_of(word, ending, common, parts)
        del ending, row, columns, held[:]
        order = np.argsort(word, kind="stable")
        order = order[np.argsort(part[order], kind="stable")] if len(common) else order
        word, before, code, part = word[order], before[order], code[order], part[order]
        edges = np.flatnonzero(np.concatenate([[True], part[1:] != part[:-1]])).tolist() + [len(part)]
        rows = [{"part": -1 - block, "block": block, "ids": ids, "sizes": packed(size.astype(np.int64))}]
        for a, b in zip(edges, edges[1:]):
            first = np.flatnonzero(np.concatenate([[True], word[a + 1 : b] != word[a : b - 1]]))
            rows.append({"part": int(part[a]), "block": block, "words": packed(word[a:b][first]),
                         "runs": packed(np.diff(np.append(first, b - a)).astype(np.uint32)), "codes": packed(code[a:b]),
                         "befores": packed(before[a:b])})
        col = lambda name, kind: pa.array([r.get(name) for r in rows], kind)
        lists = pa.ListArray.from_arrays(pa.array([0] + [len(ids)] * len(rows), pa.int32()), rows[0]["ids"])
        yield pa.RecordBatch.from_arrays(
            [col("part", pa.int64()), col("block", pa.int64()), lists, *(col(c, pa.binary()) for c in ("sizes", "words", "runs", "codes", "befores"))],
            ["part", "block", "ids", "sizes", "words", "runs", "codes", "befores"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, held, docs, tokens = TaskContext.get().partitionId() << 32, [], 0, 0
        for batch in batches:
            for whole, data, offsets in chunks(batch, "text"):
                found = words(data, offsets)
                word, before, ending, row = _tokens(found)
                if held and (docs + whole.num_rows > BLOCK_DOCS or tokens + len(word) > BLOCK_TOKENS):
                    yield from send(block, held)
                    block, held, docs, tokens = block + 1, [], 0, 0
                held.append((word, before, ending, row + docs, np.asarray(whole.column("train").cast(pa.uint8())),
                             found.counts() + 1, whole.column("row")))
                docs, tokens = docs + whole.num_rows, tokens + len(word)
        if held:
            yield from send(block, held)

    return run


_PACKED = ("sizes", "vocabulary", "pairs", "endings", "contexts", "which", "seen", "common", "tokens", "docs")
_STATE = f"part long, blocks array<long>, ids array<long>, {', '.join(c + ' binary' for c in _PACKED)}, stats array<double>"
_SCHEMA = pa.schema([("part", pa.int64()), ("blocks", pa.list_(pa.int64())), ("ids", pa.list_(pa.int64())),
                     *((c, pa.binary()) for c in _PACKED), ("stats", pa.list_(pa.float64()))])


def _heads(*keys: np.ndarray) -> np.ndarray:
    """Where runs of equal keys begin."""
    new = np.zeros(len(keys[0]), bool)
    new[:1] = True
    for key in keys:
        new[1:] |= key[1:] != key[:-1]
    return np.flatnonzero(new)


def _merge(common: np.ndarray):
    """A group function: the tokens of one part sorted by word, ending and word before, with counts and statistics."""

    def run(table: pa.Table) -> pa.Table:
        rows = table.sort_by("block").to_pylist()
        if rows[0]["part"] < 0:  # about a block
            out = {"part": rows[0]["part"], "blocks": [rows[0]["block"]], "ids": rows[0]["ids"], "sizes": rows[0]["sizes"]}
            return pa.Table.from_pylist([out], _SCHEMA)
        codes = [unpacked(r["codes"], np.uint32) for r in rows]
        length, code = [len(x) for x in codes], np.concatenate(codes)
        del codes
        vocabulary, at = np.unique(np.concatenate([unpacked(r["words"], np.uint64) for r in rows]), return_inverse=True)
        wide = np.uint32 if len(rows) < 1 << 16 else np.uint64
        narrow = np.int32 if len(vocabulary) < 1 << 21 else np.int64
        key = np.repeat(at.astype(narrow), np.concatenate([unpacked(r["runs"], np.uint32) for r in rows]))
        key = key * narrow(ENDINGS) + (code & np.uint32(1023)).astype(narrow)
        before = np.concatenate([unpacked(r["befores"], np.uint32) for r in rows])
        order = np.lexsort((before, key))
        doc = np.repeat(np.arange(len(rows), dtype=wide), length) << wide(16) | (code >> np.uint32(10) & np.uint32(65535)).astype(wide)
        doc, key, before, train = doc[order], key[order], before[order], (code >> np.uint32(26))[order]
        del at, order, code
        first = _heads(key, before)
        seen = np.add.reduceat(train.astype(np.int64), first)
        pair = key[first]
        word, ending = pair // ENDINGS, pair % ENDINGS
        contexts, which = np.unique(before[first].astype(np.uint64) << np.uint64(10) | ending.astype(np.uint64), return_inverse=True)
        hot = np.minimum(np.searchsorted(common, vocabulary), max(len(common) - 1, 0))
        hot = np.where(common[hot] == vocabulary, hot, -1) if len(common) else np.full(len(vocabulary), -1)
        group = _heads(pair)
        shared = np.add.reduceat((seen > 0).astype(np.int64), group)
        top = np.bincount(word[group], shared > 0, len(vocabulary))[hot < 0]
        count = np.bincount(word, seen, len(vocabulary))
        stats = [seen.sum(), (count[hot < 0] > 0).sum(), len(contexts), *((x == n).sum() for x in (top, shared, seen) for n in (1, 2)),
                 *np.bincount(hot[hot >= 0], count[hot >= 0], len(common))]
        return pa.Table.from_pylist([{
            "part": rows[0]["part"], "blocks": [r["block"] for r in rows], "vocabulary": packed(vocabulary),
            "pairs": packed(np.bincount(word).astype(np.uint32)), "endings": packed(ending.astype(np.uint16)),
            "contexts": packed(contexts), "which": packed(which.astype(np.uint32)), "seen": packed(seen.astype(np.uint32)),
            "common": packed(hot.astype(np.int16)), "tokens": packed(np.diff(np.append(first, len(key))).astype(np.uint32)),
            "docs": packed(doc), "stats": np.array(stats, float)}], _SCHEMA)

    return run


@dataclass
class Model:
    """What all parts know of the whole corpus: its size, the discounts of root, endings and words, and common words' counts."""

    tokens: float
    words: float
    discounts: list[float]
    common_count: np.ndarray
    seed: int


@dataclass
class Totals:
    """Where a sweep left the restaurants: endings' customers and tables, common words' tables there, and words' totals by part."""

    customers: np.ndarray
    tables: np.ndarray
    common: np.ndarray
    folder: str

    def of_contexts(self, part: int) -> list[np.ndarray]:
        """The sums that were asked for, for each context of one part."""
        store, folder = pafs.FileSystem.from_uri(self.folder)
        rows = parquet.read_table(f"{folder}/part={part}", columns=["range", "amounts"], filesystem=store, partitioning=None)
        found = zip(*rows.sort_by("range").column("amounts").to_pylist())
        return [np.concatenate([unpacked(x, np.uint64) for x in amounts]).astype(float) for amounts in found]


def _discount(once: float, twice: float) -> float:
    return float(np.clip(once / max(once + 2 * twice, 1.0), 0.1, 0.95))


def _poisson(mean: np.ndarray, key: np.ndarray) -> np.ndarray:
    """A Poisson number for each key: by inversion, or nearly so from the normal distribution where the mean is large."""
    share = uniform(key)
    normal = np.sqrt(-2 * np.log(share)) * np.cos(2 * np.pi * uniform(key + np.uint64(1)))
    out = np.where(mean > 50, np.maximum(np.rint(mean + np.sqrt(mean) * normal), 0), 0)
    at, k = np.flatnonzero(mean <= 50), 0
    term = np.exp(-mean[at])
    left = share[at] - term
    while len(at := at[more := (left > 0) & (k < 200)]):
        k += 1
        out[at] = k
        term = term[more] * mean[at] / k
        left = left[more] - term
    return out


def draw_tables(count: np.ndarray, mass: np.ndarray, discount: float, key: np.ndarray) -> np.ndarray:
    """Tables of ``count`` customers who share a word, where a new table has weight ``mass``; equal keys draw alike.

    Up to EXACT customers the number comes from its exact distribution: the
    generalised Stirling numbers times powers of the mass.  Later customers are
    seated in strides that grow with their number.
    """
    out = np.minimum(count, 1)
    stirling = np.full((EXACT + 1, EXACT + 1), -np.inf)
    stirling[0, 0] = 0.0
    for n in range(EXACT):
        for t in range(1, n + 2):
            stay = np.log(n - discount * t) if n - discount * t > 0 else -np.inf
            stirling[n + 1, t] = np.logaddexp(stirling[n, t - 1], stirling[n, t] + stay)
    several = np.flatnonzero(count > 1)
    begun = np.minimum(count[several], EXACT)
    several = several[np.argsort(begun, kind="stable")]
    bounds = np.searchsorted(np.sort(begun), np.arange(EXACT + 2))
    for n in range(2, EXACT + 1):
        at = several[bounds[n] : bounds[n + 1]]
        if len(at):
            log = stirling[n, 1 : n + 1] + np.log(mass[at])[:, None] * np.arange(1, n + 1)
            share = np.cumsum(np.exp(log - log.max(axis=1, keepdims=True)), axis=1)
            out[at] = 1 + (share < uniform(key[at])[:, None] * share[:, -1:]).sum(axis=1)
    at, n = np.flatnonzero(count > EXACT), float(EXACT)
    while len(at):
        to = np.minimum(np.maximum(n * 1.25, n + 1), count[at])
        free = mass[at] + n - discount * out[at]
        new = _poisson(mass[at] * np.log1p((to - n) / np.maximum(free, 1e-9)), mix(key[at] + np.uint64(n)))
        out[at] += np.minimum(new, np.floor(to - n)).astype(out.dtype)
        at, n = at[count[at] > to], n * 1.25
    return np.minimum(out, count)


class Part:
    """One part of the vocabulary: how often its words followed each word, and the seatings of those customers.

    A seating is the number of tables that each word has in the restaurant of
    each word before it, and in that of each ending.
    """

    def __init__(self, row: dict, model: Model):
        self.model, self.number = model, row["part"]
        pairs = unpacked(row["pairs"], np.uint32)
        self.word, ending = np.repeat(np.arange(len(pairs)), pairs), unpacked(row["endings"], np.uint16)
        self.contexts, self.which = unpacked(row["contexts"], np.uint64), unpacked(row["which"], np.uint32)
        self.seen, self.hot = unpacked(row["seen"], np.uint32).astype(np.int64), unpacked(row["common"], np.int16)
        self.first = _heads(self.word, ending)
        self.group = np.repeat(np.arange(len(self.first)), np.diff(np.append(self.first, len(ending))))
        self.group_word, self.group_ending = self.word[self.first], ending[self.first]
        name = mix(unpacked(row["vocabulary"], np.uint64) + np.uint64(model.seed))
        self.key, self.group_key = mix(name[self.word] + self.contexts[self.which]), mix(name[self.group_word] ^ self.group_ending)

    def everywhere(self, own: np.ndarray, common: np.ndarray) -> np.ndarray:
        """A number for each word: that of this part, or of all parts for common words."""
        return np.where(self.hot >= 0, common[self.hot], own) if len(common) else own

    def bases(self, tables: np.ndarray, shared: np.ndarray, totals: Totals) -> tuple[np.ndarray, np.ndarray]:
        """Each word's probability at the root, and after each ending."""
        top, low, _ = self.model.discounts
        own = self.everywhere(np.bincount(self.group_word, shared, len(self.hot)), totals.common)
        root = np.where(own > 0, own - top, STRENGTH + top * self.model.words) / (STRENGTH + totals.tables.sum())
        room = STRENGTH + low * totals.tables[self.group_ending]
        customers = np.add.reduceat(tables, self.first)
        return root, (customers - low * shared + room * root[self.group_word]) / (STRENGTH + totals.customers[self.group_ending])

    def seatings(self, sweeps: list[Totals]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """The first seating, one table a word, and one more from each sweep given the totals before it."""
        tables = np.minimum(self.seen, 1)
        shared = np.minimum(np.add.reduceat(tables, self.first), 1)
        yield tables, shared
        _, low, own = self.model.discounts
        for sweep, totals in enumerate(sweeps, 1):
            root, parent = self.bases(tables, shared, totals)
            room = STRENGTH + own * totals.of_contexts(self.number)[0][self.which]
            tables = draw_tables(self.seen, room * parent[self.group], own, self.key + np.uint64(sweep))
            room = STRENGTH + low * totals.tables[self.group_ending]
            shared = draw_tables(np.add.reduceat(tables, self.first), room * root[self.group_word], low, self.group_key + np.uint64(sweep))
            yield tables, shared

    def chances(self, sweeps: list[Totals]) -> np.ndarray:
        """The probability of each word after each word, averaged over the seatings kept."""
        out, own = np.zeros(len(self.word)), self.model.discounts[2]
        customers = sweeps[0].of_contexts(self.number)[1][self.which]
        for k, (tables, shared) in enumerate(self.seatings(sweeps[:-1])):
            if k >= len(sweeps) - KEPT:
                room = STRENGTH + own * sweeps[k].of_contexts(self.number)[0][self.which]
                out += (self.seen - own * tables + room * self.bases(tables, shared, sweeps[k])[1][self.group]) / (STRENGTH + customers)
        return out / KEPT


_SHARES = "range long, part long, contexts binary, amounts array<binary>, stats array<double>"


def _shares(model: Model, sweeps: list[Totals], ranges: int):
    """A task function: what each part's next seating adds to the totals of endings, and of words by ranges of them.

    The first time, words' customers are counted too; they never change.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                part = Part(row, model)
                for tables, shared in part.seatings(sweeps):
                    pass
                n, local = len(part.contexts), np.bincount(part.group_word, shared, len(part.hot))
                stats = np.concatenate([
                    np.bincount(part.group_ending, np.add.reduceat(tables, part.first), ENDINGS), np.bincount(part.group_ending, shared, ENDINGS),
                    np.bincount(part.hot[part.hot >= 0], local[part.hot >= 0], len(model.common_count))])
                amounts = [np.bincount(part.which, x, n).astype(np.uint64) for x in ([tables] if sweeps else [tables, part.seen])]
                target = ((part.contexts >> np.uint64(10)) * np.uint64(ranges) >> np.uint64(32)).astype(np.int64)
                edges = [*_heads(target).tolist(), n]
                out = [{"range": int(target[a]), "part": part.number, "contexts": packed(np.diff(part.contexts[a:b], prepend=np.uint64(0))),
                        "amounts": [packed(x[a:b]) for x in amounts]} for a, b in zip(edges, edges[1:])]
                yield pa.RecordBatch.from_pylist([*out, {"range": -1, "part": part.number, "stats": stats}], pa.schema([
                    ("range", pa.int64()), ("part", pa.int64()), ("contexts", pa.binary()), ("amounts", pa.list_(pa.binary())), ("stats", pa.list_(pa.float64()))]))

    return run


def _united(table: pa.Table) -> pa.Table:
    """A group function: adds up one range of words over all parts and answers each part in the order of its contexts."""
    rows = table.to_pylist()
    contexts = [np.cumsum(unpacked(r["contexts"], np.uint64), dtype=np.uint64) for r in rows]
    edges = np.cumsum([0, *map(len, contexts)])
    _, at = np.unique(np.concatenate(contexts), return_inverse=True)
    sums = [np.bincount(at, np.concatenate([unpacked(x, np.uint64) for x in amounts])).astype(np.uint64)[at] for amounts in zip(*(r["amounts"] for r in rows))]
    return pa.table({"part": table.column("part"), "range": table.column("range"),
                     "amounts": pa.array([[packed(x[a:b]) for x in sums] for a, b in zip(edges, edges[1:])], pa.list_(pa.binary()))})


def _next_totals(counts: DataFrame, model: Model, sweeps: list[Totals], ranges: int) -> Totals:
    """The totals of the seating that follows ``sweeps``."""
    shares = stored(counts.mapInArrow(_shares(model, sweeps, ranges), _SHARES), "lm-shares")
    folder = f"{scratch_folder(counts.sparkSession, 'lm-totals')}/table"
    answers = shares.where("range >= 0").select("range", "part", "contexts", "amounts").groupBy("range").applyInArrow(
        _united, "part long, range long, amounts array<binary>")
    answers.repartition("part").write.partitionBy("part").parquet(folder)
    found = _sums(shares.where("range < 0").select("stats"))
    found = found if len(found) else np.zeros(2 * ENDINGS + len(model.common_count))
    return Totals(*np.split(found, [ENDINGS, 2 * ENDINGS]), folder)


#: What parts send back for each document: sums over its few words there lose nothing that matters in four bytes.
_SUMS = {"score": np.float32, "base": np.float32, "known": np.uint32}


def _scores(model: Model, sweeps: list[Totals]):
    """A task function: for each block, its documents' sums over the words of one part."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                part = Part(row, model)
                count = part.everywhere(np.bincount(part.word, part.seen, len(part.hot)), model.common_count)[part.word]
                found = np.log10(part.chances(sweeps)), np.log10(count + 1), count > 0
                del part
                times = unpacked(row["tokens"], np.uint32)
                docs = unpacked(row["docs"], np.uint32 if len(row["blocks"]) < 1 << 16 else np.uint64)
                keys, at = np.unique(docs, return_inverse=True)
                sums = [np.bincount(at, np.repeat(x, times), len(keys)).astype(kind) for x, kind in zip(found, _SUMS.values())]
                edges = np.searchsorted(keys >> np.array(16, keys.dtype), np.arange(len(row["blocks"]) + 1))
                cut = lambda x: pa.array([packed(x[a:b]) for a, b in zip(edges, edges[1:])], pa.binary())
                yield pa.RecordBatch.from_arrays([pa.array(row["blocks"], pa.int64()), cut((keys & np.array(65535, keys.dtype)).astype(np.uint16)),
                                                  *map(cut, sums)], ["block", "docs", "score", "base", "known"])

    return run


def _by_document(table: pa.Table) -> pa.Table:
    """A group function: adds up what the parts found for the documents of one block."""
    rows = table.to_pylist()
    about = next(r for r in rows if r["ids"] is not None)
    out = np.zeros((3, len(about["ids"])))
    for r in rows:
        if r["ids"] is None:
            at = unpacked(r["docs"], np.uint16)
            for k, (name, kind) in enumerate(_SUMS.items()):
                out[k, at] += unpacked(r[name], kind)  # a document is named once a row
    return pa.table({"row": pa.array(about["ids"], pa.int64()), "n_tokens": unpacked(about["sizes"], np.int64),
                     "score": out[0], "base": out[1], "n_known": out[2].astype(np.int64)})


def _sums(df: DataFrame) -> np.ndarray:
    """The sums of the arrays in ``stats``, place by place; their length is fixed."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [np.stack(batch.column(0).to_numpy(zero_copy_only=False)).sum(axis=0) for batch in batches if batch.num_rows]
        if found:
            yield pa.RecordBatch.from_arrays([pa.array([sum(found)], pa.list_(pa.float64()))], ["stats"])

    df = df.mapInArrow(add, "stats array<double>")
    rows = df.select(F.posexplode("stats")).groupBy("pos").agg(F.sum("col")).collect()
    return np.array([v for _, v in sorted(rows)], float)


def common_words(texts: DataFrame, share: float = COMMON) -> np.ndarray:
    """Words that look very common in a sample; they decide only where counts are kept, not what they are."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, data, offsets in chunks(batch, "text"):
                word, _, _, _ = _tokens(words(data, offsets))
                keys, n = np.unique(word, return_counts=True)
                top = n >= share / 4 * len(word)
                yield pa.RecordBatch.from_arrays([pa.array(keys[top].view(np.int64)), pa.array(n[top]), pa.array(np.where(np.arange(top.sum()) == 0, len(word), 0))],
                                                 ["key", "n", "all"])

    found = texts.mapInArrow(run, "key long, n long, all long").groupBy("key").agg(F.sum("n").alias("n"), F.sum("all").alias("all"))
    found = stored(found, "common-words")
    total = found.agg(F.sum("all")).first()[0] or 0
    rows = found.where(F.col("n") >= share * total).orderBy(F.desc("n"), "key").limit(int(1 / share)).collect()
    return np.sort(np.array([r["key"] for r in rows], np.int64).view(np.uint64))


def score_texts(documents: DataFrame, train: Column, id_col: str = "doc_id", text_col: str = "text", seed: int = 3) -> DataFrame:
    """``id, n_tokens, n_known, train_tokens, base_score, score`` for each row.

    The model learns from rows where ``train`` is true.  Tokens are the words of
    the text, A-Z lower-cased, and one end; null counts as empty.  ``score`` is
    the model's log10 probability of all tokens; all words that training lacks
    are one further word.  ``base_score`` is that of add-one unigrams.
    """
    small_batches(documents.sparkSession)
    ids = documents.schema[id_col].dataType.simpleString()
    rows = documents.select(F.col(f"`{id_col}`").cast("long").alias("row"), train.alias("train"), F.col(f"`{text_col}`").alias("text"))
    parts = 4 * int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    common = common_words(rows.select("text").sample(0.02, seed))
    state = stored(rows.mapInArrow(_blocks(parts, common), _MESSAGE).groupBy("part").applyInArrow(_merge(common), _STATE), "lm-state")
    counts = state.where("part >= 0")
    found = _sums(counts.select("stats"))
    (tokens, own, contexts), seen, common_count = np.split(found if len(found) else np.zeros(9 + len(common)), [3, 9])
    model = Model(tokens, own + (common_count > 0).sum(), [_discount(*seen[k : k + 2]) for k in (0, 2, 4)], common_count, seed)
    sweeps: list[Totals] = []
    for _ in range(1 + BURN_IN + KEPT):
        sweeps.append(_next_totals(counts.drop("stats", "ids", "sizes", "blocks", "tokens", "docs"), model, sweeps, 1 + int(contexts) // RANGE_CONTEXTS))
    parts_ = counts.drop("stats", "ids", "sizes").mapInArrow(_scores(model, sweeps), "block long, docs binary, score binary, base binary, known binary")
    about = state.where("part < 0").select(F.element_at("blocks", 1).alias("block"), "ids", "sizes")
    scored = parts_.unionByName(about, allowMissingColumns=True).groupBy("block").applyInArrow(
        _by_document, "row long, n_tokens long, score double, base double, n_known long")
    return scored.select(F.col("row").cast(ids).alias("id"), "n_tokens", "n_known", F.lit(int(tokens)).cast("long").alias("train_tokens"),
                         (F.col("base") - F.col("n_tokens") * float(np.log10(tokens + model.words + 1))).alias("base_score"), "score")


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's log probability, from a model that a seventh of the documents take no part in."""
    scored = score_texts(read(spark, folder, "documents"), ~held_out("doc_id", 7, 2))
    return scored.select(F.col("id").alias("doc_id"), held_out("id", 7, 2).alias("held_out"), "n_tokens", "n_known",
                         "train_tokens", "base_score", "score")
