"""Repair of damaged chats: the cheapest edits that give every conversation a proper order of roles.

A proper conversation is empty or has an optional system turn followed by pairs
of a user's and the assistant's turn.  Edits keep a turn, change its role,
delete it or insert an empty one; blank and repeated turns must go.

How much it costs to put the rest of a conversation right depends only on what
came last, so four costs describe any point of it.  Less their smallest, only
few such vectors exist.  Tables give for each vector, and each possible block of
``BLOCK`` turns before it, the vector in front of the block; long conversations
are thus gone through backward, a block at a time.  Then each block is expanded
once more from its end, and the edits are read off forward, so that of equally
cheap ones those that come first in the alphabet are found.
"""

from __future__ import annotations

import functools
import hashlib
import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from stumpline.llm.tables import small_batches, stored
from stumpline.operators.lookups import small_lookup

#: Turns that one step through the tables takes.
BLOCK = 4
RENAME, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
SPACES = " \t\n\x0b\f\r"

#: What came last: nothing, the system, the user, the assistant; and where each next role leads to.
NEXT = [{"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2}]
#: A turn's role (o: any other) and state (w: whole, t: truncated, x: must go).
SYMBOLS = [r + s for s in "wtx" for r in "suao"]
ROLES = {"u": "user", "a": "assistant"}


def _written(state: int) -> str:
    """The one role that a changed or inserted turn can have."""
    return "a" if "a" in NEXT[state] else "u"


def _with_inserts(costs: list[float]) -> list[float]:
    for _ in costs:
        costs = [min(c, INSERT + costs[NEXT[q][_written(q)]]) for q, c in enumerate(costs)]
    return costs


def _edits(symbol: str, state: int) -> Iterator[tuple[str, int, int]]:
    """Possible edits of a turn in alphabetical order, each with its cost and the state that follows."""
    yield "D", DELETE, state
    if symbol[1] != "x":
        flaw = TRUNCATED if symbol[1] == "t" else 0
        if symbol[0] in NEXT[state]:
            yield "K", flaw, NEXT[state][symbol[0]]
        yield "R", flaw + RENAME, NEXT[state][_written(state)]


@functools.cache
def tables() -> dict:
    """All normalised cost vectors, the steps between them by turn and by block, and the edits that they imply."""
    end = tuple(_with_inserts([0.0, np.inf, np.inf, 0.0]))
    vectors, steps, costs, choices = {end: 0}, [], [], []
    for after in vectors_of(vectors):
        steps.append([]), costs.append([]), choices.append([])
        for symbol in SYMBOLS:
            plain = [min(c + after[q] for _, c, q in _edits(symbol, state)) for state in range(4)]
            before = _with_inserts(plain)
            least = min(before)
            steps[-1].append(vectors.setdefault(tuple(c - least for c in before), len(vectors)))
            costs[-1].append(least)
            row = []
            for state in range(4):
                options = [(e, c, q, c + after[q]) for e, c, q in _edits(symbol, state)]
                q = NEXT[state][_written(state)]
                options.append(("I", INSERT, q, INSERT + before[q]))
                row.append(min(o[:3] for o in options if o[3] == before[state]))
            choices[-1].append(row)
    steps = np.array(steps)
    blocks = np.arange(len(vectors))[:, None]
    for _ in range(BLOCK):  # from the end of a block, whose last turn becomes the highest digit of its number
        blocks = steps[blocks].reshape(len(vectors), -1)
    return {"vectors": list(vectors), "steps": steps, "blocks": blocks, "choices": choices}


def vectors_of(known: dict) -> Iterator[tuple]:
    """The keys of a dictionary that grows while they are read."""
    for i in itertools.count():
        if i == len(known):
            return
        yield next(itertools.islice(known, i, None))


def cheapest_edits(symbols: np.ndarray) -> Iterator[tuple[str, int, int, int]]:
    """Edit, cost, state after it and number of turns used up, for turns given as places in :data:`SYMBOLS`."""
    t = tables()
    head = len(symbols) % BLOCK
    whole = symbols[head:].reshape(-1, BLOCK)
    keys = whole @ len(SYMBOLS) ** np.arange(BLOCK)
    after = np.zeros(len(whole) + 1, np.int64)
    for b in range(len(whole) - 1, -1, -1):
        after[b] = t["blocks"][after[b + 1], keys[b]]
    state = 0
    starts = [0, *range(head, len(symbols), BLOCK)] if head else range(0, len(symbols), BLOCK)
    for k, start in enumerate(starts):
        stop = head if head and k == 0 else start + BLOCK
        at, inner = after[k if head else k + 1], []
        for i in range(stop - 1, start - 1, -1):
            inner.append(at)
            at = t["steps"][at, symbols[i]]
        for i in range(start, stop):
            choice = t["choices"][inner.pop()][symbols[i]]
            edit = "I"
            while edit == "I":
                edit, cost, state = choice[state]
                yield edit, cost, state, i + (edit != "I")
    while state in (1, 2):
        state = NEXT[state][_written(state)]
        yield "I", INSERT, state, len(symbols)


_EDITS = pa.schema([("conversation", pa.int64()), ("step", pa.int64()), ("edit", pa.string()), ("cost", pa.int64()),
                    ("new_role", pa.string()), ("illegal", pa.bool_()), ("place", pa.int64())])


def _edit_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each edit of each conversation; ``illegal`` marks turns whose role can't follow the one before."""
    number = {s: i for i, s in enumerate(SYMBOLS)}
    legal = np.array([[a[0] + b[0] in ("su", "ua", "au") for b in SYMBOLS] for a in SYMBOLS])
    rows = []
    for batch in batches:
        for conversation in batch.to_pylist():
            pieces = conversation["pieces"]
            symbols = np.concatenate([[number[p["codes"][i : i + 2]] for i in range(0, len(p["codes"]), 2)] for p in pieces])
            places = np.concatenate([p["first"] + np.arange(len(p["codes"]) // 2) for p in pieces])
            illegal = np.concatenate([[False], ~legal[symbols[:-1], symbols[1:]]])
            for step, (edit, cost, state, used) in enumerate(cheapest_edits(symbols)):
                own = edit != "I"
                role = None if edit in "DK" else ROLES["a" if state == 3 else "u"]
                rows.append((conversation["conversation"], step, edit, cost, role, bool(own and illegal[used - 1]), int(places[used - 1]) if own else None))
                if len(rows) == 20_000:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), _EDITS)], schema=_EDITS)
                    rows = []
    if rows:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), _EDITS)], schema=_EDITS)


def _marked(turns: DataFrame) -> DataFrame:
    """Turns in order, each with its place and its first fault."""
    text, role = F.coalesce("text", F.lit(" ")), F.coalesce("role", F.lit(" "))
    rows = turns.select(F.col("conv_id").cast("long").alias("conversation"), F.col("turn").cast("long").alias("turn"), role.alias("role"), text.alias("text"))
    parts = int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = stored(rows.repartitionByRange(parts, "conversation", "turn", "role", F.substring("text", 1, 24))
                    .sortWithinPartitions("conversation", "turn", "role", "text")
                    .select(F.monotonically_increasing_id().alias("place"), "*"), "ordered-turns")
    trimmed = F.rtrim(F.col("text"), F.lit(SPACES))
    said = F.sha2(F.concat_ws("\n", F.col("conversation").cast("string"), F.length("role").cast("string"), "role", "text"), 256)
    checked = placed.select("*", (trimmed == "").alias("blank"), said.alias("said"),
                            F.right(trimmed, F.lit(1)).isin(".", "!", "?").alias("ended"))
    # Few things are said twice: find their first places by a grouping that carries digests only.
    again = small_lookup(checked.where("not blank").groupBy("said").agg(F.min("place").alias("first"), F.count("*").alias("n"))
                         .where("n > 1").select("said", "first"))
    fault = (F.when(F.col("blank"), "blank").when(F.col("place") > F.col("first"), "duplicate").when(~F.col("ended"), "truncated"))
    return checked.join(again, "said", "left").select("place", "conversation", "turn", "role", "text", fault.alias("fault"))


def repaired_turns(turns: DataFrame) -> DataFrame:
    """The edits that repair each conversation, and the turns that they leave.

    ``turns`` has ``conv_id, turn, role, text``; turns are ordered by number,
    nulls first, then by role and text, and null roles and texts count as one
    space.  Returns ``conversation, step, edit, cost, turn, role, text, fault,
    illegal``, sorted by conversation and step and with each conversation whole
    in one partition: ``edit`` is ``K`` (keep), ``R`` (change the role), ``D`` (delete) or
    ``I`` (insert); role and text are those after the edit (of a deleted turn,
    those before it).
    """
    small_batches(turns.sparkSession)
    marked = stored(_marked(turns), "marked-turns")
    initial = F.left("role", F.lit(1))
    code = F.concat(F.when(initial.isin("s", "u", "a"), initial).otherwise("o"),
                    F.when(F.col("fault").isNull(), "w").when(F.col("fault") == "truncated", "t").otherwise("x"))
    # Two letters a turn, gathered by partition first: a conversation's codes take less room than its edits.
    pieces = (marked.groupBy("conversation", F.shiftright("place", 33).alias("part"))
              .agg(F.min("place").alias("first"), F.array_sort(F.collect_list(F.struct("place", code.alias("code")))).alias("codes"))
              .select("conversation", F.struct("first", F.array_join(F.col("codes.code"), "").alias("codes")).alias("piece")))
    edits = stored(pieces.groupBy("conversation").agg(F.array_sort(F.collect_list("piece")).alias("pieces"))
                   .mapInArrow(_edit_rows, "conversation long, step long, edit string, cost long, new_role string, illegal boolean, place long"), "edits")
    own = small_lookup(edits.where("place is not null").select("place", "step", "edit", "cost", "new_role", "illegal"))
    columns = ["conversation", "step", "edit", "cost", "turn", "role", "text", "fault", "illegal"]
    changed = marked.join(own, "place").withColumn("role", F.coalesce("new_role", "role")).select(*columns)
    inserted = edits.where("place is null").select("conversation", "step", "edit", "cost", F.lit(None).cast("long").alias("turn"),
                                                   F.col("new_role").alias("role"), F.lit("").alias("text"), F.lit(None).cast("string").alias("fault"), "illegal")
    return changed.unionByName(inserted).repartition("conversation").sortWithinPartitions("conversation", "step")


_REPORT = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string")


def _summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each conversation of sorted edits; its texts pass by and are not kept."""
    names = [c.split()[0] for c in _REPORT.split(", ")]
    now = None

    def row():
        gaps = now["turns"][-1] - now["turns"][0] + 1 - now["distinct"] if now["turns"] else 0
        return pa.RecordBatch.from_pylist([{**now["sums"], "conv_id": now["id"], "gaps": gaps, "audit": now["audit"].decode(), "repaired_sha256": now["digest"].hexdigest()}],
                                          pa.schema([(n, pa.string() if n in ("audit", "repaired_sha256") else pa.int64()) for n in names]))

    for batch in batches:
        for edit in batch.to_pylist():
            if now is None or now["id"] != edit["conversation"]:
                if now:
                    yield row()
                now = {"id": edit["conversation"], "turns": [], "distinct": 0, "audit": bytearray(), "digest": hashlib.sha256(), "rows": 0,
                       "sums": dict.fromkeys(("blank", "duplicate", "truncated", "illegal", "cost"), 0)}
            if edit["turn"] is not None and edit["turn"] not in now["turns"][-1:]:
                now["turns"], now["distinct"] = [*now["turns"][:1], edit["turn"]], now["distinct"] + 1
            if edit["fault"]:
                now["sums"][edit["fault"]] += 1
            now["sums"]["illegal"] += edit["illegal"]
            now["sums"]["cost"] += edit["cost"]
            now["audit"] += edit["edit"].encode()
            if edit["edit"] != "D":
                now["digest"].update(f"{chr(10) * bool(now['rows'])}{edit['role']}:{edit['text']}".encode())
                now["rows"] += 1
    if now:
        yield row()


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """For each ``conv_id`` of ``conversations``, its faults and how they are repaired.

    ``gaps`` counts missing turn numbers; ``blank``, ``duplicate`` and
    ``truncated`` count turns by their first fault, ``illegal`` neighbours whose
    roles don't fit; ``cost`` and ``audit`` tell the cheapest edits,
    ``repaired_sha256`` is the digest of the repaired ``role:text`` lines.  A
    conversation without turns has zeros and empty text.
    """
    found = repaired_turns(turns).mapInArrow(_summaries, _REPORT).withColumnRenamed("conv_id", "found")
    ids = conversations.select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
    joined = ids.join(found, F.col("conv_id").eqNullSafe(F.col("found")), "left")
    numbers = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    return joined.select("conv_id", *[F.coalesce(c, F.lit(0)).alias(c) for c in numbers], F.coalesce("audit", F.lit("")).alias("audit"),
                         F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))
