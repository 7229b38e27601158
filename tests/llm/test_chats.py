"""Chat formatting and repair against plain Python.  All chat turns, also the damaged ones, are made up for these tests."""

from __future__ import annotations

import functools
import hashlib
import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from stumpline.llm import chat, repair

LOG = "conversation long, message long, seq long, kind string, role string, text string"
TURNS = "conv_id long, turn long, role string, text string, place string"
SPACES = " \t\n\x0b\f\r"


def test_events_fold_into_final_messages(spark):
    log = [(1, 1, 0, "message", "user", "Helo"), (1, 1, 1, "edit", None, "Hello"), (1, 2, 2, "message", "assistant", ""),
           (1, 2, 3, "delta", None, "dra"), (1, 2, 4, "regenerate", None, ""), (1, 2, 6, "delta", None, "you"), (1, 2, 5, "delta", None, "Hi "),
           (1, 1, 7, "delta", None, "!"), (2, 1, 0, "delta", None, "late "), (2, 1, 1, "delta", "user", None), (2, 2, 2, "message", "tool", None)]
    found = chat.final_messages(spark.createDataFrame(log, LOG).withColumn("events", F.lit(1))).orderBy("conversation", "place").collect()
    assert [(r.conversation, r.role, r.text) for r in found] == [
        (1, "user", "Hello!"), (1, "assistant", "Hi you"), (2, "user", "late "), (2, "tool", "")]
    assert chat.format_report(spark.createDataFrame([], LOG)).count() == 0


def test_formatted_chats_read_back_exactly(spark):
    marks = ["<|im_start|>", "<|im_end|>", "</s>", "<s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>", "<\\/s>", "[\\\\INST]", "<", "\\", "|im_end|>", "\n", "%0A", "ä", " "]
    draw = random.Random(3)
    texts = ["", *marks, *("".join(draw.choices(marks, k=9)) for _ in range(200)), "long " * 40_000]
    roles = itertools.cycle(["user", "assistant", "system", "", "a\nb%25", "<|im_end|>", "assistant"])
    turns = [(i // 5, i, role, text) for i, (role, text) in enumerate(zip(roles, texts))]
    out = chat.rendered(spark.createDataFrame(turns, "conversation long, place long, role string, text string"))
    text = chat.training_text(F.col("segments"))
    for row in out.select("conversation", text.alias("text"), chat.turns_of(text).alias("turns"), "segments").collect():
        own = [t for t in turns if t[0] == row.conversation]
        assert [tuple(t) for t in row.turns] == [t[2:] for t in own]
        assert row.text.count("<|im_start|>") == row.text.count("<|im_end|>") == len(own)
        assert "</s>" not in row.text and "[INST]" not in row.text
        assert sum(s.loss for s in row.segments) == sum(t[2] == "assistant" for t in own)


def cheapest(turns):
    """Repairs one conversation by trying every edit: cost, edits and the repaired lines."""
    turns = sorted(turns, key=lambda t: (t[0] is not None, t[0] or 0, t[1].encode(), t[2].encode()))
    follows = {"": "su", "s": "u", "u": "a", "a": "u"}
    flaw, seen = [], set()
    for _, role, text in turns:
        end = text.rstrip(SPACES)[-1:]
        flaw.append(None if not end or (role, text) in seen else 0 if end in ".!?" else 5)
        seen.add((role, text))

    @functools.cache
    def rest(i, last, inserts=0):
        options = [(0, "", ())] if i == len(turns) and last in ("", "a") else []

        def add(cost, edit, lines, after):
            options.append((cost + after[0], edit + after[1], lines + after[2]))

        if i < len(turns):
            _, role, text = turns[i]
            add(2, "D", (), rest(i + 1, last))
            if flaw[i] is not None:
                if role and role[0] in follows[last]:
                    add(flaw[i], "K", (f"{role}:{text}",), rest(i + 1, role[0]))
                for new in ("user", "assistant"):
                    if new[0] in follows[last]:
                        add(flaw[i] + 1, "R", (f"{new}:{text}",), rest(i + 1, new[0]))
        if inserts < 3:
            new = "assistant" if last == "u" else "user"
            add(5, "I", (f"{new}:",), rest(i, new[0], inserts + 1))
        return min(options, default=(10**9, "", ()))

    return rest(0, "")


@pytest.fixture(scope="module")
def damaged():
    draw = random.Random(8)
    texts = ["One.", "Two?", "Three", "", " \n", "Four! ", "Five", "Ümlaut."]
    turns = [(c, draw.choice([None, *range(9)]), draw.choice(["user", "assistant", "user", "assistant", "system", "tool", " "]), draw.choice(texts))
             for c in range(150) for _ in range(draw.randint(1, 11))]
    return turns + [(500, i, "user" if i % 2 else "assistant", f"{i}.") for i in range(3000)] + [(501, 1, "assistant", "Same.")] * 50


def test_repairs_are_the_cheapest(spark, damaged):
    frame = spark.createDataFrame([(*t, "x") for t in damaged], TURNS)
    found = {r.conv_id: r for r in repair.repair_report(frame, frame.union(spark.createDataFrame([(999, 0, "", "", "")], TURNS))).collect()}
    assert found[999].asDict() == {"conv_id": 999, "audit": "", "repaired_sha256": hashlib.sha256(b"").hexdigest(),
                                   **dict.fromkeys(["gaps", "blank", "duplicate", "truncated", "illegal", "cost"], 0)}
    for c in range(150):
        cost, audit, lines = cheapest([t[1:] for t in damaged if t[0] == c])
        assert (found[c].cost, found[c].audit, found[c].repaired_sha256) == (cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest())
    # A leading answer without a question goes, and so does the last question.
    assert (found[500].audit, found[500].cost) == ("D" + "K" * 2998 + "D", 4)
    assert (found[501].duplicate, found[501].audit, found[501].gaps) == (49, "D" * 50, 0)


def test_null_roles_and_texts_count_as_a_space(spark):
    frame = spark.createDataFrame([(1, None, None, None, None), (1, 3, "user", "Hi.", None), (1, 5, "assistant", "Yes.", None)], TURNS)
    row = repair.repair_report(frame, frame).first()
    assert (row.blank, row.gaps, row.illegal, row.audit) == (1, 1, 1, "DKK")
    assert repair.repair_report(frame.limit(0), frame.limit(0)).count() == 0


def test_block_tables_agree_with_single_steps():
    t, draw = repair.tables(), np.random.default_rng(1)
    for symbols in draw.integers(0, len(repair.SYMBOLS), (200, repair.BLOCK)):
        at = start = int(draw.integers(len(t["vectors"])))
        for s in symbols[::-1]:
            at = t["steps"][at, s]
        assert t["blocks"][start, symbols @ len(repair.SYMBOLS) ** np.arange(repair.BLOCK)] == at
