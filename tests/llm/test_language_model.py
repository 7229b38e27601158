"""Language-model scores against plain Python.  All texts are made up."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from stumpline.llm import lm

END, START = "</end>", "<start>"


def tokens(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in re.findall(r"[^\x20\x09-\x0D]+", text or "")] + [END]


def pairs(text):
    found = tokens(text)
    return list(zip([START, *found], found))


def scores(spark, rows, learn=lambda key: key % 5 != 0):
    docs = spark.createDataFrame([(k, t, learn(k)) for k, t in rows], "doc_id long, text string, train boolean")
    return {r.id: r for r in lm.score_texts(docs, F.col("train")).collect()}


@pytest.fixture(scope="module")
def prose():
    draw = random.Random(8)
    pool = ["".join(draw.choices("abcdeioust", k=draw.randint(2, 8))) for _ in range(300)]
    follow = {w: draw.choices(pool, k=4) for w in pool}
    out = []
    for key in range(250):
        text = [draw.choice(pool)]
        while len(text) < 60:
            text.append(draw.choice(follow[text[-1]]) if draw.random() < 0.8 else draw.choice(pool))
        out.append((key, " ".join(text)))
    return out + [(1000, None), (1001, ""), (1002, "Never SEEN Before\n\n"), (1003, "x " * 3000), (1005, "x x brandnew")]


def test_counts_and_base_score(spark, prose):
    found = scores(spark, prose)
    seen = Counter(w for k, t in prose if k % 5 for w in tokens(t))
    total = sum(seen.values())
    for key, text in prose:
        row, base = found[key], sum(math.log10((seen[w] + 1) / (total + len(seen) + 1)) for w in tokens(text))
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(tokens(text)), sum(w in seen for w in tokens(text)), total)
        assert row.base_score == pytest.approx(base, rel=1e-5)


def test_probabilities_where_seatings_leave_no_choice(spark):
    """Where no word follows another, or its ending, twice, each customer has a table of its own and scores have a closed form."""
    draw, words, used, rows = random.Random(1), [f"{c}{c}{c}" for c in "abcdefghijklmnopqrstuvwxyz"], set(), []
    while len(rows) < 8:
        text = " ".join(draw.sample(words, 5))
        if not used & set(pairs(text)):
            used |= set(pairs(text))
            rows.append((5 * len(rows) + 1, text))
    new = [(0, " ".join(words[:6])), (5, "unheard of"), (10, ""), (15, rows[0][1])]
    found = scores(spark, rows + new)

    follows, precedes = Counter(a for a, _ in used), Counter(b for _, b in used)
    discount = lambda counts: min(max((n := Counter(counts))[1] / max(n[1] + 2 * n[2], 1), 0.1), 0.95)
    top, low = discount(precedes.values()), discount([1] * len(used))

    def chance(before, word):
        seen = (before, word) in used
        p = (precedes[word] - top if word in precedes else 1 + top * len(precedes)) / (1 + len(used))
        for _ in range(2):  # the ending's restaurant, then the word's own; their customers are the same here
            p = (seen * (1 - low) + (1 + low * follows[before]) * p) / (1 + follows[before])
        return p

    for key, text in rows + new:
        assert found[key].score == pytest.approx(sum(math.log10(chance(*pair)) for pair in pairs(text)), rel=1e-5)


def test_new_texts_score_better_than_with_discounted_bigrams(spark, prose):
    """The words before must count in full: the model is held against bigrams with absolute discounting."""
    found = scores(spark, prose)
    seen = Counter(pair for k, t in prose if k % 5 for pair in pairs(t))
    single, before, kinds = Counter(), Counter(), Counter()
    for (a, b), n in seen.items():
        single[b] += n
        before[a] += n
        kinds[a] += 1
    total = sum(single.values())

    def chance(a, b):
        base = (single[b] - 0.75 if b in single else 0.75 * len(single)) / total
        return (max(seen[a, b] - 0.75, 0) + 0.75 * kinds[a] * base) / before[a] if a in before else base

    new = [(k, t) for k, t in prose if k % 5 == 0 and k < 1000]
    assert sum(found[k].score for k, _ in new) > sum(math.log10(chance(*p)) for _, t in new for p in pairs(t))


def test_scores_do_not_depend_on_partitions(spark, prose):
    setting = "spark.sql.shuffle.partitions"
    before, found = spark.conf.get(setting), []
    try:
        for n in (3, 5):
            spark.conf.set(setting, n)
            found.append(scores(spark, prose))
    finally:
        spark.conf.set(setting, before)
    assert all(found[0][k].score == pytest.approx(found[1][k].score, rel=1e-5) for k, _ in prose)


def test_poisson_numbers():
    keys = np.arange(100_000, dtype=np.uint64)
    for mean in (0.0, 0.3, 7.0, 400.0):
        found = lm._poisson(np.full(len(keys), mean), keys)
        assert found.mean() == pytest.approx(mean, rel=0.02) and found.var() == pytest.approx(mean, rel=0.03)
