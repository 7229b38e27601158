"""Duplicates among very many copies.  All texts are made up."""

from __future__ import annotations

import pyarrow as pa

from stumpline.llm import exact_dedup


def test_copies_are_counted_and_not_kept():
    # Sorted rows as a task gets them: two texts of one length and start, the first with very many copies.
    text = "copied text of one length " * 400
    n, held, most = 300, exact_dedup._Neighbours(["c0"], first_only=True), 0

    def batches():
        nonlocal most
        for k in range(40):
            ids = list(range(40 * n - k * n, 40 * n - k * n - n, -1))
            yield pa.RecordBatch.from_pydict({"c0": [text] * n, "_id": ids, "_head": [text[:24]] * n, "_length": [len(text)] * n, "_text": [text.encode()] * n})
            most = max(most, sum(b.num_rows for b in held.held))
        yield pa.RecordBatch.from_pydict({"c0": ["z" + text[1:]], "_id": [5], "_head": [text[:24]], "_length": [len(text)], "_text": [b"z" + text[1:].encode()]})

    found = [r for b in held(batches()) for r in b.to_pylist()]
    assert [(r["_own"], r["_keep"], r["_size"], r["_first"]) for r in found] == [(40 * n, 40 * n, 40 * n, True), (5, 5, 1, True)]
    assert most == 1


def test_one_whole_row_stays_of_each_text(spark):
    rows = [(i, "Same Text" if i % 3 else f"other {i % 5}", i % 7) for i in range(500)] + [(None, "same text", 0), (None, None, 1), (499, "SAME TEXT", 2)]
    table = spark.createDataFrame(rows, "doc_id long, text string, _keep long")
    kept = exact_dedup.without_duplicates(table)
    assert kept.columns == table.columns
    best = {}
    for i, text, _ in rows:
        best.setdefault((text or "").lower(), []).append(i)
    assert sorted(str(r.doc_id) for r in kept.collect()) == sorted(str(max((i for i in ids if i is not None), default=None)) for ids in best.values())
