"""Groups of equal vectors, and texts ruled out before a shuffle.  All rows are made up."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from stumpline.llm import embeddings, near_dedup


def test_links_of_many_equal_vectors(spark):
    draw = np.random.default_rng(6)
    a, b, c = draw.standard_normal((3, 16))
    near = a + 0.05 * draw.standard_normal(16)  # linked with a only
    rows = [(i, a.tolist()) for i in range(100, 3100)] + [(7, near.tolist()), (8, b.tolist()), (9, c.tolist()), (10, (2 * c).tolist())]
    found = {r.id: (r.n_links, r.component) for r in embeddings.embedding_links(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    assert found[7] == (3000, 7) and found[8] == (0, 8) and found[9] == found[10] == (1, 9)
    assert {found[i] for i in range(100, 3100)} == {(3000, 7)}
    none = spark.createDataFrame([], "vec_id long, embedding array<double>")
    assert embeddings.embedding_links(none).count() == 0


def test_planted_links_are_found(spark):
    draw = np.random.default_rng(9)
    x = draw.standard_normal((3000, 32))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    side = draw.standard_normal((600, 32))
    side -= (side * x[:600]).sum(axis=1, keepdims=True) * x[:600]
    side /= np.linalg.norm(side, axis=1, keepdims=True)
    planted = 0.955 * x[:600] + np.sqrt(1 - 0.955**2) * side
    rows = [(i, v.tolist()) for i, v in enumerate(np.concatenate([x, planted]))]
    found = {r.id: r.component for r in embeddings.embedding_links(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    assert sum(found[3000 + i] == found[i] for i in range(600)) >= 599


def test_no_wanted_text_is_ruled_out(spark):
    rows = spark.range(20_000).withColumn("text", F.lit("x"))
    wanted = spark.range(0, 20_000, 50)
    left = {r.id for r in near_dedup._likely(rows, wanted).collect()}
    assert left >= {r.id for r in wanted.collect()} and len(left) < 500
    assert near_dedup._likely(rows, wanted.limit(0)).count() == 0
