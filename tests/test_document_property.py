"""Property test: JVM-side document validity agrees with Python's strict JSON reading."""

from __future__ import annotations

import json

from hypothesis import HealthCheck, given, settings, strategies as st

from pyspark.sql import functions as F

from stumpline.sources import documents

keys = st.text(alphabet="abcé\"\\ ", min_size=0, max_size=3)
scalars = st.none() | st.booleans() | st.integers(-10**6, 10**6) | st.text(alphabet="xyé\"\\ ", max_size=4)
values = st.recursive(scalars, lambda inner: st.lists(inner, max_size=3) |
                      st.dictionaries(keys, inner, max_size=3), max_leaves=8)


def _dup_key(text: str) -> str:
    # Made-up corruption: repeat the first member of the outermost object.
    if text.startswith("{") and len(text) > 2:
        body = text[1:-1]
        first = body.split(",", 1)[0]
        return "{" + first + "," + body + "}"
    return text


corruptions = st.sampled_from(["none", "truncate", "twice", "wrap_list", "dup_key", "trail_close", "spaces"])


def _variant(value, how: str) -> str:
    text = json.dumps(value, ensure_ascii=False)
    return {
        "none": text,
        "truncate": text[: max(0, len(text) - 1)],
        "twice": text + " " + text,
        "wrap_list": "[" + text + "]",
        "dup_key": _dup_key(text),
        "trail_close": text + "]",
        "spaces": "\n " + text + " \t",
    }[how]


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(values, corruptions), min_size=1, max_size=40))
def test_parse_document_agrees_with_python(spark, cases):
    texts = [_variant(v, how) for v, how in cases]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    want = [documents.classify_text(t) is None for t in texts]
    got = [r.ok for r in df.select(documents.parse_document("t").isNotNull().alias("ok")).collect()]
    assert got == want
    both = documents.parse_documents(df.withColumn("i", F.monotonically_increasing_id()), "t", "doc")
    assert [r.doc is not None for r in both.orderBy("i").collect()] == want
