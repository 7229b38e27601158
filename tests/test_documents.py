"""Document jobs against plain-Python versions over the stored landed files."""

from __future__ import annotations

import json
from collections import Counter

import pytest
from pyspark.sql import functions as F

from stumpline import jobs
from stumpline.plans import staging
from stumpline.sources import documents, landing, tables
from tests import brute

SCALES = ["sf0.001", "sf0.01", "odd"]


def _landed(spark, folder):
    return [(r.filename, r.raw_file, r.landed_at) for r in tables.read_landed(spark, folder).collect()]


def _defaults(spark, folder):
    return {r.match_type: (r.start_over, r.end_over)
            for r in tables.read_table(spark, folder, "powerplay_defaults").collect()}


@pytest.mark.parametrize("scale", SCALES)
def test_raw_bulk_load_keeps_earliest_valid_document(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    want = brute.documents(_landed(spark, folder))
    got = jobs.raw_bulk_load(spark, folder).select("filename", F.to_json("raw_file").alias("doc")).collect()
    assert sorted(r.filename for r in got) == sorted(want)
    for r in got:
        assert json.loads(r.doc) == json.loads(json.dumps(want[r.filename], default=float))


def test_bulk_load_twice_adds_nothing(spark, data_root, tmp_path):
    folder = f"{data_root}/odd"
    landed = tables.read_landed(spark, folder)
    raw_path = str(tmp_path / "raw")
    first = documents.bulk_load_raw(landed, raw_path)
    second = documents.bulk_load_raw(landed, raw_path)
    assert second["loaded"] == 0
    assert first["malformed"] > 0 and second["malformed"] == first["malformed"]
    names = [r.filename for r in documents.read_raw(spark, raw_path).collect()]
    assert len(names) == len(set(names)) == first["loaded"]


@pytest.mark.parametrize("scale", SCALES)
def test_quarantine_reasons(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    want = {}
    for name, raw, at in _landed(spark, folder):
        reason = brute.classify_text(raw)
        if reason:
            want[(name, at)] = reason
    got = {(r.filename, r.landed_at): r.reason for r in jobs.quarantine_bad_documents(spark, folder).collect()}
    assert got == want


def test_quarantine_law(spark, data_root):
    folder = f"{data_root}/odd"
    landed = _landed(spark, folder)
    firsts = brute.first_landings(landed)
    bad = {(r.filename, r.landed_at) for r in jobs.quarantine_bad_documents(spark, folder).collect()}
    loaded = {r.filename for r in jobs.raw_bulk_load(spark, folder).select("filename").collect()}
    for name, (at, _) in firsts.items():
        assert (name in loaded) == ((name, at) not in bad)


def test_classify_text_reasons():
    # Made-up texts for each reason.
    assert brute.classify_text("") == "empty"
    assert brute.classify_text(" \n\t") == "empty"
    assert brute.classify_text('{"a": 1') == "invalid_json"
    assert brute.classify_text('{"a": 1} {"b": 2}') == "invalid_json"
    assert brute.classify_text('{"a": 1}]') == "invalid_json"
    assert brute.classify_text('[{"a": 1}]') == "not_object"
    assert brute.classify_text('{"a": {"b": 1, "b": 2}}') == "repeated_key"
    assert brute.classify_text('{"a": [1, 2]}') is None


def test_parse_document_matches_classifier(spark):
    # Made-up texts, including ones that close a wrapper early.
    texts = ["", "  ", '{"a":1}', ' {"a":1} ', '{"a":1} {"b":2}', '{"a":1}}', '{"a":1}],[2', '{}],["x"',
             '{"a":1}, 0]', '[{"a":1}]', '{"a":1,"a":2}', '{"x":{"a":1,"a":2}}', "1", "null", '"s"',
             '{"a":[1,{"b":null}],"c":"é"}', '{"a":1', '{"a":NaN}']
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = {r.t: r.ok for r in df.select("t", documents.parse_document("t").isNotNull().alias("ok")).collect()}
    for t in texts:
        assert got[t] == (brute.classify_text(t) is None), t


@pytest.mark.parametrize("scale", SCALES)
def test_manifest_and_records_per_file(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    landed = _landed(spark, folder)
    latest = {}
    for name, raw, at in set(landed):
        size = len(raw.encode("utf-8"))
        if name not in latest or (at, size) > latest[name]:
            latest[name] = (at, size)
    got = {r.filename: (r.modified, r.size) for r in jobs.stage_manifest(spark, folder).collect()}
    assert got == latest
    counts = Counter(name for name, _, _ in landed)
    rows = jobs.records_per_file(spark, folder).collect()
    assert [r.filename for r in rows] == sorted(counts, key=lambda s: s.encode("utf-8"))
    assert {r.filename: r.record_count for r in rows} == dict(counts)


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("rules", staging.RULES)
def test_staging_matches_plain_python(spark, data_root, scale, rules):
    folder = f"{data_root}/{scale}"
    batch = rules == staging.BATCH
    docs = brute.documents(_landed(spark, folder), json_only=not batch)
    raw = documents.documents_of(tables.read_landed(spark, folder), json_names_only=not batch)
    defaults_df = tables.read_table(spark, folder, "powerplay_defaults")

    got_teams = {tuple(r) for r in staging.stage_teams(raw, rules).collect()}
    assert got_teams == brute.stage_teams(docs, batch)
    got_players = staging.stage_players(raw, rules).collect()
    assert len(got_players) == len(brute.stage_players(docs, batch))
    assert {tuple(r) for r in got_players} == brute.stage_players(docs, batch)
    got_matches = {tuple(r) for r in staging.stage_match_info(raw, rules).collect()}
    assert got_matches == brute.stage_match_info(docs, batch)
    got_dels = Counter(tuple(r) for r in staging.stage_deliveries(raw, defaults_df, rules).collect())
    assert got_dels == Counter(brute.stage_deliveries(docs, _defaults(spark, folder), batch))


def test_ingest_backlog_counts(spark, data_root):
    folder = f"{data_root}/odd"
    landed = _landed(spark, folder)
    considered = {n for n, _, _ in landed if n.endswith(".json")}
    loaded = set(brute.documents(landed, json_only=True))
    row = jobs.ingest_backlog(spark, folder).first()
    assert row.loaded_files == len(loaded)
    assert row.pending_files == len(considered - loaded)


def test_landing_folder_reader(spark, tmp_path):
    # Made-up files: names with a space, a plus sign and a sub-folder.
    root = tmp_path / "landing"
    (root / "matches" / "late arrivals").mkdir(parents=True)
    (root / "matches" / "a+b.json").write_text('{"info": {"teams": ["X", "Y"]}}')
    (root / "matches" / "late arrivals" / "c d.json").write_text('{"info": {}}')
    (root / "matches" / "broken.json").write_text('{"info": ')
    landed = landing.read_landing_folder(spark, str(root))
    names = sorted(r.filename for r in landed.collect())
    assert names == ["matches/a+b.json", "matches/broken.json", "matches/late arrivals/c d.json"]
    docs = documents.documents_of(landed)
    assert sorted(r.filename for r in docs.collect()) == ["matches/a+b.json", "matches/late arrivals/c d.json"]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_inspect_match_info(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    want = {name: doc.get("info") for name, doc in brute.documents(_landed(spark, folder)).items()}
    got = {r.filename: r.match_info for r in jobs.inspect_match_info(spark, folder).collect()}
    assert set(got) == set(want)
    for name, text in got.items():
        expected = want[name]
        assert (None if text is None else json.loads(text)) == \
            (None if expected is None else json.loads(json.dumps(expected, default=float)))


def test_stream_ingest_equals_batch_rule(spark, data_root):
    folder = f"{data_root}/sf0.01"
    got = {r.filename for r in jobs.raw_stream_ingest(spark, folder).select("filename").collect()}
    assert got == set(brute.documents(_landed(spark, folder), json_only=True))
    fed = [r.filename for r in jobs.raw_change_feed(spark, folder).select("filename").collect()]
    assert sorted(fed) == sorted(got)
