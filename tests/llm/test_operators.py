"""Operators on small rows against brute force, exact round trips and odd input.  All texts are made up."""

from __future__ import annotations

import gzip
import hashlib
import itertools
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from stumpline.llm import embeddings, exact_dedup, language, lm, mixing, near_dedup, segmentation, sharding, texts, toxicity, warc
from stumpline.llm.components import connected_components
from stumpline.llm.lattice import Vocabulary, forward

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(4)
    pool = ["".join(draw.choices("abcdeiou", k=draw.randint(1, 7))) for _ in range(400)]
    out = []
    for i in range(60):
        words = draw.choices(pool, k=draw.randint(30, 90))
        out.append((3 * i, " ".join(words), "en", f"s{i % 4}", 1))
        if i % 4 == 0:
            out.append((3 * i + 1, " ".join(words).upper(), "en", "s0", 1))
        if i % 5 == 0:
            out.append((3 * i + 2, " ".join([*words, "more"]), None, None, None))
    odd = [(900, None, "en", None, None), (901, "", None, "", 0), (902, " \t\n", "en", "s1", 3), (903, "Äß ▁ \x0b x\n\n  y ", "de", "s1", 9),
           (904, "one", "en", "s2", 3), (905, "abc " * 30_000, "en", "s2", 120_000), (906, "a" * 3000, None, "s2", 3000), (None, "no id", "en", "s3", 5),
           out[0], out[0], (None, None, None, None, None)]
    return out + odd


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(10, 40)] + [(100, i) for i in range(101, 160)] + [(5, 5), (7, None)]
    found = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert found == {i: 10 for i in range(10, 41)} | {i: 100 for i in range(100, 160)}


def test_exact_duplicates(docs, rows, empty):
    found = exact_dedup.mark_duplicates(docs).collect()
    groups = {}
    for r in rows:
        groups.setdefault(hashlib.sha256(lower(r[1]).encode()).hexdigest(), []).append(r[0])
    assert sorted((str(r.id), str(r.keep_id), r.group_size, r.text_sha256) for r in found) == sorted(
        (str(i), str(max((x for x in ids if x is not None), default=None)), len(ids), sha) for sha, ids in groups.items() for i in ids)
    assert sum(r.kept for r in found) == len(groups)
    assert exact_dedup.mark_duplicates(empty).count() == 0


def test_near_duplicates_agree_with_all_pairs(docs, rows, empty):
    def shingles(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
        return {tuple(words[i : i + 3]) for i in range(max(1, len(words) - 2))} if words else set()

    sets = {r[0]: shingles(r[1]) for r in rows if r[0] is not None}
    root = {i: i for i in sets}
    for a, b in itertools.combinations(sorted(sets), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
            old, new = max(root[a], root[b]), min(root[a], root[b])
            root = {k: new if v == old else v for k, v in root.items()}
    found = near_dedup.near_groups(docs, size=3, percent=85).collect()
    assert len(found) == len(rows)
    assert {(r.id, r.n_shingles, r.component) for r in found if r.id is not None} == {(i, len(s), root[i]) for i, s in sets.items()}
    assert near_dedup.near_groups(empty).count() == 0


def test_sketches_estimate_similarity():
    a, b = np.arange(0, 900, dtype=np.uint64), np.arange(100, 1000, dtype=np.uint64)
    one, two = near_dedup.sketch(np.concatenate([a, b]), np.array([0, 900, 1800]), 2000)
    assert abs((one == two).mean() - 0.8) < 0.05
    assert (near_dedup.sketch(np.array([5], np.uint64), np.array([0, 1]), 64) < np.iinfo(np.uint64).max).all()


def test_embedding_links_agree_with_all_pairs(spark):
    draw = np.random.default_rng(1)
    base = draw.standard_normal((40, 16))
    vectors = np.concatenate([base, base[:10] + 0.1 * draw.standard_normal((10, 16)), base[:1].repeat(5, 0)])
    rows = [(i, v.tolist(), 0) for i, v in enumerate(vectors)]
    odd = [(100, None, 0), (101, [0.0] * 16, 0), (102, [float("nan")] * 16, 0), (103, [None] * 16, 0), (104, [1.0], 0), (None, rows[0][1], 0), (105, [], 0)]
    found = {r.id: (r.n_links, r.component) for r in embeddings.embedding_links(
        spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")).collect()}
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    assert [found[i][0] for i in range(len(rows))] == (near.sum(axis=1) - 1).tolist()
    assert all(found[i][1] == np.flatnonzero(near[i]).min() for i in range(len(rows)))
    assert all(found[r[0]] == (0, r[0]) for r in odd)


def test_one_vector_links_with_more_copies_than_windows_hold(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "BLOCK", 64)
    copies = 400
    vectors = np.eye(copies + 1) * np.sqrt(1 - 0.97**2)  # each copy is near the first vector, but not near another copy
    vectors[:, 0] = 0.97
    vectors[0] = np.eye(copies + 1)[0]
    turned = vectors @ np.linalg.qr(np.random.default_rng(2).standard_normal(vectors.shape))[0]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(turned)], "vec_id long, embedding array<double>")
    found = {r.id: (r.n_links, r.component) for r in embeddings.embedding_links(table, window=2).collect()}
    assert found == {0: (copies, 0)} | {i: (1, 0) for i in range(1, copies + 1)}


def test_shards_are_even_and_a_changed_map_moves_little(spark, docs, rows, empty):
    found = sharding.shard_documents(docs.where("doc_id < 900"), shards=4).toPandas()
    sizes = found.groupby("shard")["size"].sum()
    assert sizes.max() - sizes.min() <= found["size"].max()
    assert all(sorted(g) == list(range(len(g))) for _, g in found.groupby("shard")["slot"])
    assert sharding.shard_documents(docs).count() == len(rows) and sharding.shard_documents(empty).count() == 0
    slots = spark.range(1000).select(F.col("id").cast("int").alias("virtual_slot"), (F.col("id") % 7 + 90).alias("bytes"), F.lit(1).alias("rows"))
    first = sharding.assign_slots(slots, 9).cache()
    second = sharding.assign_slots(slots, 10, first)
    moved = first.join(second.withColumnRenamed("shard", "now"), "virtual_slot").where("shard != now").count()
    assert second.agg(F.max("version")).first()[0] == 2 and second.count() == 1000 and moved < 130


def test_a_stored_map_has_a_place_for_later_records(spark):
    records = lambda n: spark.range(n).select(F.col("id").alias("doc_id"), F.lit(1).alias("text_crc32"), F.lit(5).alias("size"),
                                              sharding.slot_of(F.col("id"), slots=64).alias("virtual_slot"))
    slot_map = sharding.assign_slots(sharding.slot_sizes(records(3), 64), 4).cache()
    placed = sharding.shard_records(records(500), slot_map).toPandas()
    assert len(placed) == 500 and all(sorted(g) == list(range(len(g))) for _, g in placed.groupby("shard")["slot"])
    assert {r.shard for r in slot_map.where("rows = 0").collect()} == {0, 1, 2, 3}


def test_mix_comes_near_its_targets_and_repeats(docs, rows, empty):
    found = mixing.mix(docs).toPandas()
    assert found["n_rows"].sum() == len(rows) and (found["copies"] <= 2).all()
    for _, group in found.groupby("source", dropna=False):
        taken = (group["copies"] * group["size"] * group["n_rows"]).sum()
        assert abs(taken - group["target"].max()) <= (group["size"] * group["n_rows"]).max()
    again = mixing.mix(docs.orderBy(F.desc("text"))).toPandas()
    key = ["doc_id", "text_crc32"]
    assert found.sort_values(key)["copies"].tolist() == again.sort_values(key)["copies"].tolist()
    assert mixing.mix(empty).count() == 0


def test_archives_round_trip_in_small_ranges(spark, tmp_path):
    big = "<p>é" * 400
    pages = [(1, "http://a.example/\r\nx", big), (2, None, big), (3, "u", big), (4, "u", "short"), (5, "u", "short"), (6, "u", None),
             (7, "u", random.Random(1).randbytes(60_000).decode("latin-1")), (None, "u", "none")]
    path = str(tmp_path / "warc")
    warc.write_archives(warc.archive_rows(spark.createDataFrame(pages, "page_id long, url string, html string")), path)
    found = {r.record_id: r for r in warc.read_archives(spark, path, split_bytes=700).collect()}
    assert len(found) == len(pages)
    for i, _, html in pages:
        r, payload = found[f"urn:page:{'none' if i is None else i}"], (html or "").encode()
        assert (r.payload_bytes, r.payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert (r.record_type, r.refers_to) == (("revisit", "urn:page:3") if i in (1, 2) else ("response", None))
        assert r.payload is None if i in (1, 2) else bytes(r.payload) == payload


def test_reader_skips_members_that_are_no_records():
    record = warc.record_bytes("a", "u", b"x", hashlib.sha1(b"x").hexdigest(), "2026-01-01T00:00:00Z")
    data = b"junk\x1f\x8b\x08junk" + gzip.compress(b"not a record") + record
    assert len(list(warc.members(pa.BufferReader(data), 0, len(data)))) == 1


def test_sampled_pieces_decode_to_the_text(docs, rows, empty):
    model = segmentation.model_path()
    coded = segmentation.encode_documents(docs, model)
    found = coded.collect()
    assert len(found) == len(rows) and all(r.lossless for r in found)
    back = segmentation.decode_documents(coded, model).collect()
    assert sorted(r.text for r in back) == sorted(r[1] or "" for r in rows)
    again = {(r.id, tuple(r.pieces)) for r in segmentation.encode_documents(docs.repartition(7), model).collect()}
    assert again == {(r.id, tuple(r.pieces)) for r in found}
    assert segmentation.encode_documents(empty, model).count() == 0


def test_forward_sums_over_all_segmentations():
    pieces = [b"a", b"b", b"ab", b"ba", b"aba"]
    prob = np.array([0.3, 0.2, 0.2, 0.2, 0.1])
    total = lambda w: 1.0 if not w else sum(p * total(w[len(x):]) for x, p in zip(pieces, prob) if w.startswith(x))
    data = np.frombuffer(b"ababbaaba", np.uint8)
    found = forward(Vocabulary(pieces, np.arange(5)), data, np.array([0, 5]), np.array([5, 9]), prob[:, None])
    assert np.allclose(np.exp(found.log_prob[:, 0])[np.argsort(found.order)], [total(b"ababb"), total(b"aaba")])


def test_languages_of_held_out_texts(spark, empty):
    draw = random.Random(2)
    parts = {"xx": ["ka", "ko", "ti", "ru"], "yy": ["sch", "ung", "ein", "ver"]}
    made = [(i, " ".join("".join(draw.choices(parts[k], k=3)) for _ in range(20)), k) for i in range(80) for k in [("xx", "yy")[i % 2]]]
    texts_ = spark.createDataFrame(made + [(900, None, "xx"), (901, "12 !", None)], "doc_id long, text string, lang string")
    vocabulary = Vocabulary.load(segmentation.model_path())
    model = language.fit(texts_.where("doc_id < 40"), vocabulary)
    found = {r.id: r for r in language.predict(texts_, vocabulary, model).collect()}
    assert all(found[i].lang_pred == k for i, _, k in made)
    assert (found[900].lang_pred, found[901].lang_pred, found[900].lang_score) == ("und", "und", 0.0)
    assert language.predict(texts_, vocabulary, language.fit(empty, vocabulary)).where("lang_pred != 'und'").count() == 0


def test_signs_beyond_ascii_are_no_letters(spark):
    vocabulary = Vocabulary.load(segmentation.model_path())
    model = language.fit(spark.createDataFrame([(i, "été déjà là", "fr") for i in range(4)], "doc_id long, text string, lang string"), vocabulary)
    signs = ["5 €", "— • …", "🎉 ❤\ufe0f 1\ufe0f\u20e3", "！？１", "\u00a0\u3000", "\u0301"]
    rows = spark.createDataFrame(list(enumerate([*signs, "é", "e\u0301 €"])), "doc_id long, text string")
    found = {r.id: (r.lang_pred, r.lang_score) for r in language.predict(rows, vocabulary, model).collect()}
    assert found == {i: ("und", 0.0) for i in range(len(signs))} | {len(signs): ("fr", 1.0), len(signs) + 1: ("fr", 1.0)}


def test_only_texts_in_unlearned_languages_are_dropped(spark):
    draw = random.Random(6)
    parts = {"xx": ["ka", "ko", "ti", "ru"], "yy": ["sch", "ung", "ein", "ver"]}
    shared = ["solo", "mana", "pile"]
    text = lambda k, n: " ".join(draw.choice(shared) if draw.random() < 0.3 else "".join(draw.choices(parts[k], k=3)) for _ in range(n))
    labelled = spark.createDataFrame([(i, text(k, 30), k) for i in range(200) for k in [("xx", "yy")[i % 2]]], "doc_id long, text string, lang string")
    vocabulary = Vocabulary.load(segmentation.model_path())
    model = language.fit(labelled, vocabulary)
    # Made-up texts: two of the learned languages, one that both share, then two foreign ones and letter junk.
    new = [text("xx", 12), text("yy", 12), "solo mana pile", "Вчера вечером мы долго гуляли по берегу реки и говорили о погоде",
           "昨天晚上我们沿着河边走了很久 谈论天气和书籍", "xqzkw vbnrt pqlkj zxcvw mnbvq wrtpl kjhgf dsqzx"]
    found = language.in_known_languages(spark.createDataFrame(list(enumerate(new)), "doc_id long, text string"), vocabulary, model)
    assert sorted(r.doc_id for r in found.collect()) == [0, 1, 2]
    assert language.in_known_languages(labelled, vocabulary, model).count() == 200


def test_segments_are_the_maximal_ones():
    draw = random.Random(3)
    for _ in range(200):
        score = [draw.choice([-3.0, -1.0, 1.0, 2.0]) for _ in range(12)]
        spans = {(i, j): sum(score[i : j + 1]) for i in range(12) for j in range(i, 12)}

        def maximal(low, high):  # take the best span, the shortest of equals, then go on at both sides
            best = max(((s, i - j, -i, i, j) for (i, j), s in spans.items() if low <= i and j <= high), default=(0,))
            return [] if best[0] <= 0 else [*maximal(low, best[3] - 1), (best[3], best[4]), *maximal(best[4] + 1, high)]

        found = toxicity.segments(np.arange(12), np.array(score), -0.1)
        assert [round(s, 6) for _, _, s in found] == [round(spans[x], 6) for x in maximal(0, 11)]


def test_toxic_words_are_found_in_new_texts(spark, empty):
    draw = random.Random(5)
    plain = ["the", "house", "river", "green", "walks", "old", "seven"]
    made = [(i, " ".join(draw.choices(plain, k=40) + (["nastyword", "foulterm"] if i % 4 == 0 else [])) + f" w{i}", int(i % 4 == 0)) for i in range(240)]
    rows = spark.createDataFrame(made, "doc_id long, text string, toxic int")
    found = {r.id: r.toxicity for r in toxicity.score(rows, toxicity.fit(rows.where("doc_id < 160"))).collect()}
    assert all((found[i] >= 0.5) == bool(t) for i, _, t in made)
    none = toxicity.fit(empty.withColumn("toxic", F.lit(1)))
    assert {r.toxicity for r in toxicity.score(rows, none).collect()} == {0.0}


def test_language_model_beats_unigrams_on_new_texts(docs, rows, empty):
    found = lm.score_texts(docs, F.coalesce(F.col("doc_id") % 5 != 0, F.lit(True))).collect()
    assert sorted(r.n_tokens for r in found) == sorted(len(re.findall(r"[^\x20\x09-\x0D]+", r[1] or "")) + 1 for r in rows)
    new = [r for r in found if r.id is not None and r.id % 5 == 0 and r.id < 900]
    assert sum(r.score for r in new) > sum(r.base_score for r in new) and all(r.score < 0 for r in found)
    assert lm.score_texts(empty, F.lit(True)).count() == 0
    assert lm.score_texts(docs, F.lit(False)).agg(F.max("train_tokens")).first()[0] == 0


def test_packed_arrays_round_trip():
    for kind in (np.uint16, np.uint32, np.uint64, np.float32):
        for values in (np.array([], kind), np.array([7], kind), np.arange(1000).astype(kind)[::3]):
            again = lm.unpacked(lm.packed(values), kind)
            assert again.dtype == kind and again.tolist() == values.tolist()


def test_tables_of_customers():
    keys = np.arange(80_000, dtype=np.uint64)
    tables = lm.draw_tables(np.repeat([0, 1, 2, 500], 20_000), np.full(80_000, 0.5), 0.4, keys).reshape(4, -1)
    assert tables[0].max() == 0 and (tables[1] == 1).all() and tables[3].min() >= 1 and tables[3].max() <= 500
    assert abs((tables[2] == 2).mean() - 0.5 / (0.5 + 0.6)) < 0.02


def test_words_never_reach_over_rows():
    data, offsets = texts.column_bytes(pa.array(["ab", "cd e", None, ""]))
    found = texts.words(data, offsets)
    assert found.row.tolist() == [0, 1, 1] and found.counts().tolist() == [1, 2, 0, 0]


def test_pipeline_on_odd_rows(spark, docs, empty):
    for table in (docs.withColumns({c: F.lit(1) for c in ("id", "kept", "lang_pred", "_copies", "c0")}), empty):
        now = table
        for _, stage in corpus_pipeline.STAGES:
            before, now = now, stage(spark, now, "")
        assert before.columns == table.columns and now.where("not lossless").count() == 0
