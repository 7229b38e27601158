"""Match documents: validity, the raw document table and inspection jobs.

A landed file is a *document* when its text is exactly one JSON value, that
value is an object, and no object inside it repeats a key.  Everything else
(empty files, truncated text, two documents in one file, a root array, a
repeated key) is set aside, and the loads carry on without it.  A document that
is too large to be stored is no such case: the load then fails and names it.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import Column, DataFrame, Observation, SparkSession, functions as F
from pyspark.sql.types import StringType

from stumpline import schemas
from stumpline.sources.commits import Load, TableLog
from stumpline.sources.landing import first_landings, is_json_name

#: Texts of fewer bytes always fit into a variant; larger ones that Spark rejects may be valid all the same.
LARGE_TEXT = 16 << 20
#: The raw table's name in the log of its loads.
RAW_TABLE = "documents"


class DocumentTooLarge(ValueError):
    """Raised when valid documents exceed what a variant can hold."""


def _document_from(text: Column, as_list: Column) -> Column:
    first = F.try_variant_get(as_list, "$[0]", "variant")
    one_value = first.isNotNull() & F.try_variant_get(as_list, "$[1]", "variant").isNull()
    is_object = F.regexp_like(text, F.lit(r"^[ \t\r\n]*\{"))
    closed = F.try_parse_json(F.concat(F.lit('{"d":'), text, F.lit("}"))).isNotNull()
    return F.when(one_value & is_object, F.when(closed, first))


def _as_list(text: Column) -> Column:
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))


def parse_document(raw: str | Column = "raw_file") -> Column:
    """The parsed document as a variant, or NULL when the text is not one JSON object.

    The JSON parser stops after the first complete value, so the text is
    parsed inside two different wrappers: ``[text]`` must hold exactly one
    element, and ``{"d": text}`` must parse too.  Text that closes either
    wrapper early cannot satisfy both.  Repeated keys make the parser return
    NULL.  All of it runs in the JVM.  As a single column expression the
    ``[text]`` parse is referenced several times; :func:`parse_documents`
    evaluates it once per row and is the form the jobs use.
    """
    text = F.col(raw) if isinstance(raw, str) else raw
    return _document_from(text, _as_list(text))


def parse_documents(df: DataFrame, text_col: str = "raw_file", out_col: str = "raw_file") -> DataFrame:
    """``df`` with ``text_col`` parsed into the variant column ``out_col`` (NULL when invalid).

    The ``[text]`` parse is computed in its own projection; the optimizer
    keeps it there because it is expensive and used more than once, so each
    text is parsed once plus once more in the ``{"d": text}`` check.
    """
    keep = [F.col(f"`{c}`") for c in df.columns if c not in (text_col, out_col)]
    staged = df.select(*keep, F.col(text_col).alias("_text"), _as_list(F.col(text_col)).alias("_as_list"))
    return staged.select(*keep, _document_from(F.col("_text"), F.col("_as_list")).alias(out_col))


def _text_classifier():
    """Build the classifier as a closure so Python workers receive it by value."""

    def reject_constant(name: str):
        raise ValueError(f"not JSON: {name}")

    def classify(text: str | None) -> str | None:
        if text is None or text.strip() == "":
            return "empty"
        repeated = []

        def pairs(items):
            keys = [k for k, _ in items]
            if len(keys) != len(set(keys)):
                repeated.append(True)
            return dict(items)

        decoder = json.JSONDecoder(object_pairs_hook=pairs, parse_constant=reject_constant)
        start = len(text) - len(text.lstrip(" \t\r\n"))
        try:
            value, end = decoder.raw_decode(text, start)
        except (ValueError, RecursionError):
            return "invalid_json"
        if text[end:].strip(" \t\r\n"):
            return "invalid_json"
        if not isinstance(value, dict):
            return "not_object"
        if repeated:
            return "repeated_key"
        return None

    return classify


classify_text = _text_classifier()
classify_text.__doc__ = """Why ``text`` is not a document, or None when it is one.

Reasons, first that applies: ``empty``, ``invalid_json`` (not exactly one
JSON value), ``not_object``, ``repeated_key``.
"""


def _reason_udf():
    """Names the reason for a rejected text; NULL for a document that is only too large."""
    classify, large = _text_classifier(), LARGE_TEXT

    def reasons(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: classify(t) or (None if len(t.encode()) >= large else "invalid_json"))

    return F.pandas_udf(reasons, StringType())


def _rejected(landed: DataFrame) -> DataFrame:
    checked = parse_documents(landed.withColumn("text", F.col("raw_file")), "text", "doc")
    return checked.where(F.col("doc").isNull()).drop("doc")


def large_and_rejected() -> Column:
    """Whether a parsed row, with its text's bytes in ``size``, may be a document too large to be stored."""
    return F.col("raw_file").isNull() & (F.col("size") >= LARGE_TEXT)


def check_large(landed: DataFrame, sample: int = 20) -> None:
    """Fail, naming up to ``sample`` of them, if any landed text is a valid document too large to be stored."""
    rejected = _rejected(landed.where(F.octet_length("raw_file") >= LARGE_TEXT).select("filename", "raw_file"))
    names = (rejected.select("filename", _reason_udf()("raw_file").alias("reason"))
             .where(F.col("reason").isNull()).limit(sample).collect())
    if names:
        raise DocumentTooLarge("valid documents too large to be stored: " + ", ".join(str(r.filename) for r in names))


def bad_landings(landed: DataFrame) -> DataFrame:
    """Distinct (filename, landed_at) landings whose text is not a document, with the reason.

    Validity is decided in the JVM; only the rejected texts, normally few,
    go through Python to name the reason.
    """
    rejected = _rejected(landed.select("filename", "landed_at", "raw_file").distinct())
    return (rejected.select("filename", "landed_at", _reason_udf()("raw_file").alias("reason"))
            .groupBy("filename", "landed_at").agg(F.min("reason").alias("reason"))
            .where(F.col("reason").isNotNull()))


def quarantine_bad_documents(landed: DataFrame, quarantine_path: str) -> DataFrame:
    """Write the rejected landings to their own table and return that table.

    Valid files are untouched and stay available to the loads.
    """
    bad_landings(landed).write.mode("overwrite").parquet(quarantine_path)
    return landed.sparkSession.read.parquet(quarantine_path)


def documents_of(landed: DataFrame, json_names_only: bool = False) -> DataFrame:
    """The document of each file name: its earliest landing, when that is valid.

    Later landings under a known name are never used, valid or not.
    ``json_names_only`` keeps only names ending in ``.json``, as the
    continuous ingest does.
    """
    if json_names_only:
        landed = landed.where(is_json_name("filename"))
    parsed = parse_documents(first_landings(landed).select("filename", "raw_file"))
    # Exploding a zero-or-one element array drops invalid texts without a
    # filter, which the optimizer would otherwise fill with a copy of the check.
    return parsed.select("filename", F.explode(F.array_compact(F.array("raw_file"))).alias("raw_file"))


def read_raw(spark: SparkSession, raw_path: str) -> DataFrame:
    """The raw document table (``filename, raw_file``) after its last finished load."""
    return documents_in(TableLog(spark, raw_path).read(RAW_TABLE, schemas.RAW_STORED))


def documents_in(stored: DataFrame) -> DataFrame:
    """The documents among stored raw rows, which also keep the names of malformed files."""
    return stored.where("valid").select("filename", "raw_file")


def load_first_landings(load: Load, landed: DataFrame, known: DataFrame) -> dict:
    """Add the earliest landing of each file name not in ``known`` to the raw table.

    Malformed files are added by name only, so that later loads can tell that
    they have been seen.  Returns the numbers of names, documents and texts that
    may be documents too large to be stored.
    """
    firsts = first_landings(landed, known)
    tagged = parse_documents(firsts.select("filename", "raw_file", F.octet_length("raw_file").alias("size")))
    obs = Observation()
    tagged = tagged.observe(obs, F.count(F.lit(1)).alias("names"), F.count("raw_file").alias("documents"),
                            F.count_if(large_and_rejected()).alias("large"))
    # The flag is taken after the observation, so the parse is not repeated for it.
    load.add(RAW_TABLE, tagged.select("filename", "raw_file", F.col("raw_file").isNotNull().alias("valid")))
    return {**obs.get, "firsts": firsts}


def bulk_load_raw(landed: DataFrame, raw_path: str) -> dict:
    """Append each landed file's document to the raw table at ``raw_path``.

    Every file name is loaded at most once: names whose document is in the table
    are skipped, and so are malformed files (counted, never failing the load).
    Readers see the new rows once all are written.  Returns the counts of the
    run.  Raises :class:`DocumentTooLarge` after loading the rest if a valid
    document cannot be stored.
    """
    log = TableLog(landed.sparkSession, raw_path)

    def work(load: Load) -> dict:
        return load_first_landings(load, landed, documents_in(load.read(RAW_TABLE, schemas.RAW_STORED)))

    counts = log.run(work)
    if counts["large"]:
        check_large(counts["firsts"])
    return {"loaded": counts["documents"], "malformed": counts["names"] - counts["documents"]}


def inspect_match_info(raw: DataFrame) -> DataFrame:
    """Each document's ``info`` subtree as JSON text, NULL when absent."""
    info = F.try_variant_get("raw_file", "$.info", "variant")
    return raw.select(F.to_json(info).alias("match_info"), "filename")


def raw_preview(raw: DataFrame, n: int = 10) -> DataFrame:
    """Any ``n`` rows of the raw table, for a quick look."""
    return raw.limit(n)


def ingest_backlog(landed: DataFrame, raw: DataFrame) -> DataFrame:
    """Landed ``.json`` names loaded into the raw table, and those still pending.

    A name landed several times counts once; other suffixes are not counted.
    """
    considered = landed.where(is_json_name("filename")).select("filename").distinct()
    loaded = raw.select("filename").distinct().withColumn("loaded", F.lit(True))
    joined = considered.join(loaded, "filename", "left")
    return joined.agg(
        F.count_if(F.col("loaded").isNull()).alias("pending_files"),
        F.count_if(F.col("loaded")).alias("loaded_files"),
    )
