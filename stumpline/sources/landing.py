"""Landed match files.

A landing is one delivery of a file into the landing folder: its file name
relative to the folder, its whole text and when it landed.  Landings come
either from a table of landed records (``filename, raw_file, landed_at``) or
straight from a folder of JSON files.
"""

from __future__ import annotations

from urllib.parse import urlparse

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from stumpline import schemas
from stumpline.operators.lookups import small_lookup
from stumpline.session import read_in_short_batches


def _relative_name(file_path: Column, root: str) -> Column:
    """File path made relative to ``root`` and URL-decoded.

    Spark reports file paths URL-encoded; a literal ``+`` is escaped first so
    that decoding does not turn it into a space.
    """
    root_path = urlparse(root).path.rstrip("/") + "/"
    decoded = F.url_decode(F.replace(file_path, F.lit("+"), F.lit("%2B")))
    start = F.instr(decoded, root_path) + F.lit(len(root_path))
    return F.substr(decoded, start)


def _landed_projection(df: DataFrame, root: str) -> DataFrame:
    return df.select(
        _relative_name(F.col("_metadata.file_path"), root).alias("filename"),
        F.col("value").alias("raw_file"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("landed_at"),
    )


def read_landing_folder(spark: SparkSession, root: str, glob: str | None = None) -> DataFrame:
    """Every file under ``root`` as one landing (whole text, never split into lines).

    ``glob`` limits the files read by name, e.g. ``"*.json"``.
    """
    opts = {"recursiveFileLookup": "true"}
    if glob:
        opts["pathGlobFilter"] = glob
    df = spark.read.options(**opts).text(root, wholetext=True)
    return _landed_projection(df, root)


def folder_manifest(spark: SparkSession, root: str, glob: str | None = None) -> DataFrame:
    """The files now under ``root``: relative name, size in bytes and modification time.

    Lists the folder through the binary-file source without reading any file
    content, so the listing costs no more than the file system's metadata.
    Spark's file sources make no split for a zero-byte file, so empty files
    are not listed (they hold no document either).
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    files = reader.load(root)
    return files.select(_relative_name(F.col("path"), root).alias("filename"),
                        F.col("length").alias("size"),
                        F.col("modificationTime").cast("timestamp_ntz").alias("modified"))


def stream_landing_folder(spark: SparkSession, root: str, glob: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Files landing under ``root`` as a stream; a file is read once, when first seen."""
    reader = spark.readStream.option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return _landed_projection(reader.text(root, wholetext=True), root)


def stream_landed_records(spark: SparkSession, folder: str, glob: str = "*.parquet",
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed-record Parquet files under ``folder`` (and its sub-folders) as a stream with a fixed schema."""
    read_in_short_batches(spark)
    reader = (spark.readStream.schema(schemas.LANDED).option("pathGlobFilter", glob)
              .option("recursiveFileLookup", "true"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def spread(df: DataFrame, over: DataFrame) -> DataFrame:
    """``df`` dealt out anew where ``over``, which it is read from, leaves most rows to a few tasks.

    A small file, or one with a single row group, goes to one task, which would
    then parse all its texts alone.  Well split inputs stay as they are.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    most, rows = over.groupBy(F.spark_partition_id()).count().agg(F.max("count"), F.sum("count")).first()
    return df.repartition(cores) if rows and most * cores > 2 * rows + cores else df


def first_landings(landed: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """One row per file name not in ``known``: its earliest landing.

    Earliest means smallest ``landed_at``; distinct rows landed at the same
    time are ordered by text in binary order.  Names are counted first, without
    their texts.  A name that landed once passes as it is; only texts of names
    that landed again are shuffled, after a map-side minimum; the others only
    where they would all meet in a few tasks.
    """
    names = landed.groupBy("filename").agg(F.count(F.lit(1)).alias("landings"))
    loaded = F.lit(False)
    if known is not None:
        names = names.join(known.select("filename").distinct().withColumn("known", F.lit(True)), "filename", "left")
        loaded = F.col("known").isNotNull()
    special = small_lookup(names.where(loaded | (F.col("landings") > 1))
                           .select(F.col("filename").alias("name"), loaded.alias("loaded")))
    rows = landed.select("filename", "landed_at", "raw_file")
    same_name = F.col("filename").eqNullSafe(F.col("name"))
    again = (rows.join(special.where(~F.col("loaded")), same_name, "left_semi").groupBy("filename")
             .agg(F.min(F.struct("landed_at", "raw_file")).alias("first"))
             .select("filename", "first.landed_at", "first.raw_file"))
    return spread(rows.join(special, same_name, "left_anti"), landed).unionByName(again)


def stage_manifest(landed: DataFrame) -> DataFrame:
    """The files now in the landing folder: latest version of each name.

    ``size`` is the UTF-8 byte length of the latest version (largest among
    versions landed at the same time) and ``modified`` its landing time.
    """
    latest = (landed.select("filename", "landed_at", F.octet_length("raw_file").cast("bigint").alias("size"))
              .groupBy("filename")
              .agg(F.max(F.struct("landed_at", "size")).alias("latest")))
    return latest.select("filename", F.col("latest.size").alias("size"),
                         F.col("latest.landed_at").alias("modified"))


def records_per_file(landed: DataFrame) -> DataFrame:
    """Landed records per file name, in binary name order; repeats show double loads."""
    return (landed.groupBy("filename").agg(F.count(F.lit(1)).alias("record_count"))
            .orderBy("filename"))


def is_json_name(filename: str | Column = "filename") -> Column:
    """Names the continuous ingest considers: ending exactly in ``.json``."""
    c = F.col(filename) if isinstance(filename, str) else filename
    return c.endswith(".json")
