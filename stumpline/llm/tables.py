"""Reading inputs and keeping intermediate tables in the shared folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.types import StructField

from stumpline.session import scratch_folder


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table ``name`` of a folder of Parquet tables."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once to the shared folder and read back.

    Later steps then read it any number of times, also after executors are lost.
    """
    path = f"{scratch_folder(df.sparkSession, purpose)}/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small_batches(spark: SparkSession, rows: int = 500) -> None:
    """Makes Spark hand whole texts to Python in batches of a few megabytes.

    Spark's default of 10,000 rows a batch suits numbers; that many web texts
    take tens of megabytes several times over.  A setting of the session's own
    stays.
    """
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if spark.conf.get(setting) == "10000":
        spark.conf.set(setting, str(rows))


def numbered(df: DataFrame, names: list[str]) -> tuple[list[Column], list[StructField], list[Column]]:
    """Columns under neutral names while a step adds its own: to number them, their fields, and to name them back.

    A table may have columns of any names, those of an operator's results included.
    """
    return ([F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(names)],
            [StructField(f"c{i}", df.schema[c].dataType) for i, c in enumerate(names)],
            [F.col(f"c{i}").alias(c) for i, c in enumerate(names)])
