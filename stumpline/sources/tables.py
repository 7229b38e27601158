"""Reading and writing the stored tables.

A *table folder* holds one Parquet file or folder per table, named
``<table>.parquet`` (the layout of an exported warehouse), or tables that loads
keep up to date together with their log (:mod:`stumpline.sources.commits`).
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession, functions as F

from stumpline import schemas
from stumpline.session import read_in_short_batches
from stumpline.sources.commits import LOG_FIELDS, TableLog, part_writer


def exported_path(folder: str, name: str) -> str:
    """Where an exported folder keeps table ``name``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def table_parts(spark: SparkSession, folder: str, name: str) -> list[str]:
    """The paths that table ``name`` of a folder now consists of."""
    path = exported_path(folder, name)
    try:
        spark.read.parquet(path)
        return [path]
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
    log = TableLog(spark, folder)
    return [p if "/" == p[0] or ":" in p else f"{log.root}/{p}" for p in log.latest().parts.get(name, {})]


def relation_sql(spark: SparkSession, folder: str, name: str) -> str:
    """Table ``name`` of a folder as SQL text that finds the table's current rows each time it is read."""
    paths = table_parts(spark, folder, name)
    if paths == [exported_path(folder, name)]:
        return f"parquet.`{paths[0]}`"
    log = TableLog(spark, folder)
    columns = ", ".join(schemas.WAREHOUSE[name].fieldNames())
    live = (f"SELECT explode(map_keys(max_by(v.parts, v.number)['{name}'])) FROM "
            f"(SELECT from_json(value, '{LOG_FIELDS}') AS v FROM text.`{log.log_path}`)")
    own = f"SELECT {columns} FROM parquet.`{log.root}/{name}` WHERE concat('{name}/load_id=', load_id) IN ({live})"
    # Tables that the warehouse started from lie elsewhere and don't change.
    base = [f"SELECT {columns} FROM parquet.`{p}`" for p in paths if not p.startswith(f"{log.root}/")]
    return f"({' UNION ALL '.join([own, *base])})"


def read_table(spark: SparkSession, folder: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Read table ``name`` from ``folder``, optionally pruned to ``columns``.

    The table is ``<name>.parquet`` or, in a warehouse that these jobs built,
    what its finished loads have left.
    """
    try:
        df = spark.read.parquet(exported_path(folder, name))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND" or name not in schemas.WAREHOUSE:
            raise
        df = TableLog(spark, folder).read(name, schemas.WAREHOUSE[name])
    return df.select(*columns) if columns else df


def read_landed(spark: SparkSession, folder: str) -> DataFrame:
    """Landed match files: ``filename``, ``raw_file`` (text) and ``landed_at``."""
    read_in_short_batches(spark)
    return schemas.conform(read_table(spark, folder, "match_docs"), schemas.LANDED)


def write_counted(df: DataFrame, path: str) -> int:
    """Replace the table at ``path`` with ``df``; return the rows written.

    The count is observed while writing, so it costs no second job.
    """
    obs = Observation()
    part_writer(df.observe(obs, F.count(F.lit(1)).alias("rows"))).mode("overwrite").parquet(path)
    return int(obs.get["rows"])
