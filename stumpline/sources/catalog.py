"""The warehouse under lasting names that other sessions can query."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stumpline.plans import analytics

SCHEMA = "stumpline"
VIEW = "player_statistics"


def publish_warehouse(warehouse: dict[str, DataFrame], root: str, schema: str = SCHEMA) -> None:
    """Publish each table by its name, and player statistics over them as a view, in one schema.

    The rows are copied to ``root``, a folder that all sessions reach, so that
    later inserts leave their source alone; the view is SQL text over the
    published tables and follows what changes there.  Publishing again replaces
    all names.  How long they last is up to the session's catalog: Spark's own
    keeps them for all sessions of one application, a metastore beyond that.
    """
    spark = next(iter(warehouse.values())).sparkSession
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {schema} LOCATION '{root}/schema'")
    for name, df in warehouse.items():
        df.write.parquet(f"{root}/{name}")
    for name in warehouse:
        spark.sql(f"DROP TABLE IF EXISTS {schema}.{name}")
        spark.sql(f"CREATE TABLE {schema}.{name} USING parquet LOCATION '{root}/{name}'")
    body = analytics.PLAYER_STATISTICS_VIEW_BODY.format(fact=f"{schema}.match_innings", matches=f"{schema}.match_info")
    spark.sql(f"CREATE OR REPLACE VIEW {schema}.{VIEW} AS {body}")


def published_objects(spark: SparkSession, schema: str = SCHEMA) -> DataFrame:
    """What a session finds in the schema: each name with its kind and the rows and columns that it reads."""
    found = []
    for table in spark.catalog.listTables(schema):
        if not table.isTemporary:
            df = spark.table(f"{schema}.{table.name}")
            found.append((table.name.lower(), "view" if table.tableType == "VIEW" else "table", df.count(), len(df.columns)))
    return spark.createDataFrame(found, "object_name string, object_kind string, row_count bigint, column_count bigint")
