"""Registering the stored tables in the session catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonedispatch import schemas
from zonedispatch.session import checkpoint_root
from zonedispatch.sources.tables import table_path

STORED = ("couriers", "delivery_orders", "assignments")


def _location(spark: SparkSession, table: str) -> str:
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where("col_name = 'Location'")
    return _qualified(spark, rows.first().data_type)


def _qualified(spark: SparkSession, path: str) -> str:
    """The path with its file system, as one spelling for all ways to name it."""
    path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(path).toString()


def create_tables(spark: SparkSession, folder: str, database: str = "dispatch") -> DataFrame:
    """Creates the namespace and the three stored tables over a folder if absent, then lists them.

    The tables are external: the catalog points at the folder's Parquet data
    with the fixed schemas, so SQL users can query them by name. Tables that
    already exist over the same folder are left as they are; over another one,
    they are an error. Returns namespace, table_name and the row_count read
    through the catalog.
    """
    if not spark.catalog.databaseExists(database):
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{checkpoint_root(spark)}/catalog/{database}'")
    for name in STORED:
        path = table_path(folder, name)
        if not spark.catalog.tableExists(f"{database}.{name}"):
            spark.catalog.createTable(f"{database}.{name}", path=path, source="parquet", schema=schemas.TABLES[name])
        elif _location(spark, f"`{database}`.`{name}`") != _qualified(spark, path):
            raise ValueError(f"table {database}.{name} exists over another folder than {folder}")
    listed = spark.sql(f"SHOW TABLES IN `{database}`").where(~F.col("isTemporary"))
    names = [r.tableName for r in listed.collect()]
    counts = [
        spark.table(f"`{database}`.`{n}`").agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(database).alias("namespace"), F.lit(n).alias("table_name"), "row_count")
        for n in names
    ]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


# Reference SQL (DuckDB, tables as views under their names).
CREATE_TABLES_SQL = """
SELECT 'dispatch' AS namespace, 'couriers' AS table_name, count(*) AS row_count FROM couriers
UNION ALL SELECT 'dispatch', 'delivery_orders', count(*) FROM delivery_orders
UNION ALL SELECT 'dispatch', 'assignments', count(*) FROM assignments
"""
