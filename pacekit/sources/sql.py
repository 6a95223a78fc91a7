"""Running a caller's SQL text against the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def run_sql(spark: SparkSession, sql: str, views: dict[str, DataFrame] | None = None,
            args: dict | None = None) -> DataFrame:
    """Register ``views`` under their names and run ``sql`` (Spark SQL dialect).

    The result stays distributed; named parameters go through ``args`` rather
    than being spliced into the text.
    """
    for name, df in (views or {}).items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql, args=args) if args else spark.sql(sql)


def query_jdbc(spark: SparkSession, sql: str, url: str, properties: dict | None = None) -> DataFrame:
    """Send ``sql`` to a database over JDBC, in that database's own dialect."""
    reader = spark.read.format("jdbc").option("url", url).option("query", sql)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    return reader.load()


def columns_and_rows(df: DataFrame) -> tuple[list[str], list[tuple]]:
    """Column names and all rows on the driver, for small results meant for a caller."""
    return df.columns, [tuple(r) for r in df.toLocalIterator()]
