"""Lookup tables delivered as CSV with a header line (for example the film catalog)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_csv_table(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """A headed CSV file or folder as a DataFrame, read by the executors.

    With ``schema`` the columns are typed as declared and no inference pass runs; without
    it the types are inferred from the data (one extra pass).
    """
    reader = spark.read.option("header", True).option("escape", '"')
    if schema is not None:
        return reader.schema(schema).csv(path)
    return reader.option("inferSchema", True).csv(path)


def read_table(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """Parquet, or headed CSV when the path names ``.csv`` files."""
    if path.rstrip("/").endswith(".csv"):
        return read_csv_table(spark, path, schema)
    return spark.read.parquet(path)
