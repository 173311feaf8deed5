"""Reading the named input tables of the jobs from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Declared schemas of the input tables, so no inference pass runs and types are fixed.
SCHEMAS = {
    "flight_lines": "source_file string, line_no int, line string, arrived_at timestamp_ntz",
    "flight_timed_lines": "source_file string, line_no int, line string, arrived_at timestamp_ntz",
    "film_catalog": "film_id bigint, title string, release_year bigint, genre string",
    "film_reviews": (
        "film_id bigint, critic string, score double, review_date string, "
        "received_at timestamp_ntz"
    ),
    "indicator_lines": "source_file string, line_no int, line string",
    "indicator_meta": (
        "indicator_code string, indicator_name string, source_note string, "
        "source_organization string"
    ),
    "aggregate_codes": "code string, label string",
    "fetched_pages": (
        "page_id bigint, url string, fetched_at timestamp_ntz, status int, html string"
    ),
    "robots_files": "host string, status int, body string, fetched_at timestamp_ntz",
    "robots_history": "host string, status int, body string, fetched_at timestamp_ntz",
}


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table ``name`` stored as ``<folder>/<name>.parquet``, with its declared columns."""
    df = spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
    schema = SCHEMAS.get(name)
    if schema is None:
        return df
    cols = [c.strip().split(" ")[0] for c in schema.split(",")]
    return df.select(*cols)
