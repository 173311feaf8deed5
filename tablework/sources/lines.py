"""Line-oriented sources: raw text files as tables of (file, line number, text)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablework.session import fresh_location

LINE_SCHEMA = "source_file string, line_no int, line string, arrived_at timestamp_ntz"


def read_text_lines(spark: SparkSession, path: str, glob: str | None = None) -> DataFrame:
    """Every line of every text file under ``path``: ``source_file, line_no, line, arrived_at``.

    Large files are read in splits by many tasks.  A line knows its place within its split;
    how many lines the splits before hold is added from a table with one row per split.  The
    lines are written once below the session's checkpoint folder, so that both come from the
    same splits and the raw files are read a single time.  ``arrived_at`` is the file's
    modification time.  Only line feeds end lines: those of CRLF files keep their carriage
    return.  A final line break does not start an extra line.
    """
    reader = spark.read.option("lineSep", "\n")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    staged = fresh_location(spark, "lines")
    reader.text(path).select(
        F.col("_metadata.file_name").alias("source_file"),
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("arrived_at"),
        F.monotonically_increasing_id().alias("place"),
        F.col("value").alias("line"),
    ).write.parquet(staged)
    lines = spark.read.parquet(staged)
    splits = lines.groupBy("file_path", "split_start").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("file_path").orderBy("split_start").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.select(
        "file_path", "split_start", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first") + 1).alias("shift")
    )
    return lines.join(splits, ["file_path", "split_start"]).select(
        "source_file", (F.col("place") + F.col("shift")).cast("int").alias("line_no"), "line", "arrived_at"
    )


def read_lines_table(spark: SparkSession, path: str) -> DataFrame:
    """A lines table stored as Parquet (a ``path`` ending in .parquet), else raw text files.

    A table without ``arrived_at`` gets it as NULL.
    """
    if not path.rstrip("/").endswith(".parquet"):
        return read_text_lines(spark, path)
    lines = spark.read.parquet(path)
    if "arrived_at" not in lines.columns:
        lines = lines.withColumn("arrived_at", F.lit(None).cast("timestamp_ntz"))
    return lines.select("source_file", "line_no", "line", "arrived_at")


def name_filter(lines: DataFrame, prefix: str, suffix: str = ".csv", name_col: str = "source_file") -> DataFrame:
    """The lines of files whose name starts with ``prefix`` and ends with ``suffix``."""
    return lines.filter(F.col(name_col).startswith(prefix) & F.col(name_col).endswith(suffix))


def find_files(
    lines: DataFrame, prefix: str, suffix: str = ".csv", name_col: str = "source_file"
) -> DataFrame:
    """Files of a lines table whose name starts with ``prefix`` and ends with ``suffix``.

    ``source_file, n_lines, position``: position is the 1-based place in ascending binary
    order of names, so position 1 is the file a single-file run would take.  Raises
    ``FileNotFoundError`` when no name matches, instead of returning nothing.
    """
    name = F.col(name_col)
    hits = name_filter(lines, prefix, suffix, name_col)
    if hits.select(name).isEmpty():
        raise FileNotFoundError(
            f"no input file name starts with {prefix!r} and ends with {suffix!r}"
        )
    matched = hits.groupBy(name.alias("source_file")).agg(F.count(F.lit(1)).alias("n_lines"))
    # One row per file: the ordering window over the file list is metadata-sized.
    by_name = Window.orderBy(F.col("source_file").asc())
    return matched.withColumn("position", F.row_number().over(by_name).cast("int"))
