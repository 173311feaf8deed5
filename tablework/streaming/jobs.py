"""The jobs as streams: inputs that arrive over time, processed once each, across restarts.

Each function takes a streaming DataFrame with the columns of the batch input table (for
example from ``spark.readStream.schema(...).parquet(landing_folder)``), an output folder
and a checkpoint folder, and runs until the input that has arrived is processed
(``availableNow``).  Started again with the same checkpoint, a job resumes after the
last committed micro-batch; a micro-batch that is replayed after a failure rewrites only
its own output, so nothing is counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tablework.plans import flights as fl
from tablework.plans import indicators as ind
from tablework.plans import prices as pr
from tablework.plans import reviews as rv
from tablework.streaming.batches import read_batches, run_stream, write_batch
from tablework.streaming.keyed import merge_max, read_keyed, replace_buckets

FLIGHT_ROWS = (
    "source_file string, line_no int, year int, day int, origin string, dest string, "
    "dep_delay int, arr_delay int, cancelled int, month int"
)
QUARANTINE_ROWS = "source_file string, line_no int, raw_line string"
PANEL_ROWS = (
    "source_file string, line_no int, country string, country_code string, "
    "indicator_code string, year int, value double"
)
BEST_ROWS = "film_id bigint, critic string, review_date date, score double"
SUMMARY_ROWS = "film_id bigint, avg_score double, n_reviews bigint, last_review_date date"
PRICE_ROWS = "page_id bigint, url string, fetched_at timestamp_ntz, price double, strategy string"
REJECT_ROWS = "page_id bigint, url string, reason string"


# ---------------------------------------------------------------- flights


def flight_ingest(stream: DataFrame, output: str, checkpoint: str) -> StreamingQuery:
    """Validate arriving flight files; append valid rows by month and the quarantine.

    Each micro-batch holds whole files; the file source's checkpoint is the record of
    processed files.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        classified = fl.sorted_out(batch).persist()
        write_batch(fl.valid_rows(classified), f"{output}/valid", batch_id, ["month"])
        write_batch(fl.corrupt_lines(classified), f"{output}/quarantine", batch_id)
        classified.unpersist()

    return run_stream(stream, handle, checkpoint)


def read_flight_ingest(spark: SparkSession, output: str) -> tuple[DataFrame, DataFrame]:
    """The accumulated (valid rows, quarantine) of :func:`flight_ingest`."""
    valid = read_batches(spark, f"{output}/valid", FLIGHT_ROWS).select(*fl.VALID_COLUMNS)
    return valid, read_batches(spark, f"{output}/quarantine", QUARANTINE_ROWS)


def flight_route_volume(stream: DataFrame, output: str, checkpoint: str) -> StreamingQuery:
    """Running flights per month and route; late files still update their months.

    A streaming aggregation without watermark keeps every (month, origin, dest) count in
    the state store, and each trigger replaces the result table with the current counts.
    """
    counts = fl.route_volume(fl.parse_flights(stream)[0], ("month",))

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(output)

    return run_stream(counts, handle, checkpoint, output_mode="complete")


# ---------------------------------------------------------------- indicators


def indicator_load(stream: DataFrame, output: str, checkpoint: str,
                   prefix: str = ind.FILE_PREFIX) -> StreamingQuery:
    """Append the panel rows of each arriving indicator file (whole files per batch)."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        try:
            panel = ind.load_panel(batch, prefix)
        except FileNotFoundError:
            return
        write_batch(panel, f"{output}/panel", batch_id)

    return run_stream(stream, handle, checkpoint)


def read_indicator_load(spark: SparkSession, output: str) -> DataFrame:
    """The accumulated panel of :func:`indicator_load`."""
    return read_batches(spark, f"{output}/panel", PANEL_ROWS).select(*ind.PANEL_COLUMNS)


# ---------------------------------------------------------------- reviews


def merge_reviews(batch: DataFrame, target: str, buckets: int = 64) -> list[int]:
    """Merge a batch of raw reviews into the best-score table (bucketed by film)."""
    updates = rv.best_per_key(rv.since(batch))
    return merge_max(target, updates, rv.REVIEW_KEY, "score", BEST_ROWS, buckets, ["film_id"])


def review_upsert(stream: DataFrame, target: str, checkpoint: str, buckets: int = 64) -> StreamingQuery:
    """Merge arriving review batches into the keyed best-score table.

    Stopped at any moment and started again, the job goes on with the first batch that the
    table does not hold yet.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        merge_reviews(batch, target, buckets)

    return run_stream(stream, handle, checkpoint)


def review_summary(stream: DataFrame, output: str, checkpoint: str, buckets: int = 64) -> StreamingQuery:
    """Keep the per-film rating summary current as reviews arrive.

    The best score per key is merged first; then the summary of every film in a touched
    bucket is recomputed from its merged keys and those buckets are replaced.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        touched = merge_reviews(batch, f"{output}/best", buckets)
        if touched:
            best = read_keyed(batch.sparkSession, f"{output}/best", BEST_ROWS, touched)
            replace_buckets(rv.rating_summary(best), f"{output}/summary", ["film_id"], buckets)

    return run_stream(stream, handle, checkpoint)


# ---------------------------------------------------------------- prices


def page_prices(stream: DataFrame, robots: DataFrame, output: str, checkpoint: str) -> StreamingQuery:
    """Extract prices of arriving fetched pages; rejects are written beside them.

    The robots policies are parsed once for each start of the stream.
    """
    policies = pr.stored_policies(robots, f"{output}/policies")

    def handle(batch: DataFrame, batch_id: int) -> None:
        checked = pr.checked_pages(batch, policies).persist()
        prices, rejects = pr.split_checked(checked)
        write_batch(prices, f"{output}/prices", batch_id)
        write_batch(rejects, f"{output}/rejects", batch_id)
        checked.unpersist()

    return run_stream(stream, handle, checkpoint)


def read_page_prices(spark: SparkSession, output: str) -> tuple[DataFrame, DataFrame]:
    """The accumulated (prices, rejects) of :func:`page_prices`."""
    return (
        read_batches(spark, f"{output}/prices", PRICE_ROWS),
        read_batches(spark, f"{output}/rejects", REJECT_ROWS),
    )
