"""Command line: run one of the four jobs on given input and output locations.

    python -m tablework.cli flights    --lines PATH   --output PATH [--dest LAX]
    python -m tablework.cli reviews    --reviews PATH --catalog PATH --output PATH
    python -m tablework.cli indicators --lines PATH   --codes PATH   --output PATH
                                       [--prefix API_] [--country NAME] [--benchmark LAC]
    python -m tablework.cli prices     --pages PATH   --robots PATH  --output PATH

Line inputs may be a Parquet table of lines (``source_file, line_no, line[, arrived_at]``)
or a folder of raw text files, which is read in splits.  Review and catalog inputs may be Parquet or headed CSV
(``.csv``); the others are Parquet tables.  The session comes from
``spark-submit`` or the local defaults; outputs replace what the locations held.  Where the
session names no checkpoint folder, ``work`` below the output takes its place.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from tablework.plans import flights, indicators, prices, reviews
from tablework.sources.csv import read_table
from tablework.sources.lines import read_lines_table
from tablework.tables import SCHEMAS


def _session() -> SparkSession:
    return (
        SparkSession.builder.appName("tablework")
        .config("spark.sql.adaptive.enabled", "true")
        .getOrCreate()
    )


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tablework")
    sub = parser.add_subparsers(dest="job", required=True)
    p = sub.add_parser("flights", help="validate flight CSV lines, write by month, report")
    p.add_argument("--lines", required=True)
    p.add_argument("--output", required=True)
    p.add_argument("--dest", default="LAX", help="destination of the delay report")
    p = sub.add_parser("reviews", help="integrate critic reviews with the film catalog")
    p.add_argument("--reviews", required=True)
    p.add_argument("--catalog", required=True)
    p.add_argument("--output", required=True)
    p.add_argument("--since", default=reviews.CUTOFF)
    p = sub.add_parser("indicators", help="load indicator downloads and report per country")
    p.add_argument("--lines", required=True)
    p.add_argument("--codes", required=True)
    p.add_argument("--output", required=True)
    p.add_argument("--prefix", default=indicators.FILE_PREFIX, help="beginning of the file names")
    p.add_argument("--country", help="print the metrics of this country only")
    p.add_argument("--benchmark", default="LAC", help="code of the region to compare with")
    p = sub.add_parser("prices", help="extract prices from stored page fetches")
    p.add_argument("--pages", required=True)
    p.add_argument("--robots", required=True)
    p.add_argument("--output", required=True)
    args = parser.parse_args(argv)

    spark = _session()
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(spark.conf.get("spark.checkpoint.dir", f"{args.output}/work"))
    if args.job == "flights":
        flights.flight_job(read_lines_table(spark, args.lines), args.output, args.dest)
    elif args.job == "reviews":
        reviews.review_job(
            read_table(spark, args.catalog, SCHEMAS["film_catalog"]),
            read_table(spark, args.reviews, SCHEMAS["film_reviews"]),
            args.output,
            args.since,
        )
    elif args.job == "indicators":
        indicators.indicator_job(
            read_lines_table(spark, args.lines), spark.read.parquet(args.codes), args.output,
            args.prefix, args.country, args.benchmark,
        )
    elif args.job == "prices":
        prices.price_job(spark.read.parquet(args.pages), spark.read.parquet(args.robots), args.output)


if __name__ == "__main__":
    main()
