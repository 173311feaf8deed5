"""The command line runs a whole job from input to output locations."""

from __future__ import annotations

import os

from tablework import cli


def test_flights_command(spark, sf0001, tmp_path):
    out = str(tmp_path / "flights")
    cli.main(["flights", "--lines", os.path.join(sf0001, "flight_lines.parquet"), "--output", out])
    assert spark.read.parquet(f"{out}/valid").count() > 0
    assert spark.read.parquet(f"{out}/reports").where("report = 'top_routes'").count() == 10


def test_reviews_command(spark, sf0001, tmp_path):
    out = str(tmp_path / "reviews")
    cli.main(["reviews", "--reviews", os.path.join(sf0001, "film_reviews.parquet"),
              "--catalog", os.path.join(sf0001, "film_catalog.parquet"), "--output", out])
    assert "release_year" in spark.read.parquet(out).columns


def test_text_files_as_lines(spark, tmp_path):
    from tablework.sources.lines import read_text_lines

    d = tmp_path / "raw"
    d.mkdir()
    (d / "flights_2024_01_a.csv").write_text("h\r\na,b\r\n\r\nc\r\n")
    rows = sorted((r.line_no, r.line) for r in read_text_lines(spark, str(d)).collect())
    assert rows == [(1, "h\r"), (2, "a,b\r"), (3, "\r"), (4, "c\r")]
    # an empty last line stays a line
    (d / "flights_2024_01_a.csv").write_text("h\nx\n\n")
    rows = sorted((r.line_no, r.line) for r in read_text_lines(spark, str(d)).collect())
    assert rows == [(1, "h"), (2, "x"), (3, "")]


def test_indicators_command(spark, sf0001, tmp_path):
    out = str(tmp_path / "indicators")
    cli.main(["indicators", "--lines", os.path.join(sf0001, "indicator_lines.parquet"),
              "--codes", os.path.join(sf0001, "aggregate_codes.parquet"), "--output", out])
    assert os.listdir(out)


def test_catalog_from_csv(spark, tmp_path):
    from tablework.sources.csv import read_csv_table

    path = tmp_path / "catalog.csv"
    # Made-up catalog rows, one title holding a comma and quotes.
    path.write_text('film_id,title,release_year,genre\n1,"Wild, ""Glass""",1974,Comedy\n2,Plain,,\n')
    rows = read_csv_table(spark, str(path), "film_id bigint, title string, release_year bigint, genre string").collect()
    assert [(r.film_id, r.title, r.release_year) for r in rows] == [(1, 'Wild, "Glass"', 1974), (2, "Plain", None)]
