"""Flight job: parsing, quarantine and reports, against SQL restatements and fixtures."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tablework.functions.text import csv_fields
from tablework.jobs import flights as J
from tablework.plans import flights as fl
from tablework.plans import flights_sql as S
from tablework.plans.late_risk import late_risk
from tablework.sources.lines import read_text_lines
from tablework.sources.parquet import partition_counts, write_partitioned
from tablework.tables import SCHEMAS, table
from tests.conftest import duck, same_rows

T0 = dt.datetime(2024, 3, 1, 8, 0, 0)


def lines_df(spark, files):
    rows = []
    for name, lines in files.items():
        for i, line in enumerate(lines, start=1):
            rows.append((name, i, line, T0))
    return spark.createDataFrame(rows, "source_file string, line_no int, line string, arrived_at timestamp_ntz")


HEADER = "year,month,day,origin,dest,dep_delay,arr_delay,cancelled"

# Made-up flights between made-up airports: 7 valid rows and two malformed lines.
SMALL = {
    "flights_2031_05_a.csv": [
        HEADER,
        "2031,5,9,QAA,QBB,3,12,0",
        "2031,5,9,QAA,QBB,1,7,0",
        "2031,5,11,QCC,QAA,,,1",
        "only two fields,9",
    ],
    "flights_2031_06_a.csv": [
        HEADER,
        "2031,6,1,QAA,QBB,8,-4,0",
        "2031,6,2,QBB,QCC,60,71,0",
        "2031,6,30,QBB,QCC,2,0,0",
        "2031,June,3,QBB,QCC,2,0,0",
        "2031,6,30,QDD,QBB,0,33,0",
    ],
}


def test_small_files_reports(spark):
    valid, corrupt = fl.parse_flights(lines_df(spark, SMALL))
    assert valid.count() == 7
    assert {r.raw_line for r in corrupt.collect()} == {"only two fields,9", "2031,June,3,QBB,QCC,2,0,0"}
    # (12 + 7 - 4 + 33) / 4
    assert fl.average_delay(valid, "QBB").collect()[0].avg_arr_delay == 12.0
    top = [(r.origin, r.dest, r.n_flights, r.avg_arr_delay) for r in fl.top_routes(valid).collect()]
    assert top == [
        ("QAA", "QBB", 3, 5.0), ("QBB", "QCC", 2, 35.5), ("QCC", "QAA", 1, None), ("QDD", "QBB", 1, 33.0),
    ]
    monthly = fl.top_routes_per_period(valid).orderBy("month", "rank").collect()
    assert [(r.month, r.origin, r.dest) for r in monthly] == [
        (5, "QAA", "QBB"), (5, "QCC", "QAA"),
        (6, "QBB", "QCC"), (6, "QAA", "QBB"), (6, "QDD", "QBB"),
    ]


def test_long_quoted_field_and_inner_carriage_return(spark):
    # made-up lines: a quoted field of a million characters, and one with many doubled quotes
    long = "x" * 1_000_000
    lines = [HEADER, f'2031,5,1,"{long}",QBB,1,2,0', '2031,5,1,"' + '""' * 9000 + '",QBB,1,2,0', "2031,5,1,QAA,QBB,1,0\r,0"]
    got = {r.line_no: r for r in fl.classify_lines(lines_df(spark, {"flights_2031_05_b.csv": lines})).collect()}
    assert got[2].kind == "valid" and got[2].origin == long
    assert got[3].kind == "valid" and got[3].origin == '"' * 9000
    assert got[4].kind == "corrupt"


# Made-up lines covering each malformed case and the edge cases that stay valid.
ODD = {
    "flights_2024_03_x.csv": [
        HEADER,
        "2024,3,1,AAA,BBB,1,2,0\r",          # CRLF ending: valid
        "",                                  # empty
        "\r",                                # empty after dropping the carriage return
        "2024,3,1,AAA,BBB,1,2",              # too few fields
        "2024,3,1,AAA,BBB,1,2,0,EXTRA",      # too many fields
        "2024,3,1,AAA,BBB,1.5,2,0",          # decimal in an integer field
        "2024,Mar,1,AAA,BBB,1,2,0",          # text month
        "2024,3,1,AAA,BBB,99999999999,2,0",  # beyond 32 bits
        "2024,3,1,AAA,BBB,N/A,2,0",          # N/A
        '2024,3,1,"AAA", BBB,-1,-2,0',       # quoted and space-led codes stay as written
        "2024,3,1,,,,,",                     # all optional fields empty: valid
        "2024,3,1,aaa,BBB,+1,2,0",           # plus sign is not allowed
        " ",                                 # blank but not empty: malformed
        "2024,3,1,AAA,BBB,2147483647,-2147483648,0",  # range ends are valid
        "2024,3,1,AAA,BBB,1,2,0",            # repeated line stays a row
        "2024,3,1,AAA,BBB,1,2,0",
        '2024,3,1,"A,B",CCC,1,2,0',          # quoted comma
    ],
}


def test_fields_of_lines_with_and_without_quotes(spark):
    # made-up lines; only the ones with a quote need more than a split at commas
    want = {
        "": [""], ",": ["", ""], "a,,": ["a", "", ""], " a,b\rc,\n": [" a", "b\rc", "\n"], "é,日本": ["é", "日本"],
        '"a,b",c': ["a,b", "c"], '"a ""b""",': ['a "b"', ""], 'a"b,c"': ['a"b', 'c"'], '"a"b,c': ['"a"b', "c"],
    }
    lines = spark.createDataFrame([(line,) for line in want], "line string")
    assert {r.line: r.fields for r in lines.select("line", csv_fields(F.col("line")).alias("fields")).collect()} == want


def test_validity_edge_cases(spark):
    c = {(r.line_no): r for r in fl.classify_lines(lines_df(spark, ODD)).collect()}
    kinds = {n: c[n].kind for n in c}
    assert kinds[1] == "header"
    assert kinds[2] == "valid" and c[2].text == "2024,3,1,AAA,BBB,1,2,0"
    assert kinds[3] == kinds[4] == "empty"
    for n in (5, 6, 7, 8, 9, 10, 13, 14):
        assert kinds[n] == "corrupt", n
    assert kinds[11] == "valid" and c[11].origin == "AAA" and c[11].dest == " BBB"
    assert kinds[12] == "valid" and c[12].origin is None and c[12].arr_delay is None
    assert kinds[15] == "valid" and c[15].dep_delay == 2147483647
    assert kinds[16] == kinds[17] == "valid"
    assert kinds[18] == "valid" and c[18].origin == "A,B"
    rep = fl.file_report(lines_df(spark, ODD)).collect()[0]
    assert rep.n_valid + rep.n_corrupt + rep.n_empty + 1 == rep.n_lines


def test_sorted_out_lines_give_both_outputs_and_keep_little_text(spark):
    lines = lines_df(spark, ODD)
    kept = fl.sorted_out(lines)
    for ours, whole in zip((fl.valid_rows(kept), fl.corrupt_lines(kept)), fl.parse_flights(lines)):
        assert ours.columns == whole.columns
        same_rows(ours.collect(), whole.collect())
    assert {r.kind for r in kept.filter("text IS NOT NULL").collect()} == {"corrupt"}


def test_validity_does_not_depend_on_projection(spark):
    valid, _ = fl.parse_flights(lines_df(spark, ODD))
    assert valid.select("dest").count() == valid.count() == 7


@pytest.mark.parametrize(
    "query, sql",
    [
        (J.flight_corrupt_lines, S.CORRUPT_FLIGHT_LINES_SQL),
        (J.flight_file_report, S.FLIGHT_FILE_REPORT_SQL),
        (J.average_delay_by_dest, S.AVERAGE_DELAY_BY_DEST_SQL),
        (J.dest_average_delay, S.LAX_AVERAGE_DELAY_SQL),
        (J.route_stats, S.ROUTE_STATS_SQL),
        (J.top_routes_by_volume, S.TOP_ROUTES_BY_VOLUME_SQL),
        (J.monthly_route_volume, S.MONTHLY_ROUTE_VOLUME_SQL),
        (J.monthly_top_routes, S.MONTHLY_TOP_ROUTES_SQL),
        (J.year_month_top_routes, S.YEAR_MONTH_TOP_ROUTES_SQL),
        (J.late_flight_rows, S.LATE_FLIGHT_ROWS_SQL),
        (J.arrival_delay_fit_by_dest, S.ARRIVAL_DELAY_FIT_SQL),
        (J.hub_reachability, S.HUB_REACHABILITY_SQL),
        (J.flight_month_partition_write, S.MONTH_PARTITION_COUNTS_SQL),
        (J.flight_csv_ingest, S.VALID_FLIGHT_ROWS_SQL),
        (J.airport_on_time_performance, S.AIRPORT_SCORECARD_SQL),
        (J.flight_repeat_deliveries, S.REPEAT_DELIVERIES_SQL),
    ],
    ids=lambda x: getattr(x, "__name__", "sql"),
)
def test_against_sql(spark, sf001, query, sql):
    same_rows(query(spark, sf001).collect(), duck(sf001, sql), rel=1e-6)


def test_quantiles_within_tolerance(spark, sf001):
    got = {r.dest: r for r in J.dest_delay_quantiles_approx(spark, sf001).collect()}
    delays = {}
    for dest, d in duck(sf001, f"SELECT dest, arr_delay FROM ({S.VALID_FLIGHT_ROWS_SQL}) "
                               "WHERE dest IS NOT NULL AND arr_delay IS NOT NULL"):
        delays.setdefault(dest, []).append(d)
    assert set(got) == set(delays)
    for dest, vals in delays.items():
        n = len(vals)
        assert got[dest].n == n
        for q, v in ((0.5, got[dest].p50), (0.9, got[dest].p90), (0.99, got[dest].p99)):
            assert v in vals
            assert sum(x < v for x in vals) <= q * n + 0.01 * n
            assert sum(x <= v for x in vals) >= q * n - 0.01 * n


def test_distinct_dests_within_tolerance(spark, sf001):
    got = {r.origin: r.n_dests for r in J.origin_distinct_dests_approx(spark, sf001).collect()}
    exact = dict(duck(sf001, f"SELECT origin, count(DISTINCT dest) FROM ({S.VALID_FLIGHT_ROWS_SQL}) "
                             "WHERE origin IS NOT NULL GROUP BY origin"))
    assert set(got) == set(exact)
    errs = [abs(got[o] - exact[o]) / max(exact[o], 1) for o in exact]
    assert all(e <= 0.15 for e in errs)
    assert sum(e <= 0.05 for e in errs) >= 0.95 * len(errs)


def test_partitioned_write_replaces(spark, tmp_path):
    valid, _ = fl.parse_flights(lines_df(spark, SMALL))
    out = str(tmp_path / "by_month")
    write_partitioned(valid, out, ["month"])
    write_partitioned(valid, out, ["month"])
    counts = {r.month: r.n_rows for r in partition_counts(spark, out, "month", "int").collect()}
    assert counts == {5: 3, 6: 4}
    back = spark.read.parquet(out).filter(F.col("month") == 6)
    assert "PartitionFilters: [isnotnull(month" in back._jdf.queryExecution().executedPlan().toString()


def test_raw_files_read_in_splits_give_the_same_reports(spark, sf0001, tmp_path):
    lines = table(spark, sf0001, "flight_lines").select("source_file", "line_no", "line").toPandas()
    raw = tmp_path / "raw"
    raw.mkdir()
    for name, file in lines.sort_values("line_no").groupby("source_file"):
        (raw / name).write_text("".join(line + "\n" for line in file.line), newline="")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    try:
        read = read_text_lines(spark, str(raw))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    got = read.select("source_file", "line_no", "line").toPandas()
    key = ["source_file", "line_no"]
    assert got.sort_values(key).values.tolist() == lines.sort_values(key).values.tolist()
    out = fl.flight_job(read, str(tmp_path / "out"))
    same_rows(out["reports"].collect(), duck(sf0001, S.RUN_REPORTS_SQL), rel=1e-6)
    same_rows(out["quarantine"].collect(), duck(sf0001, S.CORRUPT_FLIGHT_LINES_SQL))


def test_repeats_of_one_row(spark):
    rows = [HEADER, *["2024,1,1,AAA,,5,,0"] * 38, '2024,1,1,"AAA",,5,,0\r', "2024,1,1,AAA,,5,0,0"]
    got = fl.repeat_deliveries(lines_df(spark, {"a.csv": rows})).collect()
    assert len(got) == 38 and {(r.first_file, r.first_line_no) for r in got} == {("a.csv", 2)}


def test_repeats_are_spread_over_tasks_by_number_of_rows(spark):
    rows = [HEADER, *["2024,1,1,AAA,BBB,5,,0"] * 800, *[f"2024,1,2,AAA,BBB,{i // 2},,0" for i in range(800)]]
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)  # as for tables too large to broadcast
    try:
        repeats = fl.repeat_deliveries(lines_df(spark, {"a.csv": rows}), rows_per_task=100)
        got = repeats.withColumn("task", F.spark_partition_id()).collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert {(r.line_no, r.first_line_no) for r in got} == {(n, 2) for n in range(3, 802)} | {(n, n - 1) for n in range(803, 1602, 2)}
    assert max(Counter(r.task for r in got).values()) < 200


def timed_df(spark, rows):
    return spark.createDataFrame([("t.csv", i + 2, line, None) for i, line in enumerate(rows)], SCHEMAS["flight_timed_lines"])


def test_delays_by_hour(spark):
    times = ["5", "0059", "630", "0630", "2400", "1275", "-5", "", "6:30"]
    got = fl.delay_by_hour(timed_df(spark, [f"2025,1,1,A,B,{i},,0,{t}" for i, t in enumerate(times)])).collect()
    assert {(r.hour, r.n_flights, r.avg_dep_delay, r.avg_arr_delay) for r in got} == {
        (0, 2, 0.5, None), (6, 2, 2.5, None), (None, 4, 5.5, None),
    }


def test_late_risk_learns_from_earlier_months_only(spark):
    # made-up flights: late in the evening, punctual in the morning
    past = [f"2025,{m},{d},A,B,0,{30 * (h > 1200)},0,{h}" for m in (1, 2) for d in range(1, 20) for h in (700, 2100)]
    past += ["2025,1,5,A,B,0,40,0,700", "2025,1,5,A,B,0,0,0,2100", "2025,,5,A,B,0,0,0,2100"]
    later = ["2025,3,1,A,B,0,{0},0,700", "2025,3,1,A,B,0,,0,2100", "2025,4,31,Q,,,{0},,"]
    risks = []
    for delay in (0, 90):
        got = late_risk(timed_df(spark, past + [line.format(delay) for line in later]), 2025, 3).orderBy("line_no").collect()
        assert [r.late for r in got] == [delay > 15, None, delay > 15]
        risks.append([r.risk for r in got])
    assert risks[0] == risks[1] and risks[0][0] < 0.3 < 0.7 < risks[0][1]
    alone = late_risk(timed_df(spark, [later[1]]), 2025, 3).first()
    assert alone.risk == 0.5


def test_readable_fields_of_malformed_lines(spark):
    # made-up damage: a word for a month, fields missing, one field too many, a value out of range
    lines = [HEADER, "2024,Feb,3,ABC,XYZ,5,2.5,0", "junk,9999,9999", "2024,1,2,ABC,,5,,0,more", "2024,1,2,ABC,XYZ,99999999999,1,0", "2024,1,2,ABC,XYZ,1,1,0"]
    got = fl.readable_fields(fl.parse_flights(lines_df(spark, {"f.csv": lines}))[1]).orderBy("line_no").collect()
    assert [tuple(r)[1:] for r in got] == [
        (2, 2024, None, 3, "ABC", "XYZ", 5, None, 0, 8, ["month", "arr_delay"]),
        (3, None, 9999, 9999, None, None, None, None, None, 3, ["year", "origin", "dest", "dep_delay", "arr_delay", "cancelled"]),
        (4, 2024, 1, 2, "ABC", None, 5, None, 0, 9, []),
        (5, 2024, 1, 2, "ABC", "XYZ", None, 1, 0, 8, ["dep_delay"]),
    ]


def test_every_malformed_line_is_read(spark, sf0001):
    rescued = J.flight_quarantine_rescue(spark, sf0001)
    assert rescued.count() == J.flight_corrupt_lines(spark, sf0001).count() > 0
    assert rescued.filter("size(bad_fields) = 0 and n_fields <= 8").isEmpty()
