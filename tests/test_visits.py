"""Access-log jobs against their reference SQL, on the small and the odd tables."""

import os

import pytest
from pyspark.sql import functions as F

from keyledger.plans import visits
from tests.conftest import assert_matches_sql

CASES = [
    ("parse_visit_log", visits.PARSE_VISIT_LOG_SQL),
    ("daily_metrics", visits.DAILY_METRICS_SQL),
    ("daily_metrics_per_shop", visits.DAILY_METRICS_PER_SHOP_SQL),
    ("daily_new_visitors", visits.DAILY_NEW_VISITORS_SQL),
    ("monthly_metrics", visits.MONTHLY_METRICS_SQL),
    ("visitor_summary", visits.VISITOR_SUMMARY_SQL),
    ("top_visitors_per_day", visits.TOP_VISITORS_PER_DAY_SQL),
    ("top_urls", visits.TOP_URLS_SQL),
    ("dedup_visit_log", visits.DEDUP_VISIT_LOG_SQL),
    ("bad_line_report", visits.BAD_LINE_REPORT_SQL),
    ("daily_refunds", visits.DAILY_REFUNDS_SQL),
    ("daily_returning_visitors", visits.DAILY_RETURNING_VISITORS_SQL),
    ("top_hosts_per_month", visits.TOP_HOSTS_PER_MONTH_SQL),
    ("shop_conversion", visits.SHOP_CONVERSION_SQL),
]


@pytest.mark.parametrize("name,sql", CASES)
def test_visit_jobs_match_sql_on_odd_rows(spark, name, sql):
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    assert_matches_sql(getattr(visits, name)(spark, odd), odd, sql)


def test_quarantine_plus_valid_equals_input(spark, sf_small, scratch_dir):
    q = os.path.join(scratch_dir, "q")
    valid = visits.parse_visit_log(spark, sf_small, work_path=q)
    total = spark.read.parquet(f"{sf_small}/visit_log.parquet").count()
    from keyledger.sources.text_records import quarantine

    assert valid.count() + quarantine(spark, q).count() == total


def test_parse_rules_on_made_up_lines(spark, scratch_dir):
    # Made-up log lines covering each rule.
    lines = [
        "2023-3-7,001,http://a.test/x,100",
        "2023-3-7, 1 ,http://a.test/x,-5,extra",
        "",
        "2023-3-7,abc,http://a.test/x,1",
        "2023-3-7,2,http://a.test/x",
        "2023-3-7,2,http://a.test/x,12.50",
        "2023-3-7,2,http://a.test/x,99999999999",
        "2023-3-7,0x1F,u,1",
        "2023-3-7,3,,7,,",
    ]
    from keyledger.sources.text_records import parse_visit_lines

    parsed = parse_visit_lines(spark.createDataFrame([(x,) for x in lines], "line string"))
    got = {r.line: (r.visitor, r.amount, r.reason) for r in parsed.collect()}
    assert got[lines[0]] == (1, 100, None)
    assert got[lines[1]] == (1, -5, None)
    assert got[""][2] == "blank"
    assert got[lines[3]][2] == "visitor"
    assert got[lines[4]][2] == "short"
    assert got[lines[5]][2] == "amount"
    assert got[lines[6]][2] == "amount"
    assert got[lines[7]][2] == "visitor"
    assert got[lines[8]] == (3, 7, None)


def test_preview_is_bounded_and_drawn_from_input(spark, sf_small):
    rows = visits.preview_rows(spark, sf_small).collect()
    assert len(rows) == 20
    all_lines = spark.read.parquet(f"{sf_small}/visit_log.parquet").groupBy("line").count()
    got = spark.createDataFrame(rows).groupBy("line").count().withColumnRenamed("count", "c")
    assert got.join(all_lines, "line").where(F.col("c") > F.col("count")).count() == 0


def test_generic_delimited_parser_equals_the_log_parser(spark):
    from keyledger.sources.text_records import accepted, parse_delimited, parse_visit_lines

    lines = spark.read.parquet(f"{os.environ['TEST_DATA_DIR']}/odd/visit_log.parquet")
    generic = parse_delimited(lines, ",", "day string, visitor int, url string, amount int")
    specific = parse_visit_lines(lines)

    def rows(df):
        return sorted(map(tuple, accepted(df).collect()), key=repr)

    assert rows(generic) == rows(specific)


def test_generic_delimited_parser_types_and_reasons(spark):
    from keyledger.sources.text_records import parse_delimited

    # Made-up semicolon lines covering each type and each rejection.
    lines = ["a;1;2;2.5;2023-3-7", "b; 7 ;9999999999;1e3;2023-03-07", "c;x;1;1;2023-1-1", "d;1;1;1;2023-2-30",
             "e;1", "f;2;3;;"]
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    got = {r.line: tuple(r)[1:] for r in parse_delimited(df, ";", "k string, i int, b bigint, d double, dt date", 2).collect()}
    import datetime as dt

    assert got[lines[0]] == ("a", 1, 2, 2.5, dt.date(2023, 3, 7), None)
    assert got[lines[1]] == ("b", 7, 9999999999, 1000.0, dt.date(2023, 3, 7), None)
    assert got[lines[2]][-1] == "i"
    assert got[lines[3]][-1] == "dt"
    assert got[lines[4]] == ("e", 1, None, None, None, None)
    assert got[lines[5]] == ("f", 2, 3, None, None, None)


def test_one_parse_feeds_every_metric(spark, scratch_dir):
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    records = visits.parse_visit_log(spark, odd, work_path=os.path.join(scratch_dir, "parsed"))
    pairs = [
        (visits.daily_totals, visits.daily_metrics),
        (visits.per_shop_of, visits.daily_metrics_per_shop),
        (visits.monthly_of, visits.monthly_metrics),
        (visits.visitor_summary_of, visits.visitor_summary),
        (visits.top_urls_of, visits.top_urls),
        (visits.conversion_of, visits.shop_conversion),
    ]
    for metric, job in pairs:
        assert sorted(map(tuple, metric(records).collect()), key=repr) == sorted(
            map(tuple, job(spark, odd).collect()), key=repr
        )


def test_approx_daily_visitors_within_five_percent(spark):
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    exact = {r.day: r.visitors for r in visits.daily_metrics(spark, odd).collect()}
    approx = {r.day: r.visitors_est for r in visits.approx_daily_visitors(spark, odd).collect()}
    assert set(exact) == set(approx)
    for day, n in exact.items():
        assert abs(approx[day] - n) <= 0.05 * n, day
        if n == 1:
            assert approx[day] == 1


def test_lazy_accept_equals_materialized(spark, scratch_dir):
    from keyledger.sources.tables import read_lines
    from keyledger.sources.text_records import accept, parse_visit_lines, quarantine

    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    lines = read_lines(spark, odd, "visit_log")
    written = accept(spark, parse_visit_lines(lines), "t", os.path.join(scratch_dir, "a"))
    lazy = accept(spark, parse_visit_lines(lines), "t", os.path.join(scratch_dir, "b"), materialize=False)
    assert sorted(map(tuple, written.collect()), key=repr) == sorted(map(tuple, lazy.collect()), key=repr)
    q_a = sorted(map(tuple, quarantine(spark, os.path.join(scratch_dir, "a")).collect()), key=repr)
    q_b = sorted(map(tuple, quarantine(spark, os.path.join(scratch_dir, "b")).collect()), key=repr)
    assert q_a == q_b and len(q_a) > 0


def test_rejection_summary_matches_sql(spark):
    from keyledger.plans import quality

    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    assert_matches_sql(quality.rejection_summary(spark, odd), odd, quality.REJECTION_SUMMARY_SQL)
    got = {(r.table, r.reason): r.n for r in quality.rejection_summary(spark, odd).collect()}
    bad = {r.reason: r.n for r in visits.bad_line_report(spark, odd).collect()}
    assert {reason: n for (table, reason), n in got.items() if table == "visit_log"} == bad
