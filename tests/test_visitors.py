"""Visitor and arrival jobs against reference SQL, brute force and worked examples."""

import datetime as dt
import itertools
import math
import os
from collections import defaultdict

import pytest

from keyledger.plans import arrivals, enrich, visitors, visits
from tests.conftest import assert_matches_sql

FOLDERS = ("odd", "sf0.001")


def folder(name):
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.mark.parametrize("data", FOLDERS)
@pytest.mark.parametrize("job,sql", [
    (arrivals.late_line_report, arrivals.LATE_LINE_REPORT_SQL),
    (arrivals.checkout_funnel, arrivals.CHECKOUT_FUNNEL_SQL),
    (visitors.visitor_retention, visitors.VISITOR_RETENTION_SQL),
    (enrich.reconcile_people, enrich.RECONCILE_PEOPLE_SQL),
], ids=lambda x: getattr(x, "__name__", "sql"))
def test_jobs_match_sql(spark, data, job, sql):
    assert_matches_sql(job(spark, folder(data)), folder(data), sql)


@pytest.mark.parametrize("data", FOLDERS)
def test_baskets_equal_a_search_of_every_set(spark, data):
    baskets = defaultdict(set)
    for r in visits.parse_visit_log(spark, folder(data)).select("visitor", "amount", visits.host_of("url").alias("host")).collect():
        if r.amount > 0 and r.host is not None:
            baskets[r.visitor].add(r.host)
    counts, size = {}, 0
    level = [frozenset([h]) for h in set(itertools.chain(*baskets.values()))]
    while level:
        size += 1
        kept = {s: n for s in level if 50 * (n := sum(s <= b for b in baskets.values())) >= len(baskets)}
        counts |= kept
        level = list({a | b for a in kept for b in kept if len(a | b) == size + 1})
    got = visitors.frequent_baskets(spark, folder(data)).collect()
    assert {r.shops: r.n for r in got} == {",".join(sorted(s)): n for s, n in counts.items()}
    assert all(r.size == len(r.shops.split(",")) and r.support == r.n / len(baskets) for r in got)


def test_segments_hold_the_visitors_nearest_to_their_centre(spark, sf_small):
    summary = {r.visitor: r for r in visits.visitor_summary(spark, sf_small).collect()}
    raw = {v: [math.log1p(r.visits), math.log1p(r.active_days), math.log1p(max(r.sales, 0))] for v, r in summary.items()}
    columns = list(zip(*raw.values()))
    means = [sum(c) / len(c) for c in columns]
    spread = [math.sqrt(sum((x - m) ** 2 for x in c) / len(c)) for c, m in zip(columns, means)]
    points = {v: [(x - m) / s for x, m, s in zip(p, means, spread)] for v, p in raw.items()}
    segments = {r.visitor: r.segment for r in visitors.visitor_segments(spark, sf_small).collect()}
    assert set(segments) == set(points) and set(segments.values()) == {1, 2, 3, 4, 5}
    groups = defaultdict(list)
    for v, s in segments.items():
        groups[s].append(points[v])
    centres = {s: [sum(x) / len(x) for x in zip(*ps)] for s, ps in groups.items()}
    wrong = sum(math.dist(points[v], centres[s]) > min(math.dist(points[v], c) for c in centres.values()) + 1e-9 for v, s in segments.items())
    assert wrong <= 0.01 * len(points)


def test_few_kinds_of_visitors_are_a_segment_each(spark):
    # Made-up visitors of three kinds; a net refund counts as no sales.
    rows = [(1, 2, 1, 0), (2, 2, 1, -50), (3, 9, 4, 700), (4, 1, 1, 0)]
    summary = spark.createDataFrame(rows, "visitor int, visits long, active_days long, sales long")
    got = {r.visitor: r.segment for r in visitors.segments_of(summary).collect()}
    assert got[1] == got[2] and sorted({got[1], got[3], got[4]}) == [1, 2, 3]
    assert visitors.segments_of(summary.limit(0)).count() == 0


def test_forecast_beats_the_overall_share(spark, sf_medium):
    rows = visitors.return_forecast(spark, sf_medium).collect()
    dates = defaultdict(set)
    for r in visits.with_date(visits.parse_visit_log(spark, sf_medium)).where("date is not null").collect():
        dates[r.visitor].add(r.date)
    cutoff = max(map(max, dates.values())) - dt.timedelta(28)
    assert {r.visitor: r.returned for r in rows} == {v: max(d) > cutoff for v, d in dates.items() if min(d) <= cutoff}
    share = sum(r.returned for r in rows) / len(rows)
    error = sum((r.return_prob - r.returned) ** 2 for r in rows) / len(rows)
    assert all(0 <= r.return_prob <= 1 for r in rows)
    assert error < share * (1 - share)


def test_an_empty_log_has_no_visitors(spark):
    records = spark.createDataFrame([], "day string, visitor int, url string, amount int")
    assert visitors.forecast_of(records).count() == visitors.retention_of(records).count() == visitors.baskets_of(records).count() == 0
    dated = visits.with_date(records).selectExpr("*", "0L as arrival")
    assert arrivals.late_lines_of(dated).count() == arrivals.funnel_of(dated).count() == 0
