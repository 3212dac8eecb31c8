"""Jobs over arrivals and shops: against reference SQL, brute force, hot keys and restarts."""

import os
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from keyledger.operators.intervals import merge_intervals, overlapping_pairs
from keyledger.operators.ordered import as_of_join, running_totals
from keyledger.operators.quantiles import exact_quantiles
from keyledger.plans import arrivals, shops
from keyledger.streaming import in_order
from keyledger.streaming.common import run_until_done
from tests.conftest import assert_matches_sql, duckdb_rows


def folder(name):
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.mark.parametrize("data", ["odd", "sf0.001", "sf0.01"])
@pytest.mark.parametrize("job,sql", [
    (arrivals.purchase_sources, arrivals.PURCHASE_SOURCES_SQL),
    (arrivals.account_statements, arrivals.ACCOUNT_STATEMENTS_SQL),
    (shops.shop_overlap, shops.SHOP_OVERLAP_SQL),
    (shops.unusual_purchases, shops.UNUSUAL_PURCHASES_SQL),
    (in_order.streaming_visit_spells, in_order.VISIT_SPELLS_SQL),
    (in_order.streaming_abandoned_carts, in_order.ABANDONED_CARTS_SQL),
], ids=lambda x: getattr(x, "__name__", "sql"))
def test_jobs_match_sql(spark, data, job, sql):
    assert_matches_sql(job(spark, folder(data)), folder(data), sql)


def test_cut_keys_give_the_same_rows(spark, sf_medium):
    # Blocks of 200 rows cut the busiest visitors into many.
    lines = arrivals.records(spark, sf_medium, "cut_keys", ("visitor", "day", "url", "amount"))
    for job in (arrivals.sources_of, arrivals.statements_of):
        whole, cut = (sorted(map(tuple, job(lines, rows).collect()), key=lambda r: r[0]) for rows in (10**9, 200))
        assert whole == cut and len(cut) > 1000


def rows_by_task(df):
    return [r.n for r in df.groupBy(F.spark_partition_id()).agg(F.count("*").alias("n"), F.max("total")).collect()]


def test_a_hot_key_spreads_over_tasks(spark):
    # Made-up rows of which one key holds nearly all.
    rows = spark.range(20_000).select(F.when(F.col("id") % 50 == 0, F.col("id")).otherwise(-1).alias("k"), "id", F.lit(1).alias("v"))
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        whole, cut = (rows_by_task(running_totals(rows, ["k"], "id", {"total": "v"}, n)) for n in (10**9, 500))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert max(whole) > 19_000 and max(cut) < 8_000 and sum(cut) == 20_000


@pytest.mark.parametrize("block_rows", [3, 20, 10**6])
def test_ordered_operators_equal_brute_force(spark, block_rows):
    # Made-up rows with null keys, null values, equal orders, negative orders and a clashing name.
    rng = random.Random(block_rows)
    left = [(rng.choice([None, 1, 1, 1, 2]), rng.randrange(-50, 50), rng.choice([None, 1, -5]), i) for i in range(120)]
    right = [(rng.choice([None, 1, 1, 3]), rng.randrange(-50, 50), rng.choice([None, "a", "b"])) for _ in range(80)]
    a = spark.createDataFrame(left, "k int, t int, v int, id int").repartition(3)
    b = spark.createDataFrame(right, "k int, t int, name string").repartition(3)
    got = {r.id: (r.total, r.n) for r in running_totals(a, ["k"], "t", {"total": "v", "n": "1"}, block_rows).collect()}
    for k, t, _, i in left:
        seen = [v for k2, t2, v, _ in left if k2 == k and t2 <= t]
        values = [v for v in seen if v is not None]
        assert got[i] == (sum(values) if values else None, len(seen))
    joined = as_of_join(a, b, ["k"], "t", ["name"], block_rows).collect()
    assert len(joined) == len(left)
    for r in joined:
        earlier = [(t, n is not None, n or "") for k, t, n in right if k == r.k and t < r.t]
        assert r.name == ((max(earlier)[2] or None) if earlier else None)
    empty = a.limit(0)
    assert running_totals(empty, ["k"], "t", {"total": "v"}).count() == as_of_join(empty, b, ["k"], "t", ["name"]).count() == 0


@pytest.mark.parametrize("bin_days", [1, 5, 28])
def test_overlaps_equal_brute_force(spark, bin_days):
    rng = random.Random(bin_days)
    rows = [(rng.randrange(3), rng.choice("xyz"), a := rng.randrange(-40, 40), a + rng.randrange(30)) for _ in range(90)]
    df = spark.createDataFrame(rows, "k int, item string, a int, b int").select(
        "k", "item", F.date_from_unix_date("a").alias("first"), F.date_from_unix_date("b").alias("last"))
    got = sorted(map(tuple, overlapping_pairs(df, ["k"], "item", "first", "last", bin_days).collect()))
    assert got == sorted(
        (k, i, j, min(b, d) - max(a, c) + 1) for k, i, a, b in rows for m, j, c, d in rows if k == m and i < j and a <= d and c <= b)
    merged = merge_intervals(df, ["k"], "first", "last", 2).select("k", F.unix_date("first"), F.unix_date("last")).collect()
    expected = []
    for k, a, b in sorted((k, a, b) for k, _, a, b in rows):
        if expected and expected[-1][0] == k and a <= expected[-1][2] + 2:
            expected[-1][2] = max(b, expected[-1][2])
        else:
            expected.append([k, a, b])
    assert sorted(map(list, merged)) == expected


def test_exact_quantiles_of_extreme_values(spark):
    rng = random.Random(5)
    rows = [(rng.choice([None, "a", "b"]), rng.choice([None, -(2**31), 2**31 - 1, -1, 0, 65535, 65536, rng.randrange(-(10**9), 10**9)])) for _ in range(500)]
    rows.append(("only null", None))
    values = defaultdict(list)
    for k, v in rows:
        if v is not None:
            values[k].append(v)
    df = spark.createDataFrame(rows, "k string, v int").repartition(4)
    got = {r.k: (r.low, r.mid, r.top) for r in exact_quantiles(df, ["k"], "v", {"low": 0.25, "mid": 0.5, "top": 1.0}).collect()}
    assert got == {k: tuple(sorted(v)[-(-len(v) * q // 4) - 1] for q in (1, 2, 4)) for k, v in values.items()}


@pytest.mark.parametrize("data", ["odd", "sf0.01"])
def test_cube_is_exact_but_for_estimated_visitors(spark, data):
    _, expected = duckdb_rows(folder(data), shops.EXACT_SALES_CUBE_SQL)
    exact = {r[:3]: r[3:] for r in expected}
    rows = shops.sales_cube(spark, folder(data)).collect()
    assert len(rows) == len(exact)
    for r in rows:
        visits, sales, visitors = exact[r.month, r.host, r.section]
        assert (r.visits, r.sales) == (visits, sales) and abs(r.visitors_est - visitors) <= 0.05 * visitors


@pytest.mark.parametrize("start,result,sql", [
    (in_order.start_visit_spells, in_order.visit_spells, in_order.VISIT_SPELLS_SQL),
    (in_order.start_abandoned_carts, in_order.abandoned_carts, in_order.ABANDONED_CARTS_SQL),
], ids=["spells", "carts"])
def test_streams_survive_failures_and_forget_what_is_final(spark, sf_small, scratch_dir, start, result, sql):
    table = spark.read.parquet(f"{sf_small}/visit_arrivals.parquet")
    cuts = table.approxQuantile("arrival", [i / 6 for i in range(1, 6)], 0)
    failed = []

    def fail_once(batch_id):
        if batch_id == 3 and not failed:
            failed.append(batch_id)
            raise RuntimeError("made-up failure after the writes of a batch")

    for low, high in zip([-1, *cuts], [*cuts, 2**62]):
        table.where((F.col("arrival") >= low) & (F.col("arrival") < high)).coalesce(1).write.mode("append").parquet(f"{scratch_dir}/in")
        for _ in range(2):
            try:
                run_until_done(start(spark, f"{scratch_dir}/in", f"{scratch_dir}/out", on_batch=fail_once))
            except Exception as error:
                assert "made-up failure" in str(error)
    assert failed
    assert_matches_sql(result(spark, f"{scratch_dir}/out"), sf_small, sql)
    counted = spark.read.parquet(f"{scratch_dir}/out/lines").where("reason is null and date is not null").count()
    if start is in_order.start_visit_spells:
        spells = result(spark, f"{scratch_dir}/out").agg(F.sum("visits")).first()[0]
        assert spells + in_order.late_lines(spark, f"{scratch_dir}/out").count() == counted
        state = spark.read.parquet(f"{scratch_dir}/out/spells").where("not final").groupBy("batch_id").agg(F.min("last_day").alias("oldest")).collect()
        latest = {r.batch_id: r.latest for r in spark.read.parquet(f"{scratch_dir}/out/latest").collect()}
        assert len(state) == 6 and all((latest[r.batch_id] - r.oldest).days <= in_order.GAP + in_order.MAX_DELAY for r in state)
