"""Reports on the shops of the access log: shared visitors, the sales cube, unusual purchases."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyledger.operators.intervals import merge_intervals, overlapping_pairs
from keyledger.operators.quantiles import exact_quantiles
from keyledger.plans.arrivals import section_of
from keyledger.plans.sql_fragments import VISITS_PARSED
from keyledger.plans.visits import host_of, visits, with_date
from keyledger.session import run_dir


def overlaps_of(valid: DataFrame, gap: int = 7) -> DataFrame:
    """Per pair of hosts: overlapping stays of the same visitors, these visitors, and the days shared.

    A stay is a longest run of a visitor's dates at one host without more than ``gap`` days from one
    to the next.  Lines are reduced to distinct dates first, so what a visitor brings to the join
    depends on the calendar and the number of hosts, not on their lines.
    """
    dated = with_date(valid).select("visitor", host_of("url").alias("host"), F.col("date").alias("first_day"))
    dates = dated.where("host is not null and first_day is not null").distinct().withColumn("last_day", F.col("first_day"))
    stays = merge_intervals(dates, ["visitor", "host"], "first_day", "last_day", gap)
    per_visitor = overlapping_pairs(stays, ["visitor"], "host", "first_day", "last_day").groupBy("visitor", "host_a", "host_b").agg(
        F.count(F.lit(1)).alias("overlaps"), F.sum("shared_days").alias("shared_days"))
    return per_visitor.groupBy("host_a", "host_b").agg(
        F.sum("overlaps").alias("overlaps"), F.count(F.lit(1)).alias("visitors"), F.sum("shared_days").alias("shared_days"))


def shop_overlap(spark: SparkSession, data_dir: str, work_path: str | None = None) -> DataFrame:
    """Which shops the same visitors use side by side rather than one after the other."""
    return overlaps_of(visits(spark, data_dir, "shop_overlap", work_path, ("day", "visitor", "url")))


SHOP_OVERLAP_SQL = f"""WITH {VISITS_PARSED},
dates AS (
  SELECT DISTINCT visitor, lower(regexp_extract(url, '//([^/?]*)', 1)) AS host, date
  FROM dated_visits WHERE date IS NOT NULL AND strpos(url, '//') > 0),
marked AS (
  SELECT *, CASE WHEN date - lag(date) OVER (PARTITION BY visitor, host ORDER BY date) <= 7 THEN 0 ELSE 1 END AS starts FROM dates),
numbered AS (SELECT *, sum(starts) OVER (PARTITION BY visitor, host ORDER BY date) AS stay FROM marked),
stays AS (SELECT visitor, host, min(date) AS first_day, max(date) AS last_day FROM numbered GROUP BY visitor, host, stay)
SELECT a.host AS host_a, b.host AS host_b, count(*) AS overlaps, count(DISTINCT a.visitor) AS visitors,
       CAST(sum(least(a.last_day, b.last_day) - greatest(a.first_day, b.first_day) + 1) AS BIGINT) AS shared_days
FROM stays a JOIN stays b ON a.visitor = b.visitor AND a.host < b.host
  AND a.first_day <= b.last_day AND b.first_day <= a.last_day
GROUP BY 1, 2"""


LEVELS = ("month", "host", "section")


def cube_of(valid: DataFrame, sketch_bits: int = 14) -> DataFrame:
    """Visits, sales and estimated visitors for every choice of month, host and section.

    Lines are read once, into the finest level with a sketch of the visitors of each row.  This
    level is stored, and the subtotals merge its rows.  A null column stands for all its values.  A
    sketch has 2 ** ``sketch_bits`` registers, which gives a standard error of 0.8 % by default.
    """
    spark = valid.sparkSession
    lines = with_date(valid).select(
        F.date_format("date", "yyyy-MM").alias("month"), host_of("url").alias("host"), section_of("url").alias("section"), "visitor", "amount")
    finest = lines.where("month is not null and host is not null").groupBy(*LEVELS).agg(
        F.count(F.lit(1)).alias("visits"), F.sum(F.col("amount").cast("long")).alias("sales"),
        F.hll_sketch_agg("visitor", F.lit(sketch_bits)).alias("visitors"))
    path = run_dir(spark, "sales_cube")
    finest.write.parquet(path)
    stored = spark.read.schema(finest.schema).parquet(path)
    return stored.cube(*LEVELS).agg(
        F.sum("visits").alias("visits"), F.sum("sales").alias("sales"),
        F.hll_sketch_estimate(F.hll_union_agg("visitors")).cast("double").alias("visitors_est")).where("visits is not null")


def sales_cube(spark: SparkSession, data_dir: str, work_path: str | None = None) -> DataFrame:
    """Visits, sales and distinct visitors by month, shop and section, with all subtotals."""
    return cube_of(visits(spark, data_dir, "sales_cube", work_path))


#: The cube with exact numbers of visitors, which the estimates have to come near.
EXACT_SALES_CUBE_SQL = f"""WITH {VISITS_PARSED},
lines AS (
  SELECT strftime(date, '%Y-%m') AS month, lower(regexp_extract(url, '//([^/?]*)', 1)) AS host,
         regexp_extract(substr(url, strpos(url, '//')), '^//[^/?]*/([^/?]*)', 1) AS section, visitor, amount
  FROM dated_visits WHERE date IS NOT NULL AND strpos(url, '//') > 0)
SELECT month, host, section, count(*) AS visits, CAST(sum(amount) AS BIGINT) AS sales, count(DISTINCT visitor) AS visitors
FROM lines GROUP BY CUBE (month, host, section) HAVING count(*) > 0"""


def unusual_of(valid: DataFrame, width: float = 3) -> DataFrame:
    """Purchases above their host's upper quartile by more than ``width`` times the quartiles' distance."""
    paid = valid.where("amount > 0").withColumn("host", host_of("url")).where("host is not null")
    usual = exact_quantiles(paid, ["host"], "amount", {"lower": 1 / 4, "usual": 1 / 2, "upper": 3 / 4})
    far = F.col("amount").cast("long") - F.col("upper") > width * (F.col("upper").cast("long") - F.col("lower"))
    return paid.join(usual, "host").where(far).select("day", "visitor", "url", "amount", "host", "usual")


def unusual_purchases(spark: SparkSession, data_dir: str, work_path: str | None = None) -> DataFrame:
    """Purchases far above what is usual at their shop, to check them for fraud and typing errors."""
    return unusual_of(visits(spark, data_dir, "unusual_purchases", work_path))


UNUSUAL_PURCHASES_SQL = f"""WITH {VISITS_PARSED},
paid AS (
  SELECT *, lower(regexp_extract(url, '//([^/?]*)', 1)) AS host FROM visits WHERE amount > 0 AND strpos(url, '//') > 0),
usual AS (
  SELECT host, quantile_disc(amount, 0.25) AS lower, quantile_disc(amount, 0.5) AS usual, quantile_disc(amount, 0.75) AS upper
  FROM paid GROUP BY host)
SELECT day, visitor, url, amount, host, usual FROM paid JOIN usual USING (host)
WHERE CAST(amount AS BIGINT) - upper > 3 * (CAST(upper AS BIGINT) - lower)"""
