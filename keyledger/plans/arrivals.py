"""Jobs over the access log in the order in which its lines arrived.

``visit_arrivals`` holds the lines with an arrival number that rises over time and has gaps.
The table is not stored in that order, so only the numbers count.  Lines that do not parse are
left out, and so are those whose day is no calendar date where a job looks at dates.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyledger.operators.ordered import BLOCK_ROWS, as_of_join, running_totals
from keyledger.plans.sql_fragments import visits_parsed
from keyledger.plans.visits import host_of, with_date
from keyledger.sources.tables import read_table
from keyledger.sources.text_records import accept, parse_visit_lines


def records(spark: SparkSession, data_dir: str, job: str, columns: tuple[str, ...], work_path: str | None = None) -> DataFrame:
    """Accepted records, dated or not: arrival and ``columns``; rejected lines are quarantined."""
    parsed = parse_visit_lines(read_table(spark, data_dir, "visit_arrivals", "arrival", "line"), "arrival")
    return accept(spark, parsed, job, work_path, columns=("arrival", *columns))


def arrivals(spark: SparkSession, data_dir: str, job: str, columns: tuple[str, ...], work_path: str | None = None) -> DataFrame:
    """Accepted and dated records: arrival, date and ``columns``; rejected lines are quarantined."""
    good = records(spark, data_dir, job, ("day", *columns), work_path)
    return with_date(good).where(F.col("date").isNotNull()).drop("day")


def with_delay(dated: DataFrame, seen: dt.date | None = None) -> DataFrame:
    """Add ``delay``: by how many days a line's date lies before the latest one that arrived earlier.

    It is zero or less where no later date had arrived.  ``seen`` is the latest date that arrived
    before all of these lines, if any.

    The latest date seen so far only changes where a date arrives first.  Those moments, at
    most one per calendar date, are all that a line has to be compared with, so the log is
    never sorted: each task looks its lines up among them.
    """
    firsts = dated.groupBy("date").agg(F.min("arrival").alias("arrival"))
    before = Window.orderBy("arrival").rowsBetween(Window.unboundedPreceding, -1)
    changes = [tuple(r) for r in (
        firsts.withColumn("latest", F.max("date").over(before))
        .where("latest is null or date > latest")
        .select("arrival", F.unix_date("date").alias("day")).orderBy("arrival").collect()
    )]
    start = [] if seen is None else [(np.iinfo(np.int64).min, (seen - dt.date(1970, 1, 1)).days)]
    since = np.array([at for at, _ in start + changes], np.int64)
    latest = np.maximum.accumulate(np.array([day for _, day in start + changes] + [-(1 << 40)], np.int64))

    @F.pandas_udf("int")
    def delay(arrival: pd.Series, day: pd.Series) -> pd.Series:
        seen = np.searchsorted(since, arrival.to_numpy(), "left")
        return pd.Series(np.where(seen > 0, latest[seen - 1] - day.to_numpy(), 0))

    return dated.withColumn("delay", delay("arrival", F.unix_date("date")))


def late_lines_of(dated: DataFrame) -> DataFrame:
    """Per day of delay: the number of lines that arrived after a line of a later date."""
    delays = with_delay(dated).select(F.col("delay").alias("days_late"))
    return delays.where("days_late > 0").groupBy("days_late").agg(F.count(F.lit(1)).alias("lines"))


def late_line_report(spark: SparkSession, data_dir: str, work_path: str | None = None) -> DataFrame:
    """How late log lines arrive: the number of late lines per day of delay."""
    return late_lines_of(arrivals(spark, data_dir, "late_line_report", (), work_path))


LATE_LINE_REPORT_SQL = f"""WITH {visits_parsed('visit_arrivals', 'arrival')},
delays AS (
  SELECT max(date) OVER (ORDER BY arrival ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - date AS days_late
  FROM dated_visits WHERE date IS NOT NULL)
SELECT CAST(days_late AS INTEGER) AS days_late, count(*) AS lines FROM delays WHERE days_late > 0 GROUP BY 1"""


def section_of(url: str) -> F.Column:
    """The first path part after the host, empty where there is none."""
    rest = F.substr(F.col(url), F.instr(F.col(url), "//"))
    return F.regexp_extract(rest, r"^//[^/?]*/([^/?]*)", 1)


TRIP = ("visitor", "date", "host")


def funnel_of(dated: DataFrame) -> DataFrame:
    """Per host: trips, and how many reached the cart, then the checkout, then a purchase.

    A trip is what one visitor does at one host on one date.  Its first cart line and its last
    checkout and paid lines are plain extremes, so a long trip is never sorted.  Only the
    checkout lines meet the trips again, to find one between the cart and a payment.
    """
    lines = dated.select(
        *TRIP[:2], host_of("url").alias("host"), "arrival", "amount", section_of("url").alias("section")).where("host is not null")
    trips = lines.groupBy(*TRIP).agg(
        F.min(F.when(F.col("section") == "cart", F.col("arrival"))).alias("cart"),
        F.max(F.when(F.col("section") == "checkout", F.col("arrival"))).alias("checkout"),
        F.max(F.when(F.col("amount") > 0, F.col("arrival"))).alias("paid"))
    steps = trips.groupBy("host").agg(
        F.count(F.lit(1)).alias("trips"), F.count("cart").alias("carts"), F.count_if(F.col("checkout") > F.col("cart")).alias("checkouts"))
    bought = (
        lines.where("section = 'checkout'").select(*TRIP, "arrival")
        .join(trips.where("checkout > cart and paid > cart").select(*TRIP, "cart", "paid"), list(TRIP))
        .where("arrival > cart and arrival <= paid").select(*TRIP).distinct()
        .groupBy("host").agg(F.count(F.lit(1)).alias("purchases")))
    return steps.join(bought, "host", "left").select(
        "host", "trips", "carts", "checkouts", F.coalesce("purchases", F.lit(0).cast("long")).alias("purchases"))


def checkout_funnel(spark: SparkSession, data_dir: str, work_path: str | None = None) -> DataFrame:
    """Per shop host: shopping trips, and those that got to the cart, the checkout and a purchase in that order."""
    return funnel_of(arrivals(spark, data_dir, "checkout_funnel", ("visitor", "url", "amount"), work_path))


CHECKOUT_FUNNEL_SQL = f"""WITH {visits_parsed('visit_arrivals', 'arrival')},
lines AS (
  SELECT visitor, date, lower(regexp_extract(url, '//([^/?]*)', 1)) AS host, arrival, amount,
         regexp_extract(substr(url, strpos(url, '//')), '^//[^/?]*/([^/?]*)', 1) AS section
  FROM dated_visits WHERE date IS NOT NULL AND strpos(url, '//') > 0),
carts AS (
  SELECT *, min(CASE WHEN section = 'cart' THEN arrival END) OVER (PARTITION BY visitor, date, host) AS cart FROM lines),
checkouts AS (
  SELECT *, min(CASE WHEN section = 'checkout' AND arrival > cart THEN arrival END)
    OVER (PARTITION BY visitor, date, host) AS checkout FROM carts),
trips AS (
  SELECT host, min(cart) AS cart, min(checkout) AS checkout,
         coalesce(bool_or(amount > 0 AND arrival >= checkout), false) AS bought
  FROM checkouts GROUP BY visitor, date, host)
SELECT host, count(*) AS trips, count(cart) AS carts, count(checkout) AS checkouts,
       count(CASE WHEN bought THEN 1 END) AS purchases
FROM trips GROUP BY host"""


def sources_of(lines: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Every purchase with the last cart page that its visitor saw before it, at whichever host."""
    carts = lines.withColumn("cart_host", host_of("url")).where(
        F.col("cart_host").isNotNull() & (section_of("url") == "cart")).withColumn("cart_arrival", F.col("arrival"))
    purchases = lines.where("amount > 0").select("arrival", "visitor", "amount")
    return as_of_join(purchases, carts, ["visitor"], "arrival", ["cart_arrival", "cart_host"], block_rows)


def purchase_sources(spark: SparkSession, data_dir: str, work_path: str | None = None) -> DataFrame:
    """Credit every purchase to the last cart page the visitor saw before it; nulls where there is none."""
    return sources_of(records(spark, data_dir, "purchase_sources", ("visitor", "url", "amount"), work_path))


PURCHASE_SOURCES_SQL = f"""WITH {visits_parsed('visit_arrivals', 'arrival')},
carts AS (
  SELECT arrival AS cart_arrival, visitor, lower(regexp_extract(url, '//([^/?]*)', 1)) AS cart_host FROM visits
  WHERE strpos(url, '//') > 0 AND regexp_extract(substr(url, strpos(url, '//')), '^//[^/?]*/([^/?]*)', 1) = 'cart')
SELECT v.arrival, v.visitor, v.amount, c.cart_arrival, c.cart_host
FROM (SELECT * FROM visits WHERE amount > 0) v
ASOF LEFT JOIN carts c ON v.visitor = c.visitor AND v.arrival > c.cart_arrival"""


def statements_of(lines: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Every purchase and refund with its number and the balance after it, per visitor by arrival."""
    return running_totals(lines.where("amount <> 0"), ["visitor"], "arrival", {"entry": "1", "balance": "amount"}, block_rows)


def account_statements(spark: SparkSession, data_dir: str, work_path: str | None = None) -> DataFrame:
    """Account statements: each visitor's purchases and refunds as they arrived, with the balance after each."""
    return statements_of(records(spark, data_dir, "account_statements", ("visitor", "day", "amount"), work_path))


ACCOUNT_STATEMENTS_SQL = f"""WITH {visits_parsed('visit_arrivals', 'arrival')}
SELECT arrival, visitor, day, amount, row_number() OVER so_far AS entry, CAST(sum(amount) OVER so_far AS BIGINT) AS balance
FROM visits WHERE amount <> 0
WINDOW so_far AS (PARTITION BY visitor ORDER BY arrival ROWS UNBOUNDED PRECEDING)"""
