"""Shop access-log jobs: parsing with quarantine, daily and monthly metrics, rankings.

The log holds lines ``day,visitor,url,amount``.  Days are grouped exactly as written
(``2023-3-7`` and ``2023-03-07`` are two groups) unless a job reads them as calendar
dates.  Visitors are integers, so ``001`` and ``1`` are one visitor.  Amounts are cents;
refunds are negative and are summed like any other amount.

Every job parses the log once into a written table whose rejected rows are the
quarantine, then aggregates the accepted records.  Each metric is also a function of
those records (``*_of``), so a team computing several metrics parses the log once with
``parse_visit_log`` and feeds its result to each.  All aggregates combine map-side, so
the visitor holding a tenth (or a third) of the lines costs one row per task in each
shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyledger.operators.ranking import top_k, top_n_per_group
from keyledger.plans.sql_fragments import VISITS_PARSED
from keyledger.sources.sinks import preview
from keyledger.sources.tables import read_lines
from keyledger.sources.text_records import accept, parse_visit_lines

DATE_PATTERN = "yyyy-M-d"  # a year-month-day date, zero padding optional


def visits(
    spark: SparkSession, data_dir: str, job: str, work_path: str | None = None, columns: tuple[str, ...] | None = None
) -> DataFrame:
    """Accepted access-log records (day, visitor, url, amount, or ``columns`` of them).

    Rejected lines are quarantined; only ``columns`` are stored for accepted records.
    """
    parsed = parse_visit_lines(read_lines(spark, data_dir, "visit_log"))
    return accept(spark, parsed, job, work_path, columns=columns)


# Record columns each job reads, so the parsed table stores nothing else.
DAY_VISITOR = ("day", "visitor")
DAY_VISITOR_AMOUNT = ("day", "visitor", "amount")


def with_date(df: DataFrame) -> DataFrame:
    """Add ``date``: the day read as a calendar date, or null when it is not one."""
    return df.withColumn("date", F.try_to_date("day", DATE_PATTERN))


def parse_visit_log(spark: SparkSession, data_dir: str, work_path: str | None = None) -> DataFrame:
    """Typed rows of every valid access-log line; invalid lines go to the quarantine."""
    return visits(spark, data_dir, "parse_visit_log", work_path)


PARSE_VISIT_LOG_SQL = f"WITH {VISITS_PARSED} SELECT day, visitor, url, amount FROM visits"


def daily_totals(valid: DataFrame) -> DataFrame:
    """Per day as written: distinct visitors and total sales."""
    return valid.groupBy("day").agg(
        F.count_distinct("visitor").alias("visitors"),
        F.sum(F.col("amount").cast("long")).alias("sales"),
    )


def daily_metrics(spark: SparkSession, data_dir: str, work_path: str | None = None) -> DataFrame:
    """Distinct visitors and total sales per day as written."""
    return daily_totals(visits(spark, data_dir, "daily_metrics", work_path, DAY_VISITOR_AMOUNT))


DAILY_METRICS_SQL = f"""WITH {VISITS_PARSED}
SELECT day, count(DISTINCT visitor) AS visitors, CAST(sum(amount) AS BIGINT) AS sales
FROM visits GROUP BY day"""


def approx_daily_visitors(
    spark: SparkSession, data_dir: str, work_path: str | None = None, rsd: float = 0.01
) -> DataFrame:
    """Estimated distinct visitors per day (HyperLogLog++, relative error ``rsd``).

    Each task keeps a fixed-size sketch per day, so memory does not grow with the
    number of visitors.
    """
    valid = visits(spark, data_dir, "approx_daily_visitors", work_path, DAY_VISITOR)
    return valid.groupBy("day").agg(
        F.approx_count_distinct("visitor", rsd).cast("double").alias("visitors_est")
    )


def host_of(url: str) -> F.Column:
    """Lower-cased text after the first '//' up to the next '/', '?' or the end; null without '//'."""
    u = F.col(url)
    return F.when(F.instr(u, "//") > 0, F.lower(F.regexp_extract(u, r"//([^/?]*)", 1)))


def per_shop_of(valid: DataFrame) -> DataFrame:
    """Per day and host: visits, distinct visitors and sales."""
    return valid.withColumn("host", host_of("url")).groupBy("day", "host").agg(
        F.count(F.lit(1)).alias("visits"),
        F.count_distinct("visitor").alias("visitors"),
        F.sum(F.col("amount").cast("long")).alias("sales"),
    )


def daily_metrics_per_shop(spark: SparkSession, data_dir: str, work_path: str | None = None) -> DataFrame:
    """Visits, distinct visitors and sales per day and shop host."""
    return per_shop_of(visits(spark, data_dir, "daily_metrics_per_shop", work_path))


DAILY_METRICS_PER_SHOP_SQL = f"""WITH {VISITS_PARSED}
SELECT day, CASE WHEN strpos(url, '//') > 0 THEN lower(regexp_extract(url, '//([^/?]*)', 1)) END AS host,
       count(*) AS visits, count(DISTINCT visitor) AS visitors, CAST(sum(amount) AS BIGINT) AS sales
FROM visits GROUP BY 1, 2"""


def new_visitors_of(valid: DataFrame) -> DataFrame:
    """Per calendar date: visitors whose earliest date over all records is that date."""
    dated = with_date(valid)
    first = dated.where(F.col("date").isNotNull()).groupBy("visitor").agg(F.min("date").alias("day"))
    return first.groupBy("day").agg(F.count(F.lit(1)).alias("new_visitors"))


def daily_new_visitors(spark: SparkSession, data_dir: str, work_path: str | None = None) -> DataFrame:
    """Number of visitors whose earliest calendar date over the whole log is each day."""
    return new_visitors_of(visits(spark, data_dir, "daily_new_visitors", work_path, DAY_VISITOR))


DAILY_NEW_VISITORS_SQL = f"""WITH {VISITS_PARSED}
SELECT day, count(*) AS new_visitors FROM (
  SELECT visitor, min(date) AS day FROM dated_visits WHERE date IS NOT NULL GROUP BY visitor)
GROUP BY day"""


def monthly_of(valid: DataFrame) -> DataFrame:
    """Per calendar month (yyyy-MM): visits, distinct visitors and sales; undated lines left out."""
    return (
        with_date(valid)
        .where(F.col("date").isNotNull())
        .withColumn("month", F.date_format("date", "yyyy-MM"))
        .groupBy("month")
        .agg(
            F.count(F.lit(1)).alias("visits"),
            F.count_distinct("visitor").alias("visitors"),
            F.sum(F.col("amount").cast("long")).alias("sales"),
        )
    )


def monthly_metrics(spark: SparkSession, data_dir: str, work_path: str | None = None) -> DataFrame:
    """Visits, distinct visitors and sales per calendar month (yyyy-MM)."""
    return monthly_of(visits(spark, data_dir, "monthly_metrics", work_path, DAY_VISITOR_AMOUNT))


MONTHLY_METRICS_SQL = f"""WITH {VISITS_PARSED}
SELECT strftime(date, '%Y-%m') AS month, count(*) AS visits, count(DISTINCT visitor) AS visitors,
       CAST(sum(amount) AS BIGINT) AS sales
FROM dated_visits WHERE date IS NOT NULL GROUP BY 1"""


def visitor_summary_of(valid: DataFrame) -> DataFrame:
    """Per visitor: visits, distinct active dates, sales, first and last date."""
    return with_date(valid).groupBy("visitor").agg(
        F.count(F.lit(1)).alias("visits"),
        F.count_distinct("date").alias("active_days"),
        F.sum(F.col("amount").cast("long")).alias("sales"),
        F.min("date").alias("first_day"),
        F.max("date").alias("last_day"),
    )


def visitor_summary(spark: SparkSession, data_dir: str, work_path: str | None = None) -> DataFrame:
    """Per visitor: visits, distinct active dates, sales, first and last date."""
    return visitor_summary_of(visits(spark, data_dir, "visitor_summary", work_path, DAY_VISITOR_AMOUNT))


VISITOR_SUMMARY_SQL = f"""WITH {VISITS_PARSED}
SELECT visitor, count(*) AS visits, count(DISTINCT date) AS active_days, CAST(sum(amount) AS BIGINT) AS sales,
       min(date) AS first_day, max(date) AS last_day
FROM dated_visits GROUP BY visitor"""


def top_visitors_of(valid: DataFrame, n: int = 3) -> DataFrame:
    """Per day: the ``n`` visitors with the highest sales; ties by visitor ascending."""
    per_visitor = valid.groupBy("day", "visitor").agg(F.sum(F.col("amount").cast("long")).alias("sales"))
    ranked = top_n_per_group(per_visitor, ["day"], [F.col("sales").desc(), F.col("visitor").asc()], n)
    return ranked.select("day", "rank", "visitor", "sales")


def top_visitors_per_day(
    spark: SparkSession, data_dir: str, n: int = 3, work_path: str | None = None
) -> DataFrame:
    """The ``n`` visitors with the highest sales on each day; ties by visitor ascending."""
    return top_visitors_of(visits(spark, data_dir, "top_visitors_per_day", work_path, DAY_VISITOR_AMOUNT), n)


TOP_VISITORS_PER_DAY_SQL = f"""WITH {VISITS_PARSED}
SELECT day, CAST(rank AS INTEGER) AS rank, visitor, sales FROM (
  SELECT day, visitor, sales, row_number() OVER (PARTITION BY day ORDER BY sales DESC, visitor ASC) AS rank
  FROM (SELECT day, visitor, CAST(sum(amount) AS BIGINT) AS sales FROM visits GROUP BY 1, 2))
WHERE rank <= 3"""


def top_urls_of(valid: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most visited URLs; ties by URL ascending."""
    counts = valid.groupBy("url").agg(F.count(F.lit(1)).alias("visits"))
    return top_k(counts, [F.col("visits").desc(), F.col("url").asc()], k).select("rank", "url", "visits")


def top_urls(spark: SparkSession, data_dir: str, k: int = 10, work_path: str | None = None) -> DataFrame:
    """The ``k`` most visited URLs; ties by URL ascending."""
    return top_urls_of(visits(spark, data_dir, "top_urls", work_path, ("url",)), k)


TOP_URLS_SQL = f"""WITH {VISITS_PARSED}
SELECT CAST(row_number() OVER (ORDER BY visits DESC, url ASC) AS INTEGER) AS rank, url, visits
FROM (SELECT url, count(*) AS visits FROM visits GROUP BY url)
ORDER BY visits DESC, url ASC LIMIT 10"""


def dedup_visit_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct log line, byte for byte, with its number of occurrences."""
    lines = read_lines(spark, data_dir, "visit_log")
    return lines.groupBy("line").agg(F.count(F.lit(1)).alias("n"))


DEDUP_VISIT_LOG_SQL = "SELECT line, count(*) AS n FROM visit_log GROUP BY line"


def bad_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of access-log lines rejected by parsing, per reason."""
    parsed = parse_visit_lines(read_lines(spark, data_dir, "visit_log"))
    return (
        parsed.where(F.col("reason").isNotNull())
        .groupBy("reason")
        .agg(F.count(F.lit(1)).alias("n"))
    )


BAD_LINE_REPORT_SQL = f"""WITH {VISITS_PARSED}
SELECT reason, count(*) AS n FROM (
  SELECT CASE WHEN line = '' THEN 'blank' WHEN n_fields < 4 THEN 'short'
              WHEN visitor IS NULL THEN 'visitor' WHEN amount IS NULL THEN 'amount' END AS reason
  FROM visit_parsed)
WHERE reason IS NOT NULL GROUP BY reason"""


def preview_rows(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """A few log lines for display; the scan stops as soon as ``n`` lines are read."""
    return preview(read_lines(spark, data_dir, "visit_log"), n)


def refunds_of(valid: DataFrame) -> DataFrame:
    """Per day as written: refund lines (negative amounts) and the cents refunded."""
    return (
        valid.where(F.col("amount") < 0)
        .groupBy("day")
        .agg(F.count(F.lit(1)).alias("refunds"), (-F.sum(F.col("amount").cast("long"))).alias("refunded"))
    )


def daily_refunds(spark: SparkSession, data_dir: str, work_path: str | None = None) -> DataFrame:
    """Per day as written: the number of refund lines (negative amounts) and the cents refunded."""
    return refunds_of(visits(spark, data_dir, "daily_refunds", work_path, ("day", "amount")))


DAILY_REFUNDS_SQL = f"""WITH {VISITS_PARSED}
SELECT day, count(*) AS refunds, CAST(-sum(amount) AS BIGINT) AS refunded FROM visits WHERE amount < 0 GROUP BY day"""


def returning_visitors_of(valid: DataFrame) -> DataFrame:
    """Per calendar date: distinct visitors, and how many were first seen on an earlier date.

    Records are reduced to distinct (visitor, date) pairs first, so a visitor with a
    third of all lines is at most one row per date when its first date is computed.
    """
    pairs = with_date(valid).where(F.col("date").isNotNull()).select("visitor", "date").distinct()
    first = pairs.withColumn("first", F.min("date").over(Window.partitionBy("visitor")))
    return first.groupBy(F.col("date").alias("day")).agg(
        F.count(F.lit(1)).alias("visitors"),
        F.count(F.when(F.col("date") > F.col("first"), 1)).alias("returning"),
    )


def daily_returning_visitors(spark: SparkSession, data_dir: str, work_path: str | None = None) -> DataFrame:
    """Per calendar date: distinct visitors, and how many of them were first seen on an earlier date."""
    return returning_visitors_of(visits(spark, data_dir, "daily_returning_visitors", work_path, DAY_VISITOR))


DAILY_RETURNING_VISITORS_SQL = f"""WITH {VISITS_PARSED},
pairs AS (SELECT DISTINCT visitor, date FROM dated_visits WHERE date IS NOT NULL),
firsts AS (SELECT visitor, min(date) AS first FROM pairs GROUP BY visitor)
SELECT p.date AS day, count(*) AS visitors, count(CASE WHEN p.date > f.first THEN 1 END) AS returning
FROM pairs p JOIN firsts f USING (visitor) GROUP BY p.date"""


def top_hosts_of(valid: DataFrame, n: int = 3) -> DataFrame:
    """Per calendar month: the ``n`` hosts with the highest sales; ties by host ascending.

    Lines without a host or a date are left out.
    """
    per_host = (
        with_date(valid)
        .where(F.col("date").isNotNull())
        .withColumn("host", host_of("url"))
        .where(F.col("host").isNotNull())
        .groupBy(F.date_format("date", "yyyy-MM").alias("month"), "host")
        .agg(F.sum(F.col("amount").cast("long")).alias("sales"))
    )
    ranked = top_n_per_group(per_host, ["month"], [F.col("sales").desc(), F.col("host").asc()], n)
    return ranked.select("month", "rank", "host", "sales")


def top_hosts_per_month(spark: SparkSession, data_dir: str, n: int = 3, work_path: str | None = None) -> DataFrame:
    """Per calendar month: the ``n`` shop hosts with the highest sales; ties by host ascending."""
    return top_hosts_of(visits(spark, data_dir, "top_hosts_per_month", work_path, ("day", "url", "amount")), n)


TOP_HOSTS_PER_MONTH_SQL = f"""WITH {VISITS_PARSED},
per_host AS (
  SELECT strftime(date, '%Y-%m') AS month, lower(regexp_extract(url, '//([^/?]*)', 1)) AS host,
         CAST(sum(amount) AS BIGINT) AS sales
  FROM dated_visits WHERE date IS NOT NULL AND strpos(url, '//') > 0 GROUP BY 1, 2)
SELECT month, CAST(rank AS INTEGER) AS rank, host, sales FROM (
  SELECT *, row_number() OVER (PARTITION BY month ORDER BY sales DESC, host ASC) AS rank FROM per_host)
WHERE rank <= 3"""


def conversion_of(valid: DataFrame) -> DataFrame:
    """Per shop host: visits, buying visits (amount above zero), their share and net sales.

    Lines without a host form one group with a null host.
    """
    per_host = valid.withColumn("host", host_of("url")).groupBy("host").agg(
        F.count(F.lit(1)).alias("visits"),
        F.count(F.when(F.col("amount") > 0, 1)).alias("buying_visits"),
        F.sum(F.col("amount").cast("long")).alias("sales"),
    )
    return per_host.select(
        "host", "visits", "buying_visits",
        (F.col("buying_visits") / F.col("visits")).alias("conversion"), "sales",
    )


def shop_conversion(spark: SparkSession, data_dir: str, work_path: str | None = None) -> DataFrame:
    """Per shop host: visits, visits with a purchase, conversion rate and net sales."""
    return conversion_of(visits(spark, data_dir, "shop_conversion", work_path, ("url", "amount")))


SHOP_CONVERSION_SQL = f"""WITH {VISITS_PARSED}
SELECT host, count(*) AS visits, count(CASE WHEN amount > 0 THEN 1 END) AS buying_visits,
       count(CASE WHEN amount > 0 THEN 1 END) / count(*) AS conversion, CAST(sum(amount) AS BIGINT) AS sales
FROM (SELECT CASE WHEN strpos(url, '//') > 0 THEN lower(regexp_extract(url, '//([^/?]*)', 1)) END AS host, amount
      FROM visits)
GROUP BY host"""
