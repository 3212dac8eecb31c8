"""Jobs about the visitors of the shop access log: retention, baskets, segments, forecasts.

Lines are first reduced to what a job needs of each visitor (its dates, weeks or shops), so a
visitor with a third of all lines is a few rows when it meets the others.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyledger.plans.sql_fragments import VISITS_PARSED
from keyledger.plans.visits import DAY_VISITOR, DAY_VISITOR_AMOUNT, host_of, visitor_summary_of, visits, with_date
from keyledger.session import run_dir


def active_dates(valid: DataFrame) -> DataFrame:
    """The distinct (visitor, date) pairs of access-log records; undated ones are left out."""
    return with_date(valid).where(F.col("date").isNotNull()).select("visitor", "date").distinct()


def retention_of(valid: DataFrame) -> DataFrame:
    """Per week of first visit and weeks since: active visitors, and their share of the cohort.

    Weeks start on Monday.  Everybody is active in the week of the first visit, so its count is
    the cohort's size.
    """
    week = F.trunc("date", "week")
    weeks = with_date(valid).where(F.col("date").isNotNull()).select("visitor", week.alias("week")).distinct()
    cohorts = weeks.withColumn("cohort_week", F.min("week").over(Window.partitionBy("visitor")))
    active = cohorts.groupBy("cohort_week", (F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_since")).agg(
        F.count(F.lit(1)).alias("active"))
    size = F.max(F.when(F.col("weeks_since") == 0, F.col("active"))).over(Window.partitionBy("cohort_week"))
    return active.withColumn("cohort_size", size).withColumn("retention", F.col("active") / F.col("cohort_size"))


def visitor_retention(spark: SparkSession, data_dir: str, work_path: str | None = None) -> DataFrame:
    """How many visitors come back in the weeks after their first visit, per week of first visit."""
    return retention_of(visits(spark, data_dir, "visitor_retention", work_path, DAY_VISITOR))


VISITOR_RETENTION_SQL = f"""WITH {VISITS_PARSED},
weeks AS (SELECT DISTINCT visitor, CAST(date_trunc('week', date) AS DATE) AS week FROM dated_visits WHERE date IS NOT NULL),
firsts AS (SELECT visitor, min(week) AS cohort_week FROM weeks GROUP BY visitor),
sizes AS (SELECT cohort_week, count(*) AS cohort_size FROM firsts GROUP BY cohort_week)
SELECT cohort_week, CAST((week - cohort_week) / 7 AS INTEGER) AS weeks_since, count(*) AS active, cohort_size,
       count(*) / cohort_size AS retention
FROM weeks JOIN firsts USING (visitor) JOIN sizes USING (cohort_week) GROUP BY 1, 2, cohort_size"""


def baskets_of(valid: DataFrame, min_support: float = 0.02) -> DataFrame:
    """Sets of hosts that at least the share ``min_support`` of all buyers have bought from.

    The search is Spark's parallel FP-growth over one basket of distinct hosts per visitor.  It
    rounds the share to a count in floating point, so it searches slightly below it and the
    exact bound is applied to what it finds.
    """
    baskets = (
        valid.where("amount > 0").select("visitor", host_of("url").alias("host")).where("host is not null")
        .groupBy("visitor").agg(F.collect_set("host").alias("items")))
    total, share = baskets.count(), Fraction(str(min_support))
    found = FPGrowth(minSupport=min_support * (1 - 1e-9)).fit(baskets).freqItemsets
    return found.where(F.col("freq") * share.denominator >= total * share.numerator).select(
        F.array_join(F.array_sort("items"), ",").alias("shops"), F.size("items").alias("size"),
        F.col("freq").alias("n"), (F.col("freq") / F.lit(total)).alias("support"))


def frequent_baskets(spark: SparkSession, data_dir: str, min_support: float = 0.02, work_path: str | None = None) -> DataFrame:
    """Sets of shops, of any size, that the same visitors often buy from."""
    return baskets_of(visits(spark, data_dir, "frequent_baskets", work_path, ("visitor", "url", "amount")), min_support)


HABITS = ("visits", "active_days", "sales")


def segments_of(summary: DataFrame, k: int = 5, seed: int = 1) -> DataFrame:
    """(visitor, segment): visitors in ``k`` groups of similar visits, active days and sales.

    k-means over the logarithms of the three figures, each scaled to the same spread.  Net
    refunds count as no sales.  With at most ``k`` different visitors each kind is a segment.
    """
    spark = summary.sparkSession
    habits = summary.select("visitor", "visits", "active_days", F.greatest("sales", F.lit(0)).alias("sales"))
    path = run_dir(spark, "visitor_segments")
    habits.write.parquet(path)
    habits = spark.read.schema(habits.schema).parquet(path)
    kinds = habits.select(*HABITS).distinct().limit(k + 1).collect()
    if len(kinds) <= k:
        rows = [(*kind, n) for n, kind in enumerate(sorted(kinds), 1)]
        numbered = spark.createDataFrame(rows, "visits long, active_days long, sales long, segment int")
        return habits.join(numbered, list(HABITS)).select("visitor", "segment")
    logs = {c: F.log1p(c) for c in HABITS}
    spread = habits.agg(*[f(v).alias(f"{f.__name__}_{c}") for c, v in logs.items() for f in (F.mean, F.stddev_pop)]).first()
    scaled = [
        ((v - spread[f"mean_{c}"]) / spread[f"stddev_pop_{c}"] if spread[f"stddev_pop_{c}"] > 0 else F.lit(0.0)).alias(f"_{c}")
        for c, v in logs.items()]
    points = VectorAssembler(inputCols=[f"_{c}" for c in HABITS], outputCol="features").transform(habits.select("visitor", *scaled))
    for start in range(seed, seed + 20):  # a start that leaves a centre without visitors is given up
        model = KMeans(k=k, seed=start, maxIter=200, tol=1e-5).fit(points)
        if sum(size > 0 for size in model.summary.clusterSizes) == k:
            break
    return model.transform(points).select("visitor", (F.col("prediction") + 1).alias("segment"))


def visitor_segments(spark: SparkSession, data_dir: str, k: int = 5, work_path: str | None = None) -> DataFrame:
    """Visitors grouped into ``k`` segments of similar visiting and buying habits."""
    return segments_of(visitor_summary_of(visits(spark, data_dir, "visitor_segments", work_path, DAY_VISITOR_AMOUNT)), k)


def forecast_of(valid: DataFrame, days: int = 28, weight: float = 20.0) -> DataFrame:
    """(visitor, returned, return_prob): the chance of a visit in the last ``days`` days of the log.

    Visitors are compared with those who looked alike one period earlier: by how long ago they
    were last seen, and on how many days of the period before.  The share of these who came back
    is the forecast, drawn towards the overall share by ``weight`` visitors where few looked
    alike.  Dates after the cutoff decide only ``returned``.
    """
    dates = active_dates(valid)
    cutoff = F.date_sub(F.lit(dates.agg(F.max("date")).first()[0]).cast("date"), days)

    def habits(until):
        """Per visitor known by ``until``: its kind, and whether it came back in the next period."""
        known = F.col("date") <= until
        seen = dates.where(F.col("date") <= F.date_add(until, days)).groupBy("visitor").agg(
            F.max(F.when(known, F.col("date"))).alias("last"),
            F.count_if(known & (F.col("date") > F.date_sub(until, days))).alias("recent"),
            F.coalesce(F.max(F.col("date") > until), F.lit(False)).alias("returned"))
        return seen.where("last is not null").select(
            "visitor", "returned", F.floor(F.log2(F.datediff(until, "last") + 1)).alias("absent"),
            F.floor(F.log2(F.col("recent") + 1) * 2).alias("active"))

    past = habits(F.date_sub(cutoff, days))
    came = F.count_if("returned")
    overall = past.agg(F.coalesce(came / F.nullif(F.count("*"), F.lit(0)), F.lit(0.5))).first()[0]
    shares = past.groupBy("absent", "active").agg(((came + weight * overall) / (F.count("*") + weight)).alias("share"))
    return habits(cutoff).join(shares, ["absent", "active"], "left").select(
        "visitor", "returned", F.coalesce("share", F.lit(overall)).alias("return_prob"))


def return_forecast(spark: SparkSession, data_dir: str, work_path: str | None = None) -> DataFrame:
    """How likely each known visitor is to come back within four weeks, next to what happened."""
    return forecast_of(visits(spark, data_dir, "return_forecast", work_path, DAY_VISITOR))
