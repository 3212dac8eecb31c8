"""Streams over the access log in arrival order: activity spells and abandoned carts.

How late a line is depends on the dates that arrived before it, not on the batch it comes in.  So
each batch gets the latest date of the batches before it, compares every line with what had arrived
by then, and sends lines more than ``MAX_DELAY`` days late to a side output.  Since none of the rest
can be dated earlier than that, results up to a known date are final and leave the state.

A batch reads the state that the batch before it wrote and writes its own, each under its batch id.
A batch that is run again after a failure therefore starts from the same state and replaces only its
own rows.  States of batches before the last but one are never read again and may be deleted.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from keyledger.operators.intervals import merge_intervals
from keyledger.plans.arrivals import section_of, with_delay
from keyledger.plans.sql_fragments import visits_parsed
from keyledger.plans.visits import host_of, with_date
from keyledger.session import run_dir
from keyledger.sources.tables import read_table, stream_table
from keyledger.sources.text_records import parse_visit_lines
from keyledger.streaming.common import BATCH, read_batches, run_until_done, start, write_batch

MAX_DELAY = 3
LINES = "arrival long, visitor int, url string, amount int, date date, line string, reason string"

#: Given the lines of a batch that are not too late, the latest date so far and the batch id, updates the state.
Update = Callable[[DataFrame, dt.date, int], None]


def batch_rows(spark: SparkSession, root: str, schema: str, batch_id: int) -> DataFrame:
    """The rows that batch ``batch_id`` wrote at ``root``."""
    return read_batches(spark, root, schema).where(F.col(BATCH) == batch_id).drop(BATCH)


def start_in_order(
    spark: SparkSession, source: str, root: str, update: Update,
    max_files_per_trigger: int | None = None, on_batch: Callable[[int], None] | None = None,
) -> StreamingQuery:
    """Start a stream over log files (arrival, line) at ``source`` that come in ascending arrival.

    Within a batch the lines may lie in any order.  Outputs, state and checkpoint go below ``root``:
    ``lines`` holds each batch parsed, with rejected lines and the reason, and ``late`` the lines that
    are too late.  ``on_batch(batch_id)`` runs after a batch's writes, before Spark commits it.
    """

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        parsed = with_date(parse_visit_lines(batch, "arrival"))
        rejected = F.when(F.col("reason").isNotNull(), F.col("line")).alias("line")
        write_batch(parsed.select("arrival", "visitor", "url", "amount", "date", rejected, "reason"), f"{root}/lines", batch_id)
        lines = batch_rows(session, f"{root}/lines", LINES, batch_id).where("reason is null and date is not null").drop("line", "reason")
        before = batch_rows(session, f"{root}/latest", "latest date", batch_id - 1).first()
        seen = before.latest if before else None
        latest = max(filter(None, (seen, lines.agg(F.max("date")).first()[0])), default=None)
        if latest is not None:
            delayed = with_delay(lines, seen)
            write_batch(delayed.where(F.col("delay") > MAX_DELAY), f"{root}/late", batch_id)
            update(delayed.where(F.col("delay") <= MAX_DELAY).drop("delay"), latest, batch_id)
        write_batch(session.createDataFrame([(latest,)], "latest date"), f"{root}/latest", batch_id)
        if on_batch is not None:
            on_batch(batch_id)

    return start(stream_table(spark, source, "arrival long, line string", max_files_per_trigger), f"{root}/checkpoint", per_batch)


def late_lines(spark: SparkSession, root: str) -> DataFrame:
    """The side output: lines that were too late to count."""
    return read_batches(spark, f"{root}/late", "arrival long, visitor int, url string, amount int, date date, delay int").drop(BATCH)


SPELLS = "visitor int, first_day date, last_day date, visits long, sales long, final boolean"
GAP = 7


def start_visit_spells(spark: SparkSession, source: str, root: str, **options) -> StreamingQuery:
    """Start the stream of activity spells; see ``start_in_order`` for the options."""

    def update(lines: DataFrame, latest: dt.date, batch_id: int) -> None:
        days = lines.groupBy("visitor", F.col("date").alias("first_day")).agg(
            F.count(F.lit(1)).alias("visits"), F.sum(F.col("amount").cast("long")).alias("sales")).withColumn("last_day", F.col("first_day"))
        known = batch_rows(lines.sparkSession, f"{root}/spells", SPELLS, batch_id - 1).where("not final").drop("final")
        spells = merge_intervals(days.unionByName(known), ["visitor"], "first_day", "last_day", GAP, ("visits", "sales"))
        over = F.date_add("last_day", GAP + MAX_DELAY) < F.lit(latest)
        write_batch(spells.withColumn("final", over), f"{root}/spells", batch_id)

    return start_in_order(spark, source, root, update, **options)


def visit_spells(spark: SparkSession, root: str) -> DataFrame:
    """The spells so far: those that are final, and those still open after the last batch."""
    spells = read_batches(spark, f"{root}/spells", SPELLS)
    last = spells.agg(F.max(BATCH)).first()[0]
    return spells.where(F.col("final") | (F.col(BATCH) == F.lit(last))).drop("final", BATCH)


CARTS = "arrival long, visitor int, host string, day date, abandoned boolean"
DAYS_TO_BUY = 3


def start_abandoned_carts(spark: SparkSession, source: str, root: str, **options) -> StreamingQuery:
    """Start the stream of abandoned carts; see ``start_in_order`` for the options.

    The state is the carts that may still be bought.  Purchases need none, since one counts only for
    carts that arrived before it.
    """

    def update(lines: DataFrame, latest: dt.date, batch_id: int) -> None:
        shop = lines.withColumn("host", host_of("url")).where("host is not null")
        carts = shop.where(section_of("url") == "cart").select("arrival", "visitor", "host", F.col("date").alias("day"))
        waiting = batch_rows(lines.sparkSession, f"{root}/carts", CARTS, batch_id - 1).where("not abandoned").drop("abandoned")
        bought_from = F.explode(F.sequence(F.date_sub("date", DAYS_TO_BUY), F.col("date"))).alias("day")
        paid = shop.where("amount > 0").groupBy("visitor", "host", "date").agg(F.max("arrival").alias("paid")).select(
            "visitor", "host", bought_from, "paid").groupBy("visitor", "host", "day").agg(F.max("paid").alias("paid"))
        left = carts.unionByName(waiting).join(paid, ["visitor", "host", "day"], "left").where("paid is null or paid < arrival")
        decided = F.date_add("day", DAYS_TO_BUY + MAX_DELAY) < F.lit(latest)
        write_batch(left.select("arrival", "visitor", "host", "day", decided.alias("abandoned")), f"{root}/carts", batch_id)

    return start_in_order(spark, source, root, update, **options)


def abandoned_carts(spark: SparkSession, root: str) -> DataFrame:
    """The carts found abandoned so far."""
    return read_batches(spark, f"{root}/carts", CARTS).where("abandoned").drop("abandoned", BATCH)


def replay(spark: SparkSession, data_dir: str, root: str, start_stream: Callable[..., StreamingQuery], slice_rows: int = 50_000_000) -> None:
    """Run a stream over the whole of ``visit_arrivals``, which is not stored in arrival order.

    Slices of the table, at least two, are copied one after the other into the folder that the stream
    watches, and the stream runs on from its checkpoint after each.
    """
    table = read_table(spark, data_dir, "visit_arrivals", "arrival", "line")
    slices = max(2, ceil(table.count() / slice_rows))
    cuts = sorted({int(c) for c in table.approxQuantile("arrival", [i / slices for i in range(1, slices)], 0.1 / slices)})
    for low, high in zip([None, *cuts], [*cuts, None]):
        part = table if low is None else table.where(F.col("arrival") >= low)
        part = part if high is None else part.where(F.col("arrival") < high)
        part.write.mode("append").parquet(f"{root}/arrived")
        run_until_done(start_stream(spark, f"{root}/arrived", root))


def streaming_visit_spells(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """When visitors are active: spells of regular visits, each ended by more than a week without one."""
    root = out_root or run_dir(spark, "streaming_visit_spells")
    replay(spark, data_dir, root, start_visit_spells)
    return visit_spells(spark, root)


_ON_TIME_SQL = f"""{visits_parsed('visit_arrivals', 'arrival')},
delays AS (
  SELECT *, max(date) OVER (ORDER BY arrival ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - date AS delay
  FROM dated_visits WHERE date IS NOT NULL),
on_time AS (SELECT * FROM delays WHERE coalesce(delay, 0) <= 3)"""

VISIT_SPELLS_SQL = f"""WITH {_ON_TIME_SQL},
marked AS (
  SELECT *, CASE WHEN date - lag(date) OVER (PARTITION BY visitor ORDER BY date, arrival) <= 7 THEN 0 ELSE 1 END AS starts FROM on_time),
numbered AS (SELECT *, sum(starts) OVER (PARTITION BY visitor ORDER BY date, arrival) AS spell FROM marked)
SELECT visitor, min(date) AS first_day, max(date) AS last_day, count(*) AS visits, CAST(sum(amount) AS BIGINT) AS sales
FROM numbered GROUP BY visitor, spell"""


def streaming_abandoned_carts(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Carts that visitors left without buying within three days, so that they can be reminded."""
    root = out_root or run_dir(spark, "streaming_abandoned_carts")
    replay(spark, data_dir, root, start_abandoned_carts)
    return abandoned_carts(spark, root)


ABANDONED_CARTS_SQL = f"""WITH {_ON_TIME_SQL},
lines AS (
  SELECT arrival, visitor, date, amount, lower(regexp_extract(url, '//([^/?]*)', 1)) AS host,
         regexp_extract(substr(url, strpos(url, '//')), '^//[^/?]*/([^/?]*)', 1) AS section
  FROM on_time WHERE strpos(url, '//') > 0)
SELECT arrival, visitor, host, date AS day FROM lines c
WHERE section = 'cart' AND date + 6 < (SELECT max(date) FROM delays) AND NOT EXISTS (
  SELECT 1 FROM lines p WHERE p.visitor = c.visitor AND p.host = c.host AND p.amount > 0
    AND p.arrival >= c.arrival AND p.date BETWEEN c.date AND c.date + 3)"""
