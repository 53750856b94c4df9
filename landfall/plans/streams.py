"""Stream jobs: the continuous customer-order job and its variants, run over the
landed lines tables replayed in landing order.

Each run gets fresh folders under the session's shared checkpoint folder. The
landed lines are cut into drops at landing-time boundaries and landed one after
another in a landing folder that the streaming query watches; each call returns
what the run left in its output tables.
"""

from __future__ import annotations

import os
import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.operators.customers import latest_customers
from landfall.operators.join import join_with_ttl_ordered
from landfall.operators.orders import latest_orders
from landfall.operators.target import dedupe, lost_rows
from landfall.plans.common import good_customers, good_orders, tables, tagged_lines
from landfall.records import CUSTOMER, ORDER, TARGET_COLUMNS, RecordType
from landfall.session import checkpoint_root
from landfall.sinks.maintenance import maintain
from landfall.sinks.tables import TargetTable
from landfall.sources import settings as settings_src
from landfall.sources.replay import LandingReplay, landing_cuts
from landfall.streaming.every_order import EveryOrderJob
from landfall.streaming.monitor import WindowMonitor, start_monitor
from landfall.streaming.pipeline import CustomerOrderJob, start

# Drops a replay is cut into: enough micro-batches for state to cross batches.
REPLAY_DROPS = 6
# Landing time at which a stopped-and-restarted run is stopped.
RESTART_AT = datetime(2026, 3, 16, tzinfo=timezone.utc)


def work_dir(spark: SparkSession, name: str) -> str:
    """A folder for one run under the session's shared checkpoint folder."""
    return os.path.join(checkpoint_root(spark), f"{name}-{uuid.uuid4().hex[:12]}")


def job_settings(spark: SparkSession, tables_dir: str, profile: str) -> dict:
    """The checked settings of a profile; an unusable one is an error."""
    checked = settings_src.check_job_settings(tables(spark, tables_dir)["job_settings"])
    return settings_src.require_settings(checked, profile)


class _Run:
    """A replay of landed lines through one stream job, with its folders."""

    def __init__(
        self, spark, tables_dir, name, *types: RecordType, join=True, must_cut=(), clock="landing", job_type=CustomerOrderJob
    ):
        self.spark = spark
        self.work = work_dir(spark, name)
        tagged = tagged_lines(spark, tables_dir, *types)
        cuts = landing_cuts(tagged, REPLAY_DROPS, list(must_cut))
        self.cuts = cuts
        self.replay = LandingReplay(spark, tagged, self.work, cuts)
        prior = tables(spark, tables_dir)["customer_order"] if join else None
        self.job = job_type(
            spark, os.path.join(self.work, "out"), prior, join=join, clock=clock
        )
        self.checkpoint = os.path.join(self.work, "checkpoint")

    def run(self, drops):
        """Land ``drops`` one by one, processing each."""
        q = start(self.job, self.replay.stream(), self.checkpoint)
        try:
            for k in drops:
                self.replay.land(k)
                q.processAllAvailable()
        finally:
            q.stop()
        if q.exception() is not None:
            raise q.exception()


def restart_customer_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stop the job after the landings before the restart time, restart it from its
    checkpoint over the rest, then restart once more with nothing new."""
    job_settings(spark, tables_dir, "uat")
    r = _Run(spark, tables_dir, "restart-customer-orders", must_cut=[RESTART_AT])
    first = [k for k in r.replay.drops if k <= r.cuts.index(RESTART_AT)]
    rest = [k for k in r.replay.drops if k not in first]
    r.run(first)
    r.run(rest)
    r.run([])
    return r.job.target.contents()


def stream_join_with_ttl(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The expiring join as a stream with state across micro-batches and a restart."""
    r = _Run(spark, tables_dir, "stream-join", must_cut=[RESTART_AT])
    first = [k for k in r.replay.drops if k <= r.cuts.index(RESTART_AT)]
    r.run(first)
    r.run([k for k in r.replay.drops if k not in first])
    return r.job.emitted()


def stream_every_order_once(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every order line whose customer is known, written once by a continuous join without
    expiry: at once, or with the first customer that arrives after it."""
    r = _Run(spark, tables_dir, "every-order-once", job_type=EveryOrderJob)
    r.run(r.replay.drops)
    return r.job.emitted()


def wall_clock_ttl_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stream join with the six-hour expiry on the processing clock.

    Every record is stamped with the time its micro-batch runs, as a live job that
    has no landing times would do; a replay of history then never expires a slot,
    and the result depends on when the batches ran.
    """
    r = _Run(spark, tables_dir, "wall-clock-join", clock="processing")
    r.run(r.replay.drops)
    return r.job.emitted()


def windowed_line_counts_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten-minute landing-window monitor run as a stream over the landings."""
    work = work_dir(spark, "window-monitor")
    tagged = tagged_lines(spark, tables_dir)
    replay = LandingReplay(spark, tagged, work, landing_cuts(tagged, REPLAY_DROPS))
    monitor = WindowMonitor(spark, os.path.join(work, "windows"))
    q = start_monitor(monitor, replay.stream(), os.path.join(work, "checkpoint"))
    try:
        for k in replay.drops:
            replay.land(k)
            q.processAllAvailable()
    finally:
        q.stop()
    if q.exception() is not None:
        raise q.exception()
    return monitor.table()


def stream_rejects_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected lines of both feeds, quarantined by the running job."""
    r = _Run(spark, tables_dir, "stream-quarantine")
    r.run(r.replay.drops)
    return r.job.rejects()


def stream_customer_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The customer folder alone as a stream into a typed customer table."""
    r = _Run(spark, tables_dir, "stream-customers", CUSTOMER, join=False)
    r.run(r.replay.drops)
    return r.job.customers()


def stream_order_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The order folder alone as a stream into a typed order table."""
    r = _Run(spark, tables_dir, "stream-orders", ORDER, join=False)
    r.run(r.replay.drops)
    return r.job.orders()


# Publishing the batch join's rows to the target ----------------------------


def _joined(spark: SparkSession, tables_dir: str) -> DataFrame:
    return join_with_ttl_ordered(good_customers(spark, tables_dir), good_orders(spark, tables_dir))


class _Publisher:
    """The target of a profile, whose settings are checked before anything is written."""

    def __init__(self, spark: SparkSession, tables_dir: str, profile: str, name: str):
        settings = job_settings(spark, tables_dir, profile)
        self.spark, self.tables_dir = spark, tables_dir
        self.size, self.interval_ms = int(settings["batch.size"]), int(settings["batch.interval.ms"])
        self.root = work_dir(spark, name)
        self.target = TargetTable(spark, f"{self.root}/target", tables(spark, tables_dir)["customer_order"])

    def append_joined(self) -> None:
        self.target.publish(_joined(self.spark, self.tables_dir), "append", 0, self.size, self.interval_ms)

    def lost_orders(self) -> DataFrame:
        """Rows for the orders that the expiring join lost, with their customer's current values."""
        return lost_rows(
            self.target.contents(),
            latest_orders(good_orders(self.spark, self.tables_dir)),
            latest_customers(good_customers(self.spark, self.tables_dir)),
        )


def append_to_target(spark: SparkSession, tables_dir: str, profile: str = "uat") -> DataFrame:
    """Append the join's rows to the target after checking the connection settings.

    Fails naming the first unusable setting before anything is written.
    """
    publisher = _Publisher(spark, tables_dir, profile, "append")
    publisher.append_joined()
    return publisher.target.contents()


def target_write_batches(spark: SparkSession, tables_dir: str, profile: str = "uat") -> DataFrame:
    """The writes that appended the join's rows, as found in the target: each full one was caused
    by its size, the rest by the end of their interval."""
    publisher = _Publisher(spark, tables_dir, profile, "writes")
    publisher.append_joined()
    full = F.col("rows") == publisher.size
    return publisher.target.writes().withColumn("flushed_by", F.when(full, F.lit("size")).otherwise(F.lit("interval")))


def recover_lost_orders(spark: SparkSession, tables_dir: str, profile: str = "uat") -> DataFrame:
    """Append to the target, then repair it: orders that the expiring join lost are added
    with their customer's current values, once per order id."""
    publisher = _Publisher(spark, tables_dir, profile, "recovery")
    publisher.append_joined()
    publisher.target.publish(publisher.lost_orders(), "recovery", 0, publisher.size)
    return publisher.target.contents()


def maintain_target(spark: SparkSession, tables_dir: str, profile: str = "uat") -> DataFrame:
    """Append the join's rows, add lost orders, then drop exact duplicates: the change log of these
    three versions of the target."""
    publisher = _Publisher(spark, tables_dir, profile, "maintain")
    target, log = publisher.target, f"{publisher.root}/changes"
    maintain(target, 1, log, append=lambda: _joined(spark, tables_dir))
    maintain(target, 2, log, append=publisher.lost_orders)
    maintain(target, 3, log, change=dedupe)
    return spark.read.parquet(log).select("version", *TARGET_COLUMNS, "copies_before", "copies_after")


def replay_safe_publish(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the join's rows in batches by landing day, each delivered twice; the
    ledger skips the second delivery, so the target equals one clean append."""
    job_settings(spark, tables_dir, "uat")
    target = TargetTable(spark, work_dir(spark, "publish"), tables(spark, tables_dir)["customer_order"])
    rows = _joined(spark, tables_dir).withColumn(
        "_batch", F.date_from_unix_date(F.floor(F.unix_micros("emitted_at") / F.lit(86_400_000_000)).cast("int"))
    ).persist()
    try:
        days = sorted(r[0] for r in rows.select("_batch").distinct().collect())
        for i, day in enumerate(days):
            batch = rows.filter(F.col("_batch") == F.lit(day)).select(*TARGET_COLUMNS)
            for _ in range(2):
                target.publish(batch, "publish", i)
        return target.contents()
    finally:
        rows.unpersist()

