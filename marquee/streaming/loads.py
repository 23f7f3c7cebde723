"""Continuous loads: watch events into a table by date, and billing events into current plans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StructField, StructType

from marquee.operators.ranking import latest_per_key
from marquee.plans.ingest import valid_billing
from marquee.session import scratch_path
from marquee.sources.tables import has_rows_at
from marquee.streaming.runs import newest, read_epochs, read_stream, run_batches

LARGE = 10_000_000  # rows of a micro-batch that fill many tasks by themselves


def watch_ingest(events: DataFrame, work_dir: str) -> DataFrame:
    """Write each event id once, at its first arrival, to a table by event date and micro-batch; return the table.

    A micro-batch that is delivered again compares itself with earlier ones only and replaces its own partitions.
    """
    spark, path = events.sparkSession, f"{work_dir}/watch_events"
    schema = StructType([*events.schema.fields, StructField("event_date", DateType()), StructField("epoch", LongType())])

    def load(batch: DataFrame, epoch: int) -> None:
        new = latest_per_key(batch, ["event_id"], [F.asc("received_at")])
        if has_rows_at(batch.sparkSession, f"{path}/event_date=*/epoch=*"):
            loaded = batch.sparkSession.read.schema(schema).parquet(path).where(F.col("epoch") < epoch)
            new = new.join(loaded.select("event_id"), "event_id", "left_anti")
        dated = new.select(*batch.columns, F.to_date("watch_started").alias("event_date"), F.lit(epoch).alias("epoch"))
        if batch.count() > LARGE:
            spread = dated.hint("rebalance", "event_date")  # cuts up large dates
        else:  # a given number of tasks, or one would write all the small dates
            spread = dated.repartition(int(batch.sparkSession.conf.get("spark.sql.shuffle.partitions")), "event_date")
        writer = spread.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy("event_date", "epoch").parquet(path)

    run_batches(events, work_dir, load)
    table = spark.read.schema(schema).parquet(path) if has_rows_at(spark, f"{path}/event_date=*/epoch=*") else spark.createDataFrame([], schema)
    at = events.columns.index("watch_started") + 1
    return table.select(*events.columns[:at], "event_date", *events.columns[at:])


def stream_watch_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """The loaded table after all delivered watch events have been read as a stream."""
    return watch_ingest(read_stream(spark, base_dir, "watch_events"), scratch_path(spark, "watch-ingest"))


STREAM_WATCH_INGEST_SQL = """
SELECT event_id, user_id, movie_id, watch_started, CAST(watch_started AS DATE) AS event_date, watch_minutes, completed,
       completed_status, device, country, subtitle_lang, received_at
FROM watch_events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY received_at) = 1
"""


def current_plans(events: DataFrame) -> DataFrame:
    """Each user's plan after the last of different plan changes, and how many there were."""
    last = F.max(F.struct("occurred_at", "event_id", "event_type", "new_plan")).alias("last")
    return events.groupBy("user_id").agg(last, F.count(F.lit(1)).alias("events_applied")).select(
        "user_id", F.when(F.col("last.event_type") != "CANCEL", F.col("last.new_plan")).alias("current_plan"),
        F.col("last.event_id").alias("last_event_id"), F.col("last.event_type").alias("last_event_type"),
        F.col("last.occurred_at").alias("last_occurred_at"), "events_applied",
    )


PLANS = "user_id long, current_plan string, last_event_id string, last_event_type string, last_occurred_at timestamp, events_applied long"


def subscription_feed(events: DataFrame, work_dir: str) -> DataFrame:
    """Apply each valid plan change once, updating the plans of its users after every micro-batch; return all plans.

    Spark's state holds every event id with its earliest occurrence, so copies change nothing, in whatever order
    they come. If an earlier copy names another user, both users' plans are worked out again.
    """
    spark = events.sparkSession
    first = F.min(F.struct("occurred_at", "user_id", "event_type", "old_plan", "new_plan")).alias("first")
    known = events.where(valid_billing(events)).groupBy("event_id").agg(first)
    flat = known.select("event_id", "first.*")
    plans = StructType.fromDDL(PLANS)

    def apply(batch: DataFrame, epoch: int) -> None:
        batch.write.mode("overwrite").parquet(f"{work_dir}/events/epoch={epoch}")
        log = read_epochs(batch.sparkSession, f"{work_dir}/events", flat.schema, epoch)
        users = log.join(log.where(F.col("epoch") == epoch).select("event_id"), "event_id", "left_semi").select("user_id").distinct()
        changed = current_plans(newest(log, ["event_id"]).join(users, "user_id", "left_semi"))
        every = users.join(changed, "user_id", "left").fillna(0, ["events_applied"])
        every.select(*plans.names).write.mode("overwrite").parquet(f"{work_dir}/plans/epoch={epoch}")

    run_batches(flat, work_dir, apply, "update")
    return newest(read_epochs(spark, f"{work_dir}/plans", plans), ["user_id"]).where("events_applied > 0")


def stream_subscription_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current plans after all billing events have been read as a stream."""
    return subscription_feed(read_stream(spark, base_dir, "billing_events"), scratch_path(spark, "subscription-feed"))


STREAM_SUBSCRIPTION_FEED_SQL = """
WITH valid AS (
  SELECT * FROM billing_events
  WHERE event_id <> '' AND user_id <> 0 AND event_type IN ('UPGRADE', 'DOWNGRADE', 'CANCEL', 'REACTIVATE')
  QUALIFY row_number() OVER (PARTITION BY event_id
    ORDER BY occurred_at, user_id, event_type, old_plan NULLS FIRST, new_plan NULLS FIRST) = 1)
SELECT user_id, CASE WHEN event_type <> 'CANCEL' THEN new_plan END AS current_plan, event_id AS last_event_id,
       event_type AS last_event_type, occurred_at AS last_occurred_at, count(*) OVER (PARTITION BY user_id) AS events_applied
FROM valid QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY occurred_at DESC, event_id DESC) = 1
"""
