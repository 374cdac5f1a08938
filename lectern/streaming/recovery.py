"""Alerts for payments that failed and were not collected in time.

The stream keeps a small state per payment: its first failure, and when it succeeded. Whenever
a payment changes, its current standing is appended to the table ``payment_standings`` under
the number of the micro-batch. Nothing is read back or rewritten: a success that arrives late
appends a newer standing, which withdraws the alert, and a batch that is replayed after a stop
appends the same standing again.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lectern import schemas
from lectern.functions import epoch_micros
from lectern.sources.feeds import conform
from lectern.sources.store import TableStore

STANDINGS = "payment_standings"
CLOCK = "payment_clock"             # the latest change that each micro-batch saw
DAYS_TO_RECOVER = 7
SPEC = schemas.FEEDS["payments"]
_OTHERS = [c for c in SPEC.columns if c not in (SPEC.key, SPEC.cursor)]


def standings(payments: DataFrame) -> DataFrame:
    """Per payment: its first failed version (among several at that moment the largest by its
    remaining columns), whether a success followed in time, and its latest change."""
    at = F.col(SPEC.cursor)
    failed = F.struct((-epoch_micros(at)).alias("_order"), *_OTHERS, at.alias("failed_at"))
    return (payments.where(at.isNotNull()).groupBy(SPEC.key).agg(
        F.max(F.when(F.col("status") == "failed", failed)).alias("failed"),
        F.collect_set(F.when(F.col("status") == "success", at)).alias("successes"),
        F.max(at).alias("latest"))
        .withColumn("deadline", F.col("failed.failed_at") + F.make_dt_interval(F.lit(DAYS_TO_RECOVER)))
        .withColumn("recovered", F.exists("successes", lambda s: s.between(F.col("failed.failed_at"), F.col("deadline"))))
        .select(SPEC.key, "failed.subscription_id", "failed.user_id", "failed.amount", "failed.failed_at",
                "deadline", "recovered", "latest"))


def watch_payments(spark: SparkSession, landing: str, store: TableStore, checkpoint: str,
                   max_files_per_trigger: int | None = None, available_now: bool = True):
    """Follow the payment files in ``landing``; restartable from ``checkpoint``. With
    ``available_now`` the query stops after what has landed, otherwise the caller owns it."""
    reader = spark.readStream.format("parquet").schema(SPEC.schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)

    def append(changed: DataFrame, batch: int) -> None:
        changed = changed.withColumn("batch", F.lit(batch).cast("bigint")).persist()
        store.append(STANDINGS, changed.where("failed_at is not null").drop("latest"))
        store.append(CLOCK, changed.agg(F.max("latest").alias("latest")))
        changed.unpersist()

    writer = (standings(conform(reader.load(landing), SPEC.schema)).writeStream.outputMode("update")
              .foreachBatch(append).option("checkpointLocation", checkpoint).queryName("watch_payments"))
    query = (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()
    if available_now:
        query.awaitTermination()
    return query


def unrecovered_payments(store: TableStore) -> DataFrame:
    """The alerts as of the latest change seen: payments whose time to recover has passed without
    a success. payment_id, subscription_id, user_id, amount, failed_at."""
    newest = Window.partitionBy(SPEC.key).orderBy(F.desc("batch"))
    now = store.read(CLOCK).select(F.max("latest")).scalar()
    return (store.read(STANDINGS).withColumn("_rank", F.row_number().over(newest)).where("_rank = 1")
            .where(~F.col("recovered") & (F.col("deadline") <= now))
            .select(SPEC.key, "subscription_id", "user_id", "amount", "failed_at"))
