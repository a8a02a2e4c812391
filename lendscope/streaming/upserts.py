"""Structured Streaming jobs: snapshot upserts and running payment totals.

Both read their table as a file stream in arrival order and keep their state
in a checkpointed, restartable form:

* snapshot rows are merged batch by batch into the partitioned snapshot
  store (``foreachBatch``); the store itself is the state, and a merge is
  idempotent (the greatest processing time wins, a stored row wins a tie), so
  a batch replayed after a restart changes nothing;
* payments pass Spark's streaming de-duplication on ``id_pago`` and a
  streaming aggregation per loan, both held in the checkpointed state store;
  each batch's updated loan totals are upserted into a totals table bucketed
  by loan, rewriting only the buckets the batch touched.

Late rows are never dropped: there is no watermark, because a payment or a
snapshot row may arrive any time after its date.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.plans.snapshots import merge_into_history
from lendscope.session import local_path, work_path
from lendscope.sources.stores import finish_replacement, read_if_stored, replace_partitions
from lendscope.sources.tables import SCHEMAS, schema_of, table_path

TOTAL_BUCKETS = 64


def table_stream(spark: SparkSession, base_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A table's Parquet files as a stream with the declared schema, in arrival (file) order.

    A table stored as a folder of part files streams that folder; a table
    stored as a single file streams its parent folder filtered to that file.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = table_path(base_dir, name)
    local = local_path(path)
    if local is not None and os.path.isfile(local):
        return reader.option("pathGlobFilter", os.path.basename(local)).parquet(os.path.dirname(local))
    return reader.parquet(path)


def run_snapshot_upserts(spark: SparkSession, stream: DataFrame, store_path: str, checkpoint: str) -> None:
    """Merge every micro-batch of snapshot rows into the store; returns when the available input is done."""
    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_into_history(batch.sparkSession, store_path, batch)

    query = (stream.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def snapshot_stream_upsert(spark: SparkSession, base_dir: str, store_path: str | None = None,
                           checkpoint: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Upsert the snapshot feed, read as a stream, into the snapshot store; the latest row per loan and date."""
    store = store_path or work_path(spark, "snapshot_stream_store")
    ckpt = checkpoint or f"{store}_checkpoint"
    run_snapshot_upserts(spark, table_stream(spark, base_dir, "snapshot_feed", max_files_per_trigger), store, ckpt)
    stored = spark.read.schema(schema_of("snapshot_feed")).parquet(store)
    return stored.select("snapshot_date", "loan_id", "processing_timestamp", "status_final", "risk_score")


TOTALS_SCHEMA = ("numero_prestamo string, payments bigint, total_paid decimal(20,2), principal_paid decimal(20,2), "
                 "interest_paid decimal(20,2), last_payment int, bucket int")


def payment_totals(stream: DataFrame) -> DataFrame:
    """Applied payments, each id once, summed per loan (a stateful streaming aggregation)."""
    applied = stream.filter(F.col("estado_pago") == "APLICADO").dropDuplicates(["id_pago"])
    return applied.groupBy("numero_prestamo").agg(
        F.count(F.lit(1)).alias("payments"),
        F.sum("monto_total_pago").cast("decimal(20,2)").alias("total_paid"),
        F.sum("monto_capital").cast("decimal(20,2)").alias("principal_paid"),
        F.sum("monto_interes").cast("decimal(20,2)").alias("interest_paid"),
        F.max("id_fecha_pago").alias("last_payment"),
    )


def _bucket() -> F.Column:
    return F.pmod(F.xxhash64("numero_prestamo"), F.lit(TOTAL_BUCKETS)).cast("int")


def run_payment_totals(spark: SparkSession, stream: DataFrame, totals_path: str, checkpoint: str) -> None:
    """Keep the totals table current: each batch's changed loans replace their rows, bucket by bucket."""
    def upsert(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        finish_replacement(session, totals_path, TOTALS_SCHEMA, ["bucket"])
        changed = batch.withColumn("bucket", _bucket())
        buckets = [r[0] for r in changed.select("bucket").distinct().collect()]
        if not buckets:
            return
        stored = read_if_stored(session, totals_path, TOTALS_SCHEMA)
        if stored is not None:
            kept = stored.filter(F.col("bucket").isin(buckets)).join(changed.select("numero_prestamo"), "numero_prestamo", "left_anti")
            changed = changed.select(*stored.columns).unionByName(kept)
        replace_partitions(changed, totals_path, ["bucket"])

    query = (payment_totals(stream).writeStream.outputMode("update").foreachBatch(upsert)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def payment_stream_totals(spark: SparkSession, base_dir: str, totals_path: str | None = None,
                          checkpoint: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Running totals of applied payments per loan from the payment stream, repeated payments counted once."""
    totals = totals_path or work_path(spark, "payment_totals")
    ckpt = checkpoint or f"{totals}_checkpoint"
    run_payment_totals(spark, table_stream(spark, base_dir, "loan_payments", max_files_per_trigger), totals, ckpt)
    return spark.read.schema(TOTALS_SCHEMA).parquet(totals).drop("bucket")
