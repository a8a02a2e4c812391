"""A log of loan status changes that follows the snapshot stream and corrects itself.

Spark's keyed state holds, for each loan, the row that counts on every snapshot date.
When rows arrive that alter it, however late, the loan's changes are worked out anew
and replace those in the stored log.  So the log depends on the rows alone, not on
their order or on how they were divided into batches.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import date, timedelta

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from lendscope.session import work_path
from lendscope.sources.stores import finish_replacement, read_if_stored, replace_partitions
from lendscope.streaming.upserts import table_stream

LOG_SCHEMA = "loan_id string, snapshot_date date, previous_status string, status_final string, days_in_previous int"
# Parallel arrays: day of the snapshot, processing time of the row that counts, and its status.
STATE_SCHEMA = "days array<int>, times array<bigint>, statuses array<string>"
LOG_BUCKETS = 64
_EPOCH = date(1970, 1, 1)
_NO_TIME = -(1 << 63)

# Processing time and status by day.
History = dict[int, tuple[int, str | None]]


def _counts_more(row: tuple[int, str | None], other: tuple[int, str | None]) -> bool:
    """Whether a row beats another of the same day: later processing, then the greater status."""
    return (row[0], row[1] is not None, row[1] or "") > (other[0], other[1] is not None, other[1] or "")


def status_changes(history: History) -> list[tuple[date, str | None, str | None, int | None]]:
    """Date, previous status, new status and days in the previous one, for each change of a loan."""
    found: list[tuple[date, str | None, str | None, int | None]] = []
    last_day, previous = None, None
    for day, (_, status) in sorted(history.items()):
        if last_day is None or status != previous:
            found.append((_EPOCH + timedelta(days=day), previous, status, None if last_day is None else day - last_day))
            last_day, previous = day, status
    return found


def _follow_loan(key: tuple[str], batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Take in new rows of a loan; if its log differs afterwards, give out the whole log of the loan."""
    history: History = {day: (time, status) for day, time, status in zip(*state.get)} if state.exists else {}
    before, altered = status_changes(history), False
    for rows in batches:
        statuses = rows["status_final"].astype(object).where(rows["status_final"].notna(), None)
        for day, row in zip(rows["day"].tolist(), zip(rows["time"].tolist(), statuses.tolist())):
            if day not in history or _counts_more(row, history[day]):
                history[day], altered = row, True
    if altered:
        state.update((list(history), [time for time, _ in history.values()], [status for _, status in history.values()]))
    after = status_changes(history)
    if after != before:
        yield pd.DataFrame([(key[0], *change) for change in after], columns=["loan_id", "snapshot_date", "previous_status", "status_final", "days_in_previous"], dtype=object)


def changed_logs(stream: DataFrame) -> DataFrame:
    """The whole corrected log of each loan whose log a batch alters; rows without a loan or date are left out."""
    rows = stream.filter("loan_id IS NOT NULL AND snapshot_date IS NOT NULL").select(
        "loan_id", F.unix_date("snapshot_date").alias("day"),
        F.coalesce(F.unix_micros(F.col("processing_timestamp").cast("timestamp")), F.lit(_NO_TIME)).alias("time"), "status_final")
    return rows.groupBy("loan_id").applyInPandasWithState(_follow_loan, LOG_SCHEMA, STATE_SCHEMA, "update", GroupStateTimeout.NoTimeout)


def run_status_changes(stream: DataFrame, log_path: str, checkpoint: str) -> None:
    """Bring the stored log up to date with all available rows; a batch repeated after a restart changes nothing."""
    schema = f"{LOG_SCHEMA}, bucket int"

    def correct(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        finish_replacement(session, log_path, schema, ["bucket"])
        # Kept, as reading the batch again would run its stateful step again.
        changed = batch.withColumn("bucket", F.pmod(F.xxhash64("loan_id"), F.lit(LOG_BUCKETS)).cast("int")).persist()
        buckets = [row[0] for row in changed.select("bucket").distinct().collect()]
        if buckets:
            stored = read_if_stored(session, log_path, schema)
            rows = changed
            if stored is not None:
                kept = stored.filter(F.col("bucket").isin(buckets)).join(changed.select("loan_id").distinct(), "loan_id", "left_anti")
                rows = changed.select(*stored.columns).unionByName(kept)
            replace_partitions(rows, log_path, ["bucket"])
        changed.unpersist()

    query = changed_logs(stream).writeStream.outputMode("update").foreachBatch(correct).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def status_change_stream(spark: SparkSession, base_dir: str, log_path: str | None = None,
                         checkpoint: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Status changes of every loan from the snapshot feed, read as a stream in arrival order."""
    log = log_path or work_path(spark, "status_changes")
    run_status_changes(table_stream(spark, base_dir, "snapshot_feed", max_files_per_trigger), log, checkpoint or f"{log}_checkpoint")
    stored = read_if_stored(spark, log, f"{LOG_SCHEMA}, bucket int")
    return spark.createDataFrame([], LOG_SCHEMA) if stored is None else stored.drop("bucket")
