"""Streaming exam queue: the latest status of each exam booking, with the calling room and technician.

Each micro-batch writes the latest event of every exam that it holds, in a folder named by batch id; the current view
takes the latest row per exam over all batches. The stream keeps no state, and an event counts however late it comes.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

EVENT_SCHEMA = "exame_agendamento_id bigint, ts timestamp, status string, sala_id bigint, tecnico_id bigint, ordem int"


def latest_status(events: DataFrame) -> DataFrame:
    """Batch form: latest event per exam, the last one in its log among equals."""
    return events.groupBy("exame_agendamento_id").agg(
        F.max_by(F.struct("status", "sala_id", "tecnico_id", "ts", "ordem"), F.struct("ts", "ordem")).alias("r")
    ).select("exame_agendamento_id", "r.*")


def stream_exam_queue(spark: SparkSession, source: str, store: str, checkpoint: str,
                      max_files_per_trigger: int | None = None):
    """Write the latest event per exam of each micro-batch. Nothing is kept between batches and no event is too late:
    :func:`current_queue` picks the latest over all of them."""
    reader = spark.readStream.schema(EVENT_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)

    def write(batch: DataFrame, batch_id: int) -> None:
        latest_status(batch).write.mode("overwrite").parquet(os.path.join(store, f"batch_id={batch_id}"))

    return reader.parquet(source).writeStream.foreachBatch(write).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def current_queue(spark: SparkSession, store: str) -> DataFrame:
    """Current view: the latest row per exam over every written batch."""
    return latest_status(spark.read.parquet(store).drop("batch_id"))
