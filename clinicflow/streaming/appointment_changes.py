"""Streaming form of the appointment triggers: each micro-batch of changes is applied to the current
version of the appointments it names, in firing order, and only those rows are written.

Storage is merge-on-read. The base table is never rewritten: each micro-batch writes the new versions of
the rows it changed to ``<store>/versions/batch_id=<n>`` and its authorization usage ledger to
``<store>/ledger/batch_id=<n>``. The current table is the base with each id replaced by its latest version.
A batch replayed after a failure overwrites its own folders and reads only earlier batches, so it never
applies a change twice; the checkpoint records which change files each batch read. The versions grow with
the changes, not with the table; ``compact`` folds them into a new base now and then, so reads stay short.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from clinicflow.operators.changes import apply_appointment_changes, eyes_left_pending

CHANGE_SCHEMA = "seq bigint, id bigint, status string, ts timestamp, autorizacao_item_id bigint"


def _read(spark: SparkSession, path: str, before_batch: int | None, after_batch: int | None = None) -> DataFrame | None:
    try:
        df = spark.read.parquet(path)
    except AnalysisException:
        return None
    if before_batch is not None:
        df = df.where(F.col("batch_id") < before_batch)
    if after_batch is not None:
        df = df.where(F.col("batch_id") > after_batch)
    return df


def latest_versions(spark: SparkSession, store: str, before_batch: int | None = None, after_batch: int | None = None) -> DataFrame | None:
    """Latest written version of each changed appointment, from batches before ``before_batch`` and after
    ``after_batch`` (the batch a compacted base already holds)."""
    v = _read(spark, os.path.join(store, "versions"), before_batch, after_batch)
    if v is None:
        return None
    cols = [c for c in v.columns if c not in ("id", "batch_id")]
    return v.groupBy("id").agg(F.max_by(F.struct(*cols), "batch_id").alias("r")).select("id", "r.*")


def current_appointments(
    spark: SparkSession, store: str, base: DataFrame, before_batch: int | None = None, base_upto: int | None = None
) -> DataFrame:
    """The appointments table as of the end of the batches before ``before_batch`` (all, if None). A base
    written by ``compact`` already holds the batches up to ``base_upto``."""
    v = latest_versions(spark, store, before_batch, base_upto)
    if v is None:
        return base
    return base.join(v.select("id"), "id", "left_anti").unionByName(v.select(*base.columns))


def compact(spark: SparkSession, store: str, base: DataFrame, upto_batch: int, out_path: str, base_upto: int | None = None) -> str:
    """Fold the versions of batches up to ``upto_batch`` into a new base written at ``out_path`` (a new
    folder). Readers and later runs then pass that base with ``base_upto=upto_batch`` and read only the
    versions after it, so reads stop growing with the history of changes."""
    current_appointments(spark, store, base, upto_batch + 1, base_upto).write.mode("errorifexists").parquet(out_path)
    return out_path


def item_usage(spark: SparkSession, store: str, before_batch: int | None = None) -> DataFrame | None:
    """Used units of every item that earlier batches touched, after their last event."""
    led = _read(spark, os.path.join(store, "ledger"), before_batch)
    if led is None:
        return None
    return led.groupBy("item_id").agg(F.max_by("utilizadas", F.struct("batch_id", "seq", "sub")).alias("utilizadas"))


def pending_eyes(spark: SparkSession, store: str) -> DataFrame:
    """Requests that a booking left with an eye pending, as the latest batch that touched them says."""
    eyes = spark.read.parquet(os.path.join(store, "eyes"))
    state = F.struct("olhos_pendentes", "status", "quantidade_autorizada")
    return eyes.groupBy("solicitacao_id").agg(F.max_by(state, "batch_id").alias("r")).select("solicitacao_id", "r.*")


def stream_appointment_changes(
    spark: SparkSession, changes_dir: str, base: DataFrame, agendas: DataFrame, pacientes: DataFrame,
    store: str, checkpoint: str, as_of: dt.datetime, autorizacoes: DataFrame | None = None,
    solicitacoes: DataFrame | None = None, max_files_per_trigger: int | None = None, base_upto: int | None = None,
):
    """Start the query (available-now trigger); ``base`` is the appointments table before any change, or a
    base from ``compact`` holding the batches up to ``base_upto``. With ``solicitacoes``, requests that
    a booking leaves with an eye pending are written too (see ``pending_eyes``)."""
    def apply(batch: DataFrame, batch_id: int) -> None:
        # The batch feeds several branches and two writes: keep it, the rows it touches and its ledger once.
        batch = batch.persist()
        ids = batch.select("id").distinct()
        v = latest_versions(spark, store, batch_id, base_upto)
        touched = base.join(ids, "id")
        if v is not None:
            tv = v.join(ids, "id").select(*base.columns)
            touched = touched.join(tv.select("id"), "id", "left_anti").unionByName(tv)
        touched = touched.persist()
        start = item_usage(spark, store, batch_id) if autorizacoes is not None else None
        changed, _, ledger = apply_appointment_changes(batch, touched, agendas, pacientes, as_of, autorizacoes, start)
        if ledger is not None:
            ledger.write.mode("overwrite").parquet(os.path.join(store, "ledger", f"batch_id={batch_id}"))
        changed.write.mode("overwrite").parquet(os.path.join(store, "versions", f"batch_id={batch_id}"))
        if ledger is not None and solicitacoes is not None:
            eyes = eyes_left_pending(ledger, touched, solicitacoes)
            eyes.write.mode("overwrite").parquet(os.path.join(store, "eyes", f"batch_id={batch_id}"))
        for df in (touched, batch):
            df.unpersist()

    reader = spark.readStream.schema(CHANGE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return (
        reader.parquet(changes_dir).writeStream.foreachBatch(apply)
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    )
