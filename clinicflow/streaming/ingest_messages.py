"""Streaming intake of the inbound messaging feed into messages, attachments, contacts and conversations,
exactly once per message despite redelivered payloads, late deliveries and restarts.

The feed is read as a file stream in arrival order. Each micro-batch is written by ``foreachBatch`` into folders named
by batch id and overwritten on replay, so a batch re-run after a failure replaces its own output instead of adding to
it. The current views merge the rows of all batches: a message comes from its earliest delivery, a contact has its
latest known phone and name, and a conversation starts with its first message. The result does not depend on how
deliveries fall into batches, and no state is kept between them.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from clinicflow.functions.exprs import digits, is_
from clinicflow.session import output_dir
from clinicflow.sources.schemas import struct_type

PARTS = ("mensagens", "anexos", "contatos", "conversas")


def message_rows(batch: DataFrame) -> DataFrame:
    """Stored form of message deliveries."""
    number = digits("contact.number")
    return batch.select(
        F.col("message.id").alias("message_id"),
        "ticket_id",
        F.col("contact.id").alias("contact_id"),
        F.when(F.length(number) > 0, number).alias("telefone"),
        F.trim("contact.name").alias("nome"),
        F.lower(F.trim(F.col("message.type"))).alias("tipo"),
        F.col("message.text").alias("texto"),
        F.col("message.timestamp").alias("enviada_em"),
        F.col("message.file_url").alias("arquivo_url"),
        F.col("message.file_url").isNotNull().alias("is_attachment"),
        "recebido_em",
    )


def _earliest(messages: DataFrame) -> DataFrame:
    """One row per message, from its earliest delivery."""
    rest = [c for c in messages.columns if c not in ("message_id", "batch_id")]
    return messages.groupBy("message_id").agg(F.min_by(F.struct(*rest), "recebido_em").alias("r")).select("message_id", "r.*")


def _known(column: str):
    """The latest value that is not missing."""
    return F.max_by(column, F.when(F.col(column).isNotNull(), F.col("recebido_em"))).alias(column)


def _contacts(rows: DataFrame) -> DataFrame:
    return rows.groupBy("contact_id").agg(
        _known("telefone"), _known("nome"), F.max("ultimo_contato").alias("ultimo_contato"), F.max("recebido_em").alias("recebido_em")
    )


def _conversations(rows: DataFrame) -> DataFrame:
    return rows.groupBy("ticket_id").agg(
        F.min_by("contact_id", "iniciada_em").alias("contact_id"), F.min("iniciada_em").alias("iniciada_em"),
        F.max("recebido_em").alias("recebido_em"),
    )


MERGED = {"mensagens": _earliest, "anexos": _earliest, "contatos": _contacts, "conversas": _conversations}


def _write_batch(store: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        m = _earliest(message_rows(batch)).persist()
        parts = {
            "mensagens": m,
            "anexos": m.where("is_attachment").select(
                F.xxhash64("message_id").alias("id"), "message_id", "ticket_id", "contact_id", "arquivo_url", "recebido_em"
            ),
            "contatos": _contacts(m.withColumn("ultimo_contato", F.col("enviada_em"))),
            "conversas": _conversations(m.withColumn("iniciada_em", F.col("enviada_em"))),
        }
        for name, df in parts.items():
            df.write.mode("overwrite").parquet(os.path.join(store, name, f"batch_id={batch_id}"))
        m.unpersist()

    return write


def start_ingest(
    spark: SparkSession, source: str, store: str, checkpoint: str, max_files_per_trigger: int | None = None
):
    """Start the intake query with an available-now trigger (process what has arrived, then stop); the
    caller waits on the returned query. Restarting with the same ``checkpoint`` resumes from the saved
    progress."""
    reader = spark.readStream.schema(struct_type("webhook_mensagens"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    events = reader.parquet(source)
    created = events.where(is_("event", "message.created") & F.col("message.id").isNotNull())
    return (
        created.writeStream.foreachBatch(_write_batch(store))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def read_part(spark: SparkSession, store: str, name: str) -> DataFrame | None:
    try:
        return spark.read.parquet(os.path.join(store, name))
    except AnalysisException:
        return None


def current(spark: SparkSession, store: str, name: str) -> DataFrame | None:
    """Current view of a part, merged over all batches."""
    df = read_part(spark, store, name)
    return None if df is None else MERGED[name](df)


def ingest_messages(spark: SparkSession, source: str, store: str, checkpoint: str) -> DataFrame:
    """Run the intake to the end of what has arrived and return one row per stored message."""
    q = start_ingest(spark, source, store, checkpoint)
    q.awaitTermination()
    m = current(spark, store, "mensagens")
    return m.select("message_id", "ticket_id", "contact_id", "telefone", "tipo", "texto", "enviada_em", "is_attachment")


def run_ingest_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Replay the stored feed as a stream. A file stream source reads a folder or a glob, so the single
    table file is named through a one-file glob."""
    root = output_dir(spark, "ingest_messages")
    return ingest_messages(
        spark, os.path.join(base_dir, "webhook_mensagens.parque[t]"), f"{root}/store", f"{root}/checkpoint"
    )


INGEST_MESSAGES_SQL = """SELECT message.id AS message_id, ticket_id, contact.id AS contact_id,
  CASE WHEN length(regexp_replace(contact.number, '[^0-9]', '', 'g')) > 0
       THEN regexp_replace(contact.number, '[^0-9]', '', 'g') END AS telefone,
  lower(trim(message.type)) AS tipo, message.text AS texto, message.timestamp AS enviada_em,
  message.file_url IS NOT NULL AS is_attachment
FROM (SELECT *, row_number() OVER (PARTITION BY message.id ORDER BY recebido_em) AS rn
      FROM webhook_mensagens WHERE event = 'message.created' AND message.id IS NOT NULL) WHERE rn = 1"""
