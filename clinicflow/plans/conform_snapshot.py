"""Nightly snapshot: load every clinic table into its declared schema and write one conformed copy each,
dropping exact repeated rows and redelivered messages.

Tables whose first column is unique cannot hold two identical rows, so they are copied without a shuffle;
tables whose copies share the id are deduplicated on the id; the message feed keeps, per event and message
id, the earliest delivery (ties broken by the whole row, so a rerun writes the same copy). Each table is
written to a new folder, never over the one being read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinicflow.session import output_dir
from clinicflow.sources.schemas import COPIED_BY_ID
from clinicflow.sources.tables import conform, distinct_rows, table_path, write_table

SNAPSHOT_TABLES = [
    "salas", "convenios", "medicos", "agendas_logicas", "reservas", "vagas_extras", "pacientes", "agendamentos",
    "solicitacoes", "autorizacoes", "webhook_mensagens", "agenda_legado",
]
# Tables sorted by date within each file, so row-group statistics let date filters skip data.
DATE_SORTED = {"reservas": "data", "agendamentos": "data", "vagas_extras": "data", "agenda_legado": "dt_agenda"}


def first_deliveries(webhook: DataFrame) -> DataFrame:
    """One row per (event, message id): the earliest delivery. Rows without a message id are kept apart and
    only exact copies among them are dropped."""
    cols = webhook.columns
    keyed = webhook.where(F.col("message.id").isNotNull())
    first = keyed.groupBy("event", F.col("message.id").alias("_mid")).agg(
        F.min(F.struct(F.col("recebido_em").alias("_t"), *[F.col(c) for c in cols])).alias("_r")
    )
    return first.select(*[F.col("_r." + c).alias(c) for c in cols]).unionByName(
        webhook.where(F.col("message.id").isNull()).dropDuplicates()
    )


def conformed(df: DataFrame, name: str) -> DataFrame:
    if name == "webhook_mensagens":
        return first_deliveries(df)
    if name in COPIED_BY_ID:
        return distinct_rows(df, name)
    return df


def conform_snapshot(spark: SparkSession, base_dir: str, out_dir: str, names: list[str] | None = None) -> DataFrame:
    """Write a conformed copy of each table under ``out_dir`` and return per table the rows read, written
    and dropped."""
    names = names or SNAPSHOT_TABLES
    stats = []
    for name in names:
        src = conform(spark, table_path(base_dir, name), name)
        out = conformed(src, name)
        if name in DATE_SORTED:
            out = out.sortWithinPartitions(DATE_SORTED[name])
        path = write_table(out, f"{out_dir}/{name}")
        read = src.groupBy().agg(F.count(F.lit(1)).alias("rows_read"), F.lit(0).cast("bigint").alias("rows_written"))
        written = spark.read.parquet(path).groupBy().agg(
            F.lit(0).cast("bigint").alias("rows_read"), F.count(F.lit(1)).alias("rows_written")
        )
        stats.append(read.unionByName(written).withColumn("table", F.lit(name)))
    res = stats[0]
    for s in stats[1:]:
        res = res.unionByName(s)
    res = res.groupBy("table").agg(F.sum("rows_read").alias("rows_read"), F.sum("rows_written").alias("rows_written"))
    return res.withColumn("duplicates_dropped", F.col("rows_read") - F.col("rows_written"))


def run_conform_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    return conform_snapshot(spark, base_dir, output_dir(spark, "snapshot"))


def _conform_sql() -> str:
    parts = []
    for name in SNAPSHOT_TABLES:
        if name == "webhook_mensagens":
            written = ("(SELECT count(DISTINCT (event, message.id)) FROM webhook_mensagens WHERE message.id IS NOT NULL)"
                       " + (SELECT count(*) FROM (SELECT DISTINCT * FROM webhook_mensagens WHERE message.id IS NULL))")
        elif name in COPIED_BY_ID:
            written = f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {name}))"
        else:
            written = f"(SELECT count(*) FROM {name})"
        parts.append(f"SELECT '{name}' AS \"table\", (SELECT count(*) FROM {name}) AS rows_read, "
                     f"CAST({written} AS BIGINT) AS rows_written")
    return ("SELECT \"table\", rows_read, rows_written, rows_read - rows_written AS duplicates_dropped FROM (\n"
            + "\nUNION ALL\n".join(parts) + ")")


CONFORM_SNAPSHOT_SQL = _conform_sql()
