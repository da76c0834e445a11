"""Exam bookings and the exam catalogue as stored, and the jobs that run the exam queue operators on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinicflow.functions.exprs import is_, plain
from clinicflow.operators import queues, tables
from clinicflow.sources.tables import Tables

BLOCK_MINUTES = 30


def catalogue(exames: DataFrame) -> DataFrame:
    """The catalogue as the exam operators read it; empty preparations count as none."""
    return exames.select(
        F.col("id").alias("exame_id"), "sigla", "nome", F.nullif(F.trim("preparo"), F.lit("")).alias("preparo"), "dilata", "ordem",
        "duracao_min", "sala_id", F.col("equipamento").alias("equipamento_id"), F.col("sala_alternativa_id").alias("sala_alt"),
        F.col("equipamento_alternativo").alias("equipamento_alt"))


def events(stored: DataFrame) -> DataFrame:
    """The exam queue's log, one row per event: each booking is scheduled when it is made, then follows its own log.
    Events without a time or status are left out."""
    made = stored.select(F.col("id").alias("exame_agendamento_id"), F.col("criado_em").alias("ts"), F.lit("agendado").alias("status"),
                         F.lit(None).cast("bigint").alias("sala_id"), F.lit(None).cast("bigint").alias("tecnico_id"), F.lit(-1).alias("ordem"))
    logged = stored.select(F.col("id").alias("exame_agendamento_id"), F.posexplode("eventos").alias("ordem", "e")).select(
        "exame_agendamento_id", F.col("e.em").alias("ts"), plain("e.status").alias("status"), "e.sala_id", "e.tecnico_id", "ordem")
    return made.unionByName(logged.where("ts IS NOT NULL AND status IS NOT NULL"))


def bookings(stored: DataFrame) -> DataFrame:
    """Exam bookings with their list of exams and the ``status`` of the latest event in their log; without events they
    are scheduled."""
    log = F.transform("eventos", lambda e, i: F.struct(e["em"].alias("em"), i.alias("i"), plain(e["status"]).alias("status")))
    last = F.array_max(F.filter(log, lambda e: e["em"].isNotNull() & e["status"].isNotNull()))["status"]
    return stored.select("id", "paciente_id", "data", F.col("exames").alias("exame_ids"), "ini", "fim", "sala_id", "criado_em",
                         F.coalesce(last, F.lit("agendado")).alias("status"))


def requests(solicitacoes: DataFrame) -> DataFrame:
    """The exams that one patient was asked to take on one day, as one request in the order they were written."""
    asked = solicitacoes.where(F.col("exame_id").isNotNull()).groupBy("paciente_id", F.to_date("criado_em").alias("dia")).agg(
        F.min("id").alias("id"), F.array_sort(F.collect_list(F.struct("criado_em", "id", "exame_id"))).alias("e"))
    return asked.select("id", "paciente_id", F.col("e.exame_id").alias("exame_ids"))


def run_number_exam_slots(spark: SparkSession, base_dir: str) -> DataFrame:
    return queues.number_exam_slots(bookings(Tables(spark, base_dir).exame_agendamentos))


def run_exam_queue_kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    return queues.exam_queue_kpis(bookings(Tables(spark, base_dir).exame_agendamentos))


def run_exam_preparation(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return queues.exam_preparation(bookings(t.exame_agendamentos), catalogue(t.exames))


def run_plan_exam_blocks(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return queues.plan_exam_blocks(requests(t.solicitacoes), catalogue(t.exames), t.pacientes)


def run_exam_start_candidates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Half-hour starts in the active rooms of the catalogue, on every day that has exam bookings there. Cancelled
    bookings and no-shows leave their time free."""
    t = Tables(spark, base_dir)
    used = catalogue(t.exames).select(F.explode(F.array("sala_id", "sala_alt")).alias("id")).distinct()
    rooms = t.salas.where(~is_("ativo", False)).join(F.broadcast(used), "id", "left_semi")
    booked = bookings(t.exame_agendamentos).where(~F.col("status").isin("cancelado", "faltou"))
    return queues.exam_start_candidates(rooms, booked, booked.select("sala_id", "data").distinct(), duration=BLOCK_MINUTES)


def run_resource_eligibility(spark: SparkSession, base_dir: str) -> DataFrame:
    """Devices may stand in rooms of the types where the catalogue uses them, as first choice or as alternative."""
    t = Tables(spark, base_dir)
    exams = catalogue(t.exames)
    placed = exams.select("equipamento_id", "sala_id").unionByName(
        exams.select(F.col("equipamento_alt").alias("equipamento_id"), F.col("sala_alt").alias("sala_id")))
    rooms = t.salas.select(F.col("id").alias("sala_id"), F.col("tipo").alias("tipo_sala"))
    devices = placed.where("equipamento_id IS NOT NULL").join(rooms, "sala_id").select("equipamento_id", "tipo_sala").distinct()
    return tables.resource_eligibility(t.salas, devices)
