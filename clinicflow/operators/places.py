"""Giving the free places of released agenda days to patients: displaced bookings and the waitlist.

An agenda's free places form a line, ordered by day. Who gets which place follows from running totals over the places and
over the patients, so no place is listed and no patient is paired with days.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clinicflow.functions.exprs import is_, plain
from clinicflow.operators.capacity import slot_availability
from clinicflow.params import DEFAULT_AS_OF, DEFAULT_AS_OF_DATE
from clinicflow.session import output_dir
from clinicflow.sources.tables import Tables, distinct_rows, write_table

AGENDA_DAY = ["agenda_logica_id", "data"]


def free_places(
    reservas: DataFrame, agendas: DataFrame, vagas_extras: DataFrame, agendamentos: DataFrame, as_of: dt.date
) -> DataFrame:
    """``agenda_logica_id``, ``data`` and ``lugares`` of the agenda days from ``as_of`` on with a released block and a free
    place. A block counts for its own agenda only; an unknown agenda has no places."""
    released = reservas.where(is_("estado", "liberado") & (F.col("data") >= F.lit(as_of)) & F.col("agenda_logica_id").isNotNull())
    untouched = agendas.select(F.col("id").alias("agenda_logica_id"), F.col("qtd_periodo").alias("_vagas"))
    free = slot_availability(agendas, vagas_extras, agendamentos).select(*AGENDA_DAY, "livre")
    days = released.select(*AGENDA_DAY).distinct().join(free, AGENDA_DAY, "left").join(untouched, "agenda_logica_id")
    return days.select(*AGENDA_DAY, F.coalesce("livre", "_vagas", F.lit(0)).cast("long").alias("lugares")).where("lugares > 0")


def lines(places: DataFrame) -> DataFrame:
    """Each day's first and last place in its agenda's line (``primeiro``, ``ultimo``, from 1)."""
    upto = F.sum("lugares").over(Window.partitionBy("agenda_logica_id").orderBy("data"))
    return places.select(*AGENDA_DAY, (upto - F.col("lugares") + 1).alias("primeiro"), upto.alias("ultimo"))


def _latest(rows: DataFrame, at: str, marks: DataFrame, mark_at: str, mark: Column) -> DataFrame:
    """``rows`` with ``mark`` of their agenda's last mark at or before ``at``, NULL if there is none: one sorted pass over
    both."""
    both = rows.select("agenda_logica_id", F.col(at).alias("_at"), F.struct(*rows.columns).alias("_row")).unionByName(
        marks.select("agenda_logica_id", F.col(mark_at).alias("_at"), mark.alias("mark")), allowMissingColumns=True)
    order = Window.partitionBy("agenda_logica_id").orderBy("_at", F.col("_row").isNotNull())
    last = both.withColumn("mark", F.last("mark", ignorenulls=True).over(order))
    return last.where(F.col("_row").isNotNull()).select("_row.*", "mark")


def _day_of_place(rows: DataFrame, place: str, days: DataFrame) -> DataFrame:
    """``rows`` with ``dia``, the day of their ``place`` in the agenda's line, NULL beyond its end."""
    found = _latest(rows, place, days, "primeiro", F.struct("data", "ultimo"))
    return found.withColumn("dia", F.when(F.col(place) <= F.col("mark.ultimo"), F.col("mark.data"))).drop("mark")


def rebook_displaced(agendamentos: DataFrame, reservas: DataFrame, places: DataFrame, as_of: dt.date) -> DataFrame:
    """A new day for every open booking from ``as_of`` on whose agenda day has a blocked block and no released one.

    Per agenda, bookings choose in order of date, time and id, each the earliest place on a later day. The places before
    one's choice are then taken or too early, so the i-th booking's place is ``i + max(first - j)`` over the j-th ones up
    to it, where ``first`` is the first place after a booking's own day. ``nova_data`` is NULL if no place is left."""
    blocks = reservas.where(F.col("agenda_logica_id").isNotNull()).groupBy(*AGENDA_DAY)
    shut = blocks.agg(F.bool_or(is_("estado", "bloqueado")).alias("b"), F.bool_or(is_("estado", "liberado")).alias("l"))
    columns = ["id", "paciente_id", *AGENDA_DAY, "hora"]
    booked = agendamentos.where(is_("status", "agendado") & (F.col("data") >= F.lit(as_of))).select(*columns)
    displaced = distinct_rows(booked, "agendamentos").join(shut.where("b AND NOT l").select(*AGENDA_DAY), AGENDA_DAY)
    days = lines(places)
    queue = Window.partitionBy("agenda_logica_id").orderBy("data", F.col("hora").asc_nulls_last(), "id")
    rows = _latest(displaced.select(*columns), "data", days, "data", F.col("ultimo"))
    rows = rows.withColumn("_i", F.row_number().over(queue)).withColumn("_first", F.coalesce("mark", F.lit(0)) + 1)
    place = F.col("_i") + F.max(F.col("_first") - F.col("_i")).over(queue)
    found = _day_of_place(rows.withColumn("_place", place).drop("mark"), "_place", days)
    return found.select(F.col("id").alias("agendamento_id"), "paciente_id", *AGENDA_DAY, F.col("dia").alias("nova_data"))


def waitlist_offers(lista: DataFrame, places: DataFrame) -> DataFrame:
    """Offer the k-th free place of an agenda to the k-th patient waiting for it.

    Urgent entries come first, then the longest wait, then the smallest id. Of a patient's entries for one agenda only
    the first in order counts. Entries without a place left have no row."""
    urgent = F.coalesce(plain("prioridade").isin("urgencia", "urgente"), F.lit(False))
    order = F.struct((~urgent).alias("later"), F.col("entrou_em").isNull().alias("undated"), "entrou_em", "id")
    waiting = lista.where((plain("status") == "aguardando") & F.col("paciente_id").isNotNull() & F.col("agenda_logica_id").isNotNull())
    first = waiting.groupBy("agenda_logica_id", "paciente_id").agg(F.min(order).alias("_order"))
    position = F.row_number().over(Window.partitionBy("agenda_logica_id").orderBy("_order"))
    ranked = first.select(F.col("_order.id").alias("lista_espera_id"), "paciente_id", "agenda_logica_id", position.alias("posicao"))
    offered = _day_of_place(ranked, "posicao", lines(places)).where("dia IS NOT NULL")
    return offered.select("lista_espera_id", "paciente_id", "agenda_logica_id", "posicao", F.col("dia").alias("data"))


def alerts(rows: DataFrame, event: str, reference: str) -> DataFrame:
    """One message to send for each row."""
    return rows.select(F.lit(event).alias("evento"), "paciente_id", F.col(reference).alias("referencia_id"), "agenda_logica_id", "data")


def _places(t: Tables, as_of: dt.date) -> DataFrame:
    return free_places(t.reservas, t.agendas_logicas, t.vagas_extras, t.agendamentos, as_of)


def run_rebook_displaced(spark: SparkSession, base_dir: str, as_of: dt.date = DEFAULT_AS_OF_DATE) -> DataFrame:
    """Find new days for displaced bookings and write an alert for each."""
    t, root = Tables(spark, base_dir), output_dir(spark, "rebook_displaced")
    moved = spark.read.parquet(write_table(rebook_displaced(t.agendamentos, t.reservas, _places(t, as_of), as_of), f"{root}/moved"))
    write_table(alerts(moved, "agenda_cancelada", "agendamento_id"), f"{root}/alerts")
    return moved


def run_waitlist_offers(spark: SparkSession, base_dir: str, as_of: dt.date = DEFAULT_AS_OF_DATE) -> DataFrame:
    """Offer free places; write an alert for each offer and the waitlist with the patients marked as told."""
    t, root = Tables(spark, base_dir), output_dir(spark, "waitlist_offers")
    offers = spark.read.parquet(write_table(waitlist_offers(t.lista_espera, _places(t, as_of)), f"{root}/offers"))
    write_table(alerts(offers, "agenda_liberada", "lista_espera_id"), f"{root}/alerts")
    told = offers.select(F.col("lista_espera_id").alias("id"), F.lit(True).alias("_told"))
    now = F.lit(dt.datetime.combine(as_of, DEFAULT_AS_OF.time())).cast("timestamp")
    updated = t.lista_espera.join(told, "id", "left").withColumns({
        "status": F.when(F.col("_told"), F.lit("avisado")).otherwise(F.col("status")),
        "avisado_em": F.when(F.col("_told"), now).otherwise(F.col("avisado_em")),
    })
    write_table(updated.select(*t.lista_espera.columns), f"{root}/lista_espera.parquet")
    return offers
