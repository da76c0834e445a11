"""Patient-facing summaries and the outbox of messages due: one row per patient with what is pending, and
the messages six clinic events call for.

Every input is aggregated per patient (or filtered to the day's events) before any join, so a patient with a
long history contributes one partial row per task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinicflow.functions.exprs import is_
from clinicflow.operators.attendance import patient_timeline
from clinicflow.operators.authorizations import authorization_items
from clinicflow.operators.contacts import clean_phone
from clinicflow.operators.queues import open_waitlist
from clinicflow.params import DEFAULT_AS_OF
from clinicflow.sources.tables import Tables, distinct_rows


def patient_summary(
    pacientes: DataFrame, solicitacoes: DataFrame, autorizacoes: DataFrame, agendamentos: DataFrame, holds: DataFrame, as_of: dt.date
) -> DataFrame:
    """One row per patient: open requests, units left on active authorizations, active slot holds (count and
    first expiry), upcoming bookings (count and next date) and no-shows among the last five outcomes."""
    pend = solicitacoes.where(F.col("status").isin("pendente", "entregue")).groupBy("paciente_id").agg(
        F.count(F.lit(1)).alias("pendencias")
    )
    bal = (
        authorization_items(autorizacoes.where(is_("status", "ativa")))
        .groupBy("paciente_id")
        .agg(F.sum(F.greatest(F.col("quantidade_autorizada") - F.col("quantidade_utilizada"), F.lit(0))).alias("saldo_autorizado"))
    )
    nxt = (
        distinct_rows(agendamentos.where((F.col("data") >= F.lit(as_of)) & is_("status", "agendado")).select("id", "paciente_id", "data"), "agendamentos")
        .groupBy("paciente_id")
        .agg(F.count(F.lit(1)).alias("proximos"), F.min("data").alias("proxima_data"))
    )
    recent = patient_timeline(agendamentos, "desfechos").groupBy("paciente_id").agg(
        F.count(F.when(F.col("status") == "faltou", F.lit(1))).alias("faltas_recentes")
    )
    held = holds.where(is_("status", "ativa")).groupBy("paciente_id").agg(
        F.count(F.lit(1)).alias("pre_reservas"), F.min("expira_em").alias("pre_reserva_expira_em")
    )
    p = pacientes.select(F.col("id").alias("paciente_id"), "nome")
    j = p.join(pend, "paciente_id", "left").join(bal, "paciente_id", "left").join(held, "paciente_id", "left").join(nxt, "paciente_id", "left").join(recent, "paciente_id", "left")
    return j.select(
        "paciente_id",
        "nome",
        F.coalesce("pendencias", F.lit(0)).alias("pendencias"),
        F.coalesce("saldo_autorizado", F.lit(0)).cast("bigint").alias("saldo_autorizado"),
        F.coalesce("pre_reservas", F.lit(0)).alias("pre_reservas"),
        "pre_reserva_expira_em",
        F.coalesce("proximos", F.lit(0)).alias("proximos"),
        "proxima_data",
        F.coalesce("faltas_recentes", F.lit(0)).alias("faltas_recentes"),
    )


def notification_outbox(
    agendamentos: DataFrame,
    reservas: DataFrame,
    solicitacoes: DataFrame,
    pacientes: DataFrame,
    waitlist: DataFrame,
    as_of: dt.datetime,
    warn_days: int = 7,
    sent: DataFrame | None = None,
) -> DataFrame:
    """Messages due at ``as_of`` for six events: booked in the last day, the day before the visit, agenda
    released in the last day, referral expiring within ``warn_days``, no-show yesterday, and post-op tomorrow.
    Each released block raises a call-centre alert without a patient, and each patient on the agenda's
    ``waitlist`` gets one message about its first released date. Rows already in ``sent`` (evento, referencia_id,
    paciente_id) are left out. Each message carries the patient's phone for the channel."""
    day = as_of.date()
    since = F.lit(as_of - dt.timedelta(days=1)).cast("timestamp")
    now = F.lit(as_of).cast("timestamp")
    a = distinct_rows(
        agendamentos.select("id", "paciente_id", "data", "status", "tipo", "criado_em"), "agendamentos"
    )
    booked = a.where(is_("status", "agendado") & (F.col("criado_em") >= since) & (F.col("criado_em") < now)).select(
        F.lit("agendado").alias("evento"), "paciente_id", F.col("id").alias("referencia_id"), "data")
    eve = a.where(is_("status", "agendado") & (F.col("data") == F.lit(day + dt.timedelta(days=1)))).select(
        F.lit("vespera").alias("evento"), "paciente_id", F.col("id").alias("referencia_id"), "data")
    noshow = a.where(is_("status", "faltou") & (F.col("data") == F.lit(day - dt.timedelta(days=1)))).select(
        F.lit("falta").alias("evento"), "paciente_id", F.col("id").alias("referencia_id"), "data")
    postop = a.where(is_("tipo", "pos_op") & is_("status", "agendado") & (F.col("data") == F.lit(day + dt.timedelta(days=1)))).select(
        F.lit("pos_op").alias("evento"), "paciente_id", F.col("id").alias("referencia_id"), "data")
    released = reservas.where(is_("estado", "liberado") & (F.col("liberado_em") >= since) & (F.col("liberado_em") < now))
    alerts = released.select(
        F.lit("agenda_liberada").alias("evento"), F.lit(None).cast("bigint").alias("paciente_id"), F.col("id").alias("referencia_id"), "data")
    first = released.where(F.col("data") >= F.lit(day)).groupBy("agenda_logica_id").agg(F.min(F.struct("data", "id")).alias("_b"))
    waiting = waitlist.where(F.col("paciente_id").isNotNull()).select("agenda_logica_id", "paciente_id").distinct().join(
        first, "agenda_logica_id").select(F.lit("agenda_liberada").alias("evento"), "paciente_id", F.col("_b.id").alias("referencia_id"), F.col("_b.data").alias("data"))
    expiring = solicitacoes.where(
        F.col("status").isin("pendente", "entregue")
        & F.col("requisicao_validade").between(F.lit(day), F.lit(day + dt.timedelta(days=warn_days)))
    ).select(F.lit("requisicao_vencendo").alias("evento"), "paciente_id", F.col("id").alias("referencia_id"),
             F.col("requisicao_validade").alias("data"))
    events = booked.unionByName(eve).unionByName(noshow).unionByName(postop).unionByName(waiting).unionByName(expiring)
    if sent is not None:
        done = sent.select("evento", "referencia_id", F.col("paciente_id").alias("_p"))
        same = ["evento", "referencia_id"]
        events = events.join(done.withColumnRenamed("_p", "paciente_id"), [*same, "paciente_id"], "left_anti")
        alerts = alerts.join(done.where(F.col("_p").isNull()), same, "left_anti")
    phones = pacientes.select(F.col("id").alias("paciente_id"), F.coalesce(clean_phone("whatsapp"), clean_phone("telefone")).alias("telefone"))
    out = ["evento", "paciente_id", "referencia_id", "data", "telefone"]
    to_patients = events.join(phones, "paciente_id", "left").select(*out, F.lit("whatsapp").alias("canal"))
    return to_patients.unionByName(alerts.withColumn("telefone", F.lit(None).cast("string")).select(*out, F.lit("call_center").alias("canal")))


def run_notification_outbox(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return notification_outbox(t.agendamentos, t.reservas, t.solicitacoes, t.pacientes, open_waitlist(spark, base_dir), DEFAULT_AS_OF)
