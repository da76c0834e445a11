"""Insurer authorization usage: replay bookings and cancellations against item limits, leave the other eye
pending when only one was authorized, and register referral forms received at intake.

Whether a booking is accepted depends on which earlier bookings of the same item were accepted and are still
standing, so the replay is a fold in event order per authorization item. The fold runs inside the JVM with
``aggregate`` over the item's sorted events; an item's history is one care episode (a few units and their
bookings), which is what bounds the work of each fold.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinicflow.functions.exprs import is_
from clinicflow.operators.authorizations import authorization_items
from clinicflow.operators.units import replay_units
from clinicflow.params import DEFAULT_AS_OF
from clinicflow.session import output_dir
from clinicflow.sources.tables import Tables, distinct_rows, write_table



def ledger_events(agendamentos: DataFrame) -> DataFrame:
    """Usage events of appointments linked to an authorization item: a booking at creation uses a unit; a
    cancellation at its cancellation time returns one."""
    a = distinct_rows(
        agendamentos.where(F.col("autorizacao_item_id").isNotNull()).select(
            "id", "autorizacao_item_id", "status", "criado_em", "cancelado_em"
        ),
        "agendamentos",
    )
    book = a.select(F.col("autorizacao_item_id").alias("item_id"), F.col("criado_em").alias("ts"), F.lit(1).alias("seq"),
                    F.lit("uso").alias("op"), F.col("id").alias("agendamento_id"))
    cancel = a.where(is_("status", "cancelado")).select(
        F.col("autorizacao_item_id").alias("item_id"),
        F.coalesce("cancelado_em", "criado_em").alias("ts"),
        F.lit(2).alias("seq"),
        F.lit("devolucao").alias("op"),
        F.col("id").alias("agendamento_id"),
    )
    return book.unionByName(cancel)


def authorization_ledger(events: DataFrame, autorizacoes: DataFrame) -> DataFrame:
    """Replay usage events (``item_id``, ``ts``, ``seq``, ``op`` in uso/devolucao, ``agendamento_id``) per
    item in time order, then ``seq``: a use is accepted while fewer units are used than authorized; a return
    gives a unit back only for an accepted use and never goes below zero; a use of an unknown item is
    rejected. One row per event with its outcome and the units in use after it. Hot items are folded by a
    streaming pass instead of one array (see ``units.replay_units``)."""
    limits = authorization_items(autorizacoes).select(F.col("id").alias("item_id"), F.col("quantidade_autorizada").alias("limite"))
    items = events.select("item_id").distinct().join(limits, "item_id", "left").select(
        "item_id", F.col("limite").cast("int").alias("limite"), F.lit(0).alias("inicio"))
    ev = events.select("item_id", F.unix_micros("ts").alias("k1"), F.col("seq").cast("bigint").alias("k2"), "op",
                       F.col("agendamento_id").cast("bigint").alias("agendamento_id"), F.lit(False).alias("stored"), "ts")
    out = replay_units(ev, items)
    return out.select("item_id", "limite", "agendamento_id", "op", "ts", "aceito", "utilizadas")


def pending_eye(agendamentos: DataFrame, solicitacoes: DataFrame, autorizacoes: DataFrame) -> DataFrame:
    """Booking one eye of a both-eyes (AO) request with fewer than two units authorized leaves the other eye
    pending (OD booked leaves OE, OE leaves OD, anything else leaves AO); the request becomes 'entregue' and
    takes the authorized quantity. The latest booking per request that uses an authorization item decides, by that
    item's units."""
    last = (
        distinct_rows(agendamentos.where(F.col("solicitacao_id").isNotNull() & F.col("autorizacao_item_id").isNotNull())
                      .select("id", "solicitacao_id", "lateralidade", "criado_em", "autorizacao_item_id"), "agendamentos")
        .groupBy("solicitacao_id")
        .agg(F.max_by(F.struct(F.upper(F.trim("lateralidade")).alias("olho"), "autorizacao_item_id"), F.struct("criado_em", "id")).alias("r"))
        .select("solicitacao_id", "r.*")
    )
    items = authorization_items(autorizacoes).select(F.col("id").alias("autorizacao_item_id"), F.col("quantidade_autorizada").alias("_qtd"))
    s = solicitacoes.where(F.upper(F.trim("lateralidade")) == "AO").select(
        F.col("id").alias("solicitacao_id")
    )
    j = s.join(last, "solicitacao_id").join(items, "autorizacao_item_id")
    qtd = F.coalesce("_qtd", F.lit(0))
    other = F.when(F.col("olho") == "OD", F.lit("OE")).when(F.col("olho") == "OE", F.lit("OD")).otherwise(F.lit("AO"))
    return j.where(qtd < 2).select(
        "solicitacao_id", other.alias("olhos_pendentes"), F.lit("entregue").alias("status"), qtd.cast("int").alias("quantidade_autorizada")
    )


def register_referrals(intake: DataFrame, solicitacoes: DataFrame, as_of: dt.datetime) -> dict[str, DataFrame]:
    """Each intake row with a referral number (``solicitacao_id``, ``numero_requisicao``, ``senha``,
    ``emitida_em``, ``validade``, ``quantidade``, ``arquivo_url``) yields an authorization with one item
    (quantity 1 by default) and, when a file came with it, an attachment; its request becomes 'autorizada'
    and points at the item. Ids derive from the request and number, so a rerun yields the same rows."""
    ts = F.lit(as_of).cast("timestamp")
    i = intake.where(F.coalesce(F.trim("numero_requisicao"), F.lit("")) != "").join(
        solicitacoes.select(F.col("id").alias("solicitacao_id"), "paciente_id", "convenio_id", "exame_id", "procedimento_id",
                            "nome_item", "codigo_tuss", "lateralidade"),
        "solicitacao_id",
    )
    aut_id = F.xxhash64(F.lit("autorizacao"), F.col("solicitacao_id"), F.col("numero_requisicao"))
    item_id = F.xxhash64(F.lit("item"), F.col("solicitacao_id"), F.col("numero_requisicao"))
    i = i.withColumn("autorizacao_id", aut_id).withColumn("item_id", item_id)
    item = F.struct(
        F.col("item_id").alias("id"), "exame_id", "procedimento_id", F.col("nome_item").alias("descricao"), "codigo_tuss",
        "lateralidade", F.coalesce("quantidade", F.lit(1)).cast("int").alias("quantidade_autorizada"),
        F.lit(0).alias("quantidade_utilizada"), F.lit(None).cast("decimal(12,2)").alias("valor_autorizado"),
    )
    auts = i.select(
        F.col("autorizacao_id").alias("id"), "paciente_id", "convenio_id", "numero_requisicao",
        F.col("senha").alias("senha_autorizacao"), "emitida_em", "validade", F.lit("ativa").alias("status"),
        F.lit("recepcao").alias("origem"), ts.alias("recebida_em"), F.array(item).alias("itens"),
    )
    anexos = i.where(F.col("arquivo_url").isNotNull()).select(
        F.xxhash64(F.lit("anexo"), F.col("autorizacao_id")).alias("id"), F.lit("requisicao").alias("tipo"), "autorizacao_id",
        "paciente_id", "solicitacao_id", F.col("arquivo_url").alias("url"), ts.alias("recebido_em"),
    )
    patch = i.select(
        "solicitacao_id", F.lit("autorizada").alias("autorizacao_status"), F.col("item_id").alias("autorizacao_item_id"),
        F.coalesce("quantidade", F.lit(1)).cast("int").alias("quantidade_autorizada"), F.col("validade").alias("autorizacao_validade"),
    )
    return {"autorizacoes": auts, "anexos": anexos, "solicitacoes": patch}


def run_authorization_ledger(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return authorization_ledger(ledger_events(t.agendamentos), t.autorizacoes)


def run_pending_eye(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return pending_eye(t.agendamentos, t.solicitacoes, t.autorizacoes)


def write_referrals(spark: SparkSession, intake: DataFrame, solicitacoes: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Register the intake and write the new authorizations, attachments and request updates; returns one
    row per registered referral."""
    out = register_referrals(intake, solicitacoes, as_of)
    root = output_dir(spark, "referrals")
    for name, df in out.items():
        write_table(df, f"{root}/{name}")
    return spark.read.parquet(f"{root}/solicitacoes")
