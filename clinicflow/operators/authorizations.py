"""Doctors' requests and insurer authorizations: what can be booked, what the insurer still owes, and the
nightly state changes of both tables.

Authorization items are nested inside each authorization row, so balances and state refreshes are computed
with array functions inside the row, without a shuffle. Requests meet items through an exploded item table
joined on the item id, which is unique.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinicflow.functions.exprs import is_, sql_date
from clinicflow.params import DEFAULT_AS_OF_DATE
from clinicflow.session import output_dir
from clinicflow.sources.tables import Tables, write_table


def authorization_items(autorizacoes: DataFrame) -> DataFrame:
    """One row per item of each authorization, with the parent's id, patient, status and validity."""
    return autorizacoes.select(
        F.col("id").alias("autorizacao_id"), "paciente_id", "status", "validade", F.explode("itens").alias("it")
    ).select("autorizacao_id", "paciente_id", "status", "validade", "it.*")


def pending_requests(solicitacoes: DataFrame, as_of: dt.date) -> DataFrame:
    """Open requests ('pendente' or 'entregue') with their nature, days to expiry, whether they can be booked
    and the first obstacle: an exam without a referral number, an expired referral, or an insurer answer
    still awaited. With authorization required and no status yet, ``pode_agendar`` is unknown (NULL)."""
    s = solicitacoes.where(F.col("status").isin("pendente", "entregue"))
    exam = F.col("exame_id").isNotNull()
    no_number = exam & (F.coalesce(F.col("numero_requisicao"), F.lit("")) == "")
    expired = F.coalesce(F.col("requisicao_validade") < F.lit(as_of), F.lit(False))
    needs = is_("exige_autorizacao", True)
    st = F.col("autorizacao_status")
    waiting = needs & st.isNotNull() & (st != "autorizada")
    obstacle = (
        F.when(no_number, F.lit("sem_numero"))
        .when(expired, F.lit("vencida"))
        .when(waiting, F.lit("aguardando_convenio"))
    )
    can_book = (
        F.when(no_number | expired, F.lit(False))
        .when(needs, F.when(st == "autorizada", F.lit(True)).when(st.isNull(), F.lit(None)).otherwise(F.lit(False)))
        .otherwise(F.lit(True))
    )
    nature = F.when(exam, F.lit("exame")).when(F.col("procedimento_id").isNotNull(), F.lit("procedimento")).otherwise(F.lit("retorno"))
    return s.select(
        F.col("id").alias("solicitacao_id"),
        "paciente_id",
        nature.alias("natureza"),
        F.datediff(F.col("requisicao_validade"), F.lit(as_of)).cast("int").alias("dias_para_vencer"),
        can_book.cast("boolean").alias("pode_agendar"),
        obstacle.alias("obstaculo"),
    )


def referral_worklist(solicitacoes: DataFrame) -> DataFrame:
    """Referrals still to hand to the patient ('a_entregar') and those already delivered ('entregue'), with
    item name (blank names as NULL) and billing code. Display order is newest first."""
    s = solicitacoes.where(F.col("status").isin("pendente", "entregue"))
    return s.select(
        F.col("id").alias("solicitacao_id"),
        F.when(F.col("status") == "pendente", F.lit("a_entregar")).otherwise(F.lit("entregue")).alias("lista"),
        F.when(F.trim(F.col("nome_item")) != "", F.col("nome_item")).alias("item"),
        "codigo_tuss",
        "criado_em",
        "entregue_em",
    )


def authorization_balance(autorizacoes: DataFrame, as_of: dt.date) -> DataFrame:
    """Per item of an active authorization: units authorized, used, left (may be negative) and days to
    expiry."""
    items = authorization_items(autorizacoes.where(is_("status", "ativa")))
    return items.select(
        F.col("id").alias("item_id"),
        "autorizacao_id",
        "paciente_id",
        F.col("quantidade_autorizada").alias("autorizadas"),
        F.col("quantidade_utilizada").alias("utilizadas"),
        (F.col("quantidade_autorizada") - F.col("quantidade_utilizada")).alias("saldo"),
        "validade",
        F.datediff(F.col("validade"), F.lit(as_of)).cast("int").alias("dias_para_vencer"),
    )


def authorization_divergence(solicitacoes: DataFrame, autorizacoes: DataFrame) -> DataFrame:
    """Requested against authorized units for each request that needs authorization, tested in order: no
    item, full, denied, partial; the shortfall may be negative."""
    items = authorization_items(autorizacoes).select(
        F.col("id").alias("autorizacao_item_id"), F.col("quantidade_autorizada").alias("autorizadas"), F.lit(True).alias("_found")
    )
    s = solicitacoes.where(is_("exige_autorizacao", True)).select(
        "id", "autorizacao_item_id", F.coalesce(F.col("quantidade_solicitada"), F.lit(1)).alias("solicitadas")
    )
    j = s.join(items, "autorizacao_item_id", "left")
    found = F.col("_found").isNotNull()
    situ = (
        F.when(~found, F.lit("sem_autorizacao"))
        .when(F.col("autorizadas") >= F.col("solicitadas"), F.lit("integral"))
        .when(F.col("autorizadas") == 0, F.lit("negada"))
        .otherwise(F.lit("parcial"))
    )
    return j.select(
        F.col("id").alias("solicitacao_id"),
        "solicitadas",
        F.when(found, F.col("autorizadas")).alias("autorizadas"),
        situ.alias("situacao"),
        F.when(found, F.col("solicitadas") - F.col("autorizadas")).alias("falta"),
    )


def refreshed_status(as_of: dt.date):
    """New status of an authorization row: active ones expire past validity, else are used up when no item
    has units left (no items counts as none); other statuses stay."""
    has_balance = F.coalesce(
        F.exists(F.col("itens"), lambda x: x["quantidade_autorizada"] - x["quantidade_utilizada"] > 0), F.lit(False)
    )
    return (
        F.when(
            is_("status", "ativa"),
            F.when(F.coalesce(F.col("validade") < F.lit(as_of), F.lit(False)), F.lit("vencida"))
            .when(~has_balance, F.lit("esgotada"))
            .otherwise(F.lit("ativa")),
        ).otherwise(F.col("status"))
    )


def refresh_authorizations(autorizacoes: DataFrame, as_of: dt.date) -> DataFrame:
    """Old and new status of every authorization (see ``refreshed_status``)."""
    return autorizacoes.select("id", F.col("status").alias("old_status"), refreshed_status(as_of).alias("new_status"))


def expired_request_status(as_of: dt.date):
    """A request's authorization status after ``as_of``: 'autorizada' past its validity becomes 'vencida'."""
    return F.when(
        is_("autorizacao_status", "autorizada") & F.coalesce(F.col("autorizacao_validade") < F.lit(as_of), F.lit(False)),
        F.lit("vencida"),
    ).otherwise(F.col("autorizacao_status"))


def expire_request_authorizations(solicitacoes: DataFrame, as_of: dt.date) -> DataFrame:
    """Requests authorized by the insurer become 'vencida' once the authorization's validity has passed."""
    return solicitacoes.select("id", expired_request_status(as_of).alias("autorizacao_status"))


def prepare_requests(solicitacoes: DataFrame, convenios: DataFrame) -> DataFrame:
    """Fill a missing referral validity from the insurer (issue date + its days, 30 by default) and decide
    whether the request needs insurer authorization (its surgery flag for procedures, else its exam flag;
    true is never lowered), then move 'nao_requer' to 'pendente' when it does. Requests whose insurer is
    unknown keep their values. Returns the whole requests table with the three columns updated."""
    c = convenios.select(
        F.col("id").alias("convenio_id"),
        F.lit(True).alias("_found"),
        F.coalesce(F.col("validade_requisicao_dias"), F.lit(30)).alias("_dias"),
        F.coalesce(F.col("exige_autorizacao_cirurgia"), F.lit(False)).alias("_cir"),
        F.coalesce(F.col("exige_autorizacao_exame"), F.lit(False)).alias("_exa"),
    )
    j = solicitacoes.join(F.broadcast(c), "convenio_id", "left")
    found = F.col("_found").isNotNull()
    validade = F.when(
        found & F.col("requisicao_validade").isNull() & F.col("requisicao_emitida").isNotNull(),
        F.date_add(F.col("requisicao_emitida"), F.col("_dias")),
    ).otherwise(F.col("requisicao_validade"))
    flag = F.when(F.col("procedimento_id").isNotNull(), F.col("_cir")).otherwise(F.col("_exa"))
    exige = F.when(found & ~is_("exige_autorizacao", True), flag).otherwise(F.col("exige_autorizacao"))
    j = j.withColumn("requisicao_validade", validade).withColumn("exige_autorizacao", exige)
    status = F.when(
        found & is_("exige_autorizacao", True) & is_("autorizacao_status", "nao_requer"), F.lit("pendente")
    ).otherwise(F.col("autorizacao_status"))
    return j.withColumn("autorizacao_status", status).select(*solicitacoes.columns)


def nightly_authorization_refresh(
    autorizacoes: DataFrame, solicitacoes: DataFrame, as_of: dt.date
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Refresh both tables for one ``as_of``: returns (changed authorizations with old and new status, new
    authorizations table, new requests table). Idempotent: a second run on the new tables changes nothing."""
    new_aut = autorizacoes.withColumn("status", refreshed_status(as_of))
    new_req = solicitacoes.withColumn("autorizacao_status", expired_request_status(as_of))
    changed = refresh_authorizations(autorizacoes, as_of).where(~F.col("old_status").eqNullSafe(F.col("new_status")))
    return changed, new_aut, new_req


# ---------------------------------------------------------------------------------------------------------
# Jobs with the clinic's default parameters
# ---------------------------------------------------------------------------------------------------------


def run_pending_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    return pending_requests(Tables(spark, base_dir).solicitacoes, DEFAULT_AS_OF_DATE)


def run_referral_worklist(spark: SparkSession, base_dir: str) -> DataFrame:
    return referral_worklist(Tables(spark, base_dir).solicitacoes)


def run_authorization_balance(spark: SparkSession, base_dir: str) -> DataFrame:
    return authorization_balance(Tables(spark, base_dir).autorizacoes, DEFAULT_AS_OF_DATE)


def run_authorization_divergence(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return authorization_divergence(t.solicitacoes, t.autorizacoes)


def run_refresh_authorizations(spark: SparkSession, base_dir: str) -> DataFrame:
    return refresh_authorizations(Tables(spark, base_dir).autorizacoes, DEFAULT_AS_OF_DATE)


def run_expire_request_authorizations(spark: SparkSession, base_dir: str) -> DataFrame:
    return expire_request_authorizations(Tables(spark, base_dir).solicitacoes, DEFAULT_AS_OF_DATE)


def run_prepare_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Prepare every request, write the new requests table to a fresh folder and return the three columns."""
    t = Tables(spark, base_dir)
    path = write_table(prepare_requests(t.solicitacoes, t.convenios), output_dir(spark, "solicitacoes_prepared"))
    return spark.read.parquet(path).select("id", "requisicao_validade", "exige_autorizacao", "autorizacao_status")


def run_nightly_authorization_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write refreshed authorizations and requests as new snapshots; return the authorizations that changed."""
    t = Tables(spark, base_dir)
    changed, new_aut, new_req = nightly_authorization_refresh(t.autorizacoes, t.solicitacoes, DEFAULT_AS_OF_DATE)
    root = output_dir(spark, "authorization_refresh")
    write_table(new_aut, f"{root}/autorizacoes")
    write_table(new_req, f"{root}/solicitacoes")
    return changed


# ---------------------------------------------------------------------------------------------------------
# Reference SQL (DuckDB)
# ---------------------------------------------------------------------------------------------------------

_T = sql_date(DEFAULT_AS_OF_DATE)

PENDING_REQUESTS_SQL = f"""WITH s AS (
  SELECT *, exame_id IS NOT NULL AND coalesce(numero_requisicao, '') = '' AS no_number,
    coalesce(requisicao_validade < {_T}, false) AS expired
  FROM solicitacoes WHERE status IN ('pendente', 'entregue'))
SELECT id AS solicitacao_id, paciente_id,
  CASE WHEN exame_id IS NOT NULL THEN 'exame' WHEN procedimento_id IS NOT NULL THEN 'procedimento' ELSE 'retorno' END AS natureza,
  CAST(requisicao_validade - {_T} AS INTEGER) AS dias_para_vencer,
  CASE WHEN no_number OR expired THEN false
       WHEN exige_autorizacao IS TRUE THEN CASE WHEN autorizacao_status = 'autorizada' THEN true
            WHEN autorizacao_status IS NULL THEN NULL ELSE false END
       ELSE true END AS pode_agendar,
  CASE WHEN no_number THEN 'sem_numero' WHEN expired THEN 'vencida'
       WHEN exige_autorizacao IS TRUE AND autorizacao_status IS NOT NULL AND autorizacao_status <> 'autorizada'
       THEN 'aguardando_convenio' END AS obstaculo
FROM s"""

REFERRAL_WORKLIST_SQL = """SELECT id AS solicitacao_id, CASE WHEN status = 'pendente' THEN 'a_entregar' ELSE 'entregue' END AS lista,
  CASE WHEN trim(nome_item) <> '' THEN nome_item END AS item, codigo_tuss, criado_em, entregue_em
FROM solicitacoes WHERE status IN ('pendente', 'entregue')"""

_ITEMS_CTE = """items AS (SELECT a.id AS autorizacao_id, a.paciente_id, a.status, a.validade, unnest(a.itens) AS it FROM autorizacoes a)"""

AUTHORIZATION_BALANCE_SQL = f"""WITH {_ITEMS_CTE}
SELECT it.id AS item_id, autorizacao_id, paciente_id, it.quantidade_autorizada AS autorizadas,
  it.quantidade_utilizada AS utilizadas, it.quantidade_autorizada - it.quantidade_utilizada AS saldo, validade,
  CAST(validade - {_T} AS INTEGER) AS dias_para_vencer
FROM items WHERE status = 'ativa'"""

AUTHORIZATION_DIVERGENCE_SQL = f"""WITH {_ITEMS_CTE},
s AS (SELECT id, autorizacao_item_id, coalesce(quantidade_solicitada, 1) AS solicitadas FROM solicitacoes
      WHERE exige_autorizacao IS TRUE)
SELECT s.id AS solicitacao_id, s.solicitadas, i.it.quantidade_autorizada AS autorizadas,
  CASE WHEN i.it IS NULL THEN 'sem_autorizacao' WHEN i.it.quantidade_autorizada >= s.solicitadas THEN 'integral'
       WHEN i.it.quantidade_autorizada = 0 THEN 'negada' ELSE 'parcial' END AS situacao,
  s.solicitadas - i.it.quantidade_autorizada AS falta
FROM s LEFT JOIN items i ON i.it.id = s.autorizacao_item_id"""

_REFRESH_CASE = f"""CASE WHEN status = 'ativa' THEN
    CASE WHEN coalesce(validade < {_T}, false) THEN 'vencida'
         WHEN coalesce(len(list_filter(itens, lambda x: x.quantidade_autorizada - x.quantidade_utilizada > 0)), 0) = 0 THEN 'esgotada'
         ELSE 'ativa' END
  ELSE status END"""

REFRESH_AUTHORIZATIONS_SQL = f"SELECT id, status AS old_status, {_REFRESH_CASE} AS new_status FROM autorizacoes"

EXPIRE_REQUEST_AUTHORIZATIONS_SQL = f"""SELECT id, CASE WHEN autorizacao_status = 'autorizada'
  AND coalesce(autorizacao_validade < {_T}, false) THEN 'vencida' ELSE autorizacao_status END AS autorizacao_status
FROM solicitacoes"""

PREPARE_REQUESTS_SQL = """WITH j AS (
  SELECT s.*, c.id IS NOT NULL AS found, coalesce(c.validade_requisicao_dias, 30) AS dias,
    CASE WHEN s.procedimento_id IS NOT NULL THEN coalesce(c.exige_autorizacao_cirurgia, false)
         ELSE coalesce(c.exige_autorizacao_exame, false) END AS flag
  FROM solicitacoes s LEFT JOIN convenios c ON c.id = s.convenio_id),
k AS (
  SELECT id, autorizacao_status, found,
    CASE WHEN found AND requisicao_validade IS NULL AND requisicao_emitida IS NOT NULL
         THEN CAST(requisicao_emitida + CAST(dias AS INTEGER) AS DATE) ELSE requisicao_validade END AS requisicao_validade,
    CASE WHEN found AND exige_autorizacao IS NOT TRUE THEN flag ELSE exige_autorizacao END AS exige_autorizacao
  FROM j)
SELECT id, requisicao_validade, exige_autorizacao,
  CASE WHEN found AND exige_autorizacao IS TRUE AND autorizacao_status = 'nao_requer' THEN 'pendente'
       ELSE autorizacao_status END AS autorizacao_status
FROM k"""

NIGHTLY_AUTHORIZATION_REFRESH_SQL = f"""SELECT * FROM ({REFRESH_AUTHORIZATIONS_SQL})
WHERE old_status IS DISTINCT FROM new_status"""
