"""Messaging contacts and patient identification: clean contacts from the inbound feed, find the patients a
phone may belong to, search patients by name, check and assign tax ids and render confirmation messages.

The feed repeats payloads (redeliveries) and one switchboard contact appears everywhere, so per-contact
results are aggregates (``max_by`` with partial aggregation), never windows over a contact's whole history.
Phone matching is "contains the last eight digits", which an equi-join cannot express directly; stored
phones are expanded into their eight-digit substrings so the match becomes an equi-join on that substring.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clinicflow.functions.exprs import digits, is_, sql_date
from clinicflow.params import DEFAULT_AS_OF_DATE
from clinicflow.sources.tables import Tables, distinct_rows

# Far-future instant used to sort missing message times last.
_LAST = dt.datetime(9999, 12, 31)

# Portuguese weekday names, Sunday first, as written in confirmation messages.
WEEKDAYS_PT = ("domingo", "segunda-feira", "terça-feira", "quarta-feira", "quinta-feira", "sexta-feira", "sábado")

# Placeholders a confirmation template may use.
PLACEHOLDERS = ("paciente", "paciente_completo", "data", "dia_semana", "hora", "medico", "agenda", "clinica", "endereco")


def clean_phone(c: str | Column) -> Column:
    """Digits of a typed phone: fewer than 10 digits is no phone; 10 or 11 digits get the country prefix 55;
    12 or more are kept as they are."""
    d = digits(c)
    n = F.length(d)
    return F.when(n >= 12, d).when(n >= 10, F.concat(F.lit("55"), d))


def normalize_contacts(webhook: DataFrame) -> DataFrame:
    """One clean row per messaging contact id: latest non-NULL name (trimmed), phone from the latest delivery
    that carried a number, latest message time and number of distinct tickets. Deliveries are ordered by
    arrival, then message id."""
    order = F.struct(F.col("recebido_em"), F.col("message.id"))
    name = F.col("contact.name")
    number = F.col("contact.number")
    g = webhook.groupBy(F.col("contact.id").alias("contact_id")).agg(
        F.max_by(name, F.when(name.isNotNull(), order)).alias("nome"),
        F.max_by(number, F.when(number.isNotNull(), order)).alias("numero"),
        F.max("message.timestamp").alias("ultimo_contato"),
        F.count_distinct("ticket_id").alias("tickets"),
    )
    return g.select("contact_id", F.trim("nome").alias("nome"), clean_phone("numero").alias("telefone"), "ultimo_contato", "tickets")


def eight_grams(c: Column) -> Column:
    """Every eight-digit substring of a digit string (none when it is shorter)."""
    return F.when(
        F.length(c) >= 8,
        F.transform(F.sequence(F.lit(1), F.length(c) - 7), lambda i: F.substring(c, i, 8)),
    ).otherwise(F.array().cast("array<string>"))


def suggest_patients(phones: DataFrame, pacientes: DataFrame) -> DataFrame:
    """Candidate patients for each contact phone (column ``telefone``): own phone or WhatsApp containing the
    phone's last eight digits (tier 90, 'telefone'), or the guardian's phone containing them (tier 80,
    'responsavel'). Phones under eight digits match nothing. A patient appears once per tier.

    A confirmed-link tier (100) needs contact-patient links, which these tables do not carry."""
    keys = (
        phones.select("telefone")
        .where(F.col("telefone").isNotNull())
        .distinct()
        .where(F.length(digits("telefone")) >= 8)
        .select("telefone", F.substring(digits("telefone"), -8, 8).alias("k"))
    )
    own = F.array_union(eight_grams(digits("telefone")), eight_grams(digits("whatsapp")))
    grams = pacientes.select(
        F.col("id").alias("paciente_id"),
        F.explode(
            F.array_union(
                F.transform(own, lambda g: F.struct(g.alias("k"), F.lit("telefone").alias("motivo"), F.lit(90).alias("peso"))),
                F.transform(
                    F.array_distinct(eight_grams(digits("telefone_responsavel"))),
                    lambda g: F.struct(g.alias("k"), F.lit("responsavel").alias("motivo"), F.lit(80).alias("peso")),
                ),
            )
        ).alias("g"),
    ).select("paciente_id", "g.*")
    return (
        keys.join(grams, "k")
        .select("telefone", "paciente_id", "motivo", "peso")
        .dropDuplicates(["telefone", "paciente_id", "motivo"])
    )


def search_patients(pacientes: DataFrame, term: str, k: int = 8) -> DataFrame:
    """Case-insensitive substring search on patient names: the first ``k`` by name (binary order), then id.
    A term under three characters after trimming returns nothing."""
    t = term.strip()
    if len(t) < 3:
        return pacientes.limit(0).select(
            F.lit(None).cast("int").alias("rank"), F.col("id").alias("paciente_id"), "nome"
        )
    hits = pacientes.where(F.lower("nome").contains(t.lower())).select(F.col("id").alias("paciente_id"), "nome")
    top = hits.orderBy(F.col("nome").asc(), F.col("paciente_id").asc()).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(F.col("nome").asc(), F.col("paciente_id").asc())).cast("int").alias("rank"),
        "paciente_id",
        "nome",
    )


def messages(webhook: DataFrame) -> DataFrame:
    """Distinct messages: one row per message id among 'message.created' deliveries, taken from its earliest
    delivery, so redelivered payloads add nothing."""
    created = webhook.where(is_("event", "message.created"))
    first = created.groupBy(F.col("message.id").alias("message_id")).agg(
        F.min_by(F.struct("ticket_id", "contact", "message"), "recebido_em").alias("d")
    )
    return first.select(
        "message_id",
        F.col("d.ticket_id").alias("ticket_id"),
        F.col("d.contact.id").alias("contact_id"),
        F.col("d.contact.number").alias("numero"),
        F.col("d.message.type").alias("tipo"),
        F.col("d.message.text").alias("texto"),
        F.col("d.message.file_url").alias("file_url"),
        F.col("d.message.timestamp").alias("enviada_em"),
    )


def unidentified_conversations(webhook: DataFrame) -> DataFrame:
    """Open conversations (tickets never closed) with at least one message: contact of the earliest message,
    image count, text of the earliest message (by send time, then id; may be NULL) and message count."""
    closed = webhook.where(is_("event", "ticket.closed")).select("ticket_id").distinct()
    m = messages(webhook).join(closed, "ticket_id", "left_anti")
    first = F.struct(F.coalesce(F.col("enviada_em"), F.lit(_LAST).cast("timestamp")), F.col("message_id"))
    return m.groupBy("ticket_id").agg(
        F.min_by("contact_id", first).alias("contact_id"),
        F.count(F.when(is_("tipo", "imagem"), F.lit(1))).alias("imagens"),
        F.min_by("texto", first).alias("primeiro_texto"),
        F.count(F.lit(1)).alias("mensagens"),
    )


def validate_tax_ids(pacientes: DataFrame) -> DataFrame:
    """Check every stored tax id: digits only, at least 11 ('curto' otherwise), and not held by another
    patient ('duplicado'); no check-digit test. Holders are counted per digit string, not compared in
    pairs."""
    p = pacientes.where(F.col("cpf").isNotNull()).select(F.col("id").alias("paciente_id"), digits("cpf").alias("digits"))
    holders = p.groupBy("digits").agg(F.count(F.lit(1)).alias("n"))
    return p.join(holders, "digits").select(
        "paciente_id",
        "digits",
        F.when(F.length("digits") < 11, F.lit("curto"))
        .when(F.col("n") > 1, F.lit("duplicado"))
        .otherwise(F.lit("ok"))
        .alias("situacao"),
    )


def assign_tax_ids(submissions: DataFrame, pacientes: DataFrame) -> dict[str, DataFrame]:
    """Store tax ids typed at reception (``seq``, ``paciente_id``, ``cpf``), keeping their digits. Fewer
    than 11 digits, or none, is rejected ('curto'). A tax id that another patient already holds, or that
    another patient submitted earlier in the batch without being rejected, is rejected ('em_uso').
    Otherwise it is accepted ('aceito'). There is no check-digit test. An accepted tax id is stored on the
    patient, whose record becomes 'completo'; the patient's last accepted submission wins. Stored holders
    and the batch's first submitter are found per digit string with aggregates, so a tax id typed many
    times never gathers its rows in one window.

    Returns ``resultados`` (one row per submission) and ``pacientes`` (the new table)."""
    sub = submissions.select("seq", "paciente_id", digits("cpf").alias("digits"))
    stored = pacientes.where(F.col("cpf").isNotNull()).select(F.col("id").alias("_holder"), digits("cpf").alias("digits"))
    holders = stored.groupBy("digits").agg(F.min("_holder").alias("_h1"), F.max("_holder").alias("_h2"))
    j0 = sub.join(holders, "digits", "left")
    held_by_other = (F.col("_h1").isNotNull() & ((F.col("_h1") != F.col("paciente_id")) | (F.col("_h2") != F.col("paciente_id"))))
    short = F.coalesce(F.length("digits"), F.lit(0)) < 11
    j0 = j0.withColumn("_short", short).withColumn("_held", F.coalesce(held_by_other, F.lit(False)))
    first = j0.where(~F.col("_short") & ~F.col("_held")).groupBy("digits").agg(F.min_by("paciente_id", "seq").alias("_first"))
    j = j0.join(first, "digits", "left")
    res = (F.when(F.col("_short"), F.lit("curto"))
           .when(F.col("_held") | (F.col("_first") != F.col("paciente_id")), F.lit("em_uso"))
           .otherwise(F.lit("aceito")))
    out = j.select("seq", "paciente_id", "digits", res.alias("resultado"))
    last = out.where(F.col("resultado") == "aceito").groupBy("paciente_id").agg(F.max_by("digits", "seq").alias("_cpf"))
    new = pacientes.join(last.withColumnRenamed("paciente_id", "id"), "id", "left").select(
        *[F.coalesce(F.col("_cpf"), F.col("cpf")).alias("cpf") if c == "cpf"
          else F.when(F.col("_cpf").isNotNull(), F.lit("completo")).otherwise(F.col("status_cadastro")).alias(c)
          if c == "status_cadastro" else F.col(c) for c in pacientes.columns])
    return {"resultados": out, "pacientes": new}


def hhmm(minutes: str | Column) -> Column:
    m = F.col(minutes) if isinstance(minutes, str) else minutes
    return F.format_string("%02d:%02d", F.floor(m / 60).cast("int"), (m % 60).cast("int"))


def render_confirmations(
    agendamentos: DataFrame,
    pacientes: DataFrame,
    medicos: DataFrame,
    agendas: DataFrame,
    template: str,
    clinica: str,
    endereco: str,
    as_of: dt.date,
) -> DataFrame:
    """A confirmation message for each patient's earliest scheduled appointment from ``as_of`` on (by date,
    time with missing times last, id), filling the nine placeholders of ``template``; missing values render
    empty. The earliest appointment is a per-patient ``min_by``, so a patient with many bookings costs one
    partial row per task."""
    a = distinct_rows(
        agendamentos.where((F.col("data") >= F.lit(as_of)) & is_("status", "agendado") & F.col("paciente_id").isNotNull())
        .select("id", "paciente_id", "data", "hora", "medico_id", "agenda_logica_id"),
        "agendamentos",
    )
    order = F.struct(F.col("data"), F.coalesce(F.col("hora"), F.lit(2147483647)), F.col("id"))
    first = a.groupBy("paciente_id").agg(F.min_by(F.struct("id", "data", "hora", "medico_id", "agenda_logica_id"), order).alias("a"))
    j = (
        first.select("paciente_id", "a.*")
        .join(pacientes.select(F.col("id").alias("paciente_id"), F.trim("nome").alias("_nome")), "paciente_id", "left")
        .join(medicos.select(F.col("id").alias("medico_id"), F.col("nome").alias("_medico")), "medico_id", "left")
        .join(agendas.select(F.col("id").alias("agenda_logica_id"), F.col("nome").alias("_agenda")), "agenda_logica_id", "left")
    )
    weekday = F.element_at(F.array(*[F.lit(w) for w in WEEKDAYS_PT]), F.dayofweek("data"))
    values = {
        "paciente": F.split(F.col("_nome"), " ", 2).getItem(0),
        "paciente_completo": F.col("_nome"),
        "data": F.date_format("data", "dd/MM/yyyy"),
        "dia_semana": weekday,
        "hora": F.when(F.col("hora").isNotNull(), hhmm("hora")),
        "medico": F.col("_medico"),
        "agenda": F.col("_agenda"),
        "clinica": F.lit(clinica),
        "endereco": F.lit(endereco),
    }
    msg = F.lit(template)
    for key in PLACEHOLDERS:
        msg = F.replace(msg, F.lit("{" + key + "}"), F.coalesce(values[key], F.lit("")))
    return j.select("paciente_id", F.col("id").alias("agendamento_id"), msg.alias("mensagem"))


# ---------------------------------------------------------------------------------------------------------
# Jobs with the clinic's default parameters
# ---------------------------------------------------------------------------------------------------------

SEARCH_TERM = "mar"
CONFIRMATION_TEMPLATE = (
    "Olá {paciente}! Confirmamos sua consulta em {data} ({dia_semana}) às {hora} com {medico}, agenda {agenda}, "
    "na {clinica}, {endereco}. Paciente: {paciente_completo}."
)
CLINIC_NAME = "Clínica de Olhos"
CLINIC_ADDRESS = "Rua das Flores, 100"


def run_normalize_contacts(spark: SparkSession, base_dir: str) -> DataFrame:
    return normalize_contacts(Tables(spark, base_dir).webhook_mensagens)


def run_suggest_patients(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return suggest_patients(normalize_contacts(t.webhook_mensagens), t.pacientes)


def run_search_patients(spark: SparkSession, base_dir: str) -> DataFrame:
    return search_patients(Tables(spark, base_dir).pacientes, SEARCH_TERM)


def run_unidentified_conversations(spark: SparkSession, base_dir: str) -> DataFrame:
    return unidentified_conversations(Tables(spark, base_dir).webhook_mensagens)


def run_validate_tax_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    return validate_tax_ids(Tables(spark, base_dir).pacientes)


def run_render_confirmations(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return render_confirmations(
        t.agendamentos, t.pacientes, t.medicos, t.agendas_logicas, CONFIRMATION_TEMPLATE, CLINIC_NAME, CLINIC_ADDRESS,
        DEFAULT_AS_OF_DATE,
    )


# ---------------------------------------------------------------------------------------------------------
# Reference SQL (DuckDB)
# ---------------------------------------------------------------------------------------------------------

_T = sql_date(DEFAULT_AS_OF_DATE)
_DIG = "regexp_replace({c}, '[^0-9]', '', 'g')"


def _d(c: str) -> str:
    return _DIG.format(c=c)


NORMALIZE_CONTACTS_SQL = f"""WITH w AS (SELECT *, row_number() OVER () AS _r FROM webhook_mensagens),
nm AS (SELECT contact.id AS cid, contact.name AS nome FROM (
  SELECT *, row_number() OVER (PARTITION BY contact.id ORDER BY recebido_em DESC, message.id DESC) AS rn
  FROM w WHERE contact.name IS NOT NULL) WHERE rn = 1),
nu AS (SELECT contact.id AS cid, {_d('contact.number')} AS d FROM (
  SELECT *, row_number() OVER (PARTITION BY contact.id ORDER BY recebido_em DESC, message.id DESC) AS rn
  FROM w WHERE contact.number IS NOT NULL) WHERE rn = 1),
g AS (SELECT contact.id AS cid, max(message.timestamp) AS ultimo_contato, count(DISTINCT ticket_id) AS tickets
      FROM w GROUP BY contact.id)
SELECT g.cid AS contact_id, trim(nm.nome) AS nome,
  CASE WHEN length(nu.d) >= 12 THEN nu.d WHEN length(nu.d) >= 10 THEN '55' || nu.d END AS telefone,
  g.ultimo_contato, g.tickets
FROM g LEFT JOIN nm ON nm.cid IS NOT DISTINCT FROM g.cid LEFT JOIN nu ON nu.cid IS NOT DISTINCT FROM g.cid"""

SUGGEST_PATIENTS_SQL = f"""WITH c AS ({NORMALIZE_CONTACTS_SQL}),
ph AS (SELECT DISTINCT telefone, right({_d('telefone')}, 8) AS k FROM c
       WHERE telefone IS NOT NULL AND length({_d('telefone')}) >= 8),
p AS (SELECT id, {_d('telefone')} AS t, {_d('whatsapp')} AS w, {_d('telefone_responsavel')} AS r FROM pacientes)
SELECT DISTINCT ph.telefone, p.id AS paciente_id, 'telefone' AS motivo, 90 AS peso
FROM ph JOIN p ON contains(p.t, ph.k) OR contains(p.w, ph.k)
UNION ALL
SELECT DISTINCT ph.telefone, p.id, 'responsavel', 80 FROM ph JOIN p ON contains(p.r, ph.k)"""

SEARCH_PATIENTS_SQL = f"""SELECT CAST(row_number() OVER (ORDER BY nome, id) AS INTEGER) AS rank,
  id AS paciente_id, nome
FROM pacientes WHERE contains(lower(nome), '{SEARCH_TERM}') ORDER BY nome, id LIMIT 8"""

_MESSAGES_CTE = """m AS (
  SELECT message.id AS message_id, ticket_id, contact.id AS contact_id, message.type AS tipo, message.text AS texto,
    message.timestamp AS enviada_em FROM (
    SELECT *, row_number() OVER (PARTITION BY message.id ORDER BY recebido_em) AS rn
    FROM webhook_mensagens WHERE event = 'message.created') WHERE rn = 1)"""

UNIDENTIFIED_CONVERSATIONS_SQL = f"""WITH {_MESSAGES_CTE},
o AS (SELECT * FROM m WHERE ticket_id NOT IN (SELECT ticket_id FROM webhook_mensagens WHERE event = 'ticket.closed')),
f AS (SELECT ticket_id, contact_id, texto FROM (
  SELECT *, row_number() OVER (PARTITION BY ticket_id ORDER BY enviada_em NULLS LAST, message_id) AS rn FROM o) WHERE rn = 1)
SELECT o.ticket_id, f.contact_id, count(CASE WHEN o.tipo = 'imagem' THEN 1 END) AS imagens,
  f.texto AS primeiro_texto, count(*) AS mensagens
FROM o JOIN f ON f.ticket_id = o.ticket_id GROUP BY o.ticket_id, f.contact_id, f.texto"""

VALIDATE_TAX_IDS_SQL = f"""WITH p AS (SELECT id, {_d('cpf')} AS digits FROM pacientes WHERE cpf IS NOT NULL),
n AS (SELECT digits, count(*) AS n FROM p GROUP BY digits)
SELECT p.id AS paciente_id, p.digits,
  CASE WHEN length(p.digits) < 11 THEN 'curto' WHEN n.n > 1 THEN 'duplicado' ELSE 'ok' END AS situacao
FROM p JOIN n ON n.digits = p.digits"""

_WD = ", ".join(f"'{w}'" for w in WEEKDAYS_PT)
_TPL = CONFIRMATION_TEMPLATE.replace("'", "''")

RENDER_CONFIRMATIONS_SQL = f"""WITH a AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY paciente_id ORDER BY data, hora NULLS LAST, id) AS rn
    FROM (SELECT DISTINCT * FROM agendamentos)
    WHERE status = 'agendado' AND data >= {_T} AND paciente_id IS NOT NULL) WHERE rn = 1),
j AS (SELECT a.paciente_id, a.id, a.data, a.hora, trim(p.nome) AS nome, m.nome AS medico, g.nome AS agenda
      FROM a LEFT JOIN pacientes p ON p.id = a.paciente_id LEFT JOIN medicos m ON m.id = a.medico_id
      LEFT JOIN agendas_logicas g ON g.id = a.agenda_logica_id)
SELECT paciente_id, id AS agendamento_id,
  replace(replace(replace(replace(replace(replace(replace(replace(replace('{_TPL}',
    '{{paciente}}', coalesce(split_part(nome, ' ', 1), '')),
    '{{paciente_completo}}', coalesce(nome, '')),
    '{{data}}', strftime(data, '%d/%m/%Y')),
    '{{dia_semana}}', [{_WD}][dayofweek(data) + 1]),
    '{{hora}}', coalesce(lpad(CAST(hora // 60 AS VARCHAR), 2, '0') || ':' || lpad(CAST(hora % 60 AS VARCHAR), 2, '0'), '')),
    '{{medico}}', coalesce(medico, '')),
    '{{agenda}}', coalesce(agenda, '')),
    '{{clinica}}', '{CLINIC_NAME}'),
    '{{endereco}}', '{CLINIC_ADDRESS}') AS mensagem
FROM j"""
