"""Attendance, production and payout: what happened to each appointment, per day, doctor, agenda and
patient.

Appointments are the largest table and are exported with exact copies, so every operator first removes copies
(on ``id``, which copies share) after pushing its date filter into the scan, and aggregates per key before
joining registry names. Registries that grow with the clinic (doctors, agendas, patients) are left to
adaptive execution, which broadcasts them only when their runtime size is under the broadcast threshold and
otherwise runs a sort-merge join with skewed partitions split.
"""

from __future__ import annotations

import datetime as dt

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clinicflow.functions.exprs import (
    OPEN_STATES,
    attended,
    count_if,
    digits,
    in_period,
    is_,
    live_js,
    live_sql,
    pct,
    sql_date,
    sql_ts,
)
from clinicflow.params import DEFAULT_AS_OF, DEFAULT_AS_OF_DATE, HORIZON_END, HORIZON_START
from clinicflow.sources.tables import Tables, distinct_rows, write_table
from clinicflow.session import output_dir


def appointments(agendamentos: DataFrame, *cols: str, start: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
    """Distinct appointments with the given columns, optionally limited to an inclusive date range."""
    keep = list(dict.fromkeys(["id", *cols]))
    a = agendamentos
    if start is not None or end is not None:
        a = a.where(in_period("data", start, end))
    return distinct_rows(a.select(*keep), "agendamentos")


def whole_months(start: str | Column, end: str | Column) -> Column:
    """Calendar months from ``start`` to ``end``: a month counts once the day of month is reached (the last
    day of a shorter month is not enough); truncated toward zero when ``end`` is earlier."""
    s, e = (F.col(x) if isinstance(x, str) else x for x in (start, end))
    m = (F.year(e) - F.year(s)) * 12 + (F.month(e) - F.month(s))
    dd = F.dayofmonth(e) - F.dayofmonth(s)
    return F.when((m > 0) & (dd < 0), m - 1).when((m < 0) & (dd > 0), m + 1).otherwise(m)


# ---------------------------------------------------------------------------------------------------------
# Attendance quality and no-shows
# ---------------------------------------------------------------------------------------------------------


def attendance_quality(agendamentos: DataFrame, agendas: DataFrame, medicos: DataFrame) -> DataFrame:
    """By date, agenda name and doctor name: attended, real and imported no-shows, cancellations (all, with
    24 h or more notice, with less) and reschedules. Counted per agenda and doctor id first, then named and
    merged, since two ids may share a name."""
    a = appointments(
        agendamentos, "data", "agenda_logica_id", "medico_id", "status", "origem_incerta",
        "cancelado_com_antecedencia_h", "reagendamento_de",
    )
    canc = is_("status", "cancelado")
    h = F.col("cancelado_com_antecedencia_h")
    per_id = a.groupBy("data", "agenda_logica_id", "medico_id").agg(
        count_if(attended()).alias("attended"),
        count_if(is_("status", "faltou") & is_("origem_incerta", False)).alias("no_show_real"),
        count_if(is_("status", "faltou") & is_("origem_incerta", True)).alias("no_show_imported"),
        count_if(canc).alias("cancelled"),
        count_if(canc & (h >= 24)).alias("cancelled_24h_plus"),
        count_if(canc & (h < 24)).alias("cancelled_under_24h"),
        count_if(F.col("reagendamento_de").isNotNull()).alias("rescheduled"),
    )
    names_a = agendas.select(F.col("id").alias("agenda_logica_id"), F.col("nome").alias("agenda_nome"))
    names_m = medicos.select(F.col("id").alias("medico_id"), F.col("nome").alias("medico_nome"))
    counts = ["attended", "no_show_real", "no_show_imported", "cancelled", "cancelled_24h_plus", "cancelled_under_24h", "rescheduled"]
    return (
        per_id.join(names_a, "agenda_logica_id", "left")
        .join(names_m, "medico_id", "left")
        .groupBy("data", "agenda_nome", "medico_nome")
        .agg(*[F.sum(c).cast("bigint").alias(c) for c in counts])
    )


def no_show_inflation(quality: DataFrame) -> DataFrame:
    """How much a no-show count that lumps imported no-shows and cancellations together exceeds real
    no-shows, per agenda and doctor name, over all dates."""
    g = quality.groupBy("agenda_nome", "medico_nome").agg(
        F.sum("no_show_real").cast("bigint").alias("real"),
        F.sum(F.col("no_show_real") + F.col("no_show_imported") + F.col("cancelled")).cast("bigint").alias("legacy"),
    )
    return g.withColumn("inflation", F.col("legacy") - F.col("real"))


def lapsed_patients(pacientes: DataFrame, agendamentos: DataFrame, as_of: dt.date, days: int = 365) -> DataFrame:
    """Patients whose last attended visit was more than ``days`` days before ``as_of``, with the date, the gap
    and the number of attended visits. Patients never attended are not listed."""
    visits = (
        appointments(agendamentos, "paciente_id", "data", "status")
        .where(attended() & F.col("paciente_id").isNotNull())
        .groupBy("paciente_id")
        .agg(F.max("data").alias("last_visit"), F.count(F.lit(1)).alias("visits"))
        .withColumn("days_since", F.datediff(F.lit(as_of), F.col("last_visit")))
        .where(F.col("days_since") > days)
    )
    p = pacientes.select(F.col("id").alias("paciente_id"), "nome")
    return visits.join(p, "paciente_id").select(
        "paciente_id", "nome", "last_visit", F.col("days_since").cast("int"), "visits"
    )


def patient_visits(agendamentos: DataFrame, pacientes: DataFrame, agendas: DataFrame, as_of: dt.date) -> DataFrame:
    """Attended visits with whole years and months elapsed to ``as_of``, a label (agenda name, else
    appointment type) and the category of the day, else the patient's."""
    a = appointments(agendamentos, "paciente_id", "agenda_logica_id", "data", "status", "tipo", "categoria_id").where(attended())
    ag = agendas.select(F.col("id").alias("agenda_logica_id"), F.col("nome").alias("_agenda"))
    p = pacientes.select(F.col("id").alias("paciente_id"), F.col("categoria_id").alias("_pcat"))
    m = whole_months("data", F.lit(as_of))
    years = F.when(m >= 0, F.floor(m / 12)).otherwise(-F.floor(-m / 12)).cast("int")
    return (
        a.join(ag, "agenda_logica_id", "left")
        .join(p, "paciente_id", "left")
        .select(
            F.col("id").alias("agendamento_id"),
            "paciente_id",
            "data",
            years.alias("years"),
            (m - years * 12).cast("int").alias("months"),
            F.coalesce(F.col("_agenda"), F.col("tipo")).alias("label"),
            F.coalesce(F.col("categoria_id"), F.col("_pcat")).alias("categoria_id"),
        )
    )


# ---------------------------------------------------------------------------------------------------------
# Payout
# ---------------------------------------------------------------------------------------------------------

_CONTRACT = {
    "contrato_id": "contrato_id",
    "repasse_tipo": "contrato_tipo_remuneracao",
    "repasse_percentual": "contrato_percentual",
    "repasse_valor": "contrato_valor",
    "repasse_base": "contrato_base_calculo",
}


def _contracts(agendas: DataFrame) -> DataFrame:
    return agendas.select(F.col("id").alias("agenda_logica_id"), *[F.col(v).alias("_c_" + k) for k, v in _CONTRACT.items()])


def payout_by_appointment(agendamentos: DataFrame, agendas: DataFrame) -> DataFrame:
    """Live appointments (NULL status excluded) with their payout rule: each frozen field, else the same
    field of the agenda's current contract. Contract dates are not considered, so this is not an as-of
    join."""
    a = appointments(agendamentos, "medico_id", "agenda_logica_id", "data", "status", "repasse_congelado_em", *_CONTRACT).where(live_sql())
    j = a.join(_contracts(agendas), "agenda_logica_id", "left")
    return j.select(
        F.col("id").alias("agendamento_id"),
        "medico_id",
        "data",
        *[F.coalesce(F.col(k), F.col("_c_" + k)).alias(k) for k in _CONTRACT],
        F.col("repasse_congelado_em").isNotNull().alias("frozen"),
    )


def freeze_payouts(
    agendamentos: DataFrame, agendas: DataFrame, as_of: dt.datetime, copies: bool = True
) -> tuple[DataFrame, DataFrame]:
    """Copy the agenda's current contract onto attended appointments with no frozen payout yet.

    Returns (changed rows, new appointments table). An appointment qualifies when its status is exactly
    attended, it was never frozen and its agenda has a contract. Frozen rows never change, so a second run
    with the new table changes nothing. Without ``copies`` the rows are known to be distinct."""
    ts = F.lit(as_of).cast("timestamp")
    c = _contracts(agendas).where(F.col("_c_contrato_id").isNotNull())
    cur = distinct_rows(agendamentos, "agendamentos") if copies else agendamentos
    qualifies = attended() & F.col("repasse_congelado_em").isNull() & F.col("_c_contrato_id").isNotNull()
    j = cur.join(c, "agenda_logica_id", "left").withColumn("_q", F.coalesce(qualifies, F.lit(False)))
    updated = {k: F.when(F.col("_q"), F.col("_c_" + k)).otherwise(F.col(k)) for k in _CONTRACT}
    updated["repasse_congelado_em"] = F.when(F.col("_q"), ts).otherwise(F.col("repasse_congelado_em"))
    new_table = j.select(*[updated.get(n, F.col(n)).alias(n) for n in agendamentos.columns])
    changed = j.where("_q").select(
        "id", *[F.col("_c_" + k).alias(k) for k in _CONTRACT], ts.alias("repasse_congelado_em")
    )
    return changed, new_table


def register_visits(
    agendamentos: DataFrame, pacientes: DataFrame, as_of: dt.datetime, copies: bool = True
) -> tuple[DataFrame, DataFrame]:
    """Mark attended appointments as registered visits once: ``visita_em`` is the arrival time, else
    ``as_of``; a missing category takes the patient's. Returns (changed rows, new appointments table).
    Without ``copies`` the rows are known to be distinct."""
    ts = F.lit(as_of).cast("timestamp")
    p = pacientes.select(F.col("id").alias("paciente_id"), F.col("categoria_id").alias("_pcat"))
    cur = distinct_rows(agendamentos, "agendamentos") if copies else agendamentos
    j = cur.join(p, "paciente_id", "left").withColumn("_q", attended() & is_("visita_registrada", False))
    updated = {
        "visita_registrada": F.when(F.col("_q"), F.lit(True)).otherwise(F.col("visita_registrada")),
        "visita_em": F.when(F.col("_q"), F.coalesce(F.col("chegada_em"), ts)).otherwise(F.col("visita_em")),
        "categoria_id": F.when(F.col("_q"), F.coalesce(F.col("categoria_id"), F.col("_pcat"))).otherwise(F.col("categoria_id")),
    }
    new_table = j.select(*[updated.get(n, F.col(n)).alias(n) for n in agendamentos.columns])
    changed = j.where("_q").select(
        "id",
        F.lit(True).alias("visita_registrada"),
        F.coalesce(F.col("chegada_em"), ts).alias("visita_em"),
        F.coalesce(F.col("categoria_id"), F.col("_pcat")).alias("categoria_id"),
    )
    return changed, new_table


# ---------------------------------------------------------------------------------------------------------
# Production
# ---------------------------------------------------------------------------------------------------------


def production_summary(agendamentos: DataFrame, start: dt.date | None, end: dt.date | None) -> DataFrame:
    """Period totals: live, attended, no-shows, cancelled, still open, overbooking share of live, and the
    no-show rate (no-shows over attended + no-shows), flagged from 15%."""
    a = appointments(agendamentos, "data", "status", "encaixe", start=start, end=end)
    live = live_js()
    t = a.agg(
        count_if(live).alias("live"),
        count_if(attended()).alias("attended"),
        count_if(is_("status", "faltou")).alias("no_shows"),
        count_if(is_("status", "cancelado")).alias("cancelled"),
        count_if(F.coalesce(F.col("status").isin(*OPEN_STATES), F.lit(False))).alias("still_open"),
        count_if(live & is_("encaixe", True)).alias("_over"),
    )
    rate = pct("no_shows", F.col("attended") + F.col("no_shows"))
    return t.select(
        "live", "attended", "no_shows", "cancelled", "still_open",
        pct("_over", "live").alias("overbooked_pct"),
        rate.alias("no_show_rate"),
        (rate >= 15).alias("flagged"),
    )


def daily_production(agendamentos: DataFrame, start: dt.date | None, end: dt.date | None) -> DataFrame:
    """Per date with any appointment: live, attended, no-shows, no-show rate and live overbookings."""
    a = appointments(agendamentos, "data", "status", "encaixe", start=start, end=end)
    live = live_js()
    t = a.groupBy("data").agg(
        count_if(live).alias("live"),
        count_if(attended()).alias("attended"),
        count_if(is_("status", "faltou")).alias("no_shows"),
        count_if(live & is_("encaixe", True)).alias("overbooked"),
    )
    return t.select(
        "data", "live", "attended", "no_shows",
        pct("no_shows", F.col("attended") + F.col("no_shows")).alias("no_show_rate"),
        "overbooked",
    )


# Lead-time bands of a booking, in days from its creation to the visit: (lowest day, highest day or None,
# label). A booking keyed in after the visit has a negative lead and its own band, "registrado depois".
LEAD_BANDS = (
    (0, 0, "mesmo dia"),
    (1, 7, "1 a 7 dias"),
    (8, 30, "8 a 30 dias"),
    (31, 90, "31 a 90 dias"),
    (91, None, "mais de 90 dias"),
)


def no_show_by_lead_time(agendamentos: DataFrame, as_of: dt.date) -> DataFrame:
    """No-show rate by how far ahead the visit was booked, per appointment type, to decide how far ahead to
    open agendas. Counts past visits (before ``as_of``) whose outcome is known: attended or no-show, states
    compared after trimming and lower-casing; imported rows whose no-show may be a cancellation
    (``origem_incerta``) are left out. One row per type and band: attended, no-shows and the rate."""
    a = appointments(agendamentos, "tipo", "data", "status", "criado_em", "origem_incerta").where(
        (F.col("data") < F.lit(as_of)) & ~F.col("origem_incerta").eqNullSafe(True))
    st = F.lower(F.trim("status"))
    lead = F.datediff("data", F.to_date("criado_em"))
    band = F.when(lead < 0, F.struct(F.lit(0).alias("o"), F.lit("registrado depois").alias("l")))
    for i, (lo, hi, label) in enumerate(LEAD_BANDS, start=1):
        cond = lead >= lo if hi is None else lead.between(lo, hi)
        band = band.when(cond, F.struct(F.lit(i).alias("o"), F.lit(label).alias("l")))
    k = a.where(st.isin("compareceu", "realizado", "faltou")).select("tipo", band.alias("b"), st.alias("st"))
    g = k.groupBy("tipo", F.col("b.o").alias("faixa_ordem"), F.col("b.l").alias("faixa")).agg(
        count_if(F.col("st") != "faltou").alias("presencas"), count_if(F.col("st") == "faltou").alias("faltas"))
    return g.select("tipo", "faixa_ordem", "faixa", "presencas", "faltas",
                    pct("faltas", F.col("presencas") + F.col("faltas")).alias("taxa_falta"))


# ---------------------------------------------------------------------------------------------------------
# Patient histories
# ---------------------------------------------------------------------------------------------------------

TIMELINE_KINDS = {
    # kind: (statuses kept or None for all, ascending order, rows kept per patient)
    "proximos": (("agendado",), True, 6),
    "desfechos": (("compareceu", "realizado", "faltou"), False, 5),
    "recentes": (None, False, 10),
}


def patient_timeline(agendamentos: DataFrame, kind: str = "proximos") -> DataFrame:
    """Per patient: the first six open bookings ('proximos', past ones too), the last five outcomes
    ('desfechos') or the last ten appointments ('recentes'), numbered from 1.

    The per-patient cut is a ``row_number`` filter, which Spark turns into a group limit evaluated before the
    shuffle, so a patient with a very long history sends only k rows per task."""
    states, asc, k = TIMELINE_KINDS[kind]
    a = appointments(agendamentos, "paciente_id", "data", "hora", "status").where(F.col("paciente_id").isNotNull())
    if states:
        a = a.where(F.col("status").isin(*states))
    if asc:
        order = [F.col("data").asc(), F.col("hora").asc_nulls_last(), F.col("id").asc()]
    else:
        order = [F.col("data").desc(), F.col("hora").desc_nulls_first(), F.col("id").desc()]
    w = Window.partitionBy("paciente_id").orderBy(*order)
    return (
        a.withColumn("position", F.row_number().over(w))
        .where(F.col("position") <= k)
        .select("paciente_id", F.col("position").cast("int"), F.col("id").alias("agendamento_id"), "data", "hora", "status")
    )


def booking_history_checks(agendamentos: DataFrame) -> DataFrame:
    """For each live consultation of a known patient: ``blocked`` when another live consultation of the
    patient falls fewer than 30 days before or after; ``no_shows`` over all the patient's appointments, and
    ``warned`` from three.

    Consultations are first reduced to one row per patient and day, so the neighbour search runs over at
    most one row per calendar day of each patient, however many bookings a frequent patient has."""
    a = appointments(agendamentos, "paciente_id", "tipo", "data", "status")
    cons = a.where(is_("tipo", "consulta") & live_js() & F.col("paciente_id").isNotNull())
    days = cons.groupBy("paciente_id", "data").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("paciente_id").orderBy("data")
    near = days.select(
        "paciente_id",
        "data",
        (
            (F.col("n") > 1)
            | F.coalesce(F.datediff("data", F.lag("data").over(w)) < 30, F.lit(False))
            | F.coalesce(F.datediff(F.lead("data").over(w), "data") < 30, F.lit(False))
        ).alias("blocked"),
    )
    no_shows = a.where(is_("status", "faltou") & F.col("paciente_id").isNotNull()).groupBy("paciente_id").agg(
        F.count(F.lit(1)).alias("no_shows")
    )
    return (
        cons.join(near, ["paciente_id", "data"])
        .join(no_shows, "paciente_id", "left")
        .select(
            F.col("id").alias("agendamento_id"),
            "paciente_id",
            "blocked",
            F.coalesce(F.col("no_shows"), F.lit(0)).cast("bigint").alias("no_shows"),
            (F.coalesce(F.col("no_shows"), F.lit(0)) >= 3).alias("warned"),
        )
    )


def _nfc_batch(s: pd.Series) -> pd.Series:
    import unicodedata

    return s.map(lambda x: None if x is None else unicodedata.normalize("NFC", x))


def nfc(c: Column) -> Column:
    """Unicode NFC form of each text, batched through Arrow (Spark has no built-in normalization)."""
    return F.pandas_udf(_nfc_batch, "string")(c)


def name_key(c: str | Column) -> Column:
    """Trimmed, inner spaces collapsed, lower-cased, NFC name used to find namesakes."""
    c = F.col(c) if isinstance(c, str) else c
    return nfc(F.lower(F.regexp_replace(F.trim(c), " +", " ")))


def cpf_key(c: str | Column) -> Column:
    """Digits of a tax id, only when there are exactly 11."""
    d = digits(c)
    return F.when(F.length(d) == 11, d)


def preclose_exceptions(agendamentos: DataFrame, pacientes: DataFrame, start: dt.date | None, end: dt.date | None) -> DataFrame:
    """Visits to fix before month close: patients sharing a tax id with another record ('cpf_duplicado'),
    namesakes with another tax id ('homonimo'), a visit category that differs from the patient's
    ('categoria'), and arrivals never attended ('chegou_sem_atendimento'). Duplicate and namesake tests are
    per-key aggregates over all patients, never pairs of patients."""
    p = pacientes.select(
        F.col("id").alias("paciente_id"),
        cpf_key("cpf").alias("ck"),
        name_key("nome").alias("nk"),
        F.col("categoria_id").alias("pcat"),
    )
    by_cpf = p.where(F.col("ck").isNotNull()).groupBy("ck").agg(F.count_distinct("paciente_id").alias("cpf_n"))
    by_name = p.groupBy("nk").agg(F.count_distinct("ck").alias("name_keys"))
    flags = (
        p.join(by_cpf, "ck", "left")
        .join(by_name, "nk", "left")
        .select(
            "paciente_id",
            "pcat",
            F.coalesce(F.col("cpf_n") >= 2, F.lit(False)).alias("dup"),
            F.when(F.col("ck").isNull(), F.col("name_keys") >= 1).otherwise(F.col("name_keys") >= 2).alias("homo"),
        )
    )
    a = appointments(agendamentos, "paciente_id", "categoria_id", "chegada_em", "status", start=start, end=end)
    j = a.join(flags, "paciente_id")
    exc = F.array_compact(
        F.array(
            F.when(F.col("dup"), F.lit("cpf_duplicado")),
            F.when(F.coalesce(F.col("homo"), F.lit(False)), F.lit("homonimo")),
            F.when(F.col("categoria_id").isNotNull() & F.col("pcat").isNotNull() & (F.col("categoria_id") != F.col("pcat")), F.lit("categoria")),
            F.when(F.col("chegada_em").isNotNull() & ~attended(), F.lit("chegou_sem_atendimento")),
        )
    )
    return j.select(F.col("id").alias("agendamento_id"), "paciente_id", F.explode(exc).alias("exception"))


# ---------------------------------------------------------------------------------------------------------
# Reception and surgery boards
# ---------------------------------------------------------------------------------------------------------


def day_agenda(
    agendamentos: DataFrame, pacientes: DataFrame, convenios: DataFrame, medicos: DataFrame,
    salas: DataFrame, agendas: DataFrame, dia: dt.date | None = None,
) -> DataFrame:
    """Appointments of a day (every day when ``dia`` is None) with patient, insurer, doctor, room and agenda
    names, and the reception lane: arrivals for 'agendado', queue for waiting or in care."""
    a = appointments(agendamentos, "data", "hora", "status", "paciente_id", "medico_id", "sala_id", "agenda_logica_id",
                     start=dia, end=dia)
    p = pacientes.select(F.col("id").alias("paciente_id"), F.col("nome").alias("paciente_nome"), F.col("convenio_id").alias("_conv"))
    c = convenios.select(F.col("id").alias("_conv"), F.col("nome").alias("convenio_nome"))
    m = medicos.select(F.col("id").alias("medico_id"), F.col("nome").alias("medico_nome"))
    s = salas.select(F.col("id").alias("sala_id"), F.col("nome").alias("sala_nome"))
    g = agendas.select(F.col("id").alias("agenda_logica_id"), F.col("nome").alias("agenda_nome"))
    lane = F.when(is_("status", "agendado"), F.lit("chegadas")).when(F.col("status").isin("aguardando", "em_atendimento"), F.lit("fila"))
    return (
        a.join(p, "paciente_id", "left")
        .join(F.broadcast(c), "_conv", "left")
        .join(m, "medico_id", "left")
        .join(F.broadcast(s), "sala_id", "left")
        .join(g, "agenda_logica_id", "left")
        .select(
            F.col("id").alias("agendamento_id"), "hora", "status", "paciente_nome", "convenio_nome", "medico_nome",
            "sala_nome", "agenda_nome", lane.alias("lane"),
        )
    )


def reception_kpis(agendamentos: DataFrame, pacientes: DataFrame) -> DataFrame:
    """Per day at reception: booked, checked in (any status but 'agendado', cancellations included), queued,
    rows whose patient lacks a tax id (or is unknown) and rows whose patient avoids stairs."""
    a = appointments(agendamentos, "data", "status", "paciente_id")
    p = pacientes.select(
        F.col("id").alias("paciente_id"),
        F.lit(True).alias("_known"),
        F.coalesce(F.trim(F.col("cpf")) == "", F.lit(True)).alias("_no_cpf"),
        is_("sobe_escada", False).alias("_no_stairs"),
    )
    j = a.join(p, "paciente_id", "left")
    return j.groupBy("data").agg(
        F.count(F.lit(1)).alias("booked"),
        count_if(~is_("status", "agendado")).alias("checked_in"),
        count_if(F.col("status").isin("aguardando", "em_atendimento")).alias("queued"),
        count_if(F.col("_known").isNull() | F.col("_no_cpf")).alias("no_cpf"),
        count_if(is_("_no_stairs", True)).alias("no_stairs"),
    )


def active_agendas(agendamentos: DataFrame, agendas: DataFrame) -> DataFrame:
    """Per day: agendas that have appointments (any status), their counts, and how many active agendas had
    none that day. The number of active agendas is a scalar subquery, evaluated once."""
    a = appointments(agendamentos, "data", "agenda_logica_id").where(F.col("agenda_logica_id").isNotNull())
    per = a.groupBy("data", "agenda_logica_id").agg(F.count(F.lit(1)).alias("bookings"))
    act = agendas.where(~is_("ativo", False)).select(F.col("id").alias("agenda_logica_id"), F.lit(1).alias("_act"))
    total_active = agendas.where(~is_("ativo", False)).agg(F.count(F.lit(1))).scalar()
    j = per.join(act, "agenda_logica_id", "left")
    busy = F.sum(F.coalesce(F.col("_act"), F.lit(0))).over(Window.partitionBy("data"))
    return j.select("data", "agenda_logica_id", "bookings", (total_active - busy).cast("bigint").alias("idle_agendas"))


def surgery_board(
    agendamentos: DataFrame, pacientes: DataFrame, agendas: DataFrame, as_of: dt.date, dia: dt.date | None = None
) -> DataFrame:
    """Surgeries of a day (every day when ``dia`` is None) numbered by time within their day, with the
    patient's age in whole years at ``as_of``, the procedure (note up to the first '|', default 'Cirurgia')
    and the site ('interno' without an agenda)."""
    a = appointments(agendamentos, "data", "hora", "status", "tipo", "paciente_id", "agenda_logica_id", "observacao",
                     start=dia, end=dia).where(is_("tipo", "cirurgia"))
    p = pacientes.select(F.col("id").alias("paciente_id"), "nascimento")
    g = agendas.select(F.col("id").alias("agenda_logica_id"), F.col("local").alias("_local"))
    w = Window.partitionBy("data").orderBy(F.col("hora").asc_nulls_last(), F.col("id").asc())
    months = whole_months("nascimento", F.lit(as_of))
    proc = F.trim(F.substring_index(F.col("observacao"), "|", 1))
    return (
        a.join(p, "paciente_id", "left")
        .join(g, "agenda_logica_id", "left")
        .select(
            F.col("id").alias("agendamento_id"),
            F.row_number().over(w).cast("int").alias("numero"),
            "hora",
            "status",
            F.when(months >= 0, F.floor(months / 12)).otherwise(-F.floor(-months / 12)).cast("int").alias("idade"),
            F.when(F.coalesce(proc, F.lit("")) == "", F.lit("Cirurgia")).otherwise(proc).alias("procedimento"),
            F.when(F.col("agenda_logica_id").isNull(), F.lit("interno")).otherwise(F.col("_local")).alias("local"),
        )
    )


def surgery_kpis(agendamentos: DataFrame) -> DataFrame:
    """Per day with surgeries: total (cancelled included), performed ('compareceu' only), without surgeon,
    without room, and booked on an agenda (from outside)."""
    a = appointments(agendamentos, "data", "tipo", "status", "medico_id", "sala_id", "agenda_logica_id").where(is_("tipo", "cirurgia"))
    return a.groupBy("data").agg(
        F.count(F.lit(1)).alias("total"),
        count_if(is_("status", "compareceu")).alias("performed"),
        count_if(F.col("medico_id").isNull()).alias("no_surgeon"),
        count_if(F.col("sala_id").isNull()).alias("no_room"),
        count_if(F.col("agenda_logica_id").isNotNull()).alias("external"),
    )


# ---------------------------------------------------------------------------------------------------------
# Jobs with the clinic's default parameters
# ---------------------------------------------------------------------------------------------------------


def run_attendance_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return attendance_quality(t.agendamentos, t.agendas_logicas, t.medicos)


def run_no_show_inflation(spark: SparkSession, base_dir: str) -> DataFrame:
    return no_show_inflation(run_attendance_quality(spark, base_dir))


def run_lapsed_patients(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return lapsed_patients(t.pacientes, t.agendamentos, DEFAULT_AS_OF_DATE)


def run_patient_visits(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return patient_visits(t.agendamentos, t.pacientes, t.agendas_logicas, DEFAULT_AS_OF_DATE)


def run_payout_by_appointment(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return payout_by_appointment(t.agendamentos, t.agendas_logicas)


def run_production_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return production_summary(Tables(spark, base_dir).agendamentos, HORIZON_START, HORIZON_END)


def run_daily_production(spark: SparkSession, base_dir: str) -> DataFrame:
    return daily_production(Tables(spark, base_dir).agendamentos, HORIZON_START, HORIZON_END)


def run_no_show_by_lead_time(spark: SparkSession, base_dir: str) -> DataFrame:
    return no_show_by_lead_time(Tables(spark, base_dir).agendamentos, DEFAULT_AS_OF_DATE)


def run_patient_timeline(spark: SparkSession, base_dir: str) -> DataFrame:
    return patient_timeline(Tables(spark, base_dir).agendamentos, "proximos")


def run_booking_history_checks(spark: SparkSession, base_dir: str) -> DataFrame:
    return booking_history_checks(Tables(spark, base_dir).agendamentos)


def run_preclose_exceptions(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return preclose_exceptions(t.agendamentos, t.pacientes, HORIZON_START, HORIZON_END)


def run_day_agenda(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return day_agenda(t.agendamentos, t.pacientes, t.convenios, t.medicos, t.salas, t.agendas_logicas, DEFAULT_AS_OF_DATE)


def run_reception_kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return reception_kpis(t.agendamentos, t.pacientes)


def run_active_agendas(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return active_agendas(t.agendamentos, t.agendas_logicas)


def run_surgery_board(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return surgery_board(t.agendamentos, t.pacientes, t.agendas_logicas, DEFAULT_AS_OF_DATE, DEFAULT_AS_OF_DATE)


def run_surgery_kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    return surgery_kpis(Tables(spark, base_dir).agendamentos)


def run_freeze_payouts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Freeze payouts as of the default instant, write the new appointments table to a fresh folder and
    return the frozen rows as read back from it."""
    t = Tables(spark, base_dir)
    _, new_table = freeze_payouts(t.agendamentos, t.agendas_logicas, DEFAULT_AS_OF)
    path = write_table(new_table, output_dir(spark, "agendamentos_payout_frozen"))
    written = spark.read.parquet(path)
    ts = F.lit(DEFAULT_AS_OF).cast("timestamp")
    return written.where(F.col("repasse_congelado_em") == ts).select("id", *_CONTRACT, "repasse_congelado_em")


def run_register_visits(spark: SparkSession, base_dir: str) -> DataFrame:
    """Register visits as of the default instant, write the new appointments table and return the changed
    rows."""
    t = Tables(spark, base_dir)
    changed, new_table = register_visits(t.agendamentos, t.pacientes, DEFAULT_AS_OF)
    write_table(new_table, output_dir(spark, "agendamentos_visits_registered"))
    return changed


# ---------------------------------------------------------------------------------------------------------
# Reference SQL (DuckDB)
# ---------------------------------------------------------------------------------------------------------

_S, _E, _T = sql_date(HORIZON_START), sql_date(HORIZON_END), sql_date(DEFAULT_AS_OF_DATE)
_TS = sql_ts(DEFAULT_AS_OF)


def _pct_sql(a: str, b: str) -> str:
    return f"CAST(CASE WHEN ({b}) > 0 THEN floor(CAST({a} AS DOUBLE) / ({b}) * 100 + 0.5) ELSE 0 END AS INTEGER)"


def _months_sql(s: str, e: str) -> str:
    m = f"((year({e}) - year({s})) * 12 + month({e}) - month({s}))"
    dd = f"(day({e}) - day({s}))"
    return f"(CASE WHEN {m} > 0 AND {dd} < 0 THEN {m} - 1 WHEN {m} < 0 AND {dd} > 0 THEN {m} + 1 ELSE {m} END)"


_Q_COUNTS = """count(CASE WHEN status IN ('compareceu', 'realizado') THEN 1 END) AS attended,
  count(CASE WHEN status = 'faltou' AND origem_incerta = false THEN 1 END) AS no_show_real,
  count(CASE WHEN status = 'faltou' AND origem_incerta = true THEN 1 END) AS no_show_imported,
  count(CASE WHEN status = 'cancelado' THEN 1 END) AS cancelled,
  count(CASE WHEN status = 'cancelado' AND cancelado_com_antecedencia_h >= 24 THEN 1 END) AS cancelled_24h_plus,
  count(CASE WHEN status = 'cancelado' AND cancelado_com_antecedencia_h < 24 THEN 1 END) AS cancelled_under_24h,
  count(CASE WHEN reagendamento_de IS NOT NULL THEN 1 END) AS rescheduled"""

ATTENDANCE_QUALITY_SQL = f"""SELECT a.data, g.nome AS agenda_nome, m.nome AS medico_nome, {_Q_COUNTS}
FROM (SELECT DISTINCT * FROM agendamentos) a
LEFT JOIN agendas_logicas g ON g.id = a.agenda_logica_id LEFT JOIN medicos m ON m.id = a.medico_id
GROUP BY a.data, g.nome, m.nome"""

NO_SHOW_INFLATION_SQL = f"""WITH q AS ({ATTENDANCE_QUALITY_SQL})
SELECT agenda_nome, medico_nome, CAST(sum(no_show_real) AS BIGINT) AS real,
  CAST(sum(no_show_real + no_show_imported + cancelled) AS BIGINT) AS legacy,
  CAST(sum(no_show_imported + cancelled) AS BIGINT) AS inflation
FROM q GROUP BY agenda_nome, medico_nome"""

LAPSED_PATIENTS_SQL = f"""WITH v AS (
  SELECT paciente_id, max(data) AS last_visit, count(*) AS visits
  FROM (SELECT DISTINCT * FROM agendamentos) WHERE status IN ('compareceu', 'realizado') GROUP BY paciente_id)
SELECT p.id AS paciente_id, p.nome, v.last_visit, CAST({_T} - v.last_visit AS INTEGER) AS days_since, v.visits
FROM pacientes p JOIN v ON v.paciente_id = p.id WHERE {_T} - v.last_visit > 365"""

PATIENT_VISITS_SQL = f"""SELECT a.id AS agendamento_id, a.paciente_id, a.data,
  CAST(trunc({_months_sql('a.data', _T)} / 12) AS INTEGER) AS years,
  CAST({_months_sql('a.data', _T)} - trunc({_months_sql('a.data', _T)} / 12) * 12 AS INTEGER) AS months,
  coalesce(g.nome, a.tipo) AS label, coalesce(a.categoria_id, p.categoria_id) AS categoria_id
FROM (SELECT DISTINCT * FROM agendamentos) a
LEFT JOIN agendas_logicas g ON g.id = a.agenda_logica_id LEFT JOIN pacientes p ON p.id = a.paciente_id
WHERE a.status IN ('compareceu', 'realizado')"""

PAYOUT_BY_APPOINTMENT_SQL = """SELECT a.id AS agendamento_id, a.medico_id, a.data,
  coalesce(a.contrato_id, g.contrato_id) AS contrato_id, coalesce(a.repasse_tipo, g.contrato_tipo_remuneracao) AS repasse_tipo,
  coalesce(a.repasse_percentual, g.contrato_percentual) AS repasse_percentual,
  coalesce(a.repasse_valor, g.contrato_valor) AS repasse_valor, coalesce(a.repasse_base, g.contrato_base_calculo) AS repasse_base,
  a.repasse_congelado_em IS NOT NULL AS frozen
FROM (SELECT DISTINCT * FROM agendamentos) a LEFT JOIN agendas_logicas g ON g.id = a.agenda_logica_id
WHERE a.status <> 'cancelado'"""

FREEZE_PAYOUTS_SQL = f"""SELECT a.id, g.contrato_id, g.contrato_tipo_remuneracao AS repasse_tipo,
  g.contrato_percentual AS repasse_percentual, g.contrato_valor AS repasse_valor,
  g.contrato_base_calculo AS repasse_base, {_TS} AS repasse_congelado_em
FROM (SELECT DISTINCT * FROM agendamentos) a JOIN agendas_logicas g ON g.id = a.agenda_logica_id
WHERE a.status IN ('compareceu', 'realizado') AND a.repasse_congelado_em IS NULL AND g.contrato_id IS NOT NULL"""

REGISTER_VISITS_SQL = f"""SELECT a.id, true AS visita_registrada, coalesce(a.chegada_em, {_TS}) AS visita_em,
  coalesce(a.categoria_id, p.categoria_id) AS categoria_id
FROM (SELECT DISTINCT * FROM agendamentos) a LEFT JOIN pacientes p ON p.id = a.paciente_id
WHERE a.status IN ('compareceu', 'realizado') AND a.visita_registrada = false"""

PRODUCTION_SUMMARY_SQL = f"""WITH a AS (SELECT DISTINCT * FROM agendamentos WHERE data BETWEEN {_S} AND {_E}),
t AS (SELECT count(CASE WHEN status IS DISTINCT FROM 'cancelado' THEN 1 END) AS live,
  count(CASE WHEN status IN ('compareceu', 'realizado') THEN 1 END) AS attended,
  count(CASE WHEN status = 'faltou' THEN 1 END) AS no_shows,
  count(CASE WHEN status = 'cancelado' THEN 1 END) AS cancelled,
  count(CASE WHEN status IN ('agendado', 'aguardando', 'em_atendimento') THEN 1 END) AS still_open,
  count(CASE WHEN status IS DISTINCT FROM 'cancelado' AND encaixe THEN 1 END) AS over FROM a)
SELECT live, attended, no_shows, cancelled, still_open, {_pct_sql('over', 'live')} AS overbooked_pct,
  {_pct_sql('no_shows', 'attended + no_shows')} AS no_show_rate,
  {_pct_sql('no_shows', 'attended + no_shows')} >= 15 AS flagged FROM t"""

DAILY_PRODUCTION_SQL = f"""WITH a AS (SELECT DISTINCT * FROM agendamentos WHERE data BETWEEN {_S} AND {_E}),
t AS (SELECT data, count(CASE WHEN status IS DISTINCT FROM 'cancelado' THEN 1 END) AS live,
  count(CASE WHEN status IN ('compareceu', 'realizado') THEN 1 END) AS attended,
  count(CASE WHEN status = 'faltou' THEN 1 END) AS no_shows,
  count(CASE WHEN status IS DISTINCT FROM 'cancelado' AND encaixe THEN 1 END) AS overbooked FROM a GROUP BY data)
SELECT data, live, attended, no_shows, {_pct_sql('no_shows', 'attended + no_shows')} AS no_show_rate, overbooked FROM t"""

_BANDS_SQL = " ".join(
    f"WHEN lead BETWEEN {lo} AND {hi} THEN {i}" if hi is not None else f"WHEN lead >= {lo} THEN {i}"
    for i, (lo, hi, _) in enumerate(LEAD_BANDS, start=1)
)
_LABELS_SQL = " ".join(f"WHEN {i} THEN '{label}'" for i, (_, _, label) in enumerate(LEAD_BANDS, start=1))

NO_SHOW_BY_LEAD_TIME_SQL = f"""WITH a AS (SELECT DISTINCT id, tipo, data, status, criado_em, origem_incerta FROM agendamentos),
k AS (SELECT tipo, lower(trim(status)) AS st, date_diff('day', CAST(criado_em AS DATE), data) AS lead FROM a
      WHERE data < {_T} AND origem_incerta IS DISTINCT FROM true AND lower(trim(status)) IN ('compareceu', 'realizado', 'faltou')),
b AS (SELECT tipo, st, CASE WHEN lead < 0 THEN 0 {_BANDS_SQL} END AS faixa_ordem FROM k),
g AS (SELECT tipo, CAST(faixa_ordem AS INTEGER) AS faixa_ordem,
        CASE faixa_ordem WHEN 0 THEN 'registrado depois' {_LABELS_SQL} END AS faixa,
        count(CASE WHEN st <> 'faltou' THEN 1 END) AS presencas, count(CASE WHEN st = 'faltou' THEN 1 END) AS faltas
      FROM b GROUP BY ALL)
SELECT tipo, faixa_ordem, faixa, presencas, faltas, {_pct_sql('faltas', 'presencas + faltas')} AS taxa_falta FROM g"""

PATIENT_TIMELINE_SQL = """SELECT paciente_id, CAST(position AS INTEGER) AS position, id AS agendamento_id, data, hora, status FROM (
  SELECT *, row_number() OVER (PARTITION BY paciente_id ORDER BY data, hora NULLS LAST, id) AS position
  FROM (SELECT DISTINCT * FROM agendamentos) WHERE paciente_id IS NOT NULL AND status = 'agendado')
WHERE position <= 6"""

BOOKING_HISTORY_CHECKS_SQL = """WITH a AS (SELECT DISTINCT * FROM agendamentos),
c AS (SELECT * FROM a WHERE tipo = 'consulta' AND status IS DISTINCT FROM 'cancelado' AND paciente_id IS NOT NULL),
ns AS (SELECT paciente_id, count(*) AS n FROM a WHERE status = 'faltou' GROUP BY paciente_id)
SELECT c.id AS agendamento_id, c.paciente_id,
  EXISTS (SELECT 1 FROM c o WHERE o.paciente_id = c.paciente_id AND o.id <> c.id AND abs(o.data - c.data) < 30) AS blocked,
  CAST(coalesce(ns.n, 0) AS BIGINT) AS no_shows, coalesce(ns.n, 0) >= 3 AS warned
FROM c LEFT JOIN ns ON ns.paciente_id = c.paciente_id"""

PRECLOSE_EXCEPTIONS_SQL = f"""WITH p AS (
  SELECT id, categoria_id AS pcat,
    CASE WHEN length(regexp_replace(cpf, '[^0-9]', '', 'g')) = 11 THEN regexp_replace(cpf, '[^0-9]', '', 'g') END AS ck,
    nfc_normalize(lower(regexp_replace(trim(nome), ' +', ' ', 'g'))) AS nk FROM pacientes),
a AS (SELECT DISTINCT * FROM agendamentos WHERE data BETWEEN {_S} AND {_E}),
j AS (SELECT a.*, p.ck, p.nk, p.pcat FROM a JOIN p ON p.id = a.paciente_id)
SELECT id AS agendamento_id, paciente_id, 'cpf_duplicado' AS exception FROM j
  WHERE ck IS NOT NULL AND EXISTS (SELECT 1 FROM p q WHERE q.ck = j.ck AND q.id <> j.paciente_id)
UNION ALL
SELECT id, paciente_id, 'homonimo' FROM j
  WHERE EXISTS (SELECT 1 FROM p q WHERE q.nk = j.nk AND q.ck IS NOT NULL AND q.ck IS DISTINCT FROM j.ck)
UNION ALL
SELECT id, paciente_id, 'categoria' FROM j WHERE categoria_id IS NOT NULL AND pcat IS NOT NULL AND categoria_id <> pcat
UNION ALL
SELECT id, paciente_id, 'chegou_sem_atendimento' FROM j
  WHERE chegada_em IS NOT NULL AND status IS DISTINCT FROM 'compareceu' AND status IS DISTINCT FROM 'realizado'"""

DAY_AGENDA_SQL = f"""SELECT a.id AS agendamento_id, a.hora, a.status, p.nome AS paciente_nome, c.nome AS convenio_nome,
  m.nome AS medico_nome, s.nome AS sala_nome, g.nome AS agenda_nome,
  CASE WHEN a.status = 'agendado' THEN 'chegadas' WHEN a.status IN ('aguardando', 'em_atendimento') THEN 'fila' END AS lane
FROM (SELECT DISTINCT * FROM agendamentos) a
LEFT JOIN pacientes p ON p.id = a.paciente_id LEFT JOIN convenios c ON c.id = p.convenio_id
LEFT JOIN medicos m ON m.id = a.medico_id LEFT JOIN salas s ON s.id = a.sala_id
LEFT JOIN agendas_logicas g ON g.id = a.agenda_logica_id WHERE a.data = DATE '{DEFAULT_AS_OF_DATE}'"""

RECEPTION_KPIS_SQL = """SELECT a.data, count(*) AS booked,
  count(CASE WHEN a.status IS DISTINCT FROM 'agendado' THEN 1 END) AS checked_in,
  count(CASE WHEN a.status IN ('aguardando', 'em_atendimento') THEN 1 END) AS queued,
  count(CASE WHEN p.id IS NULL OR p.cpf IS NULL OR trim(p.cpf) = '' THEN 1 END) AS no_cpf,
  count(CASE WHEN p.sobe_escada = false THEN 1 END) AS no_stairs
FROM (SELECT DISTINCT * FROM agendamentos) a LEFT JOIN pacientes p ON p.id = a.paciente_id GROUP BY a.data"""

ACTIVE_AGENDAS_SQL = """WITH a AS (SELECT DISTINCT * FROM agendamentos WHERE agenda_logica_id IS NOT NULL),
per AS (SELECT data, agenda_logica_id, count(*) AS bookings FROM a GROUP BY ALL),
act AS (SELECT id FROM agendas_logicas WHERE ativo IS NOT FALSE),
busy AS (SELECT data, count(*) AS n FROM per WHERE agenda_logica_id IN (SELECT id FROM act) GROUP BY data)
SELECT per.data, per.agenda_logica_id, per.bookings,
  CAST((SELECT count(*) FROM act) - coalesce(busy.n, 0) AS BIGINT) AS idle_agendas
FROM per LEFT JOIN busy ON busy.data = per.data"""

SURGERY_BOARD_SQL = f"""SELECT a.id AS agendamento_id,
  CAST(row_number() OVER (PARTITION BY a.data ORDER BY a.hora NULLS LAST, a.id) AS INTEGER) AS numero,
  a.hora, a.status, CAST(trunc({_months_sql('p.nascimento', _T)} / 12) AS INTEGER) AS idade,
  CASE WHEN coalesce(trim(split_part(a.observacao, '|', 1)), '') = '' THEN 'Cirurgia'
       ELSE trim(split_part(a.observacao, '|', 1)) END AS procedimento,
  CASE WHEN a.agenda_logica_id IS NULL THEN 'interno' ELSE g.local END AS local
FROM (SELECT DISTINCT * FROM agendamentos) a LEFT JOIN pacientes p ON p.id = a.paciente_id
LEFT JOIN agendas_logicas g ON g.id = a.agenda_logica_id WHERE a.tipo = 'cirurgia' AND a.data = DATE '{DEFAULT_AS_OF_DATE}'"""

SURGERY_KPIS_SQL = """SELECT data, count(*) AS total, count(CASE WHEN status = 'compareceu' THEN 1 END) AS performed,
  count(CASE WHEN medico_id IS NULL THEN 1 END) AS no_surgeon, count(CASE WHEN sala_id IS NULL THEN 1 END) AS no_room,
  count(CASE WHEN agenda_logica_id IS NOT NULL THEN 1 END) AS external
FROM (SELECT DISTINCT * FROM agendamentos) WHERE tipo = 'cirurgia' GROUP BY data"""
