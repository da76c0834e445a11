"""Booking, reception and surgery commands over whole batches: admit requests against free slots, apply a
booking policy, reschedule, check patients in and route them, close surgeries and add post-op visits, and
stamp cancellations.

Commands arrive as tables ordered by ``seq``. Each operator folds the batch per key with aggregates or a
per-key ``row_number`` and joins it to the appointments once; rejected commands come back as rows with a
reason instead of raising.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clinicflow.functions.exprs import is_
from clinicflow.params import CLINIC_TIMEZONE
from clinicflow.sources.tables import distinct_rows

# Minute of day of the post-operative visit (07:30).
POSTOP_MINUTE = 7 * 60 + 30
# Appointment states that count as a patient's other open or done surgery.
SURGERY_BUSY = ("agendado", "aguardando", "compareceu")


def agenda_availability(agendas: DataFrame, vagas_extras: DataFrame, agendamentos: DataFrame, keys: DataFrame) -> DataFrame:
    """Slots, extras, live bookings and free slots for the given (agenda, date) keys of known agendas."""
    k = keys.select("agenda_logica_id", "data").distinct()
    booked = (
        distinct_rows(agendamentos.select("id", "agenda_logica_id", "data", "status"), "agendamentos")
        .where(F.coalesce(F.col("status") != "cancelado", F.lit(False)))
        .groupBy("agenda_logica_id", "data")
        .agg(F.count(F.lit(1)).alias("agendados"))
    )
    extras = (
        vagas_extras.where(is_("status", "ativa"))
        .groupBy("agenda_logica_id", "data")
        .agg(F.sum("quantidade").alias("extras"))
    )
    a = agendas.select(F.col("id").alias("agenda_logica_id"), F.coalesce("qtd_periodo", F.lit(0)).alias("vagas"))
    return (
        k.join(a, "agenda_logica_id")
        .join(extras, ["agenda_logica_id", "data"], "left")
        .join(booked, ["agenda_logica_id", "data"], "left")
        .select(
            "agenda_logica_id",
            "data",
            "vagas",
            F.coalesce("extras", F.lit(0)).cast("bigint").alias("extras"),
            F.coalesce("agendados", F.lit(0)).cast("bigint").alias("agendados"),
            (F.col("vagas") + F.coalesce("extras", F.lit(0)) - F.coalesce("agendados", F.lit(0))).cast("bigint").alias("livre"),
        )
    )


def _booking_type(agenda_tipo: Column) -> Column:
    return F.when(agenda_tipo == "exame_medico", F.lit("exame")).otherwise(F.coalesce(agenda_tipo, F.lit("consulta")))


def admit_bookings(requests: DataFrame, agendas: DataFrame, vagas_extras: DataFrame, agendamentos: DataFrame) -> DataFrame:
    """Book requests (``request_id``, ``seq``, ``paciente_id``, ``agenda_logica_id``, ``data``, ``hora``,
    optional ``solicitacao_id``) in arrival order per agenda and date. A request is refused when the agenda
    has capacity set and no slot is left for it (zero capacity counts as unlimited); unknown agendas are
    refused. Accepted rows carry the new appointment, with doctor and type taken from the agenda."""
    avail = agenda_availability(agendas, vagas_extras, agendamentos, requests)
    ag = agendas.select(F.col("id").alias("agenda_logica_id"), F.col("medico_id").alias("_medico"), F.col("tipo").alias("_atipo"))
    w = Window.partitionBy("agenda_logica_id", "data").orderBy("seq", "request_id")
    j = requests.join(avail, ["agenda_logica_id", "data"], "left").join(ag, "agenda_logica_id", "left")
    j = j.withColumn("ordem", F.row_number().over(w))
    known = F.col("vagas").isNotNull()
    accepted = known & ((F.col("vagas") <= 0) | (F.col("ordem") <= F.col("livre")))
    reason = F.when(~known, F.lit("agenda_desconhecida")).when(~accepted, F.lit("sem_vaga"))
    return j.select(
        "request_id",
        "seq",
        "paciente_id",
        "agenda_logica_id",
        "data",
        "hora",
        accepted.alias("aceito"),
        reason.alias("motivo_recusa"),
        F.when(accepted, F.xxhash64(F.lit("agendamento"), F.col("request_id"))).alias("agendamento_id"),
        F.when(accepted, F.col("_medico")).alias("medico_id"),
        F.when(accepted, _booking_type(F.col("_atipo"))).alias("tipo"),
        F.col("ordem").cast("int"),
        "livre",
    )


def booking_policy(requests: DataFrame, agendas: DataFrame, availability: DataFrame, overbook_profiles: list[str]) -> DataFrame:
    """Written booking rule: a service (``servico``) must be allowed on the agenda (a NULL list allows
    every service); with a free slot it is booked; without one, a profile allowed to overbook (``perfil``)
    books it as an overbooking, and anyone else sends it to the waitlist. Free slots are spent in arrival
    order per agenda and date; overbookings do not spend them."""
    ag = agendas.select(F.col("id").alias("agenda_logica_id"), F.col("atendimentos_permitidos").alias("_perm"))
    j = requests.join(ag, "agenda_logica_id", "left").join(
        availability.select("agenda_logica_id", "data", "livre"), ["agenda_logica_id", "data"], "left"
    )
    allowed = F.col("_perm").isNull() | F.coalesce(F.array_contains("_perm", F.col("servico")), F.lit(False))
    j = j.withColumn("_allowed", allowed & F.col("agenda_logica_id").isNotNull())
    w = Window.partitionBy("agenda_logica_id", "data").orderBy("seq", "request_id")
    j = j.withColumn("_n", F.sum(F.when(F.col("_allowed"), 1).otherwise(0)).over(w.rowsBetween(Window.unboundedPreceding, 0)))
    has_slot = F.col("_n") <= F.coalesce(F.col("livre"), F.lit(0))
    decision = (
        F.when(~F.col("_allowed"), F.lit("nao_permitido"))
        .when(has_slot, F.lit("agendar"))
        .when(F.col("perfil").isin(*overbook_profiles), F.lit("encaixe"))
        .otherwise(F.lit("lista_espera"))
    )
    return j.select("request_id", "seq", "agenda_logica_id", "data", "servico", "perfil", decision.alias("decisao"))


def reschedule(commands: DataFrame, agendamentos: DataFrame, as_of: dt.datetime, reason: str = "reagendado") -> tuple[DataFrame, DataFrame]:
    """Move appointments (``agendamento_id``, ``nova_data``, ``nova_hora``, ``seq``): the old appointment
    is cancelled with a reason at ``as_of`` and a new one is added pointing back to it. The last command per
    appointment wins. Returns (changed and added rows, new appointments table)."""
    ts = F.lit(as_of).cast("timestamp")
    last = commands.groupBy("agendamento_id").agg(F.max_by(F.struct("nova_data", "nova_hora"), "seq").alias("c"))
    cur = distinct_rows(agendamentos, "agendamentos")
    moved = cur.join(last.withColumnRenamed("agendamento_id", "id"), "id")
    cancelled = moved.select(
        *[
            (F.lit("cancelado").alias(c) if c == "status"
             else F.coalesce(F.col("cancelado_em"), ts).alias(c) if c == "cancelado_em"
             else F.lit(reason).alias(c) if c == "motivo_cancelamento"
             else F.col(c))
            for c in agendamentos.columns
        ]
    )
    fresh = moved.select(
        *[
            (F.xxhash64(F.lit("reagendamento"), F.col("id"), F.col("c.nova_data")).alias(c) if c == "id"
             else F.col("c.nova_data").alias(c) if c == "data"
             else F.col("c.nova_hora").alias(c) if c == "hora"
             else F.lit("agendado").alias(c) if c == "status"
             else F.col("id").alias(c) if c == "reagendamento_de"
             else F.lit(reason).alias(c) if c == "motivo_reagendamento"
             else ts.alias(c) if c == "criado_em"
             else F.lit(None).cast(agendamentos.schema[c].dataType).alias(c)
             if c in ("cancelado_em", "motivo_cancelamento", "cancelado_com_antecedencia_h", "chegada_em", "visita_em",
                      "repasse_congelado_em")
             else F.col(c))
            for c in agendamentos.columns
        ]
    )
    table = cur.join(last.select(F.col("agendamento_id").alias("id")), "id", "left_anti").unionByName(cancelled).unionByName(fresh)
    return cancelled.unionByName(fresh), table


def postop_followups(performed: DataFrame, agendamentos: DataFrame) -> DataFrame:
    """One post-op appointment at 07:30 the next day for each performed surgery (``agendamento_id``) with
    follow-up requested, same patient and surgeon; never a second one for a surgery that already has its
    follow-up (a pos_op of the patient that day)."""
    s = distinct_rows(agendamentos, "agendamentos").join(
        performed.where(is_("pos_op", True)).select(F.col("agendamento_id").alias("id")), "id"
    )
    new = s.select(
        F.xxhash64(F.lit("pos_op"), F.col("id")).alias("id"),
        F.col("id").alias("cirurgia_id"),
        "paciente_id",
        "medico_id",
        "agenda_logica_id",
        F.date_add("data", 1).alias("data"),
        F.lit(POSTOP_MINUTE).alias("hora"),
        F.lit("pos_op").alias("tipo"),
        F.lit("agendado").alias("status"),
    )
    existing = agendamentos.where(is_("tipo", "pos_op")).select("paciente_id", "data").distinct()
    return new.join(existing, ["paciente_id", "data"], "left_anti")


def surgery_precheck(candidates: DataFrame, agendamentos: DataFrame, pacientes: DataFrame) -> DataFrame:
    """Check surgery bookings: reject a booking missing patient, agenda, date, time, surgeon or eye; warn of
    another open or done surgery of the patient, a missing tax id, or a patient who cannot climb stairs.
    Other surgeries are counted per patient, never paired."""
    busy = (
        distinct_rows(agendamentos.select("id", "paciente_id", "tipo", "status"), "agendamentos")
        .where(is_("tipo", "cirurgia") & F.col("status").isin(*SURGERY_BUSY) & F.col("paciente_id").isNotNull())
        .groupBy("paciente_id")
        .agg(F.count(F.lit(1)).alias("_busy"))
    )
    p = pacientes.select(F.col("id").alias("paciente_id"), "cpf", "sobe_escada", F.lit(True).alias("_known"))
    j = candidates.join(busy, "paciente_id", "left").join(p, "paciente_id", "left")
    self_busy = F.when(is_("tipo", "cirurgia") & F.col("status").isin(*SURGERY_BUSY), 1).otherwise(0)
    missing = F.array_compact(
        F.array(
            *[
                F.when(cond, F.lit(label))
                for label, cond in (
                    ("paciente", F.col("paciente_id").isNull() | F.col("_known").isNull()),
                    ("agenda", F.col("agenda_logica_id").isNull()),
                    ("data", F.col("data").isNull()),
                    ("hora", F.col("hora").isNull()),
                    ("cirurgiao", F.col("medico_id").isNull()),
                    ("olho", F.coalesce(F.trim("lateralidade"), F.lit("")) == ""),
                )
            ]
        )
    )
    warnings = F.array_compact(
        F.array(
            F.when(F.coalesce(F.col("_busy"), F.lit(0)) - self_busy > 0, F.lit("outra_cirurgia")),
            F.when(F.col("_known").isNotNull() & (F.coalesce(F.trim("cpf"), F.lit("")) == ""), F.lit("sem_cpf")),
            F.when(is_("sobe_escada", False), F.lit("nao_sobe_escada")),
        )
    )
    return j.select(
        F.col("id").alias("agendamento_id"),
        "paciente_id",
        (F.size(missing) == 0).alias("aceito"),
        missing.alias("faltando"),
        warnings.alias("avisos"),
    )


def check_in_and_route(commands: DataFrame, agendamentos: DataFrame, pacientes: DataFrame) -> DataFrame:
    """Apply reception commands (``seq``, ``agendamento_id``, ``acao`` in check_in, encaminhar, desfazer;
    optional ``destino``) per appointment in order: check-in needs a tax id and sets 'aguardando'; routing
    sets 'em_atendimento' and appends the destination to the note (ground floor by default for patients who
    cannot climb stairs); undo restores 'agendado'. Returns the final state per appointment and the rejected
    commands; only a checked-in appointment can be routed. Each appointment's commands are folded with ``aggregate`` over its short, ordered list."""
    a = distinct_rows(agendamentos.select("id", "paciente_id", "status", "observacao"), "agendamentos")
    p = pacientes.select(F.col("id").alias("paciente_id"), F.coalesce(F.trim("cpf"), F.lit("")).alias("_cpf"), "sobe_escada")
    cmds = commands.groupBy("agendamento_id").agg(
        F.array_sort(F.collect_list(F.struct("seq", "acao", "destino"))).alias("cmds")
    )
    j = cmds.join(a.withColumnRenamed("id", "agendamento_id"), "agendamento_id").join(p, "paciente_id", "left")
    has_cpf = F.coalesce(F.col("_cpf"), F.lit("")) != ""
    default_dest = F.when(is_("sobe_escada", False), F.lit("terreo")).otherwise(F.lit("consultorio"))
    init = F.struct(
        F.col("status").alias("status"),
        F.col("observacao").alias("obs"),
        F.array().cast("array<struct<seq:bigint,acao:string,motivo:string>>").alias("rejeitados"),
    )

    def step(acc, c):
        def reject(why: str) -> Column:
            entry = F.struct(c["seq"].cast("bigint").alias("seq"), c["acao"].alias("acao"), F.lit(why).alias("motivo"))
            return F.struct(acc["status"].alias("status"), acc["obs"].alias("obs"),
                            F.array_append(acc["rejeitados"], entry).alias("rejeitados"))

        def ok(st: Column, obs: Column) -> Column:
            return F.struct(st.alias("status"), obs.alias("obs"), acc["rejeitados"].alias("rejeitados"))

        dest = F.coalesce(c["destino"], default_dest)
        return (
            F.when(c["acao"] == "check_in", F.when(has_cpf, ok(F.lit("aguardando"), acc["obs"])).otherwise(reject("sem_cpf")))
            .when((c["acao"] == "encaminhar") & ~F.coalesce(acc["status"].isin("aguardando", "em_atendimento"), F.lit(False)),
                  reject("sem_check_in"))
            .when(c["acao"] == "encaminhar", ok(F.lit("em_atendimento"), F.concat_ws(" | ", acc["obs"], F.concat(F.lit("destino: "), dest))))
            .when(c["acao"] == "desfazer", ok(F.lit("agendado"), acc["obs"]))
            .otherwise(reject("acao_desconhecida"))
        )

    out = j.select("agendamento_id", F.aggregate("cmds", init, step).alias("r"))
    return out.select("agendamento_id", F.col("r.status").alias("status"), F.col("r.obs").alias("observacao"), F.col("r.rejeitados").alias("rejeitados"))


def surgery_checkout(checkouts: DataFrame, agendamentos: DataFrame, medicos: DataFrame) -> DataFrame:
    """Close surgeries (``agendamento_id``, ``realizada``, ``procedimento``, ``lio``, ``anestesista_id``,
    ``observacao``, ``segundo_olho``): needs surgeon, eye and room; a performed surgery becomes 'compareceu';
    the note is rebuilt from procedure, lens, anaesthetist's name, remark and second-eye flag, skipping
    empty parts."""
    a = distinct_rows(agendamentos.select("id", "medico_id", "sala_id", "lateralidade", "status"), "agendamentos")
    an = medicos.select(F.col("id").alias("anestesista_id"), F.col("nome").alias("_anest"))
    j = checkouts.join(a.withColumnRenamed("id", "agendamento_id"), "agendamento_id").join(an, "anestesista_id", "left")

    def part(prefix: str, c: Column) -> Column:
        return F.when(F.coalesce(F.trim(c), F.lit("")) != "", F.concat(F.lit(prefix), F.trim(c)))

    complete = F.col("medico_id").isNotNull() & F.col("sala_id").isNotNull() & (F.coalesce(F.trim("lateralidade"), F.lit("")) != "")
    note = F.concat_ws(
        " | ",
        part("", F.col("procedimento")),
        part("LIO: ", F.col("lio")),
        part("Anestesista: ", F.col("_anest")),
        part("", F.col("observacao")),
        F.when(is_("segundo_olho", True), F.lit("2º olho")),
    )
    return j.select(
        "agendamento_id",
        complete.alias("aceito"),
        F.when(complete & is_("realizada", True), F.lit("compareceu")).otherwise(F.col("status")).alias("status"),
        F.when(complete, note).alias("observacao"),
    )


def stamp_cancellation(changes: DataFrame, agendamentos: DataFrame, tz: str = CLINIC_TIMEZONE) -> DataFrame:
    """Stamp status changes (``seq``, ``id``, ``status``, ``ts``) onto appointments. Entering 'cancelado'
    from another status keeps or sets ``cancelado_em`` and records the notice as the hours from the change
    to the appointment start (wall clock in ``tz``, a missing time read as 00:00), rounded and at least 0.
    Arrival is stamped once, on the first change into 'compareceu' or 'em_atendimento'. The previous status
    of each change comes from ``lag`` over the appointment's changes, starting from its stored status.
    Write-once fields take the first qualifying change; the status takes the last."""
    cur = distinct_rows(agendamentos.select("id", "status", "data", "hora", "cancelado_em", "chegada_em", "cancelado_com_antecedencia_h"), "agendamentos")
    w = Window.partitionBy("id").orderBy("seq")
    ch = changes.join(cur.select("id", F.col("status").alias("_stored")), "id").withColumn(
        "_old", F.coalesce(F.lag("status").over(w), F.col("_stored"))
    )
    into_cancel = is_("status", "cancelado") & ~F.col("_old").eqNullSafe("cancelado")
    arrive = F.col("status").isin("compareceu", "em_atendimento")
    folded = ch.groupBy("id").agg(
        F.max_by("status", "seq").alias("_status"),
        F.min_by("ts", F.when(into_cancel, F.col("seq"))).alias("_cancel_ts"),
        F.min_by("ts", F.when(arrive, F.col("seq"))).alias("_arrive_ts"),
    )
    j = cur.join(folded, "id")
    start_local = F.make_timestamp_ntz(
        F.year("data"), F.month("data"), F.dayofmonth("data"),
        F.floor(F.coalesce("hora", F.lit(0)) / 60).cast("int"), (F.coalesce("hora", F.lit(0)) % 60).cast("int"), F.lit(0),
    )
    start_utc = F.to_utc_timestamp(start_local.cast("timestamp"), tz) if tz != "UTC" else start_local.cast("timestamp")
    canc_at = F.coalesce(F.col("cancelado_em"), F.col("_cancel_ts"))
    hours = (F.unix_micros(start_utc) - F.unix_micros(canc_at)) / 3.6e9
    notice = F.greatest(F.lit(0), F.floor(hours + 0.5)).cast("int")
    return j.select(
        "id",
        F.col("_status").alias("status"),
        F.when(F.col("_cancel_ts").isNotNull(), canc_at).otherwise(F.col("cancelado_em")).alias("cancelado_em"),
        F.when(F.col("_cancel_ts").isNotNull(), notice).otherwise(F.col("cancelado_com_antecedencia_h")).alias("cancelado_com_antecedencia_h"),
        F.coalesce(F.col("chegada_em"), F.col("_arrive_ts")).alias("chegada_em"),
    )


def run_surgery_precheck(spark, base_dir: str) -> DataFrame:
    """Check every surgery booking in the appointments table."""
    from clinicflow.sources.tables import Tables

    t = Tables(spark, base_dir)
    cands = distinct_rows(t.agendamentos, "agendamentos").where(is_("tipo", "cirurgia"))
    return surgery_precheck(cands, t.agendamentos, t.pacientes)
