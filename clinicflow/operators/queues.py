"""Queues: the waitlist, temporary slot holds and the exam room queue.

Waitlist entries (``lista_espera``: id, paciente_id, agenda_logica_id, prioridade, entrada_em, observacao),
holds (``pre_reservas``: id, agenda_logica_id, data, hora, paciente_id, medico_id, criado_em, expira_em,
status, telefone) and exam bookings (``exame_agendamentos``: id, paciente_id, exame_id, sala_id, data, ini,
fim, status, criado_em) are taken as DataFrames with these columns. Per-agenda and per-day orderings are
windows partitioned by that key; everything else is an aggregate.

Hold rules are inferred from the pages that use them: a slot is (agenda, date, time); a hold is overdue once
``expira_em`` is past and expiring when it is not overdue and at most four hours are left; hours left are
floored and never negative.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clinicflow.functions.exprs import is_
from clinicflow.params import DEFAULT_AS_OF
from clinicflow.sources.tables import read_table, table_path

# Priority values counted as urgent on the waitlist screen.
URGENT_VALUES = ("urgencia",)
# A hold lasts this many hours from its claim, and an extension adds as many.
HOLD_HOURS = 24
# Hours left under which an active hold is shown as expiring.
EXPIRING_HOURS = 4
# Exam states still waiting in the queue, running, and finished.
EXAM_WAITING = ("agendado", "chamado")
EXAM_FINISHED = ("realizado", "faltou")
EXAM_STATES = ("agendado", "chamado", "em_execucao", "realizado", "faltou")
# Latest start of a biometry exam, as minute of day (15:00).
BIOMETRY_CUTOFF = 15 * 60
# Minutes of room time for an exam whose duration the catalogue lacks.
DEFAULT_EXAM_MINUTES = 15


def _ts(t: dt.datetime):
    return F.lit(t).cast("timestamp")


# ---------------------------------------------------------------------------------------------------------
# Waitlist
# ---------------------------------------------------------------------------------------------------------


def wait_days(entrada: str, as_of: dt.datetime):
    """Days waited since noon of the entry date, rounded half up, at least 0."""
    noon = F.to_timestamp(F.concat(F.to_date(entrada).cast("string"), F.lit(" 12:00:00")))
    days = (F.unix_micros(_ts(as_of)) - F.unix_micros(noon)) / 86_400_000_000
    return F.greatest(F.lit(0), F.floor(days + 0.5)).cast("int")


def open_waitlist(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored waitlist entries whose patient still waits: neither booked nor withdrawn."""
    stored = spark.read.parquet(table_path(base_dir, "lista_espera"))
    closed = F.coalesce(F.lower(F.trim("status")).isin("agendado", "desistiu"), F.lit(False))
    return stored.where(~closed).select(
        "id", "paciente_id", "agenda_logica_id", F.coalesce(F.lower(F.trim("prioridade")), F.lit("normal")).alias("prioridade"),
        F.col("entrou_em").cast("timestamp").alias("entrada_em"), "observacao",
    )


def waitlist_rank(lista: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Position per agenda by priority (text order, descending, missing first: urgente, urgencia, normal),
    then entry time, with days waited."""
    w = Window.partitionBy("agenda_logica_id").orderBy(F.col("prioridade").desc_nulls_first(), F.col("entrada_em").asc(), F.col("id").asc())
    return lista.select(
        "id", "agenda_logica_id", "paciente_id", "prioridade", "entrada_em",
        F.row_number().over(w).cast("int").alias("posicao"), wait_days("entrada_em", as_of).alias("dias_espera"),
    )


def waitlist_kpis(lista: DataFrame, reservas: DataFrame, as_of: dt.datetime, urgent_values=URGENT_VALUES) -> DataFrame:
    """Waitlist size, urgent entries, agendas with a queue (a missing agenda counts as one), released blocks
    from today on, and the longest wait, flagged above 30 days. Computed as partial sums of both sources."""
    day = as_of.date()
    q = lista.select(
        F.lit(1).alias("n"), F.when(F.col("prioridade").isin(*urgent_values), 1).otherwise(0).alias("u"),
        F.col("agenda_logica_id").alias("ag"), F.col("agenda_logica_id").isNull().cast("int").alias("ag_null"),
        wait_days("entrada_em", as_of).alias("w"), F.lit(0).alias("b"),
    )
    b = reservas.where(is_("estado", "liberado") & (F.col("data") >= F.lit(day))).select(
        F.lit(0).alias("n"), F.lit(0).alias("u"), F.lit(None).cast("bigint").alias("ag"), F.lit(0).alias("ag_null"),
        F.lit(None).cast("int").alias("w"), F.lit(1).alias("b"),
    )
    t = q.unionByName(b).agg(
        F.sum("n").alias("tamanho"), F.sum("u").alias("urgentes"),
        (F.count_distinct("ag") + F.max("ag_null")).alias("agendas_com_fila"),
        F.sum("b").alias("blocos_liberados"), F.max("w").alias("maior_espera"),
    )
    return t.withColumn("alerta_espera", F.coalesce(F.col("maior_espera") > 30, F.lit(False)))


def waitlist_release_matches(lista: DataFrame, reservas: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Agendas with both a queue and released blocks from today on: queue size, block count and the first
    six block dates. Only six dates per agenda are ever gathered (a per-agenda top-6 window limit)."""
    day = as_of.date()
    queue = lista.where(F.col("agenda_logica_id").isNotNull()).groupBy("agenda_logica_id").agg(F.count(F.lit(1)).alias("fila"))
    blocks = reservas.where(is_("estado", "liberado") & (F.col("data") >= F.lit(day)) & F.col("agenda_logica_id").isNotNull())
    counts = blocks.groupBy("agenda_logica_id").agg(F.count(F.lit(1)).alias("blocos"))
    w = Window.partitionBy("agenda_logica_id").orderBy("data", "id")
    first6 = (
        blocks.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= 6)
        .groupBy("agenda_logica_id").agg(F.array_sort(F.collect_list("data")).alias("primeiras_datas"))
    )
    return queue.join(counts, "agenda_logica_id").join(first6, "agenda_logica_id")


def waitlist_outcomes(outcomes: DataFrame, lista: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Apply call outcomes (``id``, ``resultado``, ``seq``): an unanswered call ('nao_atende') appends a dated
    note; a booking ('agendado') or withdrawal ('desistiu') removes the entry. The last outcome per entry
    counts. Returns the new waitlist."""
    last = outcomes.groupBy("id").agg(F.max_by("resultado", "seq").alias("resultado"))
    j = lista.join(last, "id", "left").where(~F.coalesce(F.col("resultado").isin("agendado", "desistiu"), F.lit(False)))
    note = F.concat(F.lit(as_of.strftime("%d/%m/%Y")), F.lit(" não atendeu"))
    return j.withColumn(
        "observacao", F.when(F.col("resultado") == "nao_atende", F.concat_ws(" | ", "observacao", note)).otherwise(F.col("observacao"))
    ).drop("resultado")


# ---------------------------------------------------------------------------------------------------------
# Slot holds
# ---------------------------------------------------------------------------------------------------------

SLOT = ["agenda_logica_id", "data", "hora"]


def claim_holds(requests: DataFrame, holds: DataFrame | None, hours: int = HOLD_HOURS) -> DataFrame:
    """The first claim (``request_id``, ``criado_em`` plus slot and patient) on a slot without an active hold
    wins a hold that expires ``hours`` later; later claims are refused. One row per claim with the outcome."""
    w = Window.partitionBy(*SLOT).orderBy("criado_em", "request_id")
    c = requests.withColumn("_r", F.row_number().over(w))
    if holds is not None:
        taken = holds.where(is_("status", "ativa")).select(*SLOT).distinct().withColumn("_taken", F.lit(True))
        c = c.join(taken, SLOT, "left")
    else:
        c = c.withColumn("_taken", F.lit(None).cast("boolean"))
    won = (F.col("_r") == 1) & F.col("_taken").isNull()
    return c.select(
        "request_id", *SLOT, "paciente_id", "medico_id", "telefone", "criado_em",
        won.alias("concedida"),
        F.when(won, F.col("criado_em") + F.make_interval(hours=F.lit(hours))).alias("expira_em"),
        F.when(won, F.lit("ativa")).otherwise(F.lit("recusada")).alias("status"),
    )


def hold_status(holds: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Active holds with hours left, overdue and expiring (four hours or less left)."""
    now = _ts(as_of)
    left = (F.unix_micros("expira_em") - F.unix_micros(now)) / 3_600_000_000
    a = holds.where(is_("status", "ativa"))
    return a.select(
        F.col("request_id").alias("id"), *SLOT, "paciente_id", "expira_em",
        F.greatest(F.lit(0), F.floor(left)).cast("int").alias("horas_restantes"),
        (F.col("expira_em") < now).alias("vencida"),
        ((F.col("expira_em") >= now) & (left <= EXPIRING_HOURS)).alias("vencendo"),
    )


def hold_kpis(status: DataFrame) -> DataFrame:
    """Counts of held, expiring and overdue holds."""
    return status.agg(
        F.count(F.lit(1)).alias("reservadas"),
        F.count(F.when(F.col("vencendo"), 1)).alias("vencendo"),
        F.count(F.when(F.col("vencida"), 1)).alias("vencidas"),
    )


def settle_holds(commands: DataFrame, holds: DataFrame, agendas: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Apply the last command per hold (``id``, ``acao`` in confirmar, liberar, prorrogar, expirar, ``seq``):
    confirm converts the hold into an appointment (the hold's doctor, else the agenda's; exam agendas book
    'exame'; default 'consulta'); release frees the slot; extend moves the expiry to the later of now and the
    current expiry, plus 24 hours; expire closes a hold that is overdue. Returns the new hold rows with the
    appointment created, if any."""
    now = _ts(as_of)
    last = commands.groupBy("id").agg(F.max_by("acao", "seq").alias("acao"))
    ag = agendas.select(F.col("id").alias("agenda_logica_id"), F.col("medico_id").alias("_am"), F.col("tipo").alias("_at"))
    h = holds.withColumnRenamed("request_id", "id").join(last, "id").join(ag, "agenda_logica_id", "left")
    active = is_("status", "ativa")
    acao = F.col("acao")
    status = (
        F.when(active & (acao == "confirmar"), F.lit("convertida"))
        .when(active & (acao == "liberar"), F.lit("liberada"))
        .when(active & (acao == "expirar") & (F.col("expira_em") < now), F.lit("expirada"))
        .otherwise(F.col("status"))
    )
    expiry = F.when(active & (acao == "prorrogar"), F.greatest(now, F.col("expira_em")) + F.make_interval(hours=F.lit(HOLD_HOURS))).otherwise(F.col("expira_em"))
    confirmed = active & (acao == "confirmar")
    tipo = F.when(F.col("_at") == "exame_medico", F.lit("exame")).otherwise(F.coalesce(F.col("_at"), F.lit("consulta")))
    return h.select(
        "id", *SLOT, "paciente_id", acao.alias("acao"), status.alias("status"), expiry.alias("expira_em"),
        F.when(confirmed, F.xxhash64(F.lit("pre_reserva"), F.col("id"))).alias("agendamento_id"),
        F.when(confirmed, F.coalesce("medico_id", "_am")).alias("agendamento_medico_id"),
        F.when(confirmed, tipo).alias("agendamento_tipo"),
    )


def hold_replies(holds: DataFrame, contacts: DataFrame, messages: DataFrame) -> DataFrame:
    """Per active hold: no contact for the patient's phone, contact without a messaging id, replied (the
    latest inbound text since the hold began, cut to 60 characters) or silent. The latest message of all
    contacts with a phone decides for all its holds, so each hold meets one row."""
    h = holds.where(is_("status", "ativa")).select(F.col("request_id").alias("id"), "telefone", "criado_em")
    latest = messages.groupBy("contact_id").agg(F.max_by("texto", "enviada_em").alias("_txt"), F.max("enviada_em").alias("_t"))
    c = contacts.select("telefone", "contact_id").join(latest, "contact_id", "left")
    c = c.groupBy("telefone").agg(F.max(F.struct("_t", "contact_id", "_txt")).alias("_c")).select("telefone", "_c.*")
    replied = F.col("_t") >= F.col("criado_em")
    out = h.join(c, "telefone", "left").withColumns(
        {"respondeu_em": F.when(replied, F.col("_t")), "_txt": F.when(replied, F.col("_txt"))})
    state = (
        F.when(F.col("telefone").isNull() | F.col("contact_id").isNull(), F.lit("sem_contato"))
        .when(F.col("respondeu_em").isNotNull(), F.lit("respondeu"))
        .otherwise(F.lit("sem_resposta"))
    )
    return out.select("id", "contact_id", state.alias("situacao"), "respondeu_em", F.substring("_txt", 1, 60).alias("ultima_mensagem"))


# ---------------------------------------------------------------------------------------------------------
# Exam queue
# ---------------------------------------------------------------------------------------------------------


def number_exam_slots(exams: DataFrame) -> DataFrame:
    """Number each day's exam bookings by start, then creation time, then id, across rooms and statuses."""
    w = Window.partitionBy("data").orderBy(F.col("ini").asc_nulls_last(), F.col("criado_em").asc_nulls_last(), F.col("id"))
    return exams.select("id", "data", "ini", "sala_id", F.row_number().over(w).cast("int").alias("numero"))


def exam_queue_kpis(exams: DataFrame) -> DataFrame:
    """Per day: exams waiting (scheduled or called), running and finished (done or no-show), and the count
    of each status; a missing status counts as scheduled."""
    st = F.coalesce(F.col("status"), F.lit("agendado"))
    return exams.groupBy("data").agg(
        F.count(F.when(st.isin(*EXAM_WAITING), 1)).alias("aguardando"),
        F.count(F.when(st == "em_execucao", 1)).alias("em_execucao"),
        F.count(F.when(st.isin(*EXAM_FINISHED), 1)).alias("finalizados"),
        *[F.count(F.when(st == s, 1)).alias("status_" + s) for s in EXAM_STATES],
    )


def exam_preparation(exams: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Per booking with a list of exams (``id``, ``exame_ids``): labels (abbreviation, else name, else id),
    distinct preparations in first-seen order, and whether any exam dilates the pupil. The catalogue
    (``exame_id``, ``sigla``, ``nome``, ``preparo``, ``dilata``) is joined on the exploded list."""
    e = exams.select("id", F.posexplode_outer("exame_ids").alias("pos", "exame_id"))
    j = e.join(catalogue, "exame_id", "left")
    label = F.coalesce("sigla", "nome", F.col("exame_id").cast("string"))
    g = j.groupBy("id").agg(
        F.array_sort(F.collect_list(F.struct("pos", label.alias("rotulo"), F.col("preparo")))).alias("_l"),
        F.coalesce(F.bool_or("dilata"), F.lit(False)).alias("dilata"),
    )
    return g.select(
        "id",
        F.transform(F.filter("_l", lambda x: x["rotulo"].isNotNull()), lambda x: x["rotulo"]).alias("rotulos"),
        F.array_distinct(F.transform(F.filter("_l", lambda x: x["preparo"].isNotNull()), lambda x: x["preparo"])).alias("preparos"),
        "dilata",
    )


def plan_exam_blocks(requests: DataFrame, catalogue: DataFrame, pacientes: DataFrame) -> DataFrame:
    """Order each request's exams clinically (catalogue ``ordem``) and sum their durations into one block.
    The wait for a pupil to dilate takes no room time, but the exam itself does; an exam without a known duration
    takes ``DEFAULT_EXAM_MINUTES``. A patient who cannot climb stairs gets each exam's alternative device and
    room (``equipamento_alt``, ``sala_alt``) when there is one."""
    e = requests.select("id", "paciente_id", F.explode("exame_ids").alias("exame_id"))
    p = pacientes.select(F.col("id").alias("paciente_id"), is_("sobe_escada", False).alias("_no_stairs"))
    j = e.join(catalogue, "exame_id", "left").join(p, "paciente_id", "left")
    dur = F.coalesce("duracao_min", F.lit(DEFAULT_EXAM_MINUTES))
    room = F.when(F.coalesce("_no_stairs", F.lit(False)) & F.col("sala_alt").isNotNull(), F.col("sala_alt")).otherwise(F.col("sala_id"))
    device = F.when(F.coalesce("_no_stairs", F.lit(False)) & F.col("equipamento_alt").isNotNull(), F.col("equipamento_alt")).otherwise(F.col("equipamento_id"))
    g = j.groupBy("id", "paciente_id").agg(
        F.array_sort(F.collect_list(F.struct(F.coalesce("ordem", F.lit(999)).alias("ordem"), "exame_id", room.alias("sala_id"), device.alias("equipamento_id"), dur.alias("dur")))).alias("etapas"),
        F.sum(dur).alias("duracao_total"),
    )
    return g


def exam_start_candidates(
    rooms: DataFrame, booked: DataFrame, days: DataFrame, duration: int, buffer: int = 0, lead: int = 15
) -> DataFrame:
    """Feasible starts on a five-minute grid per exam room and day: the block [start, start + duration)
    fits in the opening hours and overlaps no booked exam (widened by ``buffer``). A biometry may not start
    after 15:00: ``aceita_biometria`` tells which starts it may take. ``days`` lists (sala_id, data) to plan. Arrival is ``lead`` minutes before the start.
    Overlaps are found with an equi-join on (room, day) plus an interval test, so only one room-day's
    bookings meet each candidate."""
    r = rooms.select(F.col("id").alias("sala_id"), F.coalesce("hora_abre", F.lit(420)).alias("abre"), F.coalesce("hora_fecha", F.lit(1140)).alias("fecha"))
    first, last = F.ceil(F.col("abre") / 5) * 5, F.col("fecha") - duration
    starts = F.when(first <= last, F.sequence(first, F.greatest(first, last.cast("long")), F.lit(5).cast("long")))
    grid = days.join(r, "sala_id").select("sala_id", "data", F.explode(starts).alias("inicio"))
    b = booked.where(F.col("ini").isNotNull()).select("sala_id", "data", (F.col("ini") - buffer).alias("b_ini"),
                                                      (F.coalesce("fim", F.col("ini") + 15) + buffer).alias("b_fim"))
    clash = grid.join(b, ["sala_id", "data"]).where((F.col("inicio") < F.col("b_fim")) & (F.col("inicio") + duration > F.col("b_ini"))).select("sala_id", "data", "inicio").distinct()
    free = grid.join(clash, ["sala_id", "data", "inicio"], "left_anti")
    return free.select("sala_id", "data", F.col("inicio").cast("int"), (F.col("inicio") + duration).cast("int").alias("fim"), (F.col("inicio") - lead).cast("int").alias("chegada"),
                       (F.col("inicio") <= BIOMETRY_CUTOFF).alias("aceita_biometria"))


def run_waitlist_rank(spark: SparkSession, base_dir: str) -> DataFrame:
    return waitlist_rank(open_waitlist(spark, base_dir), DEFAULT_AS_OF)


def run_waitlist_kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    return waitlist_kpis(open_waitlist(spark, base_dir), read_table(spark, base_dir, "reservas"), DEFAULT_AS_OF)


def run_waitlist_release_matches(spark: SparkSession, base_dir: str) -> DataFrame:
    return waitlist_release_matches(open_waitlist(spark, base_dir), read_table(spark, base_dir, "reservas"), DEFAULT_AS_OF)
