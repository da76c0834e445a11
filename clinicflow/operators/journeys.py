"""Following appointments over time: chains of reschedulings, the way to surgery, referrals at risk of expiring, how long
exams take and how early agendas fill."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clinicflow.functions.exprs import attended, is_, live_js, plain
from clinicflow.operators.capacity import block_slots
from clinicflow.operators.places import free_places
from clinicflow.params import DEFAULT_AS_OF_DATE
from clinicflow.session import shared_dir
from clinicflow.sources.tables import Tables, distinct_rows


def reschedule_chains(agendamentos: DataFrame) -> DataFrame:
    """For every appointment that replaces another and is replaced by none: the original, the number of moves between
    them, both dates and the final status. Appointments that lead back into a loop are left out.

    Every link is followed at once, and each round doubles the distance: the appointment reached takes over what it has
    reached itself. So a chain of a thousand moves takes ten rounds. When a round brings no further appointment to an
    original, those left run in loops."""
    shared_dir(agendamentos.sparkSession)
    rows = distinct_rows(agendamentos.select("id", "reagendamento_de", "data", "status"), "agendamentos")
    links = rows.select("id", F.col("reagendamento_de").alias("up")).join(rows.select(F.col("id").alias("up")), "up", "left_semi")
    links = links.checkpoint()
    state, arrived = links.select("id", "up", F.lit(1).cast("long").alias("moves")), 0
    while True:
        further = state.select(F.col("id").alias("up"), F.col("up").alias("_up"), F.col("moves").alias("_moves"))
        reached = state.join(further, "up", "left").select(
            "id", F.coalesce("_up", "up").alias("up"), (F.col("moves") + F.coalesce("_moves", F.lit(0))).alias("moves"),
            F.col("_up").isNull().alias("arrived")).checkpoint()
        now = reached.where("arrived").count()
        if now == arrived:
            break
        state, arrived = reached.drop("arrived"), now
    ends = reached.where("arrived").join(links.select(F.col("up").alias("id")), "id", "left_anti")
    first = rows.select(F.col("id").alias("up"), F.col("data").alias("data_original"))
    return ends.join(first, "up").join(rows, "id").select(
        F.col("id").alias("agendamento_id"), F.col("up").alias("original_id"), F.col("moves").cast("int").alias("remarcacoes"),
        "data_original", "data", F.date_diff("data", "data_original").alias("dias"), "status")


def surgery_funnel(agendamentos: DataFrame) -> DataFrame:
    """By month of the first consultation, how many patients went on to biometry, surgery, post-op and the other eye's
    surgery, and the mean days to surgery. Only attended appointments count.

    Each step is the first one that follows the step before. All steps are windows over one patient's rows, so the
    appointments are shuffled once."""
    columns = ["id", "paciente_id", "tipo", "data", "hora", "status", "lateralidade"]
    seen = distinct_rows(agendamentos.select(*columns), "agendamentos").where(attended() & F.col("paciente_id").isNotNull())
    eye = F.upper(plain("lateralidade"))
    rows = seen.select("paciente_id", "tipo", "data", F.struct("data", F.col("hora").isNull(), "hora", "id", eye.alias("olho")).alias("visita"))
    patient = Window.partitionBy("paciente_id")

    def first(kind: str, when: Column, what: str = "data") -> Column:
        return F.min(F.when((F.col("tipo") == kind) & when, F.col(what))).over(patient)

    rows = rows.withColumn("consulta", first("consulta", F.lit(True)))
    rows = rows.withColumn("bio", first("bio", F.col("data") >= F.col("consulta")))
    rows = rows.withColumn("cirurgia", first("cirurgia", F.col("data") >= F.col("bio"), "visita"))
    rows = rows.withColumn("pos_op", first("pos_op", F.col("data") > F.col("cirurgia.data")))
    other = F.create_map(F.lit("OD"), F.lit("OE"), F.lit("OE"), F.lit("OD"))[F.col("cirurgia.olho")]
    rows = rows.withColumn("segundo", first("cirurgia", (F.col("data") > F.col("pos_op")) & (F.col("visita.olho") == other)))
    steps = {"consulta": "consulta", "bio": "bio", "cirurgia": "cirurgia.data", "pos_op": "pos_op", "segundo": "segundo"}
    paths = rows.groupBy("paciente_id").agg(*[F.min(c).alias(name) for name, c in steps.items()]).where("consulta IS NOT NULL")
    return paths.groupBy(F.trunc("consulta", "month").alias("mes")).agg(
        F.count("consulta").alias("consultas"), F.count("bio").alias("bios"), F.count("cirurgia").alias("cirurgias"),
        F.count("pos_op").alias("pos_op"), F.count("segundo").alias("segundo_olho"),
        F.avg(F.date_diff("cirurgia", "consulta")).alias("dias_ate_cirurgia"))


def referral_expiry_risk(solicitacoes: DataFrame, agendas: DataFrame, places: DataFrame, as_of: dt.date) -> DataFrame:
    """Open referrals that expire before the first free day (``places``) of an agenda that permits their service, or for
    which there is no such day.

    The next free day is worked out for every day of the calendar and each of the three services, so a referral looks up
    one row of a table whose size depends on the calendar alone."""
    services = F.array(*map(F.lit, ("exame", "cirurgia", "retorno")))
    permits = agendas.where(~is_("ativo", False)).select(
        F.col("id").alias("agenda_logica_id"),
        F.explode(F.when(F.col("atendimentos_permitidos").isNull(), services).otherwise(
            F.array_intersect(services, "atendimentos_permitidos"))).alias("servico"))
    free = places.join(permits, "agenda_logica_id").select("servico", "data").distinct()
    days = free.groupBy("servico").agg(F.explode(F.sequence(F.lit(as_of), F.max("data"))).alias("dia"))
    ahead = Window.partitionBy("servico").orderBy("dia").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    following = days.join(free.select("servico", F.col("data").alias("dia"), F.col("data").alias("livre")), ["servico", "dia"], "left")
    following = following.select("servico", "dia", F.min("livre").over(ahead).alias("primeira_vaga"))
    service = F.when(F.col("exame_id").isNotNull(), "exame").when(F.col("procedimento_id").isNotNull(), "cirurgia").otherwise("retorno")
    open_ = solicitacoes.where(F.col("status").isin("pendente", "entregue") & (F.col("requisicao_validade") >= F.lit(as_of)))
    looked = open_.select(F.col("id").alias("solicitacao_id"), "paciente_id", service.alias("servico"), "requisicao_validade",
                          F.greatest(F.lit(as_of), "retorno_data").alias("dia"))
    found = looked.join(F.broadcast(following), ["servico", "dia"], "left")
    late = F.col("primeira_vaga").isNull() | (F.col("requisicao_validade") < F.col("primeira_vaga"))
    return found.where(late).select("solicitacao_id", "paciente_id", "servico", "requisicao_validade", "primeira_vaga")


def exam_time_study(bookings: DataFrame, exames: DataFrame) -> DataFrame:
    """Minutes that each combination of exams really took, mean and median, against the catalogue's.

    A booking's log may hold several attempts. The one that counts began last and ended with the first 'realizado' after
    it; bookings whose log does not end with 'realizado' are left out."""
    log = F.transform("eventos", lambda e, i: F.struct(e["em"].alias("em"), i.alias("i"), plain(e["status"]).alias("status")))
    log = F.array_sort(F.filter(log, lambda e: e["em"].isNotNull() & e["status"].isNotNull()))
    rows = bookings.select("exames", log.alias("log")).where(F.try_element_at("log", F.lit(-1))["status"] == "realizado")
    rows = rows.withColumn("began", F.try_element_at(F.filter("log", lambda e: e["status"] == "em_execucao"), F.lit(-1)))
    done = F.filter("log", lambda e: (e["status"] == "realizado") & (e > F.col("began")))
    minutes = (F.unix_micros(F.get(done, 0)["em"]) - F.unix_micros("began.em")) / 60_000_000
    ids = F.array_sort(F.array_distinct(F.filter("exames", lambda e: e.isNotNull())))
    times = rows.where("began IS NOT NULL").select(ids.alias("ids"), minutes.alias("minutos")).where(F.size("ids") > 0)
    found = times.groupBy("ids").agg(
        F.count("*").alias("atendimentos"), F.avg("minutos").alias("minutos_medio"), F.percentile("minutos", 0.5).alias("minutos_mediana"))
    known = exames.select(F.col("id").alias("exame_id"), "duracao_min")
    each = found.select("ids", F.explode("ids").alias("exame_id")).join(known, "exame_id", "left")
    planned = each.groupBy("ids").agg(F.when(F.count("duracao_min") == F.count("*"), F.sum("duracao_min")).alias("minutos_previstos"))
    return found.join(planned, "ids").select(
        F.array_join(F.col("ids").cast("array<string>"), "+").alias("exames"), "atendimentos", "minutos_medio", "minutos_mediana",
        "minutos_previstos")


def _day_number(moment: str) -> Column:
    """Whole days since 1970 in UTC, whatever the session's zone."""
    return F.floor(F.unix_seconds(moment) / 86_400)


def agenda_release_lead(reservas: DataFrame, agendas: DataFrame, salas: DataFrame, agendamentos: DataFrame) -> DataFrame:
    """Per agenda with released blocks: how many days ahead they are released, and how soon after that patients book and
    the days fill. Blocks of one date form a day, released with the first of them; it is full once it has as many
    bookings as slots, and the booking that took the last slot tells when."""
    released = reservas.where(is_("estado", "liberado") & F.col("agenda_logica_id").isNotNull() & F.col("liberado_em").isNotNull())
    slots = block_slots(released, agendas, salas).select(F.col("reserva_id").alias("id"), "slots")
    blocks = released.select("id", "agenda_logica_id", "data", _day_number("liberado_em").alias("solta")).join(slots, "id")
    day = ["agenda_logica_id", "data"]
    days = blocks.groupBy(*day).agg(
        F.count("*").alias("blocos"), F.sum(F.unix_date("data") - F.col("solta")).alias("antecedencia"), F.sum("slots").alias("slots"),
        F.min("solta").alias("solta"))
    booked = distinct_rows(agendamentos.select("id", *day, "status", "criado_em"), "agendamentos").where(live_js())
    turn = F.row_number().over(Window.partitionBy(*day).orderBy("criado_em", "id"))
    booked = booked.withColumn("_turn", turn).join(days.select(*day, "slots", "solta"), day)
    waited = F.greatest(F.lit(0), _day_number("criado_em") - F.col("solta"))
    bookings = booked.groupBy("agenda_logica_id").agg(
        F.count("*").alias("agendados"), F.avg(waited).alias("dias_ate_agendar"), F.count_if(F.col("_turn") == F.col("slots")).alias("dias_cheios"),
        F.avg(F.when(F.col("_turn") == F.col("slots"), waited)).alias("dias_ate_encher"))
    lead = days.groupBy("agenda_logica_id").agg(
        F.sum("blocos").alias("blocos"), (F.sum("antecedencia") / F.sum("blocos")).alias("dias_antecedencia"), F.sum("slots").alias("slots"))
    none = F.lit(0).cast("long")
    return lead.join(bookings, "agenda_logica_id", "left").select(
        "agenda_logica_id", "blocos", "dias_antecedencia", "slots", F.coalesce("agendados", none).alias("agendados"), "dias_ate_agendar",
        F.coalesce("dias_cheios", none).alias("dias_cheios"), "dias_ate_encher")


def run_reschedule_chains(spark: SparkSession, base_dir: str) -> DataFrame:
    return reschedule_chains(Tables(spark, base_dir).agendamentos)


def run_surgery_funnel(spark: SparkSession, base_dir: str) -> DataFrame:
    return surgery_funnel(Tables(spark, base_dir).agendamentos)


def run_referral_expiry_risk(spark: SparkSession, base_dir: str, as_of: dt.date = DEFAULT_AS_OF_DATE) -> DataFrame:
    t = Tables(spark, base_dir)
    places = free_places(t.reservas, t.agendas_logicas, t.vagas_extras, t.agendamentos, as_of)
    return referral_expiry_risk(t.solicitacoes, t.agendas_logicas, places, as_of)


def run_exam_time_study(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return exam_time_study(t.exame_agendamentos, t.exames)


def run_agenda_release_lead(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return agenda_release_lead(t.reservas, t.agendas_logicas, t.salas, t.agendamentos)
