"""Capacity planning: how many slots each block offers, how much of it is open, released and booked, and
where the schedule has gaps.

Capacity has three layers: a block (doctor + room + shift on a date), its release state (``estado``), and the
agenda whose bookings fill it. Bookings match blocks on (agenda, date), so two blocks of one agenda-day each
see the full count. Every operator pre-aggregates appointments per key before joining them to blocks, so the
largest table is shuffled once, as partial counts, whatever the skew of a busy agenda.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinicflow.functions.exprs import (
    SHIFTS,
    count_if,
    in_period,
    is_,
    live_js,
    live_sql,
    pct,
    round_half_up,
    sql_date,
    week_monday,
    working_days,
)
from clinicflow.params import (
    DEFAULT_AS_OF_DATE,
    DEFAULT_CAPACITY,
    HORIZON_END,
    HORIZON_START,
    CapacityParams,
)
from clinicflow.sources.tables import Tables, distinct_rows

# ---------------------------------------------------------------------------------------------------------
# Rooms
# ---------------------------------------------------------------------------------------------------------


def active_rooms(salas: DataFrame) -> DataFrame:
    """Rooms not marked inactive, with ``cap``: simultaneous capacity, 1 when NULL or 0. The room registry
    has a fixed size, so it is broadcast wherever it is joined."""
    cap = F.when(F.coalesce(F.col("capacidade_simultanea"), F.lit(0)) == 0, F.lit(1)).otherwise(
        F.col("capacidade_simultanea")
    )
    return salas.where(~is_("ativo", False)).withColumn("cap", cap)


def room_slots_per_shift(tipo, cap, p: CapacityParams = DEFAULT_CAPACITY):
    return (
        F.when(tipo == "cc", F.lit(p.surgeries_per_shift))
        .when(tipo == "exames", F.lit(p.morning_min // p.exam_min) * cap)
        .when(tipo.isin("consultora", "gerais"), F.lit(p.general_per_shift))
        .otherwise(F.lit(p.morning_min // p.consultation_min) * cap)
        .cast("int")
    )


def installed_capacity(
    salas: DataFrame, start: dt.date, end: dt.date, params: CapacityParams = DEFAULT_CAPACITY
) -> DataFrame:
    """Installed capacity of each active room over an inclusive period: slots per shift x two shifts x working
    days (Monday to Friday, plus Saturday when ``include_saturday``; holidays are not removed)."""
    days = working_days(start, end, params.include_saturday)
    rooms = active_rooms(salas)
    sps = room_slots_per_shift(F.col("tipo"), F.col("cap"), params)
    return rooms.select(
        F.col("id").alias("sala_id"),
        "tipo",
        sps.alias("slots_per_shift"),
        F.lit(days).cast("int").alias("working_days"),
        (sps.cast("bigint") * 2 * days).alias("installed"),
    )


# ---------------------------------------------------------------------------------------------------------
# Blocks
# ---------------------------------------------------------------------------------------------------------


def block_slots(
    reservas: DataFrame,
    agendas: DataFrame,
    salas: DataFrame,
    start: dt.date | None = None,
    end: dt.date | None = None,
    params: CapacityParams = DEFAULT_CAPACITY,
) -> DataFrame:
    """Duration, slot count and care type of every block dated in the period.

    ``dur`` is end - start when both are set and the end is later, else the shift length. Slots follow the
    first matching rule: the agenda's slots per period scaled by duration; the agenda's minutes per visit;
    then by room type (surgical theatre, exam room x capacity, general rooms, anything else at the
    consultation length); at least 1. Only active rooms count. Care type is the agenda's type, else surgery
    for a surgical shift or theatre, exam for an exam room, else consultation.
    """
    p = params
    r = reservas.where(in_period("data", start, end)).select(
        F.col("id").alias("reserva_id"),
        "agenda_logica_id",
        "sala_id",
        "data",
        "estado",
        "turno",
        "hora_ini",
        "hora_fim",
    )
    a = agendas.select(
        F.col("id").alias("_aid"),
        F.col("qtd_periodo").alias("_qtd"),
        F.col("tempo_atendimento_min").alias("_tempo"),
        F.col("tipo").alias("_atipo"),
    )
    s = active_rooms(salas).select(F.col("id").alias("_sid"), F.col("tipo").alias("_stipo"), F.col("cap").alias("_cap"))
    j = r.join(a, r.agenda_logica_id == a._aid, "left").join(F.broadcast(s), r.sala_id == s._sid, "left")

    dur = F.when(
        F.col("hora_ini").isNotNull() & F.col("hora_fim").isNotNull() & (F.col("hora_fim") > F.col("hora_ini")),
        F.col("hora_fim") - F.col("hora_ini"),
    ).otherwise(F.when(F.col("turno") == "tarde", F.lit(p.afternoon_min)).otherwise(F.lit(p.morning_min)))
    d = F.col("dur")
    m = F.lit(float(p.morning_min))
    stipo = F.col("_stipo")
    raw = (
        F.when(F.coalesce(F.col("_qtd"), F.lit(0)) != 0, round_half_up(F.col("_qtd") * d / m))
        .when(F.coalesce(F.col("_tempo"), F.lit(0)) != 0, F.floor(d / F.col("_tempo")))
        .when(stipo == "cc", round_half_up(F.lit(p.surgeries_per_shift) * d / m))
        .when(stipo == "exames", F.floor(d / F.lit(p.exam_min)) * F.col("_cap"))
        .when(stipo.isin("consultora", "gerais"), round_half_up(F.lit(p.general_per_shift) * d / m))
        .otherwise(F.floor(d / F.lit(p.consultation_min)))
    )
    care = F.coalesce(
        F.col("_atipo"),
        F.when((F.col("turno") == "cirurgico") | (stipo == "cc"), F.lit("cirurgia"))
        .when(stipo == "exames", F.lit("exame_medico"))
        .otherwise(F.lit("consulta")),
    )
    return j.withColumn("dur", dur.cast("int")).select(
        "reserva_id",
        "agenda_logica_id",
        "sala_id",
        "data",
        "estado",
        "dur",
        F.greatest(F.lit(1), raw).cast("int").alias("slots"),
        care.alias("care_type"),
    )


def live_appointments(agendamentos: DataFrame, start: dt.date | None, end: dt.date | None, *cols: str) -> DataFrame:
    """Distinct live appointments (status not exactly 'cancelado', NULL live) in the period. The date filter
    runs before deduplication so it reaches the Parquet scan."""
    keep = list(dict.fromkeys(["id", "data", "status", *cols]))
    a = agendamentos.where(in_period("data", start, end)).select(*keep)
    return distinct_rows(a, "agendamentos").where(live_js("status"))


def bookings_per_agenda_day(live: DataFrame) -> DataFrame:
    """Live bookings counted per (agenda, date). The partial count runs before the shuffle, so a busy agenda
    costs one row per task, not one per booking."""
    return live.groupBy("agenda_logica_id", "data").agg(F.count(F.lit(1)).alias("used"))


def _totals(*parts: DataFrame) -> DataFrame:
    """Sum aligned one-row-per-key partial results. Used instead of joining single-row aggregates."""
    df = parts[0]
    for p in parts[1:]:
        df = df.unionByName(p, allowMissingColumns=True)
    return df


def capacity_funnel(
    salas: DataFrame,
    reservas: DataFrame,
    agendas: DataFrame,
    agendamentos: DataFrame,
    start: dt.date,
    end: dt.date,
    params: CapacityParams = DEFAULT_CAPACITY,
    slots: DataFrame | None = None,
) -> DataFrame:
    """Installed -> open -> released -> booked slots over the period, each as a percentage of the stage before,
    with free (released - booked) and idle (installed - open) slots floored at 0."""
    if slots is None:
        slots = block_slots(reservas, agendas, salas, start, end, params)
    inst = installed_capacity(salas, start, end, params).select(F.col("installed").alias("i"))
    blocks = slots.select(
        F.when(~is_("estado", "bloqueado"), F.col("slots")).alias("o"),
        F.when(is_("estado", "liberado"), F.col("slots")).alias("r"),
    )
    booked = live_appointments(agendamentos, start, end).select(F.lit(1).alias("b"))
    t = _totals(inst, blocks, booked).agg(
        F.coalesce(F.sum("i"), F.lit(0)).cast("bigint").alias("installed"),
        F.coalesce(F.sum("o"), F.lit(0)).cast("bigint").alias("open_slots"),
        F.coalesce(F.sum("r"), F.lit(0)).cast("bigint").alias("released_slots"),
        F.coalesce(F.sum("b"), F.lit(0)).cast("bigint").alias("booked"),
    )
    return t.select(
        "installed",
        "open_slots",
        "released_slots",
        "booked",
        pct("open_slots", "installed").alias("open_pct"),
        pct("released_slots", "open_slots").alias("released_pct"),
        pct("booked", "released_slots").alias("booked_pct"),
        F.greatest(F.col("released_slots") - F.col("booked"), F.lit(0)).alias("free_slots"),
        F.greatest(F.col("installed") - F.col("open_slots"), F.lit(0)).alias("idle_slots"),
    )


def capacity_by_type(
    reservas: DataFrame,
    agendas: DataFrame,
    salas: DataFrame,
    agendamentos: DataFrame,
    start: dt.date,
    end: dt.date,
    params: CapacityParams = DEFAULT_CAPACITY,
    slots: DataFrame | None = None,
) -> DataFrame:
    """Open, released and booked slots, free slots, occupancy, no-shows and overbookings per care type.

    A booking takes the care type of the open block of its agenda and date with the smallest id, else its own
    type (exam bookings count as 'exame_medico'; no type counts as consultation)."""
    if slots is None:
        slots = block_slots(reservas, agendas, salas, start, end, params)
    open_blocks = slots.where(~is_("estado", "bloqueado"))
    block_type = (
        open_blocks.where(F.col("agenda_logica_id").isNotNull())
        .groupBy("agenda_logica_id", "data")
        .agg(F.min_by("care_type", "reserva_id").alias("_block_type"))
    )
    live = live_appointments(agendamentos, start, end, "agenda_logica_id", "tipo", "encaixe")
    own = F.when(F.col("tipo") == "exame", F.lit("exame_medico")).otherwise(F.coalesce(F.col("tipo"), F.lit("consulta")))
    typed = live.join(block_type, ["agenda_logica_id", "data"], "left").select(
        F.coalesce(F.col("_block_type"), own).alias("care_type"),
        F.lit(1).alias("b"),
        F.when(is_("status", "faltou"), F.lit(1)).alias("n"),
        F.when(is_("encaixe", True), F.lit(1)).alias("e"),
    )
    supply = open_blocks.select(
        "care_type",
        F.col("slots").alias("o"),
        F.when(is_("estado", "liberado"), F.col("slots")).alias("r"),
    )
    t = (
        _totals(supply, typed)
        .groupBy("care_type")
        .agg(
            F.coalesce(F.sum("o"), F.lit(0)).cast("bigint").alias("open_slots"),
            F.coalesce(F.sum("r"), F.lit(0)).cast("bigint").alias("released_slots"),
            F.coalesce(F.sum("b"), F.lit(0)).cast("bigint").alias("booked"),
            F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("no_shows"),
            F.coalesce(F.sum("e"), F.lit(0)).cast("bigint").alias("overbooked"),
        )
    )
    return t.select(
        "care_type",
        "open_slots",
        "released_slots",
        "booked",
        "no_shows",
        "overbooked",
        F.greatest(F.col("released_slots") - F.col("booked"), F.lit(0)).alias("free_slots"),
        pct("booked", "released_slots").alias("occupancy_pct"),
    )


def capacity_by_room(
    salas: DataFrame,
    reservas: DataFrame,
    agendas: DataFrame,
    agendamentos: DataFrame,
    start: dt.date,
    end: dt.date,
    params: CapacityParams = DEFAULT_CAPACITY,
    slots: DataFrame | None = None,
) -> DataFrame:
    """Per active room: open blocks, installed, open and released slots, live bookings made in the room, and
    the use of released slots (blank when nothing was released)."""
    if slots is None:
        slots = block_slots(reservas, agendas, salas, start, end, params)
    open_blocks = slots.where(~is_("estado", "bloqueado") & F.col("sala_id").isNotNull())
    supply = open_blocks.select(
        "sala_id",
        F.lit(1).alias("ob"),
        F.col("slots").alias("o"),
        F.when(is_("estado", "liberado"), F.col("slots")).alias("r"),
    )
    booked = (
        live_appointments(agendamentos, start, end, "sala_id")
        .where(F.col("sala_id").isNotNull())
        .select("sala_id", F.lit(1).alias("b"))
    )
    agg = (
        _totals(supply, booked)
        .groupBy("sala_id")
        .agg(
            F.sum("ob").alias("ob"),
            F.sum("o").alias("o"),
            F.sum("r").alias("r"),
            F.sum("b").alias("b"),
        )
    )
    inst = installed_capacity(salas, start, end, params).join(
        F.broadcast(active_rooms(salas).select(F.col("id").alias("sala_id"), "nome")), "sala_id"
    )
    j = inst.join(agg, "sala_id", "left")
    released = F.coalesce(F.col("r"), F.lit(0)).cast("bigint")
    booked_c = F.coalesce(F.col("b"), F.lit(0)).cast("bigint")
    return j.select(
        "sala_id",
        "nome",
        F.coalesce(F.col("ob"), F.lit(0)).cast("bigint").alias("open_blocks"),
        "installed",
        F.coalesce(F.col("o"), F.lit(0)).cast("bigint").alias("open_slots"),
        released.alias("released_slots"),
        booked_c.alias("booked"),
        F.when(released == 0, F.lit(None).cast("int")).otherwise(pct(booked_c, released)).alias("use_pct"),
    )


def _ranked_candidates(
    reservas: DataFrame,
    agendas: DataFrame,
    salas: DataFrame,
    agendamentos: DataFrame,
    start: dt.date | None,
    end: dt.date | None,
    params: CapacityParams,
    slots: DataFrame | None = None,
) -> DataFrame:
    if slots is None:
        slots = block_slots(reservas, agendas, salas, start, end, params)
    cand = slots.where(is_("estado", "liberado") & F.col("agenda_logica_id").isNotNull())
    used = bookings_per_agenda_day(
        live_appointments(agendamentos, start, end, "agenda_logica_id").where(F.col("agenda_logica_id").isNotNull())
    )
    j = cand.join(used, ["agenda_logica_id", "data"], "left").withColumn(
        "used", F.coalesce(F.col("used"), F.lit(0)).cast("bigint")
    )
    return j.select(
        "reserva_id",
        "agenda_logica_id",
        "data",
        "slots",
        "used",
        F.greatest(F.col("slots") - F.col("used"), F.lit(0)).cast("bigint").alias("free"),
        pct("used", "slots").alias("pct"),
    )


def _top(df: DataFrame, k: int) -> DataFrame:
    """Fullest first, ties by block id; the k rows are cut by a distributed top-k and only then numbered."""
    top = df.orderBy(F.col("pct").desc(), F.col("reserva_id").asc()).limit(k)
    return top.withColumn("rank", F.row_number().over(_rank_window()).cast("int"))


def _rank_window():
    from pyspark.sql import Window

    return Window.orderBy(F.col("pct").desc(), F.col("reserva_id").asc())


def occupancy_ranking(
    reservas: DataFrame,
    agendas: DataFrame,
    salas: DataFrame,
    agendamentos: DataFrame,
    start: dt.date | None,
    end: dt.date | None,
    k: int = 40,
    params: CapacityParams = DEFAULT_CAPACITY,
    slots: DataFrame | None = None,
) -> DataFrame:
    """Released blocks with an agenda, ranked by share of slots booked, fullest first; the top ``k``."""
    c = _ranked_candidates(reservas, agendas, salas, agendamentos, start, end, params, slots)
    return _top(c, k).select("rank", "reserva_id", "agenda_logica_id", "data", "slots", "used", "free", "pct")


def occupancy_alerts(
    reservas: DataFrame,
    agendas: DataFrame,
    salas: DataFrame,
    agendamentos: DataFrame,
    start: dt.date | None,
    end: dt.date | None,
    as_of: dt.date,
    threshold: int | None = None,
    k: int = 12,
    params: CapacityParams = DEFAULT_CAPACITY,
    slots: DataFrame | None = None,
) -> DataFrame:
    """Released blocks from ``as_of`` on that are at or above the alert threshold, flagged full from 100%."""
    threshold = params.alert_pct if threshold is None else threshold
    c = _ranked_candidates(reservas, agendas, salas, agendamentos, start, end, params, slots)
    c = c.where((F.col("data") >= F.lit(as_of)) & (F.col("pct") >= threshold))
    return _top(c, k).select(
        "rank", "reserva_id", "agenda_logica_id", "data", "slots", "used", "pct", (F.col("pct") >= 100).alias("full")
    )


# ---------------------------------------------------------------------------------------------------------
# Block <-> agenda bridge, quotas and extra slots
# ---------------------------------------------------------------------------------------------------------

_NO_ORDER = 2147483647


def block_agendas(reservas: DataFrame) -> DataFrame:
    """Bridge rows (block, agenda, quota, order), computed inside each block's row with array functions, so it
    needs no shuffle: the block's own agenda with order 1 unless a shared-agenda entry names it, plus every
    entry with an agenda. A pair listed twice keeps its lowest order (then its first listing)."""
    indexed = F.transform(
        F.coalesce(F.col("padroes"), F.array().cast("array<struct<agenda_logica_id:bigint,cota:int,ordem:int>>")),
        lambda e, i: F.struct(
            e["agenda_logica_id"].alias("a"), e["cota"].alias("c"), e["ordem"].alias("o"), i.alias("i")
        ),
    )
    entries = F.filter(indexed, lambda e: e["a"].isNotNull())

    def beaten(e):
        eo = F.coalesce(e["o"], F.lit(_NO_ORDER))
        return F.exists(
            entries,
            lambda f: (f["a"] == e["a"])
            & (
                (F.coalesce(f["o"], F.lit(_NO_ORDER)) < eo)
                | ((F.coalesce(f["o"], F.lit(_NO_ORDER)) == eo) & (f["i"] < e["i"]))
            ),
        )

    best = F.filter(entries, lambda e: ~beaten(e))
    own_listed = F.exists(entries, lambda f: f["a"] == F.col("agenda_logica_id"))
    own = F.when(
        F.col("agenda_logica_id").isNotNull() & ~own_listed,
        F.array(
            F.struct(
                F.col("agenda_logica_id").alias("a"),
                F.lit(None).cast("int").alias("c"),
                F.lit(1).alias("o"),
                F.lit(-1).alias("i"),
            )
        ),
    ).otherwise(F.array().cast("array<struct<a:bigint,c:int,o:int,i:int>>"))
    pairs = reservas.select(F.col("id").alias("reserva_id"), "data", F.explode(F.concat(own, best)).alias("p"))
    return pairs.select(
        "reserva_id",
        F.col("p.a").alias("agenda_logica_id"),
        F.col("p.c").alias("cota"),
        F.col("p.o").alias("ordem"),
        "data",
    )


def backfill_block_agendas(reservas: DataFrame) -> DataFrame:
    """Bridge table linking each block to the agendas that share it (see ``block_agendas``)."""
    return block_agendas(reservas).select("reserva_id", "agenda_logica_id", "cota", "ordem")


def block_capacity(
    reservas: DataFrame, agendas: DataFrame, vagas_extras: DataFrame, agendamentos: DataFrame
) -> DataFrame:
    """Per block and agenda: quota or agenda slots, active extra slots opened on the block or on the
    agenda-day (an extra matching both counts once), and live bookings of the agenda-day (NULL status not
    counted).

    The naive form joins extras with an OR condition, which Spark can only run as a nested loop; here it is
    two equi-joins whose union is deduplicated on (block, agenda, extra)."""
    pairs = block_agendas(reservas)
    extras = vagas_extras.where(is_("status", "ativa")).select(
        F.col("id").alias("extra_id"),
        F.col("reserva_id").alias("x_reserva"),
        F.col("agenda_logica_id").alias("x_agenda"),
        F.col("data").alias("x_data"),
        "quantidade",
    )
    keys = pairs.select("reserva_id", "agenda_logica_id", "data")
    by_block = keys.join(extras, keys.reserva_id == extras.x_reserva).select(
        "reserva_id", "agenda_logica_id", "extra_id", "quantidade"
    )
    by_day = keys.join(
        extras, (keys.agenda_logica_id == extras.x_agenda) & (keys.data == extras.x_data)
    ).select("reserva_id", "agenda_logica_id", "extra_id", "quantidade")
    extra_sum = (
        by_block.unionByName(by_day)
        .dropDuplicates(["reserva_id", "agenda_logica_id", "extra_id"])
        .groupBy("reserva_id", "agenda_logica_id")
        .agg(F.sum("quantidade").alias("extras"))
    )
    booked = (
        distinct_rows(agendamentos.select("id", "agenda_logica_id", "data", "status"), "agendamentos")
        .where(live_sql("status") & F.col("agenda_logica_id").isNotNull())
        .groupBy("agenda_logica_id", "data")
        .agg(F.count(F.lit(1)).alias("booked"))
    )
    a = agendas.select(F.col("id").alias("agenda_logica_id"), "qtd_periodo")
    return (
        pairs.join(a, "agenda_logica_id", "left")
        .join(extra_sum, ["reserva_id", "agenda_logica_id"], "left")
        .join(booked, ["agenda_logica_id", "data"], "left")
        .select(
            "reserva_id",
            "agenda_logica_id",
            "data",
            F.coalesce(F.col("cota"), F.col("qtd_periodo")).alias("base"),
            F.coalesce(F.col("extras"), F.lit(0)).cast("bigint").alias("extras"),
            F.coalesce(F.col("booked"), F.lit(0)).cast("bigint").alias("booked"),
        )
    )


def slot_availability(agendas: DataFrame, vagas_extras: DataFrame, agendamentos: DataFrame) -> DataFrame:
    """Free slots per agenda and date that occur in bookings or extras: the agenda's slots per period, plus
    active extras, minus live bookings (NULL status not counted). May be negative; unknown agendas give no
    row. Both sides are aggregated per key first and then summed, so no side is joined row by row."""
    appts = (
        distinct_rows(agendamentos.select("id", "agenda_logica_id", "data", "status"), "agendamentos")
        .where(F.col("agenda_logica_id").isNotNull() & F.col("data").isNotNull())
        .select("agenda_logica_id", "data", F.lit(0).alias("x"), F.when(live_sql("status"), F.lit(1)).otherwise(0).alias("n"))
    )
    extras = vagas_extras.where(F.col("agenda_logica_id").isNotNull() & F.col("data").isNotNull()).select(
        "agenda_logica_id",
        "data",
        F.when(is_("status", "ativa"), F.col("quantidade")).otherwise(0).alias("x"),
        F.lit(0).alias("n"),
    )
    per_day = appts.unionByName(extras).groupBy("agenda_logica_id", "data").agg(
        F.sum("x").cast("bigint").alias("extras"), F.sum("n").cast("bigint").alias("agendados")
    )
    a = agendas.select(F.col("id").alias("agenda_logica_id"), F.coalesce(F.col("qtd_periodo"), F.lit(0)).alias("vagas"))
    return per_day.join(a, "agenda_logica_id").select(
        "agenda_logica_id",
        "data",
        F.col("vagas").cast("int").alias("vagas"),
        F.coalesce(F.col("extras"), F.lit(0)).alias("extras"),
        "agendados",
        (F.col("vagas") + F.col("extras") - F.col("agendados")).cast("bigint").alias("livre"),
    )


# ---------------------------------------------------------------------------------------------------------
# Release planning
# ---------------------------------------------------------------------------------------------------------


def agendas_without_release(
    agendas: DataFrame, reservas: DataFrame, start: dt.date | None, end: dt.date | None, as_of: dt.date
) -> DataFrame:
    """Agendas not marked inactive with no released block from ``as_of`` on within the period."""
    released = reservas.where(
        in_period("data", start, end) & is_("estado", "liberado") & (F.col("data") >= F.lit(as_of))
    ).select(F.col("agenda_logica_id").alias("id"))
    return (
        agendas.where(~is_("ativo", False))
        .join(released, "id", "left_anti")
        .select(F.col("id").alias("agenda_logica_id"), "nome")
    )


def planning_gaps(reservas: DataFrame, start: dt.date | None, end: dt.date | None, as_of: dt.date) -> DataFrame:
    """Blocks awaiting release in the period, and tomorrow's open blocks that have a doctor but no room."""
    awaiting = reservas.where(in_period("data", start, end) & is_("estado", "pre_programado")).select(
        F.col("id").alias("reserva_id"), F.lit("aguardando_liberacao").alias("gap"), "data", "medico_id"
    )
    tomorrow = as_of + dt.timedelta(days=1)
    unroomed = reservas.where(
        (F.col("data") == F.lit(tomorrow))
        & ~is_("estado", "bloqueado")
        & F.col("medico_id").isNotNull()
        & F.col("sala_id").isNull()
    ).select(F.col("id").alias("reserva_id"), F.lit("sem_sala").alias("gap"), "data", "medico_id")
    return awaiting.unionByName(unroomed)


def weekly_grid(reservas: DataFrame, week_start: dt.date) -> DataFrame:
    """Monday-to-Saturday x three-shift grid of one week: 18 cells, always present, with block counts by
    release state. Blocks without one of the three shifts are in no cell."""
    week_end = week_start + dt.timedelta(days=5)
    spark = reservas.sparkSession
    cells = spark.range(1).select(
        F.explode(F.sequence(F.lit(week_start), F.lit(week_end))).alias("data")
    ).select("data", F.explode(F.array(*[F.lit(s) for s in SHIFTS])).alias("turno"))
    counts = (
        reservas.where(in_period("data", week_start, week_end) & F.col("turno").isin(*SHIFTS))
        .groupBy("data", "turno")
        .agg(
            F.count(F.lit(1)).alias("blocks"),
            count_if(is_("estado", "liberado")).alias("released"),
            count_if(is_("estado", "pre_programado")).alias("planned"),
            count_if(is_("estado", "bloqueado")).alias("blocked"),
        )
    )
    return cells.join(F.broadcast(counts), ["data", "turno"], "left").select(
        "data",
        "turno",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("blocks", "released", "planned", "blocked")],
    )


def weekly_kpis(reservas: DataFrame) -> DataFrame:
    """Per Monday-start week with a block: blocks, planned, released, blocked, distinct doctors (a missing
    doctor counts as one more value) and blocks without a room."""
    return (
        reservas.withColumn("week_start", week_monday("data"))
        .groupBy("week_start")
        .agg(
            F.count(F.lit(1)).alias("blocks"),
            count_if(is_("estado", "pre_programado")).alias("planned"),
            count_if(is_("estado", "liberado")).alias("released"),
            count_if(is_("estado", "bloqueado")).alias("blocked"),
            (
                F.count_distinct("medico_id")
                + F.max(F.when(F.col("medico_id").isNull(), F.lit(1)).otherwise(F.lit(0)))
            ).cast("bigint").alias("doctors"),
            count_if(F.col("sala_id").isNull()).alias("no_room"),
        )
    )


def doctor_double_booking(reservas: DataFrame) -> DataFrame:
    """Blocks that share date, shift and doctor with another block (blocked ones included; two missing doctors
    are the same). Groups are counted with a partial aggregate and joined back, so a crowded group never has
    to sit in one window partition."""
    b = reservas.where(F.col("turno").isin(*SHIFTS)).select(
        F.col("id").alias("reserva_id"), "data", "turno", "medico_id"
    )
    groups = (
        b.groupBy("data", "turno", "medico_id")
        .agg(F.count(F.lit(1)).alias("group_size"))
        .where(F.col("group_size") >= 2)
        .select(F.col("data").alias("g_data"), F.col("turno").alias("g_turno"), F.col("medico_id").alias("g_medico"), "group_size")
    )
    cond = (b.data == groups.g_data) & (b.turno == groups.g_turno) & b.medico_id.eqNullSafe(groups.g_medico)
    return b.join(groups, cond).select("reserva_id", "data", "turno", "medico_id", "group_size")


def room_free_intervals(salas: DataFrame, reservas: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Per active room and day: the opening hours (default 07:00-19:00) minus the intervals its open blocks
    reserve, as maximal free half-open intervals.

    Gaps and islands: blocks are clipped to the opening and ordered by start within (room, day); a gap opens
    where a block starts after the furthest end seen so far. Each room-day holds only that day's blocks."""
    from pyspark.sql import Window

    rooms = active_rooms(salas).select(
        F.col("id").alias("sala_id"),
        F.coalesce(F.col("hora_abre"), F.lit(420)).alias("abre"),
        F.coalesce(F.col("hora_fecha"), F.lit(1140)).alias("fecha"),
    )
    days = rooms.select("sala_id", "abre", "fecha", F.explode(F.sequence(F.lit(start), F.lit(end))).alias("data"))
    blocks = reservas.where(
        in_period("data", start, end)
        & ~is_("estado", "bloqueado")
        & F.col("sala_id").isNotNull()
        & (F.col("hora_ini") < F.col("hora_fim"))
    ).select("sala_id", "data", "hora_ini", "hora_fim")
    # A room-day without blocks contributes one empty marker row, so its whole opening is returned.
    j = days.join(blocks, ["sala_id", "data"], "left")
    j = j.select(
        "sala_id",
        "data",
        "abre",
        "fecha",
        F.when(F.col("hora_ini").isNotNull(), F.greatest(F.col("hora_ini"), F.col("abre"))).alias("ini"),
        F.when(F.col("hora_fim").isNotNull(), F.least(F.col("hora_fim"), F.col("fecha"))).alias("fim"),
    ).withColumn("ini", F.when(F.col("ini") < F.col("fim"), F.col("ini"))).withColumn(
        "fim", F.when(F.col("ini").isNotNull(), F.col("fim"))
    )
    w = Window.partitionBy("sala_id", "data").orderBy(F.col("ini").asc_nulls_last(), F.col("fim").asc_nulls_last())
    prev_end = F.max("fim").over(w.rowsBetween(Window.unboundedPreceding, -1))
    before = j.withColumn("cursor", F.coalesce(F.greatest(prev_end, F.col("abre")), F.col("abre")))
    gaps_before = before.where(F.col("ini").isNotNull() & (F.col("ini") > F.col("cursor"))).select(
        "sala_id", "data", F.col("cursor").alias("inicio"), F.col("ini").alias("fim")
    )
    tail = (
        j.groupBy("sala_id", "data")
        .agg(F.max("fim").alias("last_end"), F.first("abre").alias("abre"), F.first("fecha").alias("fecha"))
        .select(
            "sala_id",
            "data",
            F.coalesce(F.greatest(F.col("last_end"), F.col("abre")), F.col("abre")).alias("inicio"),
            F.col("fecha").alias("fim"),
        )
        .where(F.col("inicio") < F.col("fim"))
    )
    return gaps_before.unionByName(tail).select(
        "sala_id", "data", F.col("inicio").cast("int"), F.col("fim").cast("int")
    )


def weekly_demand_by_agenda(
    reservas: DataFrame, agendas: DataFrame, salas: DataFrame, agendamentos: DataFrame,
    params: CapacityParams = DEFAULT_CAPACITY,
) -> DataFrame:
    """Live bookings per agenda and Monday-start week against the slots of its released blocks, to plan
    which agendas need more releases."""
    slots = block_slots(reservas, agendas, salas, params=params).where(is_("estado", "liberado"))
    supply = slots.select("agenda_logica_id", week_monday("data").alias("week_start"), F.col("slots").alias("s"), F.lit(0).alias("b"))
    demand = live_appointments(agendamentos, None, None, "agenda_logica_id").select(
        "agenda_logica_id", week_monday("data").alias("week_start"), F.lit(0).alias("s"), F.lit(1).alias("b")
    )
    t = supply.unionByName(demand).groupBy("agenda_logica_id", "week_start").agg(
        F.sum("s").cast("bigint").alias("released_slots"), F.sum("b").cast("bigint").alias("booked")
    )
    return t.select("agenda_logica_id", "week_start", "released_slots", "booked", pct("booked", "released_slots").alias("pct"))


def expand_recurrence(templates: DataFrame, weeks_col: str = "semanas") -> DataFrame:
    """Expand weekly block templates into one block per week for ``max(1, n)`` weeks. Each copy keeps the
    template's doctor, room, agenda and times; it is released when the template asks for release, else
    planned, and marked overtime when the recurrence is 'extra'. Ids derive from the template id and week, so
    a rerun produces the same rows."""
    n = F.greatest(F.coalesce(F.col(weeks_col), F.lit(1)), F.lit(1))
    t = templates.withColumn("semana", F.explode(F.sequence(F.lit(0), n - 1)))
    estado = F.when(is_("liberar", True), F.lit("liberado")).otherwise(F.lit("pre_programado"))
    return t.select(
        F.xxhash64(F.col("id"), F.col("semana")).alias("id"),
        F.col("id").alias("serie_id"),
        "semana",
        F.date_add(F.col("data"), F.col("semana") * 7).alias("data"),
        "hora_ini",
        "hora_fim",
        "medico_id",
        "sala_id",
        "agenda_logica_id",
        "turno",
        estado.alias("estado"),
        is_("recorrencia", "extra").alias("hora_extra"),
    )


# ---------------------------------------------------------------------------------------------------------
# Jobs over a folder of tables, with the clinic's default parameters
# ---------------------------------------------------------------------------------------------------------


def run_block_slots(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return block_slots(t.reservas, t.agendas_logicas, t.salas, HORIZON_START, HORIZON_END)


def run_installed_capacity(spark: SparkSession, base_dir: str) -> DataFrame:
    return installed_capacity(Tables(spark, base_dir).salas, HORIZON_START, HORIZON_END)


def run_capacity_funnel(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return capacity_funnel(t.salas, t.reservas, t.agendas_logicas, t.agendamentos, HORIZON_START, HORIZON_END)


def run_capacity_by_type(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return capacity_by_type(t.reservas, t.agendas_logicas, t.salas, t.agendamentos, HORIZON_START, HORIZON_END)


def run_capacity_by_room(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return capacity_by_room(t.salas, t.reservas, t.agendas_logicas, t.agendamentos, HORIZON_START, HORIZON_END)


def run_occupancy_ranking(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return occupancy_ranking(t.reservas, t.agendas_logicas, t.salas, t.agendamentos, HORIZON_START, HORIZON_END)


def run_occupancy_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return occupancy_alerts(
        t.reservas, t.agendas_logicas, t.salas, t.agendamentos, HORIZON_START, HORIZON_END, DEFAULT_AS_OF_DATE
    )


def run_block_capacity(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return block_capacity(t.reservas, t.agendas_logicas, t.vagas_extras, t.agendamentos)


def run_slot_availability(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return slot_availability(t.agendas_logicas, t.vagas_extras, t.agendamentos)


def run_agendas_without_release(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return agendas_without_release(t.agendas_logicas, t.reservas, HORIZON_START, HORIZON_END, DEFAULT_AS_OF_DATE)


def run_planning_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    return planning_gaps(Tables(spark, base_dir).reservas, HORIZON_START, HORIZON_END, DEFAULT_AS_OF_DATE)


GRID_WEEK = DEFAULT_AS_OF_DATE - dt.timedelta(days=DEFAULT_AS_OF_DATE.weekday())


def run_weekly_grid(spark: SparkSession, base_dir: str) -> DataFrame:
    return weekly_grid(Tables(spark, base_dir).reservas, GRID_WEEK)


def run_weekly_kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    return weekly_kpis(Tables(spark, base_dir).reservas)


def run_doctor_double_booking(spark: SparkSession, base_dir: str) -> DataFrame:
    return doctor_double_booking(Tables(spark, base_dir).reservas)


# Opening hours assumed for a room whose hours are not set, as minutes of the day (07:00 to 19:00).
DEFAULT_OPEN_MIN = 7 * 60
DEFAULT_CLOSE_MIN = 19 * 60


def exam_room_load(salas: DataFrame, agendamentos: DataFrame, start: dt.date, end: dt.date,
                   params: CapacityParams = DEFAULT_CAPACITY) -> DataFrame:
    """Minutes of exams booked per active room and day against the minutes it is open, to size technician
    shifts. Live exam and biometry bookings with a room and a time count ``exam_min`` minutes each; a room
    is open from its opening to its closing time (07:00 to 19:00 when not set) times its simultaneous
    capacity. Bookings are counted per room and day before meeting the fixed-size room registry."""
    a = distinct_rows(agendamentos.select("id", "tipo", "status", "sala_id", "data", "hora"), "agendamentos").where(
        F.col("tipo").isin("exame", "bio") & live_js() & F.col("sala_id").isNotNull() & F.col("hora").isNotNull()
        & in_period("data", start, end))
    per_day = a.groupBy("sala_id", "data").agg(F.count(F.lit(1)).alias("exames"))
    open_min = F.greatest(F.coalesce("hora_fecha", F.lit(DEFAULT_CLOSE_MIN)) - F.coalesce("hora_abre", F.lit(DEFAULT_OPEN_MIN)), F.lit(0))
    rooms = active_rooms(salas).select(F.col("id").alias("sala_id"), "nome", (open_min * F.col("cap")).alias("minutos_abertos"))
    j = per_day.join(F.broadcast(rooms), "sala_id")
    booked = F.col("exames") * params.exam_min
    return j.select("sala_id", "nome", "data", "exames", booked.alias("minutos_reservados"), "minutos_abertos",
                    pct(booked, F.col("minutos_abertos")).alias("ocupacao"))


def run_exam_room_load(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return exam_room_load(t.salas, t.agendamentos, HORIZON_START, HORIZON_END)


def run_room_free_intervals(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return room_free_intervals(t.salas, t.reservas, HORIZON_START, HORIZON_END)


def run_backfill_block_agendas(spark: SparkSession, base_dir: str) -> DataFrame:
    return backfill_block_agendas(Tables(spark, base_dir).reservas)


def run_weekly_demand_by_agenda(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return weekly_demand_by_agenda(t.reservas, t.agendas_logicas, t.salas, t.agendamentos)


def run_expand_recurrence(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weekly series in the blocks table: each series' earliest block is its template, expanded over the
    number of weeks the series spans, released when the template was."""
    r = Tables(spark, base_dir).reservas.where(is_("recorrencia", "semanal") & F.col("serie_id").isNotNull())
    series = r.groupBy("serie_id").agg(
        F.min_by(F.struct("id", "data", "hora_ini", "hora_fim", "medico_id", "sala_id", "agenda_logica_id", "turno", "recorrencia", "estado"), "data").alias("t"),
        (F.floor(F.datediff(F.max("data"), F.min("data")) / 7) + 1).cast("int").alias("semanas"),
    )
    templates = series.select("t.*", "semanas").withColumn("liberar", is_("estado", "liberado"))
    return expand_recurrence(templates)


# ---------------------------------------------------------------------------------------------------------
# Reference SQL (DuckDB) for the operators above, with the same default parameters as the jobs
# ---------------------------------------------------------------------------------------------------------

_S, _E, _T = sql_date(HORIZON_START), sql_date(HORIZON_END), sql_date(DEFAULT_AS_OF_DATE)


def block_slots_cte(start: str | None = _S, end: str | None = _E) -> str:
    period = f"WHERE r.data BETWEEN {start} AND {end}" if start else ""
    return f"""
bs AS (
  SELECT reserva_id, agenda_logica_id, sala_id, data, estado, CAST(dur AS INTEGER) AS dur,
    CAST(greatest(1, CASE
      WHEN coalesce(qtd_periodo, 0) <> 0 THEN floor(qtd_periodo * dur / 240.0 + 0.5)
      WHEN coalesce(tempo_atendimento_min, 0) <> 0 THEN floor(dur / tempo_atendimento_min)
      WHEN s_tipo = 'cc' THEN floor(6 * dur / 240.0 + 0.5)
      WHEN s_tipo = 'exames' THEN floor(dur / 15) * cap
      WHEN s_tipo IN ('consultora', 'gerais') THEN floor(8 * dur / 240.0 + 0.5)
      ELSE floor(dur / 15) END) AS INTEGER) AS slots,
    coalesce(a_tipo, CASE WHEN turno = 'cirurgico' OR s_tipo = 'cc' THEN 'cirurgia'
      WHEN s_tipo = 'exames' THEN 'exame_medico' ELSE 'consulta' END) AS care_type
  FROM (
    SELECT r.id AS reserva_id, r.agenda_logica_id, r.sala_id, r.data, r.estado, r.turno,
      CASE WHEN r.hora_ini IS NOT NULL AND r.hora_fim IS NOT NULL AND r.hora_fim > r.hora_ini
        THEN r.hora_fim - r.hora_ini ELSE 240 END AS dur,
      a.qtd_periodo, a.tempo_atendimento_min, a.tipo AS a_tipo, s.tipo AS s_tipo, s.cap
    FROM reservas r
    LEFT JOIN agendas_logicas a ON a.id = r.agenda_logica_id
    LEFT JOIN (SELECT id, tipo, CASE WHEN coalesce(capacidade_simultanea, 0) = 0 THEN 1
                 ELSE capacidade_simultanea END AS cap
               FROM salas WHERE ativo IS NOT FALSE) s ON s.id = r.sala_id
    {period}
  ) x
)"""


def _pct_sql(a: str, b: str) -> str:
    return f"CAST(CASE WHEN ({b}) > 0 THEN floor(CAST({a} AS DOUBLE) / ({b}) * 100 + 0.5) ELSE 0 END AS INTEGER)"


def _working_days_sql(start: str, end: str) -> str:
    return f"""(SELECT count(*) FROM range({start}, {end} + INTERVAL 1 DAY, INTERVAL 1 DAY) t(d)
              WHERE isodow(d) <= 5)"""


def installed_cte(start: str = _S, end: str = _E) -> str:
    return f"""
inst AS (
  SELECT id AS sala_id, tipo,
    CAST(CASE WHEN tipo = 'cc' THEN 6 WHEN tipo = 'exames' THEN 16 * cap
         WHEN tipo IN ('consultora', 'gerais') THEN 8 ELSE 16 * cap END AS INTEGER) AS slots_per_shift,
    CAST({_working_days_sql(start, end)} AS INTEGER) AS working_days
  FROM (SELECT *, CASE WHEN coalesce(capacidade_simultanea, 0) = 0 THEN 1 ELSE capacidade_simultanea END AS cap
        FROM salas WHERE ativo IS NOT FALSE) s
)"""


def live_cte(start: str = _S, end: str = _E) -> str:
    return f"""
live AS (
  SELECT * FROM (SELECT DISTINCT * FROM agendamentos WHERE data BETWEEN {start} AND {end})
  WHERE status IS DISTINCT FROM 'cancelado'
)"""


INSTALLED_CTE = installed_cte()
LIVE_CTE = live_cte()

BLOCK_SLOTS_SQL = f"WITH {block_slots_cte()} SELECT * FROM bs"

INSTALLED_CAPACITY_SQL = f"""WITH {INSTALLED_CTE}
SELECT sala_id, tipo, slots_per_shift, working_days,
  CAST(slots_per_shift AS BIGINT) * 2 * working_days AS installed FROM inst"""

def capacity_funnel_sql(start: str = _S, end: str = _E) -> str:
    return f"""WITH {block_slots_cte(start, end)}, {installed_cte(start, end)}, {live_cte(start, end)},
t AS (
  SELECT
    (SELECT coalesce(sum(CAST(slots_per_shift AS BIGINT) * 2 * working_days), 0) FROM inst) AS installed,
    (SELECT coalesce(sum(slots), 0) FROM bs WHERE estado <> 'bloqueado') AS open_slots,
    (SELECT coalesce(sum(slots), 0) FROM bs WHERE estado = 'liberado') AS released_slots,
    (SELECT count(*) FROM live) AS booked
)
SELECT CAST(installed AS BIGINT) installed, CAST(open_slots AS BIGINT) open_slots,
  CAST(released_slots AS BIGINT) released_slots, CAST(booked AS BIGINT) booked,
  {_pct_sql('open_slots', 'installed')} AS open_pct,
  {_pct_sql('released_slots', 'open_slots')} AS released_pct,
  {_pct_sql('booked', 'released_slots')} AS booked_pct,
  CAST(greatest(released_slots - booked, 0) AS BIGINT) AS free_slots,
  CAST(greatest(installed - open_slots, 0) AS BIGINT) AS idle_slots
FROM t"""


CAPACITY_FUNNEL_SQL = capacity_funnel_sql()

CAPACITY_BY_TYPE_SQL = f"""WITH {block_slots_cte()}, {LIVE_CTE},
ob AS (SELECT * FROM bs WHERE estado <> 'bloqueado'),
bt AS (SELECT agenda_logica_id, data, arg_min(care_type, reserva_id) AS block_type
       FROM ob WHERE agenda_logica_id IS NOT NULL GROUP BY ALL),
typed AS (
  SELECT coalesce(bt.block_type, CASE WHEN l.tipo = 'exame' THEN 'exame_medico' ELSE coalesce(l.tipo, 'consulta') END) AS care_type,
    l.status, l.encaixe
  FROM live l LEFT JOIN bt ON bt.agenda_logica_id = l.agenda_logica_id AND bt.data = l.data
),
u AS (
  SELECT care_type, slots AS o, CASE WHEN estado = 'liberado' THEN slots END AS r, 0 AS b, 0 AS n, 0 AS e FROM ob
  UNION ALL
  SELECT care_type, NULL, NULL, 1, CASE WHEN status = 'faltou' THEN 1 ELSE 0 END,
    CASE WHEN encaixe THEN 1 ELSE 0 END FROM typed
),
g AS (SELECT care_type, coalesce(sum(o), 0) AS open_slots, coalesce(sum(r), 0) AS released_slots, sum(b) AS booked,
        sum(n) AS no_shows, sum(e) AS overbooked FROM u GROUP BY care_type)
SELECT care_type, CAST(open_slots AS BIGINT) open_slots, CAST(released_slots AS BIGINT) released_slots,
  CAST(booked AS BIGINT) booked, CAST(no_shows AS BIGINT) no_shows, CAST(overbooked AS BIGINT) overbooked,
  CAST(greatest(released_slots - booked, 0) AS BIGINT) free_slots, {_pct_sql('booked', 'released_slots')} AS occupancy_pct
FROM g"""

CAPACITY_BY_ROOM_SQL = f"""WITH {block_slots_cte()}, {INSTALLED_CTE}, {LIVE_CTE},
sup AS (SELECT sala_id, count(*) AS ob, sum(slots) AS o, sum(CASE WHEN estado = 'liberado' THEN slots ELSE 0 END) AS r
        FROM bs WHERE estado <> 'bloqueado' GROUP BY sala_id),
bk AS (SELECT sala_id, count(*) AS b FROM live GROUP BY sala_id)
SELECT i.sala_id, s.nome, CAST(coalesce(sup.ob, 0) AS BIGINT) open_blocks,
  CAST(i.slots_per_shift AS BIGINT) * 2 * i.working_days AS installed,
  CAST(coalesce(sup.o, 0) AS BIGINT) open_slots, CAST(coalesce(sup.r, 0) AS BIGINT) released_slots,
  CAST(coalesce(bk.b, 0) AS BIGINT) booked,
  CASE WHEN coalesce(sup.r, 0) = 0 THEN NULL ELSE {_pct_sql('coalesce(bk.b, 0)', 'coalesce(sup.r, 0)')} END AS use_pct
FROM inst i JOIN salas s ON s.id = i.sala_id
LEFT JOIN sup ON sup.sala_id = i.sala_id LEFT JOIN bk ON bk.sala_id = i.sala_id"""

_CANDIDATES_CTE = f"""{block_slots_cte()}, {LIVE_CTE},
used AS (SELECT agenda_logica_id, data, count(*) AS used FROM live GROUP BY ALL),
cand AS (
  SELECT b.reserva_id, b.agenda_logica_id, b.data, b.slots, CAST(coalesce(u.used, 0) AS BIGINT) AS used,
    CAST(greatest(b.slots - coalesce(u.used, 0), 0) AS BIGINT) AS free,
    {_pct_sql('coalesce(u.used, 0)', 'b.slots')} AS pct
  FROM bs b LEFT JOIN used u ON u.agenda_logica_id = b.agenda_logica_id AND u.data = b.data
  WHERE b.estado = 'liberado' AND b.agenda_logica_id IS NOT NULL
)"""

OCCUPANCY_RANKING_SQL = f"""WITH {_CANDIDATES_CTE}
SELECT CAST(row_number() OVER (ORDER BY pct DESC, reserva_id) AS INTEGER) AS rank,
  reserva_id, agenda_logica_id, data, slots, used, free, pct
FROM cand ORDER BY pct DESC, reserva_id LIMIT 40"""

OCCUPANCY_ALERTS_SQL = f"""WITH {_CANDIDATES_CTE}
SELECT CAST(row_number() OVER (ORDER BY pct DESC, reserva_id) AS INTEGER) AS rank,
  reserva_id, agenda_logica_id, data, slots, used, pct, pct >= 100 AS "full"
FROM cand WHERE data >= {_T} AND pct >= 80 ORDER BY pct DESC, reserva_id LIMIT 12"""

PAIRS_CTE = """
ent AS (
  SELECT r.id AS reserva_id, r.data, e.p.agenda_logica_id AS agenda_logica_id, e.p.cota AS cota, e.p.ordem AS ordem, e.i
  FROM reservas r, (SELECT unnest(r.padroes) AS p, generate_subscripts(r.padroes, 1) AS i) e
  WHERE e.p.agenda_logica_id IS NOT NULL
),
best AS (
  SELECT reserva_id, data, agenda_logica_id, cota, ordem FROM (
    SELECT *, row_number() OVER (PARTITION BY reserva_id, agenda_logica_id
                                 ORDER BY coalesce(ordem, 2147483647), i) AS rn FROM ent) WHERE rn = 1
),
pairs AS (
  SELECT * FROM best
  UNION ALL
  SELECT r.id, r.data, r.agenda_logica_id, NULL::INTEGER, 1 FROM reservas r
  WHERE r.agenda_logica_id IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM ent WHERE ent.reserva_id = r.id AND ent.agenda_logica_id = r.agenda_logica_id)
)"""

BACKFILL_BLOCK_AGENDAS_SQL = f"WITH {PAIRS_CTE} SELECT reserva_id, agenda_logica_id, cota, ordem FROM pairs"

BLOCK_CAPACITY_SQL = f"""WITH {PAIRS_CTE},
x AS (SELECT * FROM vagas_extras WHERE status = 'ativa'),
m AS (
  SELECT DISTINCT p.reserva_id, p.agenda_logica_id, x.id AS extra_id, x.quantidade
  FROM pairs p JOIN x ON x.reserva_id = p.reserva_id OR (x.agenda_logica_id = p.agenda_logica_id AND x.data = p.data)
),
ex AS (SELECT reserva_id, agenda_logica_id, sum(quantidade) AS extras FROM m GROUP BY ALL),
bk AS (SELECT agenda_logica_id, data, count(*) AS booked FROM (SELECT DISTINCT * FROM agendamentos)
       WHERE status <> 'cancelado' GROUP BY ALL)
SELECT p.reserva_id, p.agenda_logica_id, p.data, coalesce(p.cota, a.qtd_periodo) AS base,
  CAST(coalesce(ex.extras, 0) AS BIGINT) AS extras, CAST(coalesce(bk.booked, 0) AS BIGINT) AS booked
FROM pairs p LEFT JOIN agendas_logicas a ON a.id = p.agenda_logica_id
LEFT JOIN ex ON ex.reserva_id = p.reserva_id AND ex.agenda_logica_id = p.agenda_logica_id
LEFT JOIN bk ON bk.agenda_logica_id = p.agenda_logica_id AND bk.data = p.data"""

SLOT_AVAILABILITY_SQL = """WITH ag AS (SELECT DISTINCT * FROM agendamentos),
keys AS (SELECT agenda_logica_id, data FROM ag WHERE agenda_logica_id IS NOT NULL AND data IS NOT NULL
         UNION SELECT agenda_logica_id, data FROM vagas_extras WHERE agenda_logica_id IS NOT NULL AND data IS NOT NULL),
ex AS (SELECT agenda_logica_id, data, sum(quantidade) AS extras FROM vagas_extras WHERE status = 'ativa' GROUP BY ALL),
bk AS (SELECT agenda_logica_id, data, count(*) AS n FROM ag WHERE status <> 'cancelado' GROUP BY ALL)
SELECT k.agenda_logica_id, k.data, CAST(coalesce(a.qtd_periodo, 0) AS INTEGER) AS vagas,
  CAST(coalesce(ex.extras, 0) AS BIGINT) AS extras, CAST(coalesce(bk.n, 0) AS BIGINT) AS agendados,
  CAST(coalesce(a.qtd_periodo, 0) + coalesce(ex.extras, 0) - coalesce(bk.n, 0) AS BIGINT) AS livre
FROM keys k JOIN agendas_logicas a ON a.id = k.agenda_logica_id
LEFT JOIN ex ON ex.agenda_logica_id = k.agenda_logica_id AND ex.data = k.data
LEFT JOIN bk ON bk.agenda_logica_id = k.agenda_logica_id AND bk.data = k.data"""

AGENDAS_WITHOUT_RELEASE_SQL = f"""SELECT a.id AS agenda_logica_id, a.nome FROM agendas_logicas a
WHERE a.ativo IS NOT FALSE AND NOT EXISTS (
  SELECT 1 FROM reservas r WHERE r.agenda_logica_id = a.id AND r.estado = 'liberado'
    AND r.data BETWEEN {_S} AND {_E} AND r.data >= {_T})"""

PLANNING_GAPS_SQL = f"""SELECT id AS reserva_id, 'aguardando_liberacao' AS gap, data, medico_id FROM reservas
WHERE data BETWEEN {_S} AND {_E} AND estado = 'pre_programado'
UNION ALL
SELECT id, 'sem_sala', data, medico_id FROM reservas
WHERE data = {_T} + INTERVAL 1 DAY AND estado <> 'bloqueado' AND medico_id IS NOT NULL AND sala_id IS NULL"""

WEEKLY_GRID_SQL = f"""WITH cells AS (
  SELECT CAST(d AS DATE) AS data, t AS turno
  FROM range({sql_date(GRID_WEEK)}, {sql_date(GRID_WEEK)} + INTERVAL 6 DAY, INTERVAL 1 DAY) r(d),
       (VALUES ('manha'), ('tarde'), ('cirurgico')) s(t))
SELECT c.data, c.turno, count(r.id) AS blocks,
  count(CASE WHEN r.estado = 'liberado' THEN 1 END) AS released,
  count(CASE WHEN r.estado = 'pre_programado' THEN 1 END) AS planned,
  count(CASE WHEN r.estado = 'bloqueado' THEN 1 END) AS blocked
FROM cells c LEFT JOIN reservas r ON r.data = c.data AND r.turno = c.turno
GROUP BY c.data, c.turno"""

WEEKLY_KPIS_SQL = """SELECT CAST(date_trunc('week', data) AS DATE) AS week_start, count(*) AS blocks,
  count(CASE WHEN estado = 'pre_programado' THEN 1 END) AS planned,
  count(CASE WHEN estado = 'liberado' THEN 1 END) AS released,
  count(CASE WHEN estado = 'bloqueado' THEN 1 END) AS blocked,
  CAST(count(DISTINCT medico_id) + max(CASE WHEN medico_id IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS doctors,
  count(CASE WHEN sala_id IS NULL THEN 1 END) AS no_room
FROM reservas GROUP BY 1"""

DOCTOR_DOUBLE_BOOKING_SQL = """SELECT reserva_id, data, turno, medico_id, group_size FROM (
  SELECT id AS reserva_id, data, turno, medico_id, count(*) OVER (PARTITION BY data, turno, medico_id) AS group_size
  FROM reservas WHERE turno IN ('manha', 'tarde', 'cirurgico')) WHERE group_size >= 2"""

ROOM_FREE_INTERVALS_SQL = f"""WITH rooms AS (
  SELECT id AS sala_id, coalesce(hora_abre, 420) AS abre, coalesce(hora_fecha, 1140) AS fecha
  FROM salas WHERE ativo IS NOT FALSE),
days AS (SELECT sala_id, abre, fecha, CAST(d AS DATE) AS data FROM rooms,
         range({_S}, {_E} + INTERVAL 1 DAY, INTERVAL 1 DAY) t(d)),
b AS (
  SELECT d.sala_id, d.data, d.abre, d.fecha, greatest(r.hora_ini, d.abre) AS ini, least(r.hora_fim, d.fecha) AS fim
  FROM days d JOIN reservas r ON r.sala_id = d.sala_id AND r.data = d.data
  WHERE r.estado <> 'bloqueado' AND r.hora_ini < r.hora_fim),
bv AS (SELECT * FROM b WHERE ini < fim),
ord AS (SELECT *, max(fim) OVER (PARTITION BY sala_id, data ORDER BY ini, fim
          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_end FROM bv),
gaps AS (SELECT sala_id, data, greatest(coalesce(prev_end, abre), abre) AS inicio, ini AS fim FROM ord
         WHERE ini > greatest(coalesce(prev_end, abre), abre)),
tail AS (SELECT d.sala_id, d.data, greatest(coalesce(max(bv.fim), d.abre), d.abre) AS inicio, d.fecha AS fim
         FROM days d LEFT JOIN bv ON bv.sala_id = d.sala_id AND bv.data = d.data
         GROUP BY d.sala_id, d.data, d.abre, d.fecha)
SELECT sala_id, data, CAST(inicio AS INTEGER) inicio, CAST(fim AS INTEGER) fim FROM gaps
UNION ALL
SELECT sala_id, data, CAST(inicio AS INTEGER), CAST(fim AS INTEGER) FROM tail WHERE inicio < fim"""

WEEKLY_DEMAND_BY_AGENDA_SQL = f"""WITH {block_slots_cte(None, None)},
u AS (
  SELECT agenda_logica_id, CAST(date_trunc('week', data) AS DATE) AS week_start, slots AS s, 0 AS b
  FROM bs WHERE estado = 'liberado'
  UNION ALL
  SELECT agenda_logica_id, CAST(date_trunc('week', data) AS DATE), 0, 1
  FROM (SELECT DISTINCT * FROM agendamentos) WHERE status IS DISTINCT FROM 'cancelado'),
g AS (SELECT agenda_logica_id, week_start, sum(s) AS released_slots, sum(b) AS booked FROM u GROUP BY ALL)
SELECT agenda_logica_id, week_start, CAST(released_slots AS BIGINT) released_slots, CAST(booked AS BIGINT) booked,
  {_pct_sql('booked', 'released_slots')} AS pct FROM g"""


EXAM_ROOM_LOAD_SQL = f"""WITH a AS (SELECT DISTINCT id, tipo, status, sala_id, data, hora FROM agendamentos),
e AS (SELECT sala_id, data, count(*) AS exames FROM a
      WHERE tipo IN ('exame', 'bio') AND status IS DISTINCT FROM 'cancelado' AND sala_id IS NOT NULL AND hora IS NOT NULL
        AND data BETWEEN {_S} AND {_E} GROUP BY sala_id, data),
r AS (SELECT id, nome, greatest(coalesce(hora_fecha, {DEFAULT_CLOSE_MIN}) - coalesce(hora_abre, {DEFAULT_OPEN_MIN}), 0)
        * CASE WHEN coalesce(capacidade_simultanea, 0) = 0 THEN 1 ELSE capacidade_simultanea END AS minutos_abertos
      FROM salas WHERE ativo IS DISTINCT FROM false)
SELECT e.sala_id, r.nome, e.data, e.exames, e.exames * {DEFAULT_CAPACITY.exam_min} AS minutos_reservados, r.minutos_abertos,
  {_pct_sql(f'e.exames * {DEFAULT_CAPACITY.exam_min}', 'r.minutos_abertos')} AS ocupacao
FROM e JOIN r ON r.id = e.sala_id"""
