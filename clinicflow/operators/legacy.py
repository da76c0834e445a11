"""The legacy schedule export: one table holding both capacity rows (no patient) and bookings, with
wall-clock timestamps. These jobs profile it, reconcile it with the new system, and mirror it daily.

Timestamps of the export carry no zone (``TIMESTAMP_NTZ``), so every bound is a zone-free literal and no
result depends on the session time zone. Exact copies share the legacy id and are dropped on it.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clinicflow.functions.exprs import in_period, sql_date
from clinicflow.params import DEFAULT_AS_OF, HORIZON_END, HORIZON_START
from clinicflow.session import output_dir
from clinicflow.sources.tables import Tables, distinct_rows, write_table


def months_back(t: dt.datetime, months: int) -> dt.datetime:
    """The same wall-clock instant ``months`` calendar months earlier, clamped to the month's last day."""
    y, m = divmod(t.year * 12 + (t.month - 1) - months, 12)
    m += 1
    last = (dt.date(y + (m == 12), m % 12 + 1, 1) - dt.timedelta(days=1)).day
    return t.replace(year=y, month=m, day=min(t.day, last))


def wall_clock(t: dt.datetime) -> Column:
    return F.lit(t.isoformat(sep=" ")).cast("timestamp_ntz")


def legacy_rows(legado: DataFrame, since: dt.datetime | None = None) -> DataFrame:
    """Distinct legacy rows, optionally from a wall-clock instant on (no upper bound)."""
    if since is not None:
        legado = legado.where(F.col("dt_agenda") >= wall_clock(since))
    return distinct_rows(legado, "agenda_legado")


def minute_of_day(c: str | Column) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return (F.hour(c) * 60 + F.minute(c)).cast("int")


def legacy_weekly_pattern(legado: DataFrame, medicos: DataFrame, as_of: dt.datetime) -> DataFrame:
    """By doctor, agenda, weekday (1 = Sunday) and half-day over the last 12 months: rows, first and last
    minute of day, and mean capacity."""
    r = legacy_rows(legado.select("id", "id_medico", "atendimento", "dt_agenda", "atendimentos_permitidos"), months_back(as_of, 12))
    g = (
        r.select(
            "id_medico",
            "atendimento",
            F.dayofweek("dt_agenda").alias("dia_semana"),
            F.when(F.hour("dt_agenda") < 12, F.lit("manha")).otherwise(F.lit("tarde")).alias("periodo"),
            minute_of_day("dt_agenda").alias("m"),
            "atendimentos_permitidos",
        )
        .groupBy("id_medico", "atendimento", "dia_semana", "periodo")
        .agg(
            F.count(F.lit(1)).alias("linhas"),
            F.min("m").alias("primeiro"),
            F.max("m").alias("ultimo"),
            F.avg("atendimentos_permitidos").alias("capacidade_media"),
        )
    )
    names = medicos.select(F.col("id").alias("id_medico"), F.col("nome").alias("medico_nome"))
    return g.join(names, "id_medico", "left").select(
        "id_medico", "medico_nome", "atendimento", "dia_semana", "periodo", "linhas", "primeiro", "ultimo", "capacidade_media"
    )


def legacy_daily_occupancy(legado: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Per day, doctor and agenda over the last 12 months: maximum capacity against rows holding a patient."""
    r = legacy_rows(legado.select("id", "id_medico", "id_paciente", "atendimento", "dt_agenda", "atendimentos_permitidos"), months_back(as_of, 12))
    return r.groupBy(F.to_date("dt_agenda").alias("data"), "id_medico", "atendimento").agg(
        F.max("atendimentos_permitidos").alias("capacidade"), F.count("id_paciente").alias("ocupados")
    )


def legacy_lead_time(legado: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Per doctor and agenda, for bookings of the last 12 months: rows, mean days from booking to visit, and
    same-day bookings."""
    r = legacy_rows(legado.select("id", "id_medico", "id_paciente", "atendimento", "dt_agenda", "dt_cadastro"), months_back(as_of, 12))
    r = r.where(F.col("id_paciente").isNotNull())
    lead = F.datediff(F.to_date("dt_agenda"), F.to_date("dt_cadastro"))
    return r.groupBy("id_medico", "atendimento").agg(
        F.count(F.lit(1)).alias("linhas"),
        F.avg(lead).cast("double").alias("antecedencia_media"),
        F.count(F.when(lead == 0, F.lit(1))).alias("mesmo_dia"),
    )


def legacy_stairs_demand(legado: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Rows of the last six months by agenda and raw stairs flag (NULL, empty, 'S', 's', 'N' apart), block
    rows included."""
    r = legacy_rows(legado.select("id", "atendimento", "escada", "dt_agenda"), months_back(as_of, 6))
    return r.groupBy("atendimento", "escada").agg(F.count(F.lit(1)).alias("linhas"))


def profile_legacy_codes(legado: DataFrame) -> DataFrame:
    """Row count and maximum capacity per numeric type and status code."""
    r = legacy_rows(legado.select("id", "tipo", "status", "atendimentos_permitidos"))
    return r.groupBy("tipo", "status").agg(
        F.count(F.lit(1)).alias("linhas"), F.max("atendimentos_permitidos").alias("capacidade_max")
    )


def detect_extra_slots(legado: DataFrame) -> DataFrame:
    """Agenda-days (doctor, agenda, date) whose capacity varies within the day are taken as extra slots;
    counted per month with the bookings on those days."""
    r = legacy_rows(legado.select("id", "id_medico", "atendimento", "dt_agenda", "atendimentos_permitidos", "id_paciente"))
    days = (
        r.groupBy("id_medico", "atendimento", F.to_date("dt_agenda").alias("d"))
        .agg(
            F.min("atendimentos_permitidos").alias("lo"),
            F.max("atendimentos_permitidos").alias("hi"),
            F.count("id_paciente").alias("booked"),
        )
        .where(F.col("lo") != F.col("hi"))
    )
    return days.groupBy(F.trunc("d", "month").alias("mes")).agg(
        F.count(F.lit(1)).alias("dias"), F.sum("booked").cast("bigint").alias("agendados")
    )


def reconcile_counts(legado: DataFrame, agendamentos: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Appointment counts per day and doctor in the legacy schedule (rows with a patient) and in the new
    system (all appointments), with the difference. Both sides are counted and then summed on the key, a
    null-safe outer comparison without a join."""
    old = (
        legacy_rows(legado.select("id", "id_paciente", "id_medico", "dt_agenda"))
        .where(F.col("id_paciente").isNotNull())
        .select(F.to_date("dt_agenda").alias("data"), F.col("id_medico").alias("medico_id"), F.lit(1).alias("l"), F.lit(0).alias("n"))
        .where(in_period("data", start, end))
    )
    new = distinct_rows(
        agendamentos.where(in_period("data", start, end)).select("id", "data", "medico_id"), "agendamentos"
    ).select("data", "medico_id", F.lit(0).alias("l"), F.lit(1).alias("n"))
    g = old.unionByName(new).groupBy("data", "medico_id").agg(
        F.sum("l").cast("bigint").alias("legado"), F.sum("n").cast("bigint").alias("novo")
    )
    return g.withColumn("diferenca", F.col("novo") - F.col("legado"))


def legacy_mirror(legado: DataFrame, as_of: dt.datetime) -> DataFrame:
    """One row per legacy id, split into capacity rows ('bloco', no patient) and appointments with a derived
    status: attended when an entry time is set, scheduled when in the future, else a no-show marked as of
    uncertain origin. Source ids are kept."""
    r = legacy_rows(legado)
    booking = F.col("id_paciente").isNotNull()
    status = F.when(
        booking,
        F.when(F.col("dt_entrada").isNotNull(), F.lit("compareceu"))
        .when(F.col("dt_agenda") >= wall_clock(as_of), F.lit("agendado"))
        .otherwise(F.lit("faltou")),
    )
    return r.select(
        F.col("id").alias("legacy_id"),
        F.when(booking, F.lit("agendamento")).otherwise(F.lit("bloco")).alias("kind"),
        F.col("id_medico").alias("medico_id"),
        F.col("id_paciente").alias("paciente_id"),
        F.col("id_convenio").alias("convenio_id"),
        F.to_date("dt_agenda").alias("data"),
        minute_of_day("dt_agenda").alias("hora"),
        status.alias("status"),
        F.coalesce(status == "faltou", F.lit(False)).alias("origem_incerta"),
    )


def legacy_registries(legado: DataFrame) -> dict[str, DataFrame]:
    """The patients, doctors and insurers that the legacy schedule names. A patient has the name of the latest booking."""
    patients = legado.where(F.col("id_paciente").isNotNull()).groupBy(F.col("id_paciente").alias("id"))
    return {"pacientes": patients.agg(F.max_by("nome", F.struct("dt_agenda", "id")).alias("nome"))} | {
        name: legado.select(F.col(key).alias("id")).where("id IS NOT NULL").distinct()
        for name, key in (("medicos", "id_medico"), ("convenios", "id_convenio"))
    }


def write_legacy_mirror(spark: SparkSession, legado: DataFrame, as_of: dt.datetime, root: str) -> str:
    """Write one mirror version under ``root``, a new folder: registries, then capacity rows, then appointments partitioned
    by month, future ones before history. Nobody reads it until it is published."""
    for name, registry in legacy_registries(legado).items():
        write_table(registry, f"{root}/{name}")
    m = legacy_mirror(legado, as_of)
    write_table(m.where(F.col("kind") == "bloco"), f"{root}/blocos")
    appts = m.where(F.col("kind") == "agendamento").withColumn("mes", F.date_format("data", "yyyy-MM"))
    future = appts.where(F.col("status") == "agendado")
    path = f"{root}/agendamentos"
    future.write.mode("errorifexists").partitionBy("mes").parquet(path)
    appts.where(~F.col("status").eqNullSafe("agendado")).write.mode("append").partitionBy("mes").parquet(path)
    return root


def publish_mirror(spark: SparkSession, version: str, pointer: str) -> None:
    """Make a finished ``version`` the current one: append its path to the ``pointer`` table. The row is one file, which
    appears as a whole or not at all, so readers have the old mirror or the new one and never a mix."""
    row = spark.range(1).select(F.current_timestamp().alias("publicado_em"), F.lit(version).alias("caminho"))
    row.coalesce(1).write.mode("append").parquet(pointer)


def current_mirror(spark: SparkSession, pointer: str) -> DataFrame:
    """The rows of the version published last."""
    path = spark.read.parquet(pointer).agg(F.max_by("caminho", "publicado_em")).first()[0]
    return spark.read.parquet(f"{path}/blocos").unionByName(spark.read.parquet(f"{path}/agendamentos").drop("mes"))


# ---------------------------------------------------------------------------------------------------------
# Jobs with the clinic's default parameters
# ---------------------------------------------------------------------------------------------------------


def run_legacy_weekly_pattern(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return legacy_weekly_pattern(t.agenda_legado, t.medicos, DEFAULT_AS_OF)


def run_legacy_daily_occupancy(spark: SparkSession, base_dir: str) -> DataFrame:
    return legacy_daily_occupancy(Tables(spark, base_dir).agenda_legado, DEFAULT_AS_OF)


def run_legacy_lead_time(spark: SparkSession, base_dir: str) -> DataFrame:
    return legacy_lead_time(Tables(spark, base_dir).agenda_legado, DEFAULT_AS_OF)


def run_legacy_stairs_demand(spark: SparkSession, base_dir: str) -> DataFrame:
    return legacy_stairs_demand(Tables(spark, base_dir).agenda_legado, DEFAULT_AS_OF)


def run_profile_legacy_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    return profile_legacy_codes(Tables(spark, base_dir).agenda_legado)


def run_detect_extra_slots(spark: SparkSession, base_dir: str) -> DataFrame:
    return detect_extra_slots(Tables(spark, base_dir).agenda_legado)


def run_reconcile_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return reconcile_counts(t.agenda_legado, t.agendamentos, HORIZON_START, HORIZON_END)


def run_legacy_daily_mirror(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write today's mirror, publish it and return its rows as readers see them."""
    version = output_dir(spark, "legacy_mirror")
    pointer = f"{os.path.dirname(version)}/published"
    write_legacy_mirror(spark, Tables(spark, base_dir).agenda_legado, DEFAULT_AS_OF, version)
    publish_mirror(spark, version, pointer)
    return current_mirror(spark, pointer)


# ---------------------------------------------------------------------------------------------------------
# Reference SQL (DuckDB)
# ---------------------------------------------------------------------------------------------------------

_A12 = f"TIMESTAMP '{months_back(DEFAULT_AS_OF, 12).isoformat(sep=' ')}'"
_A6 = f"TIMESTAMP '{months_back(DEFAULT_AS_OF, 6).isoformat(sep=' ')}'"
_NOW = f"TIMESTAMP '{DEFAULT_AS_OF.isoformat(sep=' ')}'"

LEGACY_WEEKLY_PATTERN_SQL = f"""WITH r AS (SELECT DISTINCT * FROM agenda_legado WHERE dt_agenda >= {_A12})
SELECT r.id_medico, m.nome AS medico_nome, r.atendimento, CAST(dayofweek(r.dt_agenda) + 1 AS INTEGER) AS dia_semana,
  CASE WHEN hour(r.dt_agenda) < 12 THEN 'manha' ELSE 'tarde' END AS periodo, count(*) AS linhas,
  CAST(min(hour(r.dt_agenda) * 60 + minute(r.dt_agenda)) AS INTEGER) AS primeiro,
  CAST(max(hour(r.dt_agenda) * 60 + minute(r.dt_agenda)) AS INTEGER) AS ultimo,
  avg(r.atendimentos_permitidos) AS capacidade_media
FROM r LEFT JOIN medicos m ON m.id = r.id_medico GROUP BY ALL"""

LEGACY_DAILY_OCCUPANCY_SQL = f"""SELECT CAST(dt_agenda AS DATE) AS data, id_medico, atendimento,
  max(atendimentos_permitidos) AS capacidade, count(id_paciente) AS ocupados
FROM (SELECT DISTINCT * FROM agenda_legado WHERE dt_agenda >= {_A12}) GROUP BY ALL"""

LEGACY_LEAD_TIME_SQL = f"""SELECT id_medico, atendimento, count(*) AS linhas,
  avg(CAST(dt_agenda AS DATE) - CAST(dt_cadastro AS DATE)) AS antecedencia_media,
  count(CASE WHEN CAST(dt_agenda AS DATE) = CAST(dt_cadastro AS DATE) THEN 1 END) AS mesmo_dia
FROM (SELECT DISTINCT * FROM agenda_legado WHERE dt_agenda >= {_A12}) WHERE id_paciente IS NOT NULL GROUP BY ALL"""

LEGACY_STAIRS_DEMAND_SQL = f"""SELECT atendimento, escada, count(*) AS linhas
FROM (SELECT DISTINCT * FROM agenda_legado WHERE dt_agenda >= {_A6}) GROUP BY ALL"""

PROFILE_LEGACY_CODES_SQL = """SELECT tipo, status, count(*) AS linhas, max(atendimentos_permitidos) AS capacidade_max
FROM (SELECT DISTINCT * FROM agenda_legado) GROUP BY ALL"""

DETECT_EXTRA_SLOTS_SQL = """WITH d AS (
  SELECT id_medico, atendimento, CAST(dt_agenda AS DATE) AS d, min(atendimentos_permitidos) AS lo,
    max(atendimentos_permitidos) AS hi, count(id_paciente) AS booked
  FROM (SELECT DISTINCT * FROM agenda_legado) GROUP BY ALL)
SELECT CAST(date_trunc('month', d) AS DATE) AS mes, count(*) AS dias, CAST(sum(booked) AS BIGINT) AS agendados
FROM d WHERE lo <> hi GROUP BY 1"""

RECONCILE_COUNTS_SQL = f"""WITH u AS (
  SELECT CAST(dt_agenda AS DATE) AS data, id_medico AS medico_id, 1 AS l, 0 AS n
  FROM (SELECT DISTINCT * FROM agenda_legado) WHERE id_paciente IS NOT NULL
  UNION ALL
  SELECT data, medico_id, 0, 1 FROM (SELECT DISTINCT * FROM agendamentos))
SELECT data, medico_id, CAST(sum(l) AS BIGINT) AS legado, CAST(sum(n) AS BIGINT) AS novo,
  CAST(sum(n) - sum(l) AS BIGINT) AS diferenca
FROM u WHERE data BETWEEN {sql_date(HORIZON_START)} AND {sql_date(HORIZON_END)} GROUP BY ALL"""

LEGACY_DAILY_MIRROR_SQL = f"""SELECT id AS legacy_id, CASE WHEN id_paciente IS NULL THEN 'bloco' ELSE 'agendamento' END AS kind,
  id_medico AS medico_id, id_paciente AS paciente_id, id_convenio AS convenio_id, CAST(dt_agenda AS DATE) AS data,
  CAST(hour(dt_agenda) * 60 + minute(dt_agenda) AS INTEGER) AS hora,
  CASE WHEN id_paciente IS NULL THEN NULL WHEN dt_entrada IS NOT NULL THEN 'compareceu'
       WHEN dt_agenda >= {_NOW} THEN 'agendado' ELSE 'faltou' END AS status,
  id_paciente IS NOT NULL AND dt_entrada IS NULL AND dt_agenda < {_NOW} AS origem_incerta
FROM (SELECT DISTINCT * FROM agenda_legado)"""
