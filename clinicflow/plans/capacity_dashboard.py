"""Capacity dashboard job: for one period, derive block slots once and write the funnel, per-type,
per-room, daily, ranking and alert tables, all on the same period.

Shared inputs are materialized once: the period's block slots and its distinct appointments are written to
the job's folder and read back, so every output reads the same pruned, deduplicated slices instead of
rescanning and reshuffling the full tables, and each output's lineage starts at those files (a lost
executor recomputes from them, not from the raw tables).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession


from clinicflow.functions.exprs import in_period, sql_date
from clinicflow.operators import attendance, capacity
from clinicflow.params import DEFAULT_AS_OF, CapacityParams, week_of
from clinicflow.session import output_dir
from clinicflow.sources.tables import Tables, distinct_rows, write_table

OUTPUTS = ("block_slots", "funnel", "by_type", "by_room", "daily", "ranking", "alerts")


def capacity_dashboard(
    spark: SparkSession,
    base_dir: str,
    out_dir: str,
    start: dt.date | None = None,
    end: dt.date | None = None,
    as_of: dt.datetime = DEFAULT_AS_OF,
    include_saturday: bool = False,
) -> dict[str, str]:
    """Run the dashboard for [start, end] (default: the Sunday-to-Saturday week containing ``as_of``) and
    write one table per output under ``out_dir``. Returns the path of each output. Blocks and appointments
    outside the period are never read into any output."""
    if start is None or end is None:
        start, end = week_of(as_of.date())
    params = CapacityParams(include_saturday=include_saturday)
    t = Tables(spark, base_dir)
    paths = {name: f"{out_dir}/{name}" for name in OUTPUTS}

    write_table(capacity.block_slots(t.reservas, t.agendas_logicas, t.salas, start, end, params), paths["block_slots"])
    appts = distinct_rows(
        t.agendamentos.where(in_period("data", start, end)).select(
            "id", "data", "status", "agenda_logica_id", "sala_id", "tipo", "encaixe"
        ),
        "agendamentos",
    )
    write_table(appts, f"{out_dir}/_appointments")
    slots = spark.read.parquet(paths["block_slots"])
    slice_ = spark.read.parquet(f"{out_dir}/_appointments")

    outputs: dict[str, DataFrame] = {
        "funnel": capacity.capacity_funnel(t.salas, None, None, slice_, start, end, params, slots=slots),
        "by_type": capacity.capacity_by_type(None, None, None, slice_, start, end, params, slots=slots),
        "by_room": capacity.capacity_by_room(t.salas, None, None, slice_, start, end, params, slots=slots),
        "daily": attendance.daily_production(slice_, start, end),
        "ranking": capacity.occupancy_ranking(None, None, None, slice_, start, end, params=params, slots=slots),
        "alerts": capacity.occupancy_alerts(None, None, None, slice_, start, end, as_of.date(), params=params, slots=slots),
    }
    for name, df in outputs.items():
        write_table(df, paths[name])
    return paths


def run_capacity_dashboard(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dashboard for the default week; returns the funnel row as written."""
    paths = capacity_dashboard(spark, base_dir, output_dir(spark, "capacity_dashboard"))
    return spark.read.parquet(paths["funnel"])


_START, _END = week_of(DEFAULT_AS_OF.date())
CAPACITY_DASHBOARD_SQL = capacity.capacity_funnel_sql(sql_date(_START), sql_date(_END))
