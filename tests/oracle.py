"""Compare a Spark result with DuckDB SQL run over the same Parquet files."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

from clinicflow.sources.schemas import struct_type

TABLES = (
    "salas", "convenios", "medicos", "agendas_logicas", "reservas", "vagas_extras", "pacientes", "agendamentos",
    "solicitacoes", "autorizacoes", "webhook_mensagens", "agenda_legado",
    "lista_espera", "contatos", "exames", "exame_agendamentos",
)


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        p = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, decimal.Decimal):
        return float(v) if v == v.to_integral_value() and False else str(v.normalize())
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def rows_of_spark(df):
    return sorted([tuple(_norm(x) for x in r) for r in df.collect()], key=_key)


def rows_of_duck(con, sql):
    return sorted([tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall()], key=_key)


def assert_same(df, con, sql, check_columns=True):
    got = rows_of_spark(df)
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    want = sorted([tuple(_norm(x) for x in r) for r in res.fetchall()], key=_key)
    if check_columns:
        assert [c.lower() for c in df.columns] == [c.lower() for c in cols], (df.columns, cols)
    assert len(got) == len(want), f"rows: spark {len(got)} vs sql {len(want)}"
    diffs = [(g, w) for g, w in zip(got, want) if g != w]
    assert not diffs, f"{len(diffs)} differing rows, first: {diffs[:3]}"


def rows_of(base, table):
    """The different rows of a stored table."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    found = con.execute(f"SELECT DISTINCT * FROM read_parquet('{base}/{table}.parquet')")
    names = [d[0] for d in found.description]
    return [dict(zip(names, r, strict=True)) for r in found.fetchall()]


def table(spark, name, rows):
    """A table with its declared columns, NULL where a row says nothing."""
    columns = struct_type(name)
    return spark.createDataFrame([{**dict.fromkeys(columns.names), **r} for r in rows], columns)
