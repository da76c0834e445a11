"""Billing: doctors' monthly payouts, surgery net revenue, payment reconciliation, approval clocks and the
sheets handed to the finance team.

Money is computed in decimals and rounded once, at the end. Payout rules come from the appointment's frozen
payout, else its agenda's current contract (see ``attendance.payout_by_appointment``).
"""

from __future__ import annotations

import datetime as dt
import os
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import groupby
from typing import TextIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clinicflow.functions.exprs import attended, is_
from clinicflow.operators.attendance import payout_by_appointment
from clinicflow.session import mounted_path, output_dir
from clinicflow.sources.tables import Tables, distinct_rows

# Tax on gross surgery revenue, as a fraction.
SURGERY_TAX_RATE = "0.1135"


def payout_lines(agendamentos: DataFrame, agendas: DataFrame, base_amounts: DataFrame | None = None) -> DataFrame:
    """Payout per attended appointment: a fixed value, a value per lens for surgeries, or a percentage of a
    supplied base amount (``agendamento_id``, ``valor_base``); without a base the percentage line has no
    amount."""
    live = payout_by_appointment(agendamentos, agendas)
    att = distinct_rows(agendamentos.select("id", "status", "tipo"), "agendamentos").where(attended()).select(
        F.col("id").alias("agendamento_id"), "tipo"
    )
    j = live.join(att, "agendamento_id")
    if base_amounts is not None:
        j = j.join(base_amounts.select("agendamento_id", "valor_base"), "agendamento_id", "left")
    else:
        j = j.withColumn("valor_base", F.lit(None).cast("decimal(12,2)"))
    amount = (
        F.when(is_("repasse_tipo", "fixo"), F.col("repasse_valor").cast("decimal(18,6)"))
        .when(is_("repasse_tipo", "por_lio"), F.when(is_("tipo", "cirurgia"), F.col("repasse_valor").cast("decimal(18,6)")).otherwise(F.lit(0).cast("decimal(18,6)")))
        .when(is_("repasse_tipo", "percentual"), (F.col("repasse_percentual") * F.col("valor_base") / 100).cast("decimal(18,6)"))
    )
    return j.select("agendamento_id", "medico_id", "data", "tipo", "repasse_tipo", "repasse_percentual", "repasse_valor", "valor_base",
                    amount.alias("valor"))


def monthly_payout(lines: DataFrame) -> DataFrame:
    """Payout per doctor and month: attended appointments, amounts by rule, the total rounded once, and how
    many percentage lines have no amount, for want of a base or of a percentage in the contract."""
    g = lines.groupBy("medico_id", F.trunc("data", "month").alias("mes")).agg(
        F.count(F.lit(1)).alias("atendimentos"),
        F.sum(F.when(is_("repasse_tipo", "fixo"), F.col("valor"))).alias("fixo"),
        F.sum(F.when(is_("repasse_tipo", "por_lio"), F.col("valor"))).alias("por_lio"),
        F.sum(F.when(is_("repasse_tipo", "percentual"), F.col("valor"))).alias("percentual"),
        F.sum("valor").alias("total"),
        F.count(F.when(is_("repasse_tipo", "percentual") & F.col("valor").isNull(), F.lit(1))).alias("sem_base"),
    )
    money = ["fixo", "por_lio", "percentual", "total"]
    return g.select("medico_id", "mes", "atendimentos", *[F.round(F.coalesce(c, F.lit(0)), 2).cast("decimal(14,2)").alias(c) for c in money], "sem_base")


# Default commission and medical materials charged to every surgery quote, in reais.
DEFAULT_COMMISSION = "50.00"
DEFAULT_MATERIALS = "260.00"


def price_quotes(
    quotes: DataFrame, fees: DataFrame, lenses: DataFrame, commission: str = DEFAULT_COMMISSION, materials: str = DEFAULT_MATERIALS
) -> DataFrame:
    """Cost lines of each surgery quote (``orcamento_id``, ``bruto``, ``lio``, ``adquirente``, ``parcelas``):
    the card rate of its acquirer and instalments (``fees``: adquirente, parcelas, taxa; cash or a plan not
    listed pays no fee), the lens cost and the surgeon's payout for its lens (``lenses``: lio, custo_lente,
    repasse_cirurgiao), and the commission and materials. Fees and lenses are catalogues keyed by plan and
    lens, so these are many-to-one joins that Spark broadcasts while the catalogues stay under the
    broadcast threshold."""
    j = quotes.join(fees.select("adquirente", "parcelas", "taxa"), ["adquirente", "parcelas"], "left").join(
        lenses.select("lio", "custo_lente", "repasse_cirurgiao"), "lio", "left")
    zero = F.lit(0).cast("decimal(12,2)")
    return j.select(
        "orcamento_id", "bruto", "lio", "adquirente", "parcelas",
        F.coalesce(F.col("taxa").cast("decimal(8,6)"), F.lit(0).cast("decimal(8,6)")).alias("taxa_cartao"),
        F.coalesce(F.col("custo_lente").cast("decimal(12,2)"), zero).alias("lente"),
        F.lit(commission).cast("decimal(12,2)").alias("comissao"),
        F.lit(materials).cast("decimal(12,2)").alias("materiais"),
        F.coalesce(F.col("repasse_cirurgiao").cast("decimal(12,2)"), zero).alias("repasse_cirurgiao"),
    )


def net_revenue(quotes: DataFrame) -> DataFrame:
    """Surgery net revenue per quote: gross minus card fee (gross x card rate), lens, commission, materials,
    tax (gross x tax rate, 11.35% unless given) and surgeon payout, rounded once at the end."""
    def opt(name: str, default: str):
        return F.coalesce(F.col(name), F.lit(default)) if name in quotes.columns else F.lit(default)

    gross = F.col("bruto").cast("decimal(18,6)")
    tax = opt("taxa_imposto", SURGERY_TAX_RATE).cast("decimal(8,6)")
    fee = gross * opt("taxa_cartao", "0").cast("decimal(8,6)")
    costs = sum((opt(c, "0").cast("decimal(18,6)") for c in ("lente", "comissao", "materiais", "repasse_cirurgiao")), F.lit(0).cast("decimal(18,6)"))
    net = gross - fee - costs - gross * tax
    return quotes.select("orcamento_id", "bruto", F.round(fee, 2).alias("taxa_cartao_valor"), F.round(gross * tax, 2).alias("imposto"),
                         F.round(net, 2).cast("decimal(14,2)").alias("liquido"))


def reconcile_payments(charges: DataFrame, payments: DataFrame, surgeries: DataFrame) -> DataFrame:
    """Paid amounts across payment methods and the balance due per surgery, flagging underpaid ones,
    payments without a date and surgeries without a lens power. Payments are summed per surgery before the
    join."""
    paid = payments.groupBy("cirurgia_id").agg(
        F.sum("valor").alias("pago"),
        F.count(F.lit(1)).alias("pagamentos"),
        F.count_distinct("forma").alias("formas"),
        F.max(F.col("pago_em").isNull().cast("int")).alias("_sem_data"),
    )
    j = charges.join(paid, "cirurgia_id", "left").join(surgeries.select("cirurgia_id", "grau_lio"), "cirurgia_id", "left")
    pago = F.coalesce("pago", F.lit(0)).cast("decimal(14,2)")
    return j.select(
        "cirurgia_id", "valor", pago.alias("pago"), (F.col("valor") - pago).cast("decimal(14,2)").alias("saldo"),
        F.coalesce("pagamentos", F.lit(0)).alias("pagamentos"),
        F.coalesce("formas", F.lit(0)).alias("formas"),
        (pago < F.col("valor")).alias("pago_a_menor"),
        F.coalesce(F.col("_sem_data") == 1, F.lit(False)).alias("sem_data"),
        F.col("grau_lio").isNull().alias("sem_grau_lio"),
    )


def approval_clocks(events: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Minutes from opened to answered and from answered to closed per approval request (``pedido_id``,
    ``etapa`` in aberto/respondido/fechado, ``ts``); a clock still open runs to ``as_of``; the second clock
    starts only once answered. An answer before the opening, or a closing before the answer, does not count."""
    now = F.lit(as_of).cast("timestamp")
    request = Window.partitionBy("pedido_id")

    def first(step: str, after: str | None = None):
        counts = (F.col("etapa") == step) & (F.col("ts") >= F.col(after) if after else F.lit(True))
        return F.min(F.when(counts, F.col("ts"))).over(request)

    timed = events.withColumn("aberto_em", first("aberto")).withColumn("respondido_em", first("respondido", "aberto_em"))
    g = timed.withColumn("fechado_em", first("fechado", "respondido_em")).groupBy("pedido_id").agg(
        *[F.first(c).alias(c) for c in ("aberto_em", "respondido_em", "fechado_em")]
    )

    def minutes(a, b):
        return F.floor((F.unix_micros(b) - F.unix_micros(a)) / 60_000_000).cast("bigint")

    return g.select(
        "pedido_id", "aberto_em", "respondido_em", "fechado_em",
        minutes(F.col("aberto_em"), F.coalesce("respondido_em", now)).alias("min_ate_resposta"),
        F.when(F.col("respondido_em").isNotNull(), minutes(F.col("respondido_em"), F.coalesce("fechado_em", now))).alias("min_ate_fechamento"),
    )


#: Spark's name for the folder of a missing key, and the characters that it writes as codes in folder names.
NO_KEY = "__HIVE_DEFAULT_PARTITION__"
CODED = re.compile(r"""[\x01-\x1f\x7f"#%'*/:=?\\{\[\]^]""")


@contextmanager
def _new_sheet(folder: str) -> Iterator[TextIO]:
    """A file that appears in its folder only when it is whole; a repeated task replaces it by the same one."""
    os.makedirs(folder, exist_ok=True)
    unfinished = os.path.join(folder, f".{uuid.uuid4().hex}")
    try:
        with open(unfinished, "x", encoding="utf-8", newline="") as file:
            yield file
        os.replace(unfinished, os.path.join(folder, "planilha.csv"))
    except BaseException:
        os.unlink(unfinished)
        raise


def _write_sheets(sheets: DataFrame, folder: str, by: list[str]) -> None:
    """Write sorted rows into a folder that all tasks can reach by its path, line by line as they come."""
    names = [c for c in sheets.columns if c not in by]
    header = sheets.sparkSession.range(1).select(F.to_csv(F.struct(*[F.lit(c).alias(c) for c in names]))).first()[0]

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        written = 0
        for keys, lines in groupby(rows, key=lambda row: row[:-1]):
            key_folders = (f"{c}={CODED.sub(lambda m: f'%{ord(m[0]):02X}', key) if key else NO_KEY}" for c, key in zip(by, keys))
            with _new_sheet(os.path.join(folder, *key_folders)) as file:
                file.write(f"{header}\n")
                file.writelines(f"{line[-1]}\n" for line in lines)
            written += 1
        yield pa.RecordBatch.from_pydict({"planilhas": pa.array([written], pa.int64())})

    lines = sheets.select(*[F.col(c).cast("string").alias(c) for c in by], F.to_csv(F.struct(*names)).alias("linha"))
    lines.mapInArrow(write, "planilhas long").write.format("noop").mode("overwrite").save()


def export_sheets(df: DataFrame, path: str, by: list[str], order_by: list[str]) -> DataFrame:
    """Write one CSV sheet per value of ``by`` (a folder per key, rows sorted by ``order_by``) and return one
    row per sheet with its row count. Rows are shuffled once by the sheet key, so each sheet is written by
    one task.

    There may be millions of small sheets. In a local or mounted folder Spark's own writer starts several processes for each
    file, to set permissions, so there the tasks write the files themselves."""
    sheets = df.repartition(*by).sortWithinPartitions(*by, *order_by)
    folder = mounted_path(df.sparkSession, path)
    if folder:
        os.makedirs(folder)
        _write_sheets(sheets, folder, by)
    else:
        sheets.write.mode("errorifexists").partitionBy(*by).option("header", True).csv(path)
    return df.groupBy(*by).agg(F.count(F.lit(1)).alias("linhas"))


def run_export_sheets(spark: SparkSession, base_dir: str, base_amounts: DataFrame | None = None) -> DataFrame:
    """Exam lists, one sheet per day, and payout lines, one sheet per doctor and month. Percentage payouts are worked out
    from ``base_amounts`` (see :func:`payout_lines`)."""
    t = Tables(spark, base_dir)
    root = output_dir(spark, "sheets")
    exams = distinct_rows(t.agendamentos, "agendamentos").where(F.col("tipo").isin("exame", "bio")).select(
        "data", "hora", "id", "paciente_id", "sala_id", "status")
    a = export_sheets(exams, f"{root}/exames", ["data"], ["hora", "id"]).select(
        F.lit("exames").alias("planilha"), F.col("data").cast("string").alias("chave"), "linhas")
    lines = payout_lines(t.agendamentos, t.agendas_logicas, base_amounts).withColumn("mes", F.date_format("data", "yyyy-MM"))
    b = export_sheets(lines, f"{root}/repasses", ["medico_id", "mes"], ["data", "agendamento_id"]).select(
        F.lit("repasses").alias("planilha"), F.concat_ws("/", F.col("medico_id").cast("string"), "mes").alias("chave"), "linhas")
    return a.unionByName(b)
