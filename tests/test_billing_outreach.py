import datetime as dt
from decimal import Decimal

from clinicflow.operators import billing, outreach
from clinicflow.sources.schemas import struct_type
from clinicflow.sources.tables import Tables


def test_net_revenue_rounds_once(spark):
    # Quotes with the worked figures of the billing screen: three payment plans, 1,180.00 of fixed costs.
    q = spark.createDataFrame(
        [(1, Decimal("3082.00"), Decimal("0"), Decimal("1180.00")),
         (2, Decimal("3350.00"), Decimal("0.0659"), Decimal("1180.00")),
         (3, Decimal("3490.00"), Decimal("0.0969"), Decimal("1180.00"))],
        "orcamento_id int, bruto decimal(12,2), taxa_cartao decimal(6,4), materiais decimal(12,2)",
    )
    for c in ("lente", "comissao", "repasse_cirurgiao"):
        q = q.withColumn(c, q.materiais * 0)
    out = {r.orcamento_id: r.liquido for r in billing.net_revenue(q).collect()}
    assert out == {1: Decimal("1552.19"), 2: Decimal("1569.01"), 3: Decimal("1575.70")}


def test_approval_clocks_minutes(spark):
    d = dt.datetime(2026, 3, 2)
    ev = spark.createDataFrame(
        [(1, "aberto", d.replace(hour=18, minute=58)), (1, "respondido", d.replace(hour=21, minute=12)),
         (1, "fechado", d.replace(hour=21, minute=59)), (2, "aberto", d.replace(hour=10)), (2, "respondido", d.replace(hour=9))],
        "pedido_id int, etapa string, ts timestamp",
    )
    out = {r.pedido_id: (r.min_ate_resposta, r.min_ate_fechamento) for r in billing.approval_clocks(ev, d.replace(hour=11)).collect()}
    assert out == {1: (134, 47), 2: (60, None)}


def test_reconcile_payments_balance(spark):
    charges = spark.createDataFrame([(1, Decimal("3800.00"))], "cirurgia_id int, valor decimal(12,2)")
    pays = spark.createDataFrame([(1, "pix", Decimal("1200.00"), None)], "cirurgia_id int, forma string, valor decimal(12,2), pago_em date")
    surg = spark.createDataFrame([(1, None)], "cirurgia_id int, grau_lio string")
    r = billing.reconcile_payments(charges, pays, surg).collect()[0]
    assert (r.saldo, r.pago_a_menor, r.sem_data, r.sem_grau_lio) == (Decimal("2600.00"), True, True, True)


def test_monthly_payout_adds_each_rule_and_rounds_once(spark):
    d = dt.date(2026, 3, 2)
    lines = spark.createDataFrame(
        [(1, d, "percentual", Decimal("10.004")), (1, d, "percentual", Decimal("0.004")), (1, d, "percentual", None), (1, d, "fixo", Decimal("5"))],
        "medico_id int, data date, repasse_tipo string, valor decimal(18,6)")
    r = billing.monthly_payout(lines).collect()[0]
    assert (r.atendimentos, r.percentual, r.fixo, r.total, r.sem_base) == (4, Decimal("10.01"), Decimal("5.00"), Decimal("15.01"), 1)


def test_percentage_of_a_supplied_base(spark, sf_dir):
    t = Tables(spark, sf_dir)
    base = t.agendamentos.selectExpr("id as agendamento_id", "cast(200 as decimal(12,2)) as valor_base").distinct()
    pct = billing.payout_lines(t.agendamentos, t.agendas_logicas, base).where("repasse_tipo = 'percentual' and repasse_percentual is not null")
    assert pct.count() > 0
    assert pct.where("valor is null or valor <> repasse_percentual * 2").count() == 0


def test_payout_sheets_have_amounts(spark, sf_dir, tmp_path):
    t = Tables(spark, sf_dir)
    base = t.agendamentos.selectExpr("id as agendamento_id", "cast(200 as decimal(12,2)) as valor_base").distinct()
    spark.conf.set("clinicflow.output.dir", str(tmp_path))
    try:
        billing.run_export_sheets(spark, sf_dir, base)
    finally:
        spark.conf.unset("clinicflow.output.dir")
    sheets = spark.read.option("header", True).csv(f"{next((tmp_path / 'sheets').iterdir())}/repasses")
    due = sheets.where("repasse_tipo = 'percentual' and repasse_percentual is not null")
    assert due.count() > 0 and due.where("valor is null").count() == 0


def test_sheets_are_whole_and_start_no_process_for_each_file(spark, tmp_path):
    """Made-up rows, with keys and texts that need quoting. A month's sheet is longer than a batch of rows."""
    rows = [(None, "2026-01", 1, 'said "no", left'), (7, "a/b=c", 2, ""), (7, "a/b=c", 1, None), (7, "2026-02", 3, "two\nlines")]
    many = spark.range(25_000).selectExpr("8", "'2026-01'", "id", "'x'")
    df = spark.createDataFrame(rows, "medico_id bigint, mes string, id bigint, nota string").unionByName(many.toDF("medico_id", "mes", "id", "nota"))
    counts = billing.export_sheets(df, str(tmp_path / "sheets"), ["medico_id", "mes"], ["id"])
    files = [f for f in (tmp_path / "sheets").rglob("*") if f.is_file()]
    assert len(files) == counts.count() == 4  # Spark's writer adds a checksum file to each, with its own permissions
    df.repartition("medico_id", "mes").write.partitionBy("medico_id", "mes").option("header", True).csv(str(tmp_path / "spark"))
    read = [sorted(map(str, spark.read.option("header", True).option("multiLine", True).csv(str(tmp_path / d)).collect())) for d in ("sheets", "spark")]
    assert read[0] == read[1] and len(read[0]) == 25_004
    long = next(f for f in files if "medico_id=8" in str(f)).read_text().splitlines()
    assert long == ["id,nota", *(f"{i},x" for i in range(25_000))]


def test_sheets_run(spark, sf_dir):
    sheets = billing.run_export_sheets(spark, sf_dir)
    assert sheets.where("linhas <= 0").count() == 0


def test_outreach_runs(spark, sf_dir):
    t = Tables(spark, sf_dir)
    someone = t.pacientes.selectExpr("min(id)").first()[0]
    late, soon = dt.datetime(2026, 8, 21), dt.datetime(2026, 8, 20)
    holds = spark.createDataFrame([(someone, "ativa", late), (someone, "ativa", soon), (someone, "liberada", soon)],
                                  "paciente_id bigint, status string, expira_em timestamp")
    s = outreach.patient_summary(t.pacientes, t.solicitacoes, t.autorizacoes, t.agendamentos, holds, soon.date())
    assert s.count() == s.select("paciente_id").distinct().count()
    assert [(r.paciente_id, r.pre_reservas, r.pre_reserva_expira_em) for r in s.where("pre_reservas > 0").collect()] == [(someone, 2, soon)]
    o = outreach.run_notification_outbox(spark, sf_dir)
    assert {r.evento for r in o.select("evento").distinct().collect()} <= {
        "agendado", "vespera", "agenda_liberada", "requisicao_vencendo", "falta", "pos_op"}


def test_release_tells_the_waitlist_and_the_call_centre(spark):
    now = dt.datetime(2026, 3, 2, 12)

    def table(name, *rows):
        return spark.createDataFrame([{**dict.fromkeys(struct_type(name).names), **r} for r in rows], struct_type(name))

    hour_ago = now - dt.timedelta(hours=1)
    blocks = table("reservas", *[{"id": i, "estado": "liberado", "liberado_em": hour_ago, "agenda_logica_id": 7, "data": dt.date(2026, 3, d)}
                                 for i, d in ((1, 9), (2, 5))])
    waitlist = spark.createDataFrame([(7, 30), (7, 30), (7, 31), (8, 32), (7, None)], "agenda_logica_id bigint, paciente_id bigint")
    rest = [table("solicitacoes"), table("pacientes", {"id": 30, "telefone": "11987654321"}), waitlist, now]
    out = outreach.notification_outbox(table("agendamentos"), blocks, *rest)
    got = {(r.canal, r.paciente_id, r.referencia_id) for r in out.collect()}
    assert got == {("call_center", None, 1), ("call_center", None, 2), ("whatsapp", 30, 2), ("whatsapp", 31, 2)}
    sent = out.where("referencia_id = 2 and paciente_id is distinct from 31")
    again = outreach.notification_outbox(table("agendamentos"), blocks, *rest, sent=sent)
    assert {(r.canal, r.paciente_id, r.referencia_id) for r in again.collect()} == {("call_center", None, 1), ("whatsapp", 31, 2)}
