import datetime as dt

from pyspark.sql import functions as F

from clinicflow.operators import ledger


def _auth(spark, limit):
    return spark.createDataFrame(
        [(1, [(7, limit, 0)])],
        "id bigint, itens array<struct<id:bigint,quantidade_autorizada:int,quantidade_utilizada:int>>",
    ).withColumn("paciente_id", F.lit(1).cast("bigint")).withColumn("status", F.lit("ativa")).withColumn("validade", F.lit(None).cast("date"))


def test_refund_only_for_accepted_use(spark):
    t0 = dt.datetime(2026, 1, 1, 8)
    ev = spark.createDataFrame(
        [(7, t0, 1, "uso", 1), (7, t0 + dt.timedelta(hours=1), 1, "uso", 2), (7, t0 + dt.timedelta(hours=2), 2, "devolucao", 2),
         (7, t0 + dt.timedelta(hours=3), 2, "devolucao", 1), (7, t0 + dt.timedelta(hours=4), 1, "uso", 3)],
        "item_id bigint, ts timestamp, seq int, op string, agendamento_id bigint",
    )
    out = {(r.agendamento_id, r.op): (r.aceito, r.utilizadas) for r in ledger.authorization_ledger(ev, _auth(spark, 1)).collect()}
    assert out[(1, "uso")] == (True, 1)
    assert out[(2, "uso")] == (False, 1)
    assert out[(2, "devolucao")] == (False, 1)
    assert out[(1, "devolucao")] == (True, 0)
    assert out[(3, "uso")] == (True, 1)


def test_ledger_matches_brute_force_replay(spark, sf_dir):
    from clinicflow.sources.tables import Tables

    t = Tables(spark, sf_dir)
    events = ledger.ledger_events(t.agendamentos)
    got = ledger.authorization_ledger(events, t.autorizacoes).collect()
    limits = {r.id: r.quantidade_autorizada for r in
              ledger.authorization_items(t.autorizacoes).select("id", "quantidade_autorizada").collect()}
    by_item = {}
    for e in events.collect():
        by_item.setdefault(e.item_id, []).append(e)
    want = {}
    for item, evs in by_item.items():
        used, acc = 0, set()
        for e in sorted(evs, key=lambda e: (e.ts, e.seq, e.op, e.agendamento_id)):
            if e.op == "uso":
                ok = used < (limits.get(item) or 0)
                if ok:
                    used += 1
                    acc.add(e.agendamento_id)
            else:
                ok = e.agendamento_id in acc
                if ok:
                    used = max(used - 1, 0)
                    acc.discard(e.agendamento_id)
            want[(item, e.agendamento_id, e.op)] = (ok, used)
    assert {(r.item_id, r.agendamento_id, r.op): (r.aceito, r.utilizadas) for r in got} == want


def test_pending_eye_other_eye(spark):
    ag = spark.createDataFrame([(1, 10, " od", dt.datetime(2026, 1, 1), 5), (2, 11, "OD", dt.datetime(2026, 1, 1), None)],
                               "id bigint, solicitacao_id bigint, lateralidade string, criado_em timestamp, autorizacao_item_id bigint")
    sol = spark.createDataFrame([(10, "AO", 5, None), (11, "AO", 5, None)], "id bigint, lateralidade string, autorizacao_item_id bigint, quantidade_autorizada int")
    aut = spark.createDataFrame(
        [(1, [(5, 1, 0)])], "id bigint, itens array<struct<id:bigint,quantidade_autorizada:int,quantidade_utilizada:int>>"
    ).withColumn("paciente_id", F.lit(1).cast("bigint")).withColumn("status", F.lit("ativa")).withColumn("validade", F.lit(None).cast("date"))
    out = ledger.pending_eye(ag, sol, aut).collect()
    assert [(r.solicitacao_id, r.olhos_pendentes, r.status, r.quantidade_autorizada) for r in out] == [(10, "OE", "entregue", 1)]


def test_unknown_item_use_is_rejected(spark):
    import datetime as dt

    from clinicflow.operators.units import replay_units

    ts = dt.datetime(2026, 1, 1)
    ev = spark.createDataFrame(
        [(7, 1, 1, "uso", 10, False, ts), (7, 2, 1, "uso", 11, False, ts), (7, 3, 2, "devolucao", 10, False, ts),
         (7, 4, 1, "uso", 11, False, ts), (8, 1, 1, "uso", 12, False, ts)],
        "item_id bigint, k1 bigint, k2 bigint, op string, agendamento_id bigint, stored boolean, ts timestamp")
    items = spark.createDataFrame([(7, 1, 0), (8, None, 0)], "item_id bigint, limite int, inicio int")
    got = sorted((r.item_id, r.k1, r.aceito, r.utilizadas) for r in replay_units(ev, items).collect())
    assert got == [(7, 1, True, 1), (7, 2, False, 1), (7, 3, True, 0), (7, 4, True, 1), (8, 1, False, 0)]
