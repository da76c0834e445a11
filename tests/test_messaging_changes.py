import datetime as dt

from clinicflow.operators import changes as changes_module
from clinicflow.operators.changes import apply_appointment_changes, authorization_use, replay_uses, usage_events
from clinicflow.sources.schemas import struct_type

T0 = dt.datetime(2026, 3, 2, 9, 0)


def _t(minutes):
    return T0 + dt.timedelta(minutes=minutes)


def _autorizacoes(spark, items):
    rows = [(100, 1, "ativa", None, [{"id": i, "quantidade_autorizada": q, "quantidade_utilizada": u} for i, q, u in items])]
    return spark.createDataFrame(
        rows, "id bigint, paciente_id bigint, status string, validade date, "
              "itens array<struct<id:bigint,quantidade_autorizada:int,quantidade_utilizada:int>>")


def test_authorization_use_in_firing_order(spark):
    appts = spark.createDataFrame(
        [(1, "agendado", None), (2, "agendado", None), (3, "agendado", None), (4, "agendado", 7), (5, None, 7)],
        "id bigint, status string, autorizacao_item_id bigint",
    )
    changes = spark.createDataFrame(
        [
            (1, 1, "agendado", 5),      # takes the only unit of item 5
            (2, 2, "agendado", 5),      # rejected: item 5 is used up
            (3, 2, "cancelado", None),  # appointment 2 never held item 5: nothing to return
            (4, 1, "cancelado", None),  # returns item 5's unit
            (5, 3, "agendado", 5),      # takes it again
            (6, 4, "cancelado", None),  # stored item 7 is returned, not below zero
            (7, 5, "cancelado", None),  # unknown previous status: no return
            (8, 3, "agendado", 8),      # item 8 does not exist: ignored
        ],
        "seq bigint, id bigint, status string, autorizacao_item_id bigint",
    )
    out = authorization_use(usage_events(changes, appts), _autorizacoes(spark, [(5, 1, 0), (7, 3, 0)]))
    got = sorted((r.item_id, r.seq, r.op, r.agendamento_id, r.aceito, r.utilizadas) for r in out.collect())
    assert got == [
        (5, 1, "uso", 1, True, 1),
        (5, 2, "uso", 2, False, 1),
        (5, 4, "devolucao", 1, True, 0),
        (5, 5, "uso", 3, True, 1),
        (7, 6, "devolucao", 4, True, 0),
    ]


def test_refused_use_returns_the_unit_really_held(spark):
    """Appointment 1 holds item 5 and is refused item 6, so its cancellation returns item 5 and lets appointment 3 in.
    Appointment 4 is refused item 5 at first; only when that is settled is its unit of item 7 returned."""
    appts = spark.createDataFrame([(i, "agendado", 7 if i == 4 else None) for i in range(1, 6)],
                                  "id bigint, status string, autorizacao_item_id bigint")
    changes = spark.createDataFrame(
        [(1, 1, "agendado", 5), (2, 2, "agendado", 6), (3, 1, "agendado", 6), (4, 4, "agendado", 5), (5, 1, "cancelado", None),
         (6, 3, "agendado", 5), (7, 4, "cancelado", None), (8, 5, "agendado", 7), (9, 5, "agendado", 99), (10, 5, "cancelado", None)],
        "seq bigint, id bigint, status string, autorizacao_item_id bigint")
    out = replay_uses(changes, appts, _autorizacoes(spark, [(5, 1, 0), (6, 1, 0), (7, 1, 1)])).collect()
    got = sorted((r.seq, r.item_id, r.op, r.aceito, r.utilizadas) for r in out)
    assert got == [
        (1, 5, "uso", True, 1), (2, 6, "uso", True, 1), (3, 6, "uso", False, 1), (4, 5, "uso", False, 1), (5, 5, "devolucao", True, 0),
        (6, 5, "uso", True, 1), (7, 7, "devolucao", True, 0), (8, 7, "uso", True, 1), (10, 7, "devolucao", True, 0),
    ]


def test_only_items_of_contested_uses_are_replayed_again(spark, monkeypatch):
    """Appointments 1 and 2 compete for item 5 and are cancelled, which no refusal can change. Appointment 3 holds item 7 and
    is refused item 6, so its cancellation returns item 7."""
    replayed, replay = [], changes_module.authorization_use

    def counted(events, *rest):
        replayed.append({r.item_id for r in events.select("item_id").collect()})
        return replay(events, *rest)

    monkeypatch.setattr(changes_module, "authorization_use", counted)
    appts = spark.createDataFrame([(i, "agendado", 7 if i == 3 else None) for i in range(1, 5)],
                                  "id bigint, status string, autorizacao_item_id bigint")
    log = [(1, 1, "agendado", 5), (2, 2, "agendado", 5), (3, 2, "cancelado", None), (4, 1, "cancelado", None)]
    schema, items = "seq bigint, id bigint, status string, autorizacao_item_id bigint", _autorizacoes(spark, [(5, 1, 0), (6, 0, 0), (7, 1, 1)])
    plain = [(1, 5, "uso", True, 1), (2, 5, "uso", False, 1), (4, 5, "devolucao", True, 0)]
    row = lambda r: (r.seq, r.item_id, r.op, r.aceito, r.utilizadas)
    assert sorted(map(row, replay_uses(spark.createDataFrame(log, schema), appts, items).collect())) == plain
    assert replayed == [{5}]
    log += [(5, 3, "agendado", 6), (6, 3, "cancelado", None), (7, 4, "agendado", 7)]
    got = sorted(map(row, replay_uses(spark.createDataFrame(log, schema), appts, items).collect()))
    assert got == [*plain, (5, 6, "uso", False, 0), (6, 7, "devolucao", True, 0), (7, 7, "uso", True, 1)]
    assert len(replayed) > 2 and all(5 not in again for again in replayed[2:])


def test_assign_tax_ids(spark):
    from clinicflow.operators.contacts import assign_tax_ids

    # Made-up tax ids for the test.
    pacientes = spark.createDataFrame(
        [(1, "111.111.111-11", "incompleto"), (2, None, "incompleto"), (3, None, None), (4, "22222222222", "completo"), (5, None, None)],
        "id bigint, cpf string, status_cadastro string")
    subs = spark.createDataFrame(
        [(1, 2, "333.333.333-33"), (2, 3, "33333333333"), (3, 5, "12345"), (4, 2, "111 111 111 11"),
         (5, 1, "11111111111"), (6, 5, "444.444.444-44"), (7, 5, "555.555.555-55"), (8, 3, None)],
        "seq bigint, paciente_id bigint, cpf string")
    out = assign_tax_ids(subs, pacientes)
    got = {r.seq: r.resultado for r in out["resultados"].collect()}
    assert got == {1: "aceito", 2: "em_uso", 3: "curto", 4: "em_uso", 5: "aceito", 6: "aceito", 7: "aceito", 8: "curto"}
    p = {r.id: (r.cpf, r.status_cadastro) for r in out["pacientes"].collect()}
    assert p == {1: ("11111111111", "completo"), 2: ("33333333333", "completo"), 3: (None, None),
                 4: ("22222222222", "completo"), 5: ("55555555555", "completo")}


def test_attended_then_cancelled_is_the_same_in_one_batch_or_two(spark):
    def table(name, **row):
        return spark.createDataFrame([{**dict.fromkeys(struct_type(name).names), **row}], struct_type(name))

    day = dt.datetime(2026, 3, 2, 12)
    stored = table("agendamentos", id=1, paciente_id=5, data=day.date(), hora=600, status="agendado", visita_registrada=False)
    agendas, patients = table("agendas_logicas", id=9), table("pacientes", id=5, categoria_id="3")
    for first, second in (("compareceu", "cancelado"), ("realizado", "em_atendimento")):
        log = spark.createDataFrame([(1, 1, first, day), (2, 1, second, day + dt.timedelta(hours=1))],
                                    "seq bigint, id bigint, status string, ts timestamp")
        as_of = day + dt.timedelta(days=1)
        _, whole, _ = apply_appointment_changes(log, stored, agendas, patients, as_of)
        _, half, _ = apply_appointment_changes(log.where("seq = 1"), stored, agendas, patients, as_of)
        _, split, _ = apply_appointment_changes(log.where("seq = 2"), half, agendas, patients, as_of)
        assert whole.collect() == split.collect()
        row = whole.first()
        assert (row.status, row.visita_registrada, row.categoria_id) == (second, True, "3")
