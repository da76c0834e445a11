"""Reception, cancellation notice and waitlist on hand-built rows."""

import datetime as dt

from clinicflow.operators import booking, queues


def test_only_checked_in_patients_are_routed(spark):
    commands = spark.createDataFrame(
        [(1, 1, "check_in", None), (2, 1, "encaminhar", None), (3, 2, "check_in", None), (4, 2, "encaminhar", None)],
        "seq int, agendamento_id bigint, acao string, destino string")
    bookings = spark.createDataFrame([(1, 10, "agendado", None), (2, 20, "agendado", None)],
                                     "id bigint, paciente_id bigint, status string, observacao string")
    patients = spark.createDataFrame([(10, "12345678901", True), (20, " ", True)], "id bigint, cpf string, sobe_escada boolean")
    out = {r.agendamento_id: (r.status, [x.motivo for x in r.rejeitados])
           for r in booking.check_in_and_route(commands, bookings, patients).collect()}
    assert out == {1: ("em_atendimento", []), 2: ("agendado", ["sem_cpf", "sem_check_in"])}


def test_notice_counts_from_the_clinic_s_wall_clock(spark):
    """09:00 at the clinic is 12:00 UTC."""
    changes = spark.createDataFrame([(1, 1, "cancelado", dt.datetime(2026, 3, 2, 7))], "seq int, id bigint, status string, ts timestamp")
    bookings = spark.createDataFrame(
        [(1, "agendado", dt.date(2026, 3, 2), 540, None, None, None)],
        "id bigint, status string, data date, hora int, cancelado_em timestamp, chegada_em timestamp, cancelado_com_antecedencia_h int")
    assert booking.stamp_cancellation(changes, bookings).first().cancelado_com_antecedencia_h == 5


def test_waitlist_leaves_out_settled_entries(spark, sf_dir):
    waiting = queues.open_waitlist(spark, sf_dir)
    stored = spark.read.parquet(f"{sf_dir}/lista_espera.parquet")
    settled = {r.id for r in stored.collect() if (r.status or "").strip().lower() in ("agendado", "desistiu")}
    assert settled and {r.id for r in waiting.collect()} == {r.id for r in stored.collect()} - settled
    ranked = queues.run_waitlist_rank(spark, sf_dir).collect()
    assert len(ranked) == waiting.count() and min(r.posicao for r in ranked) == 1


def test_exam_block_counts_every_exam(spark):
    catalogue = spark.createDataFrame(
        [(1, True, 5, 20, 1, "retinografo", None, None), (2, False, 2, 15, 1, "biometro", 4, "bio_contato"), (3, False, None, None, 1, None, None, None)],
        "exame_id int, dilata boolean, ordem int, duracao_min int, sala_id int, equipamento_id string, sala_alt int, equipamento_alt string")
    requests = spark.createDataFrame([(1, 8, [1, 2, 3])], "id int, paciente_id int, exame_ids array<int>")
    patients = spark.createDataFrame([(8, False)], "id int, sobe_escada boolean")
    r = queues.plan_exam_blocks(requests, catalogue, patients).first()
    assert r.duracao_total == 20 + 15 + 15
    assert [(e.exame_id, e.sala_id, e.equipamento_id) for e in r.etapas] == [(2, 4, "bio_contato"), (1, 1, "retinografo"), (3, 1, None)]


def test_biometry_may_not_start_after_three(spark):
    day = dt.date(2026, 3, 2)
    rooms = spark.createDataFrame([(1, 890, 935)], "id int, hora_abre int, hora_fecha int")
    booked = spark.createDataFrame([], "sala_id int, data date, ini int, fim int")
    days = spark.createDataFrame([(1, day)], "sala_id int, data date")
    out = queues.exam_start_candidates(rooms, booked, days, duration=30)
    assert {r.inicio: r.aceita_biometria for r in out.collect()} == {890: True, 895: True, 900: True, 905: False}


def test_a_reply_counts_from_the_start_of_the_hold(spark):
    h = dt.datetime(2026, 3, 2, 10)
    holds = spark.createDataFrame(
        [(1, "a", h, "ativa"), (2, "a", h.replace(hour=13), "ativa"), (3, "b", h, "ativa"), (4, None, h, "ativa")],
        "request_id int, telefone string, criado_em timestamp, status string")
    contacts = spark.createDataFrame([("a", "c1"), ("b", "c2")], "telefone string, contact_id string")
    texts = spark.createDataFrame([("c1", h.replace(hour=9), "old"), ("c1", h.replace(hour=12), "yes" * 30)],
                                  "contact_id string, enviada_em timestamp, texto string")
    got = {r.id: (r.situacao, r.ultima_mensagem) for r in queues.hold_replies(holds, contacts, texts).collect()}
    assert got == {1: ("respondeu", "yes" * 20), 2: ("sem_resposta", None), 3: ("sem_resposta", None), 4: ("sem_contato", None)}


def test_any_contact_of_a_phone_may_reply(spark):
    h = dt.datetime(2026, 3, 2, 10)
    holds = spark.createDataFrame([(1, "a", h, "ativa")], "request_id int, telefone string, criado_em timestamp, status string")
    contacts = spark.createDataFrame([("a", "c1"), ("a", "c2"), ("a", "c3"), ("a", None)], "telefone string, contact_id string")
    texts = spark.createDataFrame([("c1", h.replace(hour=9), "old"), ("c2", h.replace(hour=12), "yes")],
                                  "contact_id string, enviada_em timestamp, texto string")
    assert [tuple(r)[:3] for r in queues.hold_replies(holds, contacts, texts).collect()] == [(1, "c2", "respondeu")]
