"""Exam jobs on the stored bookings and catalogue, recounted with plain Python, and small made-up cases."""

import collections

from clinicflow.operators import exams, queues
from tests.oracle import rows_of, table


def log_of(booking):
    events = [(e["em"], i, e["status"].strip().lower()) for i, e in enumerate(booking["eventos"] or []) if e["em"] and e["status"]]
    return [status for _, _, status in sorted(events)]


def test_queue_counts_follow_the_latest_event(spark, base):
    want = collections.defaultdict(collections.Counter)
    for b in rows_of(base, "exame_agendamentos"):
        want[b["data"]][[*["agendado"], *log_of(b)][-1]] += 1
    found = exams.run_exam_queue_kpis(spark, base).collect()
    assert len(found) == len(want)
    for r in found:
        n = want[r.data]
        assert (r.aguardando, r.em_execucao, r.finalizados) == (
            n["agendado"] + n["chamado"], n["em_execucao"], n["realizado"] + n["faltou"])


def test_exams_are_numbered_by_day(spark, base):
    days = collections.defaultdict(list)
    for b in rows_of(base, "exame_agendamentos"):
        days[b["data"]].append((b["ini"] is None, b["ini"] or 0, b["criado_em"], b["id"]))
    want = {b[-1]: i for line in days.values() for i, b in enumerate(sorted(line), 1)}
    assert {r.id: r.numero for r in exams.run_number_exam_slots(spark, base).collect()} == want


def test_preparation_of_every_booking(spark, base):
    known = {e["id"]: e for e in rows_of(base, "exames")}
    want = {}
    for b in rows_of(base, "exame_agendamentos"):
        listed = [e for e in b["exames"] or [] if e is not None]
        prepared = [p for e in listed if e in known and (p := (known[e]["preparo"] or "").strip())]
        labels = [(known[e]["sigla"] or known[e]["nome"]) if e in known else str(e) for e in listed]
        want[b["id"]] = labels, list(dict.fromkeys(prepared)), any(known[e]["dilata"] for e in listed if e in known)
    assert {r.id: (r.rotulos, r.preparos, r.dilata) for r in exams.run_exam_preparation(spark, base).collect()} == want


def test_starts_are_free_and_within_opening_hours(spark, base):
    rooms = {r["id"]: r for r in rows_of(base, "salas")}
    taken = collections.defaultdict(list)
    for b in rows_of(base, "exame_agendamentos"):
        if b["ini"] is not None and [*["agendado"], *log_of(b)][-1] not in ("cancelado", "faltou"):
            taken[b["sala_id"], b["data"]].append((b["ini"], b["ini"] + 15 if b["fim"] is None else b["fim"]))
    found = exams.run_exam_start_candidates(spark, base).collect()
    assert found
    for r in found:
        room = rooms[r.sala_id]
        assert (room["hora_abre"] or 420) <= r.inicio and r.fim <= (room["hora_fecha"] or 1140) and r.inicio % 5 == 0
        assert not any(r.inicio < end and r.fim > start for start, end in taken[r.sala_id, r.data])


def test_room_open_for_just_one_block(spark):
    """Made-up room, open 07:01 to 07:31: its only start on the grid would end after closing time."""
    rooms = table(spark, "salas", [dict(id=1, hora_abre=421, hora_fecha=451), dict(id=2, hora_abre=420, hora_fecha=455)])
    none = spark.createDataFrame([], "sala_id bigint, data date, ini int, fim int")
    days = spark.sql("SELECT explode(array(1L, 2L)) AS sala_id, DATE '2026-03-02' AS data")
    found = queues.exam_start_candidates(rooms, none, days, duration=30).collect()
    assert sorted((r.sala_id, r.inicio) for r in found) == [(2, 420), (2, 425)]


def test_every_device_has_its_rooms(spark, base):
    rooms = {r["id"]: r for r in rows_of(base, "salas")}
    want = collections.defaultdict(set)
    for e in rows_of(base, "exames"):
        for device, room in ((e["equipamento"], e["sala_id"]), (e["equipamento_alternativo"], e["sala_alternativa_id"])):
            if device and room in rooms and rooms[room]["tipo"]:
                kind = rooms[room]["tipo"]
                want[device, kind] |= {i for i, r in rooms.items() if r["tipo"] == kind and r["ativo"] is not False}
    found = exams.run_resource_eligibility(spark, base).where("equipamento_id IS NOT NULL").collect()
    assert want and {(r.equipamento_id, r.tipo): set(r.sala_ids) for r in found} == {k: v for k, v in want.items() if v}
