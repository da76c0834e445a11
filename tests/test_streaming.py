import datetime as dt
import os
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql.streaming.stateful_processor import TimerValues

from clinicflow.sources.schemas import struct_type
from clinicflow.streaming import hold_lifecycle
from clinicflow.streaming import ingest_messages as im
from tests.oracle import assert_same, duck


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_ingest_matches_batch(spark, request, folder):
    base = request.getfixturevalue(folder)
    assert_same(im.run_ingest_messages(spark, base), duck(base), im.INGEST_MESSAGES_SQL)


def _split_feed(src: str, dest: str, parts: int) -> list[str]:
    """Cut the feed into arrival-ordered files, as it would land in a drop folder."""
    t = pq.read_table(src).sort_by("recebido_em")
    n = t.num_rows
    paths = []
    for i in range(parts):
        p = os.path.join(dest, f"part-{i:03d}.parquet")
        pq.write_table(t.slice(i * n // parts, (i + 1) * n // parts - i * n // parts), p)
        paths.append(p)
    return paths


def test_restart_gives_same_rows_as_one_run(spark, odd_dir, tmp_path):
    src = os.path.join(odd_dir, "webhook_mensagens.parquet")
    staged = tmp_path / "staged"
    staged.mkdir()
    files = _split_feed(src, str(staged), 6)
    drop = tmp_path / "drop"
    drop.mkdir()
    for f in files[:3]:
        os.link(f, drop / os.path.basename(f))
    store, ckpt = str(tmp_path / "store"), str(tmp_path / "ckpt")
    im.start_ingest(spark, str(drop), store, ckpt, max_files_per_trigger=1).awaitTermination()
    for f in files[3:]:
        os.link(f, drop / os.path.basename(f))
    im.start_ingest(spark, str(drop), store, ckpt, max_files_per_trigger=2).awaitTermination()
    restarted = im.current(spark, store, "mensagens")
    cols = ["message_id", "ticket_id", "contact_id", "telefone", "tipo", "texto", "enviada_em", "is_attachment"]
    assert_same(restarted.select(*cols), duck(odd_dir), im.INGEST_MESSAGES_SQL)
    contacts = im.current(spark, store, "contatos")
    assert contacts.count() == contacts.select("contact_id").distinct().count()


@pytest.mark.parametrize("files_per_batch", [1, 3])
def test_earliest_delivery_counts_in_any_order(spark, tmp_path, files_per_batch):
    """Made-up deliveries, the late copy of a message first."""
    schema = struct_type("webhook_mensagens")
    at = lambda hour: dt.datetime(2026, 3, 1, hour)

    def delivery(message, text, number, name, sent, received):
        return ("message.created", "t1", ("c1", number, name), (message, "text", text, None, at(sent)), at(received))

    for i, row in enumerate([
        delivery("m1", "late copy", None, None, 2, 9),
        delivery("m1", "first", "11 5555", "Ana", 2, 3),
        delivery("m2", "next", None, None, 5, 10),
    ]):
        spark.createDataFrame([row], schema).coalesce(1).write.mode("append").parquet(str(tmp_path / "in"))
    store = str(tmp_path / "store")
    im.start_ingest(spark, str(tmp_path / "in"), store, str(tmp_path / "ckpt"), files_per_batch).awaitTermination()
    messages = {r.message_id: r.texto for r in im.current(spark, store, "mensagens").collect()}
    assert messages == {"m1": "first", "m2": "next"}
    contact = im.current(spark, store, "contatos").first()
    assert (contact.telefone, contact.nome) == ("115555", "Ana")
    assert im.current(spark, store, "conversas").first().iniciada_em == at(2)


def test_untouched_hold_expires_and_keeps_blocking(spark, tmp_path):
    """Made-up holds. Slot 1 is never touched again, 2 is extended while overdue, 3 is confirmed and claimed anew. The
    stream stops after every file and goes on from its checkpoint; one run over all files gives the same."""
    at = lambda day, hour: dt.datetime(2026, 3, day, hour)
    files = [
        [(1, at(1, 8), "reservar", 10), (2, at(1, 8), "reservar", 20), (3, at(1, 9), "reservar", 30), (1, None, "liberar", 10)],
        [(1, at(2, 6), "reservar", 11), (3, at(2, 7), "confirmar", 30), (3, at(2, 7), "confirmar", 30)],
        [(1, at(3, 9), "reservar", 12), (2, at(3, 9), "prorrogar", 20), (3, at(3, 9), "reservar", 31), (4, at(3, 9), "liberar", 40)],
        [(5, at(4, 7), "reservar", 50)],
    ]
    rows = {}
    for run, stops in (("stopped", True), ("whole", False)):
        source, store, checkpoint = (str(tmp_path / run / name) for name in ("in", "out", "checkpoint"))
        for file in files:
            events = [(a, at(9, 0).date(), 600, *e) for a, *e in file]
            spark.createDataFrame(events, hold_lifecycle.EVENT_SCHEMA).coalesce(1).write.mode("append").parquet(source)
            if stops:
                hold_lifecycle.stream_hold_lifecycle(spark, source, store, checkpoint).awaitTermination()
        hold_lifecycle.stream_hold_lifecycle(spark, source, store, checkpoint, 1).awaitTermination()
        rows[run] = sorted(spark.read.parquet(store).collect())
    assert rows["stopped"] == rows["whole"]
    slot_1 = [(r.desde, r.estado) for r in rows["whole"] if r.agenda_logica_id == 1]
    assert slot_1 == [(at(1, 8), "reservada"), (at(2, 4), "vencendo"), (at(2, 8), "vencida")]
    now = {r.agenda_logica_id: r for r in hold_lifecycle.slot_states(spark.read.parquet(store)).collect()}
    states = {slot: (r.estado, r.titular, r.expira_em, r.bloqueado) for slot, r in now.items()}
    assert states == {
        1: ("vencida", 10, at(2, 8), True), 2: ("vencendo", 20, at(4, 9), True), 3: ("vencendo", 31, at(4, 9), True),
        5: ("reservada", 50, at(5, 7), True),
    }


def test_a_hold_settled_in_time_has_one_timer():
    """A made-up hold and a plain store: the timer for the expiry is set only when the hold is about to expire."""
    stored, timers = {}, []
    store = SimpleNamespace(get=lambda: stored.get("hold"), exists=lambda: "hold" in stored, clear=stored.clear,
                            update=lambda hold: stored.update(hold=hold))
    slots = hold_lifecycle.SlotHolds()
    slots.init(SimpleNamespace(getValueState=lambda *_: store, registerTimer=timers.append))
    slot, hour = (1, dt.date(2026, 3, 9), 600), hold_lifecycle.HOUR
    event = lambda em, acao: SimpleNamespace(em=em, acao=acao, paciente_id=10)
    assert [r.estado for r in slots.handleInputRows(slot, [event(0, "reservar")], None)] == ["reservada"]
    assert timers == [20 * hour // 1000 + 1]
    fired = lambda: [r.estado for r in slots.handleExpiredTimer(slot, TimerValues(0, timers[-1]), None)]
    assert fired() == ["vencendo"] and timers[1:] == [24 * hour // 1000 + 1]
    assert fired() == ["vencida"] and len(timers) == 2
