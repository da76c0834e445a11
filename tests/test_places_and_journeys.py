"""Moving, offering and following appointments, compared with plain loops over the same tables, and small made-up cases
for what the tables lack."""

import collections
import datetime as dt
import statistics

from clinicflow.operators import identity, journeys, places
from clinicflow.operators.capacity import run_block_slots
from clinicflow.params import DEFAULT_AS_OF_DATE as TODAY
from clinicflow.sources.schemas import struct_type
from tests.oracle import rows_of, table

DAY = dt.timedelta(days=1)


def open_places(base):
    """Free places per agenda and released day from today on."""
    slots = {a["id"]: a["qtd_periodo"] or 0 for a in rows_of(base, "agendas_logicas")}
    free = collections.defaultdict(dict)
    for r in rows_of(base, "reservas"):
        if r["estado"] == "liberado" and r["data"] >= TODAY and r["agenda_logica_id"] in slots:
            free[r["agenda_logica_id"]][r["data"]] = slots[r["agenda_logica_id"]]
    for x in rows_of(base, "vagas_extras"):
        if x["status"] == "ativa" and x["data"] in free[x["agenda_logica_id"]]:
            free[x["agenda_logica_id"]][x["data"]] += x["quantidade"]
    for a in rows_of(base, "agendamentos"):
        if a["status"] not in (None, "cancelado") and a["data"] in free[a["agenda_logica_id"]]:
            free[a["agenda_logica_id"]][a["data"]] -= 1
    return {agenda: {day: n for day, n in sorted(days.items()) if n > 0} for agenda, days in free.items()}


def tuples(frame):
    return sorted(map(repr, map(tuple, frame.collect())))


def test_displaced_bookings_choose_in_turn(spark, base):
    blocks = collections.defaultdict(set)
    for r in rows_of(base, "reservas"):
        blocks[r["agenda_logica_id"], r["data"]].add(r["estado"])
    shut = {k for k, states in blocks.items() if k[0] and "bloqueado" in states and "liberado" not in states}
    displaced = [a for a in rows_of(base, "agendamentos") if a["status"] == "agendado" and a["data"] >= TODAY
                 and (a["agenda_logica_id"], a["data"]) in shut]
    free, want = open_places(base), []
    for a in sorted(displaced, key=lambda a: (a["data"], a["hora"] is None, a["hora"] or 0, a["id"])):
        left = free.get(a["agenda_logica_id"], {})
        new = min((d for d, n in left.items() if n and d > a["data"]), default=None)
        if new:
            left[new] -= 1
        want.append((a["id"], a["paciente_id"], a["agenda_logica_id"], a["data"], new))
    assert want and tuples(places.run_rebook_displaced(spark, base)) == sorted(map(repr, want))


def test_displaced_bookings_skip_days_before_their_own(spark):
    """Made-up: one place on day 1, 2 and 4. The second booking is later than the free place on day 2."""
    day = [TODAY + i * DAY for i in range(7)]
    booked = [(1, day[0], 60), (2, day[3], 50), (3, day[3], None), (4, day[0], None), (5, day[0], 70)]
    bookings = table(spark, "agendamentos", [
        dict(id=i, paciente_id=i, agenda_logica_id=9, data=d, hora=h, status="agendado") for i, d, h in booked])
    blocks = table(spark, "reservas", [dict(id=i, agenda_logica_id=9, data=day[i], estado="bloqueado") for i in (0, 3)])
    free = spark.createDataFrame([(9, day[i], 1) for i in (1, 2, 4)], "agenda_logica_id bigint, data date, lugares bigint")
    found = places.rebook_displaced(bookings, blocks, free, TODAY).collect()
    assert {r.agendamento_id: r.nova_data for r in found} == {1: day[1], 5: day[2], 4: day[4], 2: None, 3: None}


def test_waitlist_offers_follow_the_queue(spark, base):
    state = lambda text: (text or "").strip().lower()
    queue, seen = collections.defaultdict(list), set()
    order = lambda e: (state(e["prioridade"]) not in ("urgencia", "urgente"), e["entrou_em"] is None, e["entrou_em"] or TODAY, e["id"])
    for e in sorted(rows_of(base, "lista_espera"), key=order):
        who = e["agenda_logica_id"], e["paciente_id"]
        if state(e["status"]) == "aguardando" and all(who) and who not in seen:
            seen.add(who)
            queue[who[0]].append(e)
    want = []
    for agenda, days in open_places(base).items():
        line = [day for day, n in days.items() for _ in range(n)]
        want += [(e["id"], e["paciente_id"], agenda, k, day) for k, (e, day) in enumerate(zip(queue[agenda], line), 1)]
    assert want and tuples(places.run_waitlist_offers(spark, base)) == sorted(map(repr, want))


def test_chains_of_reschedulings(spark, base):
    rows = {a["id"]: a for a in rows_of(base, "agendamentos")}
    replaced = {a["reagendamento_de"] for a in rows.values()}
    want = []
    for a in rows.values():
        first, moves = a, 0
        while first["reagendamento_de"] in rows and moves <= len(rows):
            first, moves = rows[first["reagendamento_de"]], moves + 1
        if 0 < moves <= len(rows) and a["id"] not in replaced:
            want.append((a["id"], first["id"], moves, first["data"], a["data"], (a["data"] - first["data"]).days, a["status"]))
    assert want and tuples(journeys.run_reschedule_chains(spark, base)) == sorted(map(repr, want))


def test_long_chains_branches_and_loops(spark):
    """Made-up links: a chain of 70 with a branch, a loop with a tail, one that names itself, and an unknown original."""
    links = {i: i - 1 for i in range(2, 71)} | {1: None, 100: 35, 200: 202, 201: 200, 202: 201, 203: 202, 300: 300, 301: 300, 400: 999}
    rows = [dict(id=i, reagendamento_de=up, data=TODAY + i * DAY, status="agendado") for i, up in links.items()]
    found = journeys.reschedule_chains(table(spark, "agendamentos", [*rows, rows[3]])).collect()
    assert sorted((r.agendamento_id, r.original_id, r.remarcacoes, r.dias) for r in found) == [(70, 1, 69, 69), (100, 1, 35, 99)]
    assert journeys.reschedule_chains(table(spark, "agendamentos", rows[:1])).count() == 0


def test_steps_to_surgery(spark, base):
    visits = collections.defaultdict(list)
    for a in rows_of(base, "agendamentos"):
        if a["status"] in ("compareceu", "realizado") and a["paciente_id"]:
            visits[a["paciente_id"]].append(a)
    check_funnel(journeys.run_surgery_funnel(spark, base), visits)


def check_funnel(found, visits):
    other, months = {"OD": "OE", "OE": "OD"}, collections.defaultdict(lambda: [0] * 5)
    days = collections.defaultdict(list)
    for rows in visits.values():
        rows.sort(key=lambda a: (a["data"], a["hora"] is None, a["hora"] or 0, a["id"]))
        step = lambda kind, since, after=False: next(
            (a for a in rows if a["tipo"] == kind and (a["data"] > since if after else a["data"] >= since)), None)
        if not (first := step("consulta", dt.date.min)):
            continue
        month = months[first["data"].replace(day=1)]
        month[0] += 1
        bio = step("bio", first["data"])
        surgery = bio and step("cirurgia", bio["data"])
        postop = surgery and step("pos_op", surgery["data"], True)
        eye = lambda a: (a["lateralidade"] or "").strip().upper()
        second = postop and any(
            a["tipo"] == "cirurgia" and a["data"] > postop["data"] and eye(a) == other.get(eye(surgery), "-") for a in rows)
        for i, reached in enumerate((bio, surgery, postop, second), 1):
            month[i] += bool(reached)
        if surgery:
            days[first["data"].replace(day=1)].append((surgery["data"] - first["data"]).days)
    want = {m: (*counts, days.get(m) and round(statistics.mean(days[m]), 9)) for m, counts in months.items()}
    assert {r.mes: (*r[1:6], r[6] and round(r[6], 9)) for r in found.collect()} == want
    return want


def test_steps_to_surgery_in_order(spark):
    """Made-up visits of two patients; the second one's biometry comes too early."""
    kinds = [(1, "consulta", 0, None), (1, "bio", 0, None), (1, "cirurgia", 5, " od"), (1, "cirurgia", 5, "OE"), (1, "pos_op", 5, None),
             (1, "pos_op", 6, None), (1, "cirurgia", 6, "OE"), (1, "cirurgia", 9, "oe "), (2, "bio", 0, None), (2, "consulta", 3, None)]
    rows = [dict(id=i, paciente_id=p, tipo=t, data=dt.date(2026, 3, 1) + d * DAY, hora=9, status="realizado", lateralidade=eye)
            for i, (p, t, d, eye) in enumerate(kinds)]
    visits = {p: [r for r in rows if r["paciente_id"] == p] for p in (1, 2)}
    want = check_funnel(journeys.surgery_funnel(table(spark, "agendamentos", rows)), visits)
    assert want == {dt.date(2026, 3, 1): (2, 1, 1, 1, 1, 5)}


def test_referrals_at_risk(spark, base):
    free = collections.defaultdict(set)
    days = open_places(base)
    for a in rows_of(base, "agendas_logicas"):
        for service in ("exame", "cirurgia", "retorno"):
            if a["ativo"] is not False and (a["atendimentos_permitidos"] is None or service in a["atendimentos_permitidos"]):
                free[service] |= set(days.get(a["id"], ()))
    want = []
    for r in rows_of(base, "solicitacoes"):
        if r["status"] in ("pendente", "entregue") and r["requisicao_validade"] and r["requisicao_validade"] >= TODAY:
            service = "exame" if r["exame_id"] else "cirurgia" if r["procedimento_id"] else "retorno"
            first = min((d for d in free[service] if d >= max(TODAY, r["retorno_data"] or TODAY)), default=None)
            if first is None or r["requisicao_validade"] < first:
                want.append((r["id"], r["paciente_id"], service, r["requisicao_validade"], first))
    assert want and tuples(journeys.run_referral_expiry_risk(spark, base)) == sorted(map(repr, want))


def test_referral_on_its_last_day(spark):
    """Made-up: an agenda for exams only is free on day 3."""
    day = [TODAY + i * DAY for i in range(9)]
    agendas = table(spark, "agendas_logicas", [dict(id=1, atendimentos_permitidos=["exame"]), dict(id=2, atendimentos_permitidos=[])])
    free = spark.createDataFrame([(1, day[3], 1), (2, day[0], 1)], "agenda_logica_id bigint, data date, lugares bigint")
    cases = {1: (5, None, day[3]), 2: (5, None, day[2]), 3: (None, None, day[8]), 4: (5, day[4], day[8]), 5: (5, day[3], day[3])}
    referrals = table(spark, "solicitacoes", [
        dict(id=i, exame_id=e, retorno_data=since, requisicao_validade=until, status="pendente") for i, (e, since, until) in cases.items()])
    found = journeys.referral_expiry_risk(referrals, agendas, free, TODAY).collect()
    assert {r.solicitacao_id: r.primeira_vaga for r in found} == {2: day[3], 3: None, 4: None}


def exam_times(bookings, minutes):
    times = collections.defaultdict(list)
    for b in bookings:
        log = [(e["em"], i, e["status"].strip().lower()) for i, e in enumerate(b["eventos"] or []) if e["em"] and e["status"]]
        log.sort()
        begun = [i for i, e in enumerate(log) if e[2] == "em_execucao"]
        ids = sorted({e for e in b["exames"] or [] if e is not None})
        if ids and begun and log[-1][2] == "realizado":
            done = next(e for e in log[begun[-1]:] if e[2] == "realizado")
            times[tuple(ids)].append((done[0] - log[begun[-1]][0]).total_seconds() / 60)
    return {
        "+".join(map(str, ids)): (len(t), round(statistics.mean(t), 6), round(statistics.median(t), 6),
                                  None if any(minutes.get(i) is None for i in ids) else sum(minutes[i] for i in ids))
        for ids, t in times.items()
    }


def test_time_that_exams_take(spark, base):
    want = exam_times(rows_of(base, "exame_agendamentos"), {e["id"]: e["duracao_min"] for e in rows_of(base, "exames")})
    found = journeys.run_exam_time_study(spark, base).collect()
    assert want and {r.exames: (r.atendimentos, round(r.minutos_medio, 6), round(r.minutos_mediana, 6), r.minutos_previstos) for r in found} == want


def test_last_attempt_of_an_exam_counts(spark):
    """Made-up logs: repeated and undone attempts, a status without time, and one that ends in the queue again."""
    log = lambda *steps: [dict(id=i, status=s, em=m and dt.datetime(2026, 3, 1, 9, m), sala_id=1, tecnico_id=1) for i, (s, m) in enumerate(steps)]
    logs = [
        log(("em_execucao", 1), ("realizado", 5), ("agendado", 6), (" EM_execucao", 10), ("realizado", 17), ("realizado", 30)),
        log(("em_execucao", 1), ("realizado", 4), ("agendado", None)), log(("em_execucao", 1), ("realizado", 5), ("agendado", 6)),
        log(("realizado", 5)), [], None,
    ]
    bookings = table(spark, "exame_agendamentos", [dict(id=i, exames=[2, None, 1, 2], eventos=e) for i, e in enumerate(logs)])
    found = journeys.exam_time_study(bookings, table(spark, "exames", [dict(id=1, duracao_min=5), dict(id=2)])).collect()
    assert list(map(tuple, found)) == [("1+2", 2, 5.0, 5.0, None)]


def test_days_from_release_to_full(spark, base):
    slots = {r.reserva_id: r.slots for r in run_block_slots(spark, base).collect()}
    days, lead = {}, collections.defaultdict(list)
    for r in rows_of(base, "reservas"):
        if r["estado"] == "liberado" and r["agenda_logica_id"] and r["liberado_em"]:
            key, since = (r["agenda_logica_id"], r["data"]), r["liberado_em"].date()
            n, first = days.get(key, (0, since))
            days[key] = n + slots[r["id"]], min(first, since)
            lead[key[0]].append((r["data"] - since).days)
    booked = collections.defaultdict(list)
    for a in rows_of(base, "agendamentos"):
        if a["status"] != "cancelado":
            booked[a["agenda_logica_id"], a["data"]].append(a["criado_em"])
    want = {}
    for agenda, ahead in lead.items():
        waits, full = [], []
        own = {k: v for k, v in days.items() if k[0] == agenda}
        for key, (n, since) in own.items():
            line = [max(0, (t.date() - since).days) for t in sorted(booked[key])]
            waits += line
            full += line[n - 1 : n]
        mean = lambda values: round(statistics.mean(values), 9) if values else None
        want[agenda] = (len(ahead), mean(ahead), sum(n for n, _ in own.values()), len(waits), mean(waits), len(full), mean(full))
    found = journeys.run_agenda_release_lead(spark, base).collect()
    rounded = lambda v: round(v, 9) if isinstance(v, float) else v
    assert want and {r[0]: tuple(map(rounded, r[1:])) for r in found} == want


def test_one_record_for_each_person(spark, base):
    tax_id = lambda p: "".join(c for c in p["cpf"] or "" if c in "0123456789")
    people = collections.defaultdict(list)
    for p in sorted(rows_of(base, "pacientes"), key=lambda p: (p["criado_em"], p["id"])):
        people[tax_id(p) if len(tax_id(p)) == 11 else p["id"]].append(p)
    moved = {p["id"]: records[0]["id"] for records in people.values() for p in records[1:]}
    count = lambda name: collections.Counter(r["paciente_id"] for r in rows_of(base, name))
    counts = [count(name) for name in identity.COUNTED]
    tables = {name: spark.read.schema(struct_type(name)).parquet(f"{base}/{name}.parquet") for name in ["pacientes", "contatos", *identity.HISTORY]}
    new, removed = identity.unify_patients(tables)
    assert moved and tuples(removed) == sorted(repr((old, kept, *(c[old] for c in counts))) for old, kept in moved.items())
    first = lambda records, column: next((p[column] for p in records if p[column] is not None), None)
    kept = {records[0]["id"]: (first(records, "telefone"), first(records, "nascimento"), first(records, "nome")) for records in people.values()}
    assert {p.id: (p.telefone, p.nascimento, p.nome) for p in new["pacientes"].collect()} == kept
    for name in identity.HISTORY:
        want = collections.Counter((r["id"], moved.get(r["paciente_id"], r["paciente_id"])) for r in rows_of(base, name))
        assert collections.Counter((r.id, r.paciente_id) for r in new[name].collect()) == want
    links = lambda c: c["vinculos"] and [(v["id"], moved.get(v["paciente_id"], v["paciente_id"])) for v in c["vinculos"]]
    found = {c.id: c.vinculos and [(v.id, v.paciente_id) for v in c.vinculos] for c in new["contatos"].collect()}
    assert found == {c["id"]: links(c) for c in rows_of(base, "contatos")}
    assert identity.unify_patients(new)[1].count() == 0
