"""Appointment change processing: apply a batch of changes the way the database triggers fire on an update
of an appointment, in their firing order (alphabetical by trigger name): payout freeze, authorization use,
authorization return, cancellation stamp and visit registration. Returns the changed rows, the new table
and the authorization usage ledger of the batch.

Only the appointments named in the batch are touched: they are joined out of the current table once, run
through the rules, and swapped back in, so a batch costs a join of its own size against the table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clinicflow.functions.exprs import ATTENDED, attended, is_
from clinicflow.operators.attendance import freeze_payouts, register_visits
from clinicflow.operators.authorizations import authorization_items
from clinicflow.operators.booking import stamp_cancellation
from clinicflow.operators.units import replay_units
from clinicflow.session import output_dir
from clinicflow.sources.tables import distinct_rows


def usage_events(changes: DataFrame, agendamentos: DataFrame, refused: DataFrame | None = None) -> DataFrame:
    """Unit events of a batch of changes (``seq``, ``id``, ``status``, and optionally
    ``autorizacao_item_id``): a change that sets an item other than the appointment's current one uses a
    unit of it; a change into 'cancelado' from another known status returns a unit of the appointment's
    item (``stored`` tells whether that item was already on the stored row). Within one change the use comes
    first, as its trigger fires first. Uses in ``refused`` (``id``, ``seq``) leave the appointment with the item it had."""
    cur = distinct_rows(agendamentos.select("id", "status", "autorizacao_item_id"), "agendamentos")
    item = F.col("autorizacao_item_id") if "autorizacao_item_id" in changes.columns else F.lit(None).cast("bigint")
    ch = changes.select("seq", "id", "status", item.alias("_item")).join(
        cur.select("id", F.col("status").alias("_stored"), F.col("autorizacao_item_id").alias("_stored_item")), "id")
    taken = F.col("_item")
    if refused is not None:
        ch = ch.join(refused.select("id", "seq", F.lit(True).alias("_refused")), ["id", "seq"], "left")
        taken = F.when(F.col("_refused").isNull(), F.col("_item"))
    ch = ch.withColumn("_taken", taken)
    w = Window.partitionBy("id").orderBy("seq")
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    ch = ch.withColumn("_old", F.coalesce(F.lag("status").over(w), F.col("_stored"))).withColumn(
        "_prev_item", F.coalesce(F.last("_taken", ignorenulls=True).over(before), F.col("_stored_item")))
    new_item = F.coalesce("_taken", "_prev_item")
    stored = F.last("_taken", ignorenulls=True).over(before).isNull()
    ch = ch.withColumn("_stored_item_now", stored)
    use = ch.where(F.col("_item").isNotNull() & ~F.col("_item").eqNullSafe(F.col("_prev_item"))).select(
        F.col("_item").alias("item_id"), "seq", F.lit(1).alias("sub"), F.lit("uso").alias("op"), "id", F.lit(False).alias("stored"))
    back = ch.where((F.col("status") == "cancelado") & (F.col("_old") != "cancelado") & new_item.isNotNull()).select(
        new_item.alias("item_id"), "seq", F.lit(2).alias("sub"), F.lit("devolucao").alias("op"), "id",
        (F.col("_taken").isNull() & F.col("_stored_item_now")).alias("stored"))
    return use.unionByName(back)


def authorization_use(events: DataFrame, autorizacoes: DataFrame, start: DataFrame | None = None) -> DataFrame:
    """Replay unit events per item in order, starting from the item's stored used count: a use is accepted
    while fewer units are used than authorized, else rejected (and reported, not raised; the rejected change
    does not set the item). A return takes one unit back, never below zero, when the item was on the stored
    row or its use was accepted earlier in the replay; otherwise the appointment never held the item and
    nothing happens. Events of unknown items change nothing and are dropped. One row per
    event with its outcome and the units used after it. An item's events are those of one batch. ``start``
    (``item_id``, ``utilizadas``) overrides the stored used count, for items that earlier batches changed."""
    items = authorization_items(autorizacoes).select(
        F.col("id").alias("item_id"), F.coalesce("quantidade_autorizada", F.lit(0)).cast("int").alias("limite"),
        F.coalesce("quantidade_utilizada", F.lit(0)).alias("inicio"))
    if start is not None:
        items = items.join(start.select("item_id", F.col("utilizadas").alias("_u")), "item_id", "left").select(
            "item_id", "limite", F.coalesce("_u", "inicio").alias("inicio"))
    ev = events.select("item_id", F.col("seq").cast("bigint").alias("k1"), F.col("sub").cast("bigint").alias("k2"), "op",
                       F.col("id").alias("agendamento_id"), "stored", F.lit(None).cast("timestamp").alias("ts"))
    out = replay_units(ev, items).where((F.col("op") == "uso") | F.col("aceito"))
    return out.select("item_id", "limite", F.col("k1").alias("seq"), F.col("k2").cast("int").alias("sub"), "op", "agendamento_id",
                      "aceito", "utilizadas")


def contested_uses(changes: DataFrame, agendamentos: DataFrame) -> DataFrame:
    """Appointments (``id``, and ``_last``, their last use or cancellation) of which a refused use can change a later event:
    those that have another item to fall back on, or ask for a unit again. Without either, a cancellation after a refused
    use has nothing to return, whatever else happens."""
    item = F.col("autorizacao_item_id") if "autorizacao_item_id" in changes.columns else F.lit(None).cast("bigint")
    asked = changes.groupBy("id").agg(
        F.count(item).alias("_uses"), F.min(F.when(item.isNotNull(), F.col("seq"))).alias("_first"),
        F.max(F.when(item.isNotNull() | is_("status", "cancelado"), F.col("seq"))).alias("_last")).where("_first < _last")
    held = distinct_rows(agendamentos.select("id", F.col("autorizacao_item_id").alias("_held")), "agendamentos")
    return asked.join(held, "id").where("_uses > 1 or _held is not null").select("id", "_last")


def replay_uses(changes: DataFrame, agendamentos: DataFrame, autorizacoes: DataFrame, start: DataFrame | None = None) -> DataFrame:
    """The usage ledger of a batch of changes (see :func:`authorization_use`), where appointments and items decide each
    other: a refused use leaves the appointment with its former item, so a later cancellation returns that item's unit,
    which may let another appointment in.

    One replay settles all items but those of appointments with :func:`contested_uses`. Only these items are replayed again,
    with the uses refused so far, until the same ones are refused again. Each round settles at least the earliest outcome
    still open."""
    spark, root = changes.sparkSession, output_dir(changes.sparkSession, "unit_replay")

    def kept(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{root}/{name}")
        return spark.read.schema(rows.schema).parquet(f"{root}/{name}")

    ledger = kept(authorization_use(usage_events(changes, agendamentos), autorizacoes, start), "once")
    contested = kept(contested_uses(changes, agendamentos), "contested")
    if contested.isEmpty():
        return ledger
    item = F.col("autorizacao_item_id").alias("item_id")
    named = agendamentos.join(changes.select("id").distinct(), "id", "left_semi").select("id", item).union(changes.select("id", item))
    items = kept(named.join(contested, "id", "left_semi").where("item_id is not null").select("item_id").distinct(), "items")
    ids = kept(named.join(items, "item_id", "left_semi").select("id").distinct(), "ids")
    some, stored = kept(changes.join(ids, "id", "left_semi"), "changes"), agendamentos.join(ids, "id", "left_semi")
    stored = kept(stored.select("id", "status", "autorizacao_item_id"), "stored")
    refused, before, rounds = None, (0, None), 0
    while True:
        events = usage_events(some, stored, refused).join(items, "item_id", "left_semi")
        settled = kept(authorization_use(events, autorizacoes, start), f"settled_{rounds}")
        taken = settled.where((F.col("op") == "uso") & F.col("aceito")).select(F.col("agendamento_id").alias("id"), "seq")
        refused = events.where(F.col("op") == "uso").join(taken, ["id", "seq"], "left_anti")  # also of unknown items
        refused = kept(refused.join(contested, "id").where("seq < _last").select("id", "seq"), f"refused_{rounds}")
        found = tuple(refused.agg(F.count("*"), F.sum(F.xxhash64("id", "seq").cast("decimal(38,0)"))).first())
        if found == before:
            return ledger.join(items, "item_id", "left_anti").unionByName(settled)
        before, rounds = found, rounds + 1


def eyes_left_pending(ledger: DataFrame, changed: DataFrame, solicitacoes: DataFrame) -> DataFrame:
    """Requests for both eyes of which the accepted bookings of a batch leave one pending: each booking on an item of
    fewer than two units leaves the eye that it does not treat, and the latest one counts. The request is then
    'entregue' with the units that the insurer authorized."""
    booked = ledger.where((F.col("op") == "uso") & F.col("aceito") & (F.col("limite") < 2))
    eye = F.upper(F.trim("lateralidade"))
    other = F.when(eye == "OD", F.lit("OE")).when(eye == "OE", F.lit("OD")).otherwise(F.lit("AO"))
    left = F.struct(other.alias("olhos_pendentes"), F.lit("entregue").alias("status"), F.col("limite").alias("quantidade_autorizada"))
    both = solicitacoes.where(F.upper(F.trim("lateralidade")) == "AO").select(F.col("id").alias("solicitacao_id"))
    per_request = changed.join(booked.select(F.col("agendamento_id").alias("id"), "seq", "limite"), "id").groupBy("solicitacao_id")
    return per_request.agg(F.max_by(left, "seq").alias("r")).join(both, "solicitacao_id").select("solicitacao_id", "r.*")


def _apply_attendance(
    changes: DataFrame, stamped: DataFrame, agendas: DataFrame, pacientes: DataFrame, as_of: dt.datetime
) -> DataFrame:
    """Payout freeze and visit registration of appointments that were attended at any change, also when a later
    change of the same batch left that state. ``stamped`` has the rows after all changes and ``_chegada_antes``, the
    arrival stored before them; a visit takes only an arrival known by the time it was attended."""
    arrived = F.col("status").isin("compareceu", "em_atendimento")
    marks = changes.groupBy("id").agg(
        F.min(F.when(attended(), F.col("seq"))).alias("_atendido"), F.min(F.when(arrived, F.col("seq"))).alias("_chegou"))
    too_late = F.col("_chegada_antes").isNull() & F.coalesce(F.col("_chegou") > F.col("_atendido"), F.lit(False))
    rows = stamped.join(marks, "id").withColumns({
        "_status": F.col("status"),
        "_chegada": F.col("chegada_em"),
        "status": F.when(F.col("_atendido").isNotNull(), F.lit(ATTENDED[0])).otherwise(F.col("status")),
        "chegada_em": F.when(~too_late, F.col("chegada_em")),
    })
    _, frozen = freeze_payouts(rows, agendas, as_of, copies=False)
    _, visited = register_visits(frozen, pacientes, as_of, copies=False)
    return visited.withColumns({"status": F.col("_status"), "chegada_em": F.col("_chegada")})


def apply_appointment_changes(
    changes: DataFrame, agendamentos: DataFrame, agendas: DataFrame, pacientes: DataFrame, as_of: dt.datetime,
    autorizacoes: DataFrame | None = None, start: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame, DataFrame | None]:
    """Apply changes (``seq``, ``id``, ``status``, ``ts``, optionally ``autorizacao_item_id``) to the
    appointments: the status and write-once stamps of ``stamp_cancellation``, the item of the last accepted
    use, then the payout freeze and the visit registration for rows that were attended at any change. With
    ``autorizacoes`` the batch's unit events are replayed against the items (from ``start``'s used counts
    where given). Returns (changed rows with
    every column, new appointments table, usage ledger or None)."""
    cur = distinct_rows(agendamentos, "agendamentos")
    ids = changes.select("id").distinct()
    touched = cur.join(ids, "id")
    stamped = stamp_cancellation(changes, touched)
    before = touched.withColumn("_chegada_antes", F.col("chegada_em"))
    columns = [*agendamentos.columns, "_chegada_antes"]
    upd = before.drop("status", "cancelado_em", "cancelado_com_antecedencia_h", "chegada_em").join(stamped, "id").select(*columns)
    ledger = None
    if autorizacoes is not None:
        ledger = replay_uses(changes, touched, autorizacoes, start)
        taken = ledger.where((F.col("op") == "uso") & F.col("aceito")).groupBy(F.col("agendamento_id").alias("id")).agg(
            F.max_by("item_id", "seq").alias("_item"))
        upd = upd.join(taken, "id", "left").withColumn("autorizacao_item_id", F.coalesce("_item", "autorizacao_item_id")).select(*columns)
    visited = _apply_attendance(changes, upd, agendas, pacientes, as_of).select(*agendamentos.columns)
    table = cur.join(ids, "id", "left_anti").unionByName(visited)
    return visited, table, ledger
