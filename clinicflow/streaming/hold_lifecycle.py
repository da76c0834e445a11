"""Streaming lifecycle of slot holds: claimed, extended, expiring, overdue, settled.

A patient who asks for a slot by message holds it for a day. Events (slot, time, action, patient) arrive as a stream;
each slot's open hold is kept in the state store, with timers for the moments when it is about to expire and when it
does. So a hold that nobody touches still becomes expiring and then overdue, as soon as the stream's clock, the
watermark, has passed those moments. An overdue hold keeps blocking the slot until somebody settles it.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StreamingQuery

SLOT = ["agenda_logica_id", "data", "hora"]
EVENT_SCHEMA = "agenda_logica_id bigint, data date, hora int, ts timestamp, acao string, paciente_id bigint"
STATE_SCHEMA = "titular bigint, expira_em bigint, estado string"
OUTPUT_SCHEMA = f"agenda_logica_id bigint, data date, hora int, desde bigint, {STATE_SCHEMA}"
Change = Row(*SLOT, "desde", "titular", "expira_em", "estado")
HOUR = 3_600_000_000  # all times are microseconds
HOLD = 24 * HOUR
WARNING = 4 * HOUR
LATE = "1 hour"
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
#: States in the order in which they follow each other when a slot enters several at one instant.
STATES = ["vencendo", "vencida", "prorrogada", "confirmada", "liberada", "reservada"]

Hold = tuple[int | None, int, str]  # holder, expiry, state


def passed(hold: Hold, now: int) -> Iterator[tuple[int, Hold]]:
    """What time alone has done to a hold by ``now``: from four hours before its expiry it is expiring, and after it
    overdue."""
    holder, expiry, state = hold
    if state in ("reservada", "prorrogada") and now >= expiry - WARNING:
        state = "vencendo"
        yield expiry - WARNING, (holder, expiry, state)
    if state == "vencendo" and now > expiry:
        yield expiry, (holder, expiry, "vencida")


def handled(hold: Hold | None, action: str, patient: int | None, now: int) -> Hold | None:
    """The slot's hold after an event, or None if the event changes nothing: a claim on a held slot is refused, and
    other actions need a hold."""
    if action == "reservar":
        return None if hold else (patient, now + HOLD, "reservada")
    if not hold:
        return None
    if action == "prorrogar":
        return hold[0], max(now, hold[1]) + HOLD, "prorrogada"
    settled = {"confirmar": "confirmada", "liberar": "liberada"}.get(action)
    return (hold[0], hold[1], settled) if settled else None


class SlotHolds(StatefulProcessor):
    """Keeps each slot's open hold and yields a row whenever its state changes."""

    def init(self, handle) -> None:
        self.handle = handle
        self.stored = handle.getValueState("hold", STATE_SCHEMA)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        before = hold = self.stored.get()
        for event in sorted(rows, key=lambda r: (r.em, r.acao or "", r.paciente_id or 0)):
            for since, state in passed(hold, event.em) if hold else ():
                hold = state
                yield Change(*key, since, *state)
            if changed := handled(hold, event.acao, event.paciente_id, event.em):
                yield Change(*key, event.em, *changed)
                hold = None if changed[2] in ("confirmada", "liberada") else changed
        if hold is None:
            if before:
                self.stored.clear()
        elif hold != before:
            self.stored.update(hold)
        if hold and (not before or hold[1] != before[1]):
            self.handle.registerTimer((hold[1] - WARNING) // 1000 + 1)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[Row]:
        """Timers of holds that were since extended or settled change nothing. A hold that is about to expire gets its
        second timer only now: most holds are settled before, and each call to the state store takes time."""
        before = hold = self.stored.get()
        for since, state in passed(hold, timerValues.getCurrentWatermarkInMs() * 1000) if hold else ():
            hold = state
            yield Change(*key, since, *state)
        if hold != before:
            self.stored.update(hold)
        if hold and hold[2] == "vencendo":
            self.handle.registerTimer(hold[1] // 1000 + 1)


def stream_hold_lifecycle(
    spark: SparkSession, source: str, store: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> StreamingQuery:
    """Start the stream over event files in ``source`` (:data:`EVENT_SCHEMA`); it ends when all are read.

    Every change of a slot's state is appended to ``store`` exactly once, also after a restart from ``checkpoint``.
    Events may arrive up to an hour late; later ones, and ones without a time or a complete slot, are left out.
    """
    reader = spark.readStream.schema(EVENT_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    events = reader.parquet(source).dropna(subset=[*SLOT, "ts"]).withWatermark("ts", LATE)
    events = events.withColumn("em", F.unix_micros("ts"))
    states = events.groupBy(*SLOT).transformWithState(SlotHolds(), OUTPUT_SCHEMA, "append", "eventTime")
    states = states.withColumns({c: F.timestamp_micros(c) for c in ("desde", "expira_em")})
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, ROCKSDB)  # timers need it; a query keeps the setting with which it starts
    try:
        sink = states.writeStream.format("parquet").option("path", store).option("checkpointLocation", checkpoint)
        return sink.outputMode("append").trigger(availableNow=True).start()
    finally:
        spark.conf.set(STATE_STORE, before)


def slot_states(changes: DataFrame) -> DataFrame:
    """The latest state of every slot, whether it is ``bloqueado`` (held by somebody) and since when."""
    order = F.struct("desde", F.array_position(F.array(*map(F.lit, STATES)), F.col("estado")))
    last = changes.groupBy(*SLOT).agg(F.max_by(F.struct("desde", "titular", "expira_em", "estado"), order).alias("last"))
    return last.select(*SLOT, "last.*").withColumn("bloqueado", ~F.col("estado").isin("confirmada", "liberada"))
