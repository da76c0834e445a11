"""Ordered replay of authorization units per item: uses take a unit while fewer are used than authorized,
returns give one back. Shared by the usage ledger and the appointment change triggers.

Each item's events must be applied in order, so one item is folded by one task. Events are shuffled by item, sorted, and
folded by a streaming pass that keeps only the running count and the set of appointments holding a unit. No item's events
are ever held in one array or one Python object, however many there are.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

EVENT_COLUMNS = ["item_id", "k1", "k2", "op", "agendamento_id", "stored", "ts"]
OUT_SCHEMA = ("item_id bigint, limite int, k1 bigint, k2 bigint, op string, agendamento_id bigint, ts timestamp, "
              "aceito boolean, utilizadas int")


def _fold_stream(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Fold rows sorted by item and order, carrying one item's count and holders across batches."""
    item, used, holders = None, 0, set()
    for b in batches:
        aceito, utilizadas = [], []
        for it, lim, start, op, aid, stored in zip(b["item_id"].tolist(), b["limite"].tolist(), b["inicio"].tolist(),
                                                   b["op"].tolist(), b["agendamento_id"].tolist(), b["stored"].tolist()):
            if it != item:
                item, used, holders = it, int(start), set()
            if op == "uso":
                ok = used < lim
                if ok:
                    used += 1
                    holders.add(aid)
            else:
                ok = bool(stored) or aid in holders
                if ok:
                    used = max(used - 1, 0)
                    holders.discard(aid)
            aceito.append(ok)
            utilizadas.append(used)
        yield pd.DataFrame({
            "item_id": b["item_id"], "limite": pd.array(b["limite"], dtype="Int32"), "k1": b["k1"], "k2": b["k2"], "op": b["op"],
            "agendamento_id": b["agendamento_id"], "ts": b["ts"], "aceito": aceito, "utilizadas": pd.array(utilizadas, dtype="int32"),
        })


def replay_units(events: DataFrame, items: DataFrame) -> DataFrame:
    """Replay unit events (``EVENT_COLUMNS``: item, order keys ``k1`` then ``k2``, ``op`` in uso/devolucao,
    appointment, ``stored`` — a return allowed without a use in the replay — and a passed-through ``ts``)
    against ``items`` (``item_id``, ``limite``, ``inicio`` — units used before the first event). A use is
    accepted while fewer than ``limite`` units are used (none when it is NULL); a return takes one back, never below zero, when
    it is ``stored`` or the appointment holds a unit from an accepted use. One row per event of a known
    item with its outcome and the units used after it."""
    j = events.join(items, "item_id").select(*EVENT_COLUMNS, F.col("limite").cast("int").alias("limite"), F.col("inicio").cast("int").alias("inicio"))
    ordered = j.repartition("item_id").sortWithinPartitions("item_id", "k1", "k2", "op", "agendamento_id")
    return ordered.mapInPandas(_fold_stream, OUT_SCHEMA)
