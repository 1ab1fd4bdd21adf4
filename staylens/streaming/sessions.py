"""Sessions of a stream, kept as state per user and corrected in place.

A late click can lengthen a session or join two. Spark's own session windows
can't take such a row back: without a watermark they repeat the whole table
in every micro-batch. Here a micro-batch touches only the users it holds
clicks of, and returns the sessions that are new or changed and, with a NULL
count, those that are gone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

SESSION_KEYS = ["username", "event_ts"]


def merged(starts: np.ndarray, ends: np.ndarray, events: np.ndarray, gap: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Spans at most ``gap`` apart joined into sessions, in order, with their events added up."""
    order = np.argsort(starts, kind="stable")
    starts, ends, events = starts[order], np.maximum.accumulate(ends[order]), events[order]
    first = np.flatnonzero(np.append(True, starts[1:] - ends[:-1] > gap))
    return starts[first], np.maximum.reduceat(ends, first), np.add.reduceat(events, first)


def session_changes(clicks: DataFrame, gap_s: int = 30, watermark: str | None = None) -> DataFrame:
    """Changes of the table (username, event_ts, events) of sessions, ``event_ts`` being the last click.

    ``clicks`` is a stream of (username, event_ts). With a ``watermark``,
    sessions that end more than the gap behind it leave the user's state, and
    clicks that come later from before that watermark are dropped. Without
    one the state keeps one span per session.
    """
    gap = gap_s * 1_000_000

    def update(key: tuple[str], batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        *known, closed = state.get if state.exists else ([], [], [], 0)
        before = [np.array(part, np.int64) for part in known]
        at = np.concatenate([batch["at"].to_numpy(np.int64) for batch in batches])
        at = at[at >= closed]
        if not len(at):
            return
        after = merged(*(np.concatenate(parts) for parts in zip(before, (at, at, np.ones_like(at)), strict=True)), gap)
        old, new = (dict(zip(part[1].tolist(), part[2].tolist(), strict=True)) for part in (before, after))
        changes = [(end, None) for end in old if end not in new] + [(end, events) for end, events in new.items() if old.get(end) != events]
        closed = max(closed, state.getCurrentWatermarkMs() * 1000) if watermark else closed
        state.update((*(part[after[1] + gap >= closed].tolist() for part in after), closed))
        yield pd.DataFrame({"username": key[0], "at": [c[0] for c in changes], "events": pd.array([c[1] for c in changes], "Int64")})

    given = clicks.where("username is not null")
    if watermark:
        given = given.withWatermark("event_ts", watermark)
    changes = given.select("username", "event_ts", F.unix_micros("event_ts").alias("at")).groupBy("username").applyInPandasWithState(
        update, "username string, at long, events long", "starts array<long>, ends array<long>, events array<long>, closed long", "update", GroupStateTimeout.NoTimeout
    )
    return changes.select("username", F.timestamp_micros("at").alias("event_ts"), "events")


def present(sessions: DataFrame) -> DataFrame:
    """The sessions that are still there."""
    return sessions.where("events is not null")
