"""Reports that keep each log partition's history as state, whatever order its messages arrive in.

* Late messages: every message is judged against the newest timestamp at lower offsets. When older
  messages arrive after newer ones, those that they make late are reported then.
* Consumer lag: messages and commits both update the report of the groups that they concern.

The state of a partition is cut into chunks of offsets. Each has a summary, so a micro-batch reads and
writes only the chunks that it touches or changes the verdict of.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery

from tidewater.operators.log import GTP, TP
from tidewater.streaming.runner import run_stateful

#: Offsets in a chunk: a full one has a megabyte of state.
CHUNK = 1 << 16
#: Before all times and sequence numbers, yet far enough from the end that differences fit 64 bits.
NEVER = -(1 << 61)


def newest_before(times: np.ndarray, carry: int) -> np.ndarray:
    """The greatest time before each one, or ``carry`` if that is greater."""
    return np.maximum.accumulate(np.concatenate([[carry], times[:-1]])) if len(times) else times


class LateMessages(StatefulProcessor):
    """Emits a message when it becomes late, and again whenever its lateness grows."""

    def __init__(self, threshold_us: int, chunk: int):
        self.threshold_us, self.chunk = threshold_us, chunk

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.messages = handle.getMapState("messages", "chunk long", "offsets binary, times binary")
        self.newest = handle.getMapState("newest", "chunk long", "time long")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        for frame in rows:
            found = self.add(frame["offset"].to_numpy(np.int64), frame["at"].to_numpy(np.int64))
            if len(found):
                yield found.assign(topic=key[0], partition=np.int32(key[1]))[["topic", "partition", "offset", "at", "newest"]]

    def add(self, offsets: np.ndarray, times: np.ndarray) -> pd.DataFrame:
        """Store messages and return those that are late now and weren't, or not as much."""
        arrived = dict(list(pd.DataFrame({"offset": offsets, "at": times}).groupby(offsets // self.chunk)))
        tops = {k: v for (k,), (v,) in self.newest.iterator()}
        before = after = NEVER  # the newest time in earlier chunks, without and with what arrived
        late = []
        for chunk in sorted({*tops, *arrived}):
            if chunk in arrived or before != after:
                held = self.messages.getValue((int(chunk),)) or (b"", b"")
                old_offsets, old_times = (np.frombuffer(x, np.int64) for x in held)
                now_offsets, now_times = old_offsets, old_times
                if chunk in arrived:
                    both = pd.concat([pd.DataFrame({"offset": old_offsets, "at": old_times}), arrived[chunk]]).groupby("offset")["at"].max()
                    now_offsets, now_times = both.index.to_numpy(np.int64), both.to_numpy(np.int64)
                    self.messages.updateValue((int(chunk),), (now_offsets.tobytes(), now_times.tobytes()))
                    self.newest.updateValue((int(chunk),), (int(now_times.max()),))
                newest = newest_before(now_times, after)
                known = pd.Series(newest_before(old_times, before), old_offsets).reindex(now_offsets, fill_value=NEVER).to_numpy()
                told = newest - now_times > self.threshold_us
                told &= newest != known
                late.append(pd.DataFrame({"offset": now_offsets[told], "at": now_times[told], "newest": newest[told]}))
                after = max(after, int(now_times.max(initial=NEVER)))
            else:
                after = max(after, tops[chunk])
            before = max(before, tops.get(chunk, NEVER))
        return pd.concat(late) if late else pd.DataFrame()


def start_late_messages(
    log: DataFrame, out_dir: str, checkpoint: str, threshold_seconds: float = 60.0, trigger: dict | None = None, chunk: int = CHUNK
) -> StreamingQuery:
    """Report late messages of a streaming DataFrame of log rows to ``out_dir`` as they show."""
    slim = log.select(*TP, "offset", F.unix_micros("timestamp").alias("at"))
    reports = slim.groupBy(*TP).transformWithStateInPandas(
        LateMessages(round(threshold_seconds * 1_000_000), chunk),
        outputStructType="topic string, partition int, offset long, at long, newest long", outputMode="Append", timeMode="None",
    )
    return run_stateful(reports, out_dir, checkpoint, trigger)


def late_messages(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every late message so far with the newest timestamp at lower offsets and the lag in seconds."""
    reports = spark.read.schema("topic string, partition int, offset long, at long, newest long").parquet(out_dir)
    last = reports.groupBy(*TP, "offset", "at").agg(F.max("newest").alias("newest"))
    return last.select(
        *TP, "offset", F.timestamp_micros("at").alias("timestamp"), F.timestamp_micros("newest").alias("newest_before"),
        ((F.col("newest") - F.col("at")) / F.lit(1_000_000.0)).alias("lateness_seconds"),
    )


class ConsumerLag(StatefulProcessor):
    """Emits the new report of each group that messages or a commit changed."""

    def __init__(self, chunk: int):
        self.chunk = chunk

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.messages = handle.getMapState("messages", "chunk long", "offsets binary")
        self.sizes = handle.getMapState("sizes", "chunk long", "n long")
        self.positions = handle.getMapState("positions", "group_id string", "next_offset long, seq long")
        self.steps = handle.getValueState("steps", "n long")

    def handleInitialState(self, key, initialState: pd.DataFrame, timerValues) -> None:
        for group, offset in zip(initialState["group_id"], initialState["next_offset"], strict=True):
            self.positions.updateValue((group,), (int(offset), NEVER))

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        changed, more = set(), False
        for frame in rows:
            commits = frame[frame["group_id"].notna()]
            newest = commits.sort_values(["seq", "offset"]).groupby("group_id").last()
            for group, offset, seq in zip(newest.index, newest["offset"], newest["seq"], strict=True):
                offer = (int(seq), int(offset))
                held = self.positions.getValue((group,))
                if held is None or offer > (held[1], held[0]):
                    self.positions.updateValue((group,), (offer[1], offer[0]))
                    changed.add(group)
            offsets = frame.loc[frame["group_id"].isna(), "offset"].to_numpy(np.int64)
            for chunk in np.unique(offsets // self.chunk).tolist():
                held = np.frombuffer((self.messages.getValue((chunk,)) or (b"",))[0], np.int64)
                now = np.union1d(held, offsets[offsets // self.chunk == chunk])
                if len(now) > len(held):
                    self.messages.updateValue((chunk,), (now.tobytes(),))
                    self.sizes.updateValue((chunk,), (len(now),))
                    more = True
        sizes = {k: n for (k,), (n,) in self.sizes.iterator()}
        if sizes and (changed or more):
            step = (self.steps.get() or (0,))[0] + 1
            self.steps.update((step,))
            groups = {group: offset for (group,), (offset, _) in self.positions.iterator() if more or group in changed}
            if groups:
                yield self.report(sizes, groups).assign(topic=key[0], partition=np.int32(key[1]), step=step)[REPORT]

    def report(self, sizes: dict[int, int], groups: dict[str, int]) -> pd.DataFrame:
        chunks = np.array(sorted(sizes))
        later = np.cumsum([0, *(sizes[c] for c in chunks[::-1].tolist())])[::-1]  # messages from each chunk on
        held = {}

        def offsets(chunk: int) -> np.ndarray:
            if chunk not in held:
                held[chunk] = np.frombuffer(self.messages.getValue((chunk,))[0], np.int64)
            return held[chunk]

        earliest, latest = int(offsets(int(chunks[0]))[0]), int(offsets(int(chunks[-1]))[-1]) + 1
        out = []
        for group, start in groups.items():
            at = int(np.searchsorted(chunks, start // self.chunk))
            read = int(np.searchsorted(offsets(int(chunks[at])), start)) if at < len(chunks) and chunks[at] == start // self.chunk else 0
            out.append((group, start, earliest, latest, max(0, latest - max(start, earliest)), int(later[at]) - read))
        return pd.DataFrame(out, columns=["group_id", "next_offset", "earliest_offset", "latest_offset", "lag", "pending_messages"])


FIGURES = ["next_offset", "earliest_offset", "latest_offset", "lag", "pending_messages"]
REPORT = [*GTP, *FIGURES, "step"]
REPORT_SCHEMA = "group_id string, topic string, partition int, " + ", ".join(f"{x} long" for x in [*FIGURES, "step"])


def start_lag_report(
    log: DataFrame, writes: DataFrame, commits: DataFrame, out_dir: str, checkpoint: str, trigger: dict | None = None, chunk: int = CHUNK
) -> StreamingQuery:
    """Keep the lag of consumer groups in ``out_dir`` while messages (``log``) and commits (``writes``) stream in.

    ``commits`` is a table with the positions before the first commit; it is read when the stream first starts.
    """
    messages = log.select(*TP, "offset", F.lit(None).cast("string").alias("group_id"), F.lit(None).cast("long").alias("seq"))
    moves = writes.select(*TP, F.col("next_offset").alias("offset"), "group_id", "seq")
    reports = messages.union(moves).groupBy(*TP).transformWithStateInPandas(
        ConsumerLag(chunk), outputStructType=REPORT_SCHEMA, outputMode="Append", timeMode="None",
        initialState=commits.select(*GTP, "next_offset").groupBy(*TP),
    )
    return run_stateful(reports, out_dir, checkpoint, trigger)


def lag_report(spark: SparkSession, out_dir: str) -> DataFrame:
    """The newest report of each group and partition that holds messages."""
    reports = spark.read.schema(REPORT_SCHEMA).parquet(out_dir)
    last = reports.groupBy(*GTP).agg(F.max(F.struct("step", *FIGURES)).alias("_last"))
    return last.select(*GTP, *[F.col(f"_last.{x}").alias(x) for x in FIGURES])
