"""Running totals of file transfers, kept as state per request.

Blocks arrive late, out of order and more than once. The state of a request
holds its totals and, in parts of ``PART_BLOCKS`` numbers, the copy that counts
of every block. A batch reads and writes only the parts its own rows fall in, so
its cost does not depend on how much has arrived before.
"""

from __future__ import annotations

import hashlib
import pickle
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

PART_BLOCKS = 256
HOUR = 3_600_000_000
OUTPUT = ("request_id long, window_start timestamp_ntz, n_blocks long, n_bytes long, contiguous boolean, md5 string, "
          "first_received_at timestamp_ntz, last_received_at timestamp_ntz")
TIMES = ["window_start", "first_received_at", "last_received_at"]


class TransferTotals(StatefulProcessor):
    """Emits the totals of every request that a batch touched.

    A block counts once per number: the copy sent first, then the one received
    first, then the one with the lowest bytes. With ``by_hour`` there is a row
    for each hour of sending, otherwise one row; with ``digest`` it has the MD5
    of the joined blocks once their numbers run from 0 without a gap.
    """

    def __init__(self, by_hour: bool = False, digest: bool = False):
        self.by_hour, self.digest = by_hour, digest

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.totals = handle.getValueState("totals", "n_blocks long, n_bytes long, first_block long, last_block long, "
                                                     "first_received long, last_received long, md5 string")
        self.parts = handle.getMapState("parts", "part long", "copies binary")
        self.hours = handle.getMapState("hours", "hour long", "n_blocks long, n_bytes long")

    def _part(self, number: int) -> dict[int, tuple[int, int, bytes]]:
        """The counted copies of a part: sending time, receiving time and bytes by block number."""
        return pickle.loads(self.parts.getValue((number,))[0]) if self.parts.containsKey((number,)) else {}

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        held = self.totals.get() if self.totals.exists() else (0, 0, None, None, None, None, None)
        n_blocks, n_bytes, first, last, first_received, last_received, md5 = held
        parts: dict[int, dict] = {}
        changed: set[int] = set()
        hours: dict[int, list[int]] = {}
        for frame in rows:
            times = [frame[c].astype("datetime64[us]").astype("int64").tolist() for c in ("sent_at", "received_at")]
            for number, sent, received, block in zip(frame["block_no"].tolist(), *times, frame["block"].tolist()):
                at = number // PART_BLOCKS
                copies = parts[at] if at in parts else parts.setdefault(at, self._part(at))
                first_received = received if first_received is None else min(first_received, received)
                last_received = received if last_received is None else max(last_received, received)
                new, old = (sent, received, bytes(block)), copies.get(number)
                if old and old <= new:
                    continue
                copies[number] = new
                changed.add(at)
                for copy, sign in ((new, 1), (old, -1)):
                    if copy:
                        n_blocks, n_bytes = n_blocks + sign, n_bytes + sign * len(copy[2])
                        hour = hours.setdefault(copy[0] // HOUR, [0, 0])
                        hour[0], hour[1] = hour[0] + sign, hour[1] + sign * len(copy[2])
                first = number if first is None else min(first, number)
                last = number if last is None else max(last, number)
        for at in changed:
            self.parts.updateValue((at,), (pickle.dumps(parts[at]),))
        contiguous = first == 0 and last == n_blocks - 1
        if changed and self.digest:
            md5 = self._joined_md5(last) if contiguous else None
        self.totals.update((n_blocks, n_bytes, first, last, first_received, last_received, md5))
        totals = [(None, n_blocks, n_bytes)] if not self.by_hour else self._hourly(hours)
        result = pd.DataFrame([(key[0], *counts, contiguous, md5, first_received, last_received) for counts in totals],
                              columns=[c.split()[0] for c in OUTPUT.split(", ")])
        yield result.assign(**{c: pd.to_datetime(result[c], unit="us") for c in TIMES})

    def _joined_md5(self, last: int) -> str:
        digest = hashlib.md5()
        for at in range(last // PART_BLOCKS + 1):
            for _, copy in sorted(self._part(at).items()):
                digest.update(copy[2])
        return digest.hexdigest()

    def _hourly(self, changes: dict[int, list[int]]) -> list[tuple[int, int, int]]:
        for hour, (blocks, size) in changes.items():
            before = self.hours.getValue((hour,)) if self.hours.containsKey((hour,)) else (0, 0)
            self.hours.updateValue((hour,), (before[0] + blocks, before[1] + size))
        return [(hour[0] * HOUR, *counts) for hour, counts in self.hours.iterator() if counts[0]]

    def close(self) -> None:
        pass


def transfer_totals(blocks: DataFrame, by_hour: bool = False, digest: bool = False) -> DataFrame:
    """The totals of every request touched, from a stream of received blocks."""
    rows = blocks.select("request_id", F.col("block_no").cast("long").alias("block_no"), "block", "sent_at", "received_at")
    return rows.groupBy("request_id").transformWithStateInPandas(
        TransferTotals(by_hour, digest), OUTPUT, outputMode="Update", timeMode="None")
