"""Work that must grow with its input: listing folders, resolving requests, keeping block totals."""

from __future__ import annotations

import datetime as dt
import hashlib
import os
import pickle
import random

import pandas as pd
import pytest
from lodestar.streaming import received_blocks

T0 = dt.datetime(2026, 3, 1)


class Held(dict):
    """State of one request in memory, counting what is read."""

    def __init__(self):
        super().__init__()
        self.reads = 0

    def exists(self):
        return None in self

    def get(self):
        return self[None]

    def update(self, value):
        self[None] = value

    def containsKey(self, key):
        return key in self

    def getValue(self, key):
        self.reads += 1
        return self[key]

    def updateValue(self, key, value):
        self[key] = value

    def iterator(self):
        return iter(self.items())


def test_a_batch_reads_only_the_parts_it_touches():
    totals = received_blocks.TransferTotals(by_hour=True)
    totals.totals, totals.parts, totals.hours = Held(), Held(), Held()
    size, reads = received_blocks.PART_BLOCKS, []
    for i in range(100):
        # Each batch brings half a part, and repeats the last block of the batch before.
        numbers = [max(i * size // 2 - 1, 0), *range(i * size // 2, (i + 1) * size // 2)]
        batch = pd.DataFrame({"block_no": numbers, "sent_at": pd.Timestamp(T0), "received_at": pd.Timestamp(T0),
                              "block": [b"0123456789abcdef"] * len(numbers)})
        before = totals.parts.reads
        result, = totals.handleInputRows((7,), iter([batch]), None)
        reads.append(totals.parts.reads - before)
        assert result["n_blocks"].tolist() == [(i + 1) * size // 2] and result["contiguous"].all()
    assert max(reads) == reads[2] == 1
    assert len(pickle.loads(totals.parts[(0,)][0])) == size
