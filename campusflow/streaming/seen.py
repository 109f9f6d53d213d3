"""First deliveries of log messages, with a memory that stays small.

The offsets of each topic partition are cut into blocks. For each block the stream remembers the
stretches of offsets that it has seen. A stretch grows and merges with its neighbours as messages
arrive, in whatever order, so a block whose messages all came costs one pair of numbers, and only
gaps cost more. Every copy of a message is recognised, however late it comes.
"""

from __future__ import annotations

from typing import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Offsets in a block. Messages of different blocks are handled by different tasks.
BLOCK_OFFSETS = 1 << 16


def new_offsets(stretches: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which of ``offsets`` are first seen, and the stretches with them. Stretches are rows of first
    offset and the one after the last, in order and apart."""
    before = np.searchsorted(stretches[:, 0], offsets, side="right") - 1
    known = (before >= 0) & (offsets < stretches[before, 1]) if len(stretches) else np.zeros(len(offsets), bool)
    first = np.zeros(len(offsets), bool)
    first[np.unique(offsets, return_index=True)[1]] = True
    new = first & ~known
    added = np.stack([offsets[new], offsets[new] + 1], axis=1)
    every = np.concatenate([stretches, added])
    every = every[every[:, 0].argsort()]
    # A stretch begins where the one before has ended; they never overlap.
    begins = np.flatnonzero(np.concatenate([[True], every[1:, 0] > every[:-1, 1]])) if len(every) else np.zeros(0, int)
    ends = np.append(begins[1:] - 1, len(every) - 1) if len(every) else begins
    return new, np.stack([every[begins, 0], every[ends, 1]], axis=1)


def first_deliveries(messages: DataFrame, block_offsets: int = BLOCK_OFFSETS) -> DataFrame:
    """The rows of a stream (``topic``, ``partition``, ``offset`` and more columns), each position once."""
    columns = messages.columns
    blocked = messages.withColumn("_block", F.floor(F.col("offset") / block_offsets))
    state = T.StructType([T.StructField("seen", T.BinaryType())])

    def unseen(key: tuple, frames: Iterator[pd.DataFrame], memory) -> Iterator[pd.DataFrame]:
        seen = np.frombuffer(memory.get[0] if memory.exists else b"", np.int64).reshape(-1, 2)
        for frame in frames:
            new, seen = new_offsets(seen, frame["offset"].to_numpy(np.int64))
            if new.any():
                yield frame.loc[new, columns]
        memory.update((seen.tobytes(),))

    return blocked.groupBy("topic", "partition", "_block").applyInPandasWithState(
        unseen, messages.schema, state, "append", "NoTimeout")
