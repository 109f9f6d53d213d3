"""Packing documents into training sequences by cutting-stock column generation.

Documents longer than a sequence are cut into full sequences and a rest. What remains is a
cutting-stock problem: many pieces of at most ``capacity`` different lengths must fill as few
sequences as possible. A pattern says how many pieces of each length share a sequence. The
linear program over patterns starts with simple ones; in each round a knapsack by dynamic
programming finds the pattern that the present prices make most worth adding, until no pattern
helps or the bound shows that little can be gained. Whole multiples of each pattern are used,
and the few pieces left by rounding are placed first-fit.

Lengths are rounded up to a unit of a few tokens for this, which keeps the program small and
leaves less than a unit of padding per piece. The driver sees only the histogram of rounded
lengths, which has the same few entries for any number of documents. Pieces are numbered within
their length by Spark, in blocks, so that a length which most pieces share is spread over many
tasks; a piece's number then tells its sequence and its place there.
"""

import zlib
from typing import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..tables import load
from .staging import shuffle_partitions, stored
from .tokens import REMEMBERED_WORDS, TextEncoder, default_tokenizer, text_encoder

CAPACITY = 1024
#: Lengths are rounded up to multiples of this many tokens when patterns are sought.
UNIT = 8
#: The linear program ends when it is within this share of its lower bound.
GAP = 0.0005
MAX_ROUNDS = 6_000

PIECE_COLUMNS = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, ids binary"


def cut_documents(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY, remembered: int = REMEMBERED_WORDS,
                  keep_encoder: bool = True) -> DataFrame:
    """Pieces of at most ``capacity`` ids that together hold every document (``doc_id``,
    ``text``) once, with their ids (32-bit little-endian) and checksum. Each document ends with
    the end-of-document id, so a null or empty text gives one piece of length 1. Fewer
    ``remembered`` words take less memory and more time; so does an encoder that Python workers do
    not keep for their next tasks, which may be those of another job."""

    def pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = (text_encoder if keep_encoder else TextEncoder)(tokenizer_file, remembered)
        schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()),
                            ("ids_crc32", pa.int64()), ("doc_tokens", pa.int64()), ("ids", pa.binary())])
        for batch in batches:
            rows = []
            texts = (text.as_py() for text in batch.column("text"))
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), encoder.documents(texts)):
                for start in range(0, len(ids), capacity):
                    piece = ids[start:start + capacity].tobytes()
                    rows.append((doc_id, start, len(piece) // 4, zlib.crc32(piece), len(ids), piece))
                if len(rows) >= 4000:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
                    rows = []
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(pieces, PIECE_COLUMNS)


def _best_pattern(lengths: np.ndarray, prices: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """Knapsack: the most valuable pattern of at most ``capacity``, each length as often as fits."""
    worth = prices > 1e-12
    usable, value_of = lengths[worth], prices[worth]
    value = np.zeros(capacity + 1)
    choice = np.full(capacity + 1, -1)
    fitting = np.searchsorted(usable, np.arange(capacity + 1), side="right")
    for room in range(1, capacity + 1):
        value[room] = value[room - 1]
        if n := fitting[room]:
            totals = value_of[:n] + value[room - usable[:n]]
            k = int(totals.argmax())
            if totals[k] > value[room]:
                value[room], choice[room] = totals[k], k
    pattern, room, original = np.zeros(len(lengths)), capacity, np.flatnonzero(worth)
    while room > 0:
        if choice[room] < 0:
            room -= 1
        else:
            pattern[original[choice[room]]] += 1
            room -= usable[choice[room]]
    return float(value[capacity]), pattern


def solve_patterns(lengths: np.ndarray, counts: np.ndarray, capacity: int, gap: float = GAP,
                   max_rounds: int = MAX_ROUNDS) -> tuple[np.ndarray, np.ndarray]:
    """Patterns (one per column, pieces of each length) and how often each is used, possibly a
    fraction, so that together they hold ``counts`` pieces of the ascending ``lengths``."""
    patterns = np.diag((capacity // lengths).astype(float))
    inverse = np.diag(1.0 / np.diag(patterns))
    used = inverse @ counts
    for _ in range(max_rounds):
        prices = inverse.sum(axis=0)
        value, pattern = _best_pattern(lengths, prices, capacity)
        # Prices divided by the best pattern's value are feasible in the dual program.
        if value <= 1 + 1e-9 or used.sum() * (1 - gap) <= prices.clip(0) @ counts / value:
            break
        change = inverse @ pattern
        ratio = np.full(len(used), np.inf)
        np.divide(used, change, out=ratio, where=change > 1e-9)
        leaves = int(ratio.argmin())
        step = ratio[leaves]
        used -= step * change
        used[leaves] = step
        np.maximum(used, 0, out=used)
        row = inverse[leaves] / change[leaves]
        inverse -= np.outer(change, row)
        inverse[leaves] = row
        patterns[:, leaves] = pattern
    return patterns, used


def first_fit(pieces: Iterable[int], capacity: int) -> list[list[int]]:
    """Place the largest pieces first, each into the fullest sequence that has room for it."""
    by_room: list[list[list[int]]] = [[] for _ in range(capacity + 1)]
    packed: list[list[int]] = []
    for piece in sorted(pieces, reverse=True):
        room = next((r for r in range(piece, capacity + 1) if by_room[r]), None)
        if room is None:
            packed.append(sequence := [])
            room = capacity
        else:
            sequence = by_room[room].pop()
        sequence.append(piece)
        by_room[room - piece].append(sequence)
    return packed


def layout(histogram: dict[int, int], capacity: int) -> np.ndarray:
    """Where the pieces of each length go. Rows are runs, in order of (``length``, ``first``
    number within the length): ``length, first, sequence, per_sequence, place``. The piece with
    number ``first + k`` is in sequence ``sequence + k // per_sequence``, at ``place + k %
    per_sequence`` among its pieces."""
    if not histogram:
        return np.empty((0, 5), np.int64)
    lengths = np.array(sorted(histogram))
    counts = np.array([histogram[n] for n in lengths], np.int64)
    patterns, used = solve_patterns(lengths, counts.astype(float), capacity)
    placed, next_sequence = np.zeros(len(lengths), np.int64), 0
    runs = []

    def use(pattern: np.ndarray, times: int) -> None:
        nonlocal next_sequence
        place = 0
        for k in np.flatnonzero(pattern)[::-1]:
            each = int(pattern[k])
            runs.append((lengths[k], placed[k], next_sequence, each, place))
            placed[k] += each * times
            place += each
        next_sequence += times

    for k in np.argsort(-used, kind="stable"):
        holds = patterns[:, k] > 0
        fits = ((counts - placed)[holds] // patterns[holds, k]).min()
        if (times := int(min(np.floor(used[k] + 1e-6), fits))) > 0:
            use(patterns[:, k], times)
    for sequence in first_fit(np.repeat(lengths, counts - placed).tolist(), capacity):
        use(np.bincount(np.searchsorted(lengths, sequence), minlength=len(lengths)), 1)
    return np.array(sorted(runs), np.int64)


def pack(pieces: DataFrame, capacity: int = CAPACITY, unit: int = UNIT) -> DataFrame:
    """``pieces`` with the ``sequence_id`` and ``offset`` at which each is placed.

    Sequences are numbered from 0 and filled without gaps; each takes at most ``capacity`` ids.
    ``capacity`` must be a multiple of ``unit``. An empty table gives an empty result.
    """
    blocks = 4 * shuffle_partitions(pieces)
    blocked = pieces.withColumn("_units", F.ceil(F.col("length") / unit)).withColumn(
        "_block", F.pmod(F.xxhash64("doc_id", "start"), F.lit(blocks)))
    counts = stored(blocked.groupBy("_units", "_block").agg(F.count("*").alias("_count")), "piece-lengths")
    earlier = Window.partitionBy("_units").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    first = counts.select("_units", "_block", F.coalesce(F.sum("_count").over(earlier), F.lit(0)).alias("_first"))
    histogram = {r[0]: r[1] for r in counts.groupBy("_units").agg(F.sum("_count")).collect()}
    runs = layout(histogram, capacity // unit)
    in_block = Window.partitionBy("_units", "_block").orderBy("doc_id", "start", "ids_crc32")
    numbered = blocked.join(first, ["_units", "_block"]).withColumn(
        "_number", F.col("_first") + F.row_number().over(in_block) - 1)
    key = runs[:, 0] << 48 | runs[:, 1]

    @F.pandas_udf("sequence_id long, place long")
    def position(units: pd.Series, number: pd.Series) -> pd.DataFrame:
        run = runs[np.searchsorted(key, units.to_numpy() << 48 | number.to_numpy(), side="right") - 1]
        k = number.to_numpy() - run[:, 1]
        return pd.DataFrame({"sequence_id": run[:, 2] + k // run[:, 3], "place": run[:, 4] + k % run[:, 3]})

    placed = numbered.withColumn("_at", position("_units", "_number"))
    before = Window.partitionBy("sequence_id").orderBy("_place").rowsBetween(Window.unboundedPreceding, -1)
    return placed.select(*pieces.columns, "_at.sequence_id", F.col("_at.place").alias("_place")).withColumn(
        "offset", F.coalesce(F.sum("length").over(before), F.lit(0))).drop("_place")


def sequences(packed: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """The training sequences: ``sequence_id``, ``length``, the ``doc_ids`` in order and
    ``ids`` (32-bit little-endian), padded with zeros to ``capacity`` unless the length is a
    power of two."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids", "length")))
    joined = packed.groupBy("sequence_id").agg(parts.alias("parts"), F.sum("length").cast("int").alias("length"))
    ids = F.aggregate("parts", F.lit(b""), lambda a, p: F.concat(a, p["ids"]))
    power = F.col("length").bitwiseAND(F.col("length") - 1) == 0
    padding = F.expr(f"substring(unhex(repeat('00000000', {capacity})), 1, 4 * ({capacity} - length))")
    return joined.select("sequence_id", "length", F.col("parts.doc_id").alias("doc_ids"),
                         F.when(power, ids).otherwise(F.concat(ids, padding)).alias("ids"))


def packed_documents(spark, folder: str, tokenizer_file: str | None = None) -> DataFrame:
    """Where each piece of the table ``documents`` in ``folder`` is packed."""
    cut = stored(cut_documents(load(spark, folder, "documents"), tokenizer_file or default_tokenizer()), "pieces")
    return pack(cut.drop("ids"))
