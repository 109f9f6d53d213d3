"""Resharding with the fewest moved bytes, planned as a minimum-cost flow.

Each existing shard supplies its bytes; each shard of the new layout has a capacity. Bytes that
stay in place cost nothing, moved bytes cost one each (or what a given cost table says), and the
cheapest flow from supplies to capacities says how many bytes go from where to where. Old shards
that have no place in the new layout must move in any case, so they form one common supply, and
the flow stays small however many there are. A shard is moved in blocks: documents dealt by a
hash of their id, of a bounded size. The flow is solved and the blocks are dealt on the driver,
which sees one row per block and never one per document or file. Documents are then moved by one
shuffle, and only shards whose content changes are written.
"""

from __future__ import annotations

import heapq
from collections import defaultdict
from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import new_work_dir
from ..tables import load
from .staging import stored

#: Blocks for each new shard at least; there are more once a block would pass ``BLOCK_BYTES``.
BLOCKS_PER_SHARD = 512
BLOCK_BYTES = 256 << 20
FILE_BYTES = 64 << 20


def cheapest_flow(supply: Sequence[int], capacity: Sequence[int], cost: Sequence[Sequence[float]]) -> dict[tuple[int, int], int]:
    """Amounts ``{(i, j): bytes}`` that send every supply to the capacities at the least cost.

    Successive shortest paths: each round finds the cheapest way, which may take back earlier
    amounts, from a shard with bytes left to one with room, and sends all it can carry.
    """
    left, room = list(supply), list(capacity)
    if sum(left) > sum(room):
        raise ValueError("the new shards cannot hold all bytes")
    flow: dict[tuple[int, int], int] = defaultdict(int)
    n, m = len(left), len(room)
    while any(left):
        # Shortest distances by repeated relaxation: nodes 0..n-1 are old shards, n.. new ones.
        dist = [0.0 if left[i] else float("inf") for i in range(n)] + [float("inf")] * m
        via: list[int | None] = [None] * (n + m)
        changed = True
        while changed:
            changed = False
            for i in range(n):
                for j in range(m):
                    if dist[i] + cost[i][j] < dist[n + j] - 1e-12:
                        dist[n + j], via[n + j], changed = dist[i] + cost[i][j], i, True
                    if flow.get((i, j)) and dist[n + j] - cost[i][j] < dist[i] - 1e-12:
                        dist[i], via[i], changed = dist[n + j] - cost[i][j], n + j, True
        end = min((j for j in range(m) if room[j]), key=lambda j: dist[n + j])
        path, node = [], n + end
        while via[node] is not None:
            path.append((via[node], node))
            node = via[node]
        amount = min([left[node], room[end], *(flow[(b, a - n)] for a, b in path if a >= n)])
        for a, b in path:
            if a < n:
                flow[(a, b - n)] += amount
            else:
                flow[(b, a - n)] -= amount
        left[node] -= amount
        room[end] -= amount
    return {k: v for k, v in flow.items() if v}


def deal_blocks(blocks: Sequence[tuple[int, int, int]], flow: dict[tuple[int, int], int]) -> dict[tuple[int, int], int]:
    """New shard of each block ``(old shard, block, bytes)``. Largest blocks go first, each to
    the destination that the flow still owes most, so the small ones even out what is left."""
    owed: dict[int, list[tuple[int, int]]] = defaultdict(list)
    for (old, new), amount in flow.items():
        heapq.heappush(owed[old], (-amount, new))
    placed = {}
    for old, block, size in sorted(blocks, key=lambda b: (-b[2], b[0], b[1])):
        amount, new = heapq.heappop(owed[old])
        placed[(old, block)] = new
        heapq.heappush(owed[old], (amount + size, new))
    return placed


def plan_moves(docs: DataFrame, shards: int, blocks_per_shard: int = BLOCKS_PER_SHARD,
               file_bytes: int = FILE_BYTES) -> DataFrame:
    """Plan for ``docs`` (``doc_id``, ``size``, ``supply`` from :func:`supply`): one row per block with
    ``supply``, ``block``, ``of`` (number of blocks its supply is cut into), the new ``shard``,
    the ``part`` file of it, ``first_slot`` and whether the shard's content ``changes``."""
    sizes = {r["supply"]: r["bytes"] for r in docs.groupBy("supply").agg(F.sum("size").alias("bytes")).collect()}
    old = sorted(sizes)
    blocks = max(blocks_per_shard * shards, -(-sum(sizes.values()) // BLOCK_BYTES))
    # Blocks are about equally large in all supplies.
    of = {i: max(1, -(-blocks * sizes[i] // sum(sizes.values()))) for i in old}
    cuts = docs.sparkSession.createDataFrame(list(of.items()), "supply int, of long")
    counted = docs.join(F.broadcast(cuts), "supply").groupBy("supply", F.pmod(F.xxhash64("doc_id"), F.col("of")).alias("block")).agg(
        F.sum("size").alias("bytes"), F.count("*").alias("rows")).collect()
    total = sum(sizes.values())
    capacity = [total // shards + (k < total % shards) for k in range(shards)]
    stay = [[0.0 if i == j else 1.0 for j in range(shards)] for i in old]
    flow = cheapest_flow([sizes[i] for i in old], capacity, stay)
    placed = deal_blocks([(r["supply"], r["block"], r["bytes"]) for r in counted],
                         {(old[i], j): v for (i, j), v in flow.items()})
    content = defaultdict(set)
    for (source, _), new in placed.items():
        content[new].add(source)
    split = {source for source in old if len({new for (s, _), new in placed.items() if s == source}) > 1}
    same = {new for new, sources in content.items() if sources == {new} and new not in split}
    slots: dict[int, int] = defaultdict(int)
    filled: dict[int, int] = defaultdict(int)
    plan = []
    for r in sorted(counted, key=lambda r: (r["supply"], r["block"])):
        new = placed[(r["supply"], r["block"])]
        plan.append((r["supply"], r["block"], of[r["supply"]], new, filled[new] // file_bytes, slots[new], new not in same))
        slots[new] += r["rows"]
        filled[new] += r["bytes"]
    return docs.sparkSession.createDataFrame(
        plan, "supply int, block long, of long, shard int, part long, first_slot long, changes boolean")


def supply(old_shard: Column, shards: int) -> Column:
    """The old shard's number where it keeps a place among ``shards`` new ones, else ``shards``."""
    return F.when(old_shard.between(0, shards - 1), old_shard).otherwise(F.lit(shards)).cast("int")


def place(docs: DataFrame, plan: DataFrame, shards: int) -> DataFrame:
    """``docs`` (``doc_id``, ``old_shard`` and others) with their new ``shard``, ``part``, gapless ``slot``
    from 0 in the shard, and ``changes``. The plan has a row for each block, some 50 bytes for
    256 MB of documents, so it is sent to every task."""
    names = {c: f"_plan_{c}" for c in plan.columns}
    moves = F.broadcast(plan.withColumnsRenamed(names))
    rows = docs.drop("shard", "part", "slot", "changes")
    blocked = rows.join(moves, (supply(F.col("old_shard"), shards) == F.col("_plan_supply"))
                        & (F.pmod(F.xxhash64("doc_id"), F.col("_plan_of")) == F.col("_plan_block")))
    in_block = Window.partitionBy("_plan_shard", "_plan_part", "_plan_supply", "_plan_block").orderBy("doc_id")
    slot = F.col("_plan_first_slot") + F.row_number().over(in_block) - 1
    return blocked.repartition("_plan_shard", "_plan_part").select(
        *rows.columns, F.col("_plan_shard").alias("shard"), F.col("_plan_part").alias("part"), F.col("_plan_changes").alias("changes"), slot.alias("slot"))


def reshard(docs: DataFrame, shards: int, out: str) -> DataFrame:
    """Write ``docs`` (``doc_id``, ``text``, ``old_shard``) to ``shards`` new shards of nearly
    equal bytes under ``out`` and return the new layout, read from the written files.

    A document's size is its text's UTF-8 bytes plus one; a null text has none. Shards whose
    content stays exactly as it is are not written again: their rows come from the old files.
    Rows that share a ``doc_id`` stay together. Old shards from number ``shards`` on, or without a
    number, are dissolved. Other columns are kept, except those named ``size``, ``shard``, ``part``,
    ``slot`` and ``changes``, which the new layout replaces. An empty table gives an empty layout.
    """
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1
    sizes = stored(docs.select("doc_id", supply(F.col("old_shard"), shards).alias("supply"), size.alias("size")), "shard-sizes")
    plan = plan_moves(sizes, shards)
    moved, unmoved = plan.where("changes"), plan.where("NOT changes")
    placed = place(docs, moved, shards).withColumn("size", size)
    placed.write.partitionBy("shard").parquet(out)
    layout = docs.sparkSession.read.schema(placed.schema).parquet(out)
    if not unmoved.isEmpty():
        layout = layout.unionByName(place(docs, unmoved, shards).withColumn("size", size))
    return layout.drop("changes", "part")


def resharded_documents(spark, folder: str, shards: int = 8, out: str | None = None) -> DataFrame:
    """Move the table ``documents`` in ``folder`` from its present files to ``shards`` shards of
    nearly equal bytes. Each file is an old shard; the first ones by name keep their place in the
    new layout, and ``old_shard`` is null for the others."""
    docs = load(spark, folder, "documents")
    located = docs.select("doc_id", "text", F.col("_metadata.file_path").alias("_file"))
    first = located.select("_file").distinct().orderBy("_file").limit(shards).collect()
    numbers = spark.createDataFrame([(r["_file"], k) for k, r in enumerate(first)], "_file string, old_shard int")
    numbered = located.join(F.broadcast(numbers), "_file", "left").drop("_file")
    layout = reshard(numbered, shards, out or new_work_dir(spark, "shards"))
    crc = F.crc32(F.coalesce(F.col("text"), F.lit("")).cast("binary"))
    return layout.select("doc_id", "size", crc.alias("text_crc32"), F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"), "old_shard")
