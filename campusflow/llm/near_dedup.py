"""Near duplicates by MinHash signatures and a multi-index Hamming join.

A document is the set of its distinct word shingles. Its signature holds one minimum per hash
function, cut to 16 bits; two signatures differ in about as large a share of places as the sets
are dissimilar. Signatures are split into chunks. If two signatures differ in at most
``max_distance`` places, then by the pigeonhole principle some chunk differs in at most one, so
it suffices to index every chunk once for each place left out: all pairs within the distance
share an index entry. Pairs found this way are confirmed on the full sets.

Groups of copies may be huge, so no step lists the pairs of a group. Documents with equal sets
are one class from the start. In each index entry, one member (the pivot) is compared with all
others; those close to it are linked to it, and only the stragglers are compared with everyone
else, block against block. That gives every connection at the signature distance with at most
one link per member and pivot. The families so connected are then split the same way on their
full sets. No task holds more than two blocks of a group, and nothing is capped or sampled.
"""

from typing import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..tables import load
from .components import connected_components
from .staging import stored

SIMILARITY_PERCENT = 80
SHINGLE_WORDS = 5
HASHES = 64
CHUNKS = 13
#: At a similarity of 0.8, 12.8 of 64 places differ on average; over 25 do in one pair of 10,000.
MAX_DISTANCE = 2 * CHUNKS - 1
BLOCK = 2000

_GOLDEN = 0x9E3779B97F4A7C15
_MIX = np.uint64(_GOLDEN)
_SIGNED = "<i8"


def shingle_hashes(text: str | None, words: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of a text's shingles. A-Z count as lower case, words end at
    ASCII white space; a text with fewer words than a shingle is one shingle, an empty one none."""
    import xxhash

    tokens = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not tokens:
        return np.empty(0, np.uint64)
    hashed = np.fromiter(map(xxhash.xxh64_intdigest, tokens), np.uint64, len(tokens))
    size = min(words, len(tokens))
    mixed = np.full(len(tokens) - size + 1, np.uint64(size))
    for k in range(size):
        mixed = (mixed ^ hashed[k:len(tokens) - size + 1 + k]) * _MIX
        mixed ^= mixed >> np.uint64(31)
    return np.unique(mixed)


def _hash_functions(count: int) -> tuple[np.ndarray, np.ndarray]:
    random = np.random.default_rng(count)
    return random.integers(0, 1 << 31, count, np.uint32) * np.uint32(2) + np.uint32(1), random.integers(0, 1 << 32, count, np.uint32)


def signature(shingles: np.ndarray, multipliers: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Upper 16 bits of a mixed minimum for each hash function."""
    low = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(len(multipliers), 0xFFFFFFFF, np.uint32)
    for k in range(0, len(low), 1024):
        np.minimum(least, (low[k:k + 1024, None] * multipliers + offsets).min(axis=0), out=least)
    return ((least * np.uint32(0x85EBCA6B)) >> np.uint32(16)).astype("<u2")


def _columns(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


def document_sets(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """For each row of ``docs`` (``doc_id``, ``text``): ``n_shingles``, two hashes that name its
    set (``set_a``, ``set_b``) and its MinHash ``signature``."""
    multipliers, offsets = _hash_functions(HASHES)
    schema = pa.schema([("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("set_a", pa.int64()), ("set_b", pa.int64()),
                        ("signature", pa.binary())])

    def sets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import xxhash

        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                found = shingle_hashes(text.as_py(), shingle_words)
                name = np.frombuffer(xxhash.xxh128_digest(found.tobytes()), _SIGNED)
                rows.append((doc_id, len(found), int(name[0]), int(name[1]),
                             signature(found, multipliers, offsets).tobytes()))
                if len(rows) == 500:
                    yield _columns(rows, schema)
                    rows = []
            if rows:
                yield _columns(rows, schema)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        sets, "doc_id long, n_shingles long, set_a long, set_b long, signature binary")


def _shingles(texts: DataFrame, shingle_words: int) -> DataFrame:
    """``texts`` (``group``, ``id``, ``text``) with their shingle sets as ``value``."""

    def sets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(0, len(batch), 500):
                part = batch.slice(k, 500)
                found = [shingle_hashes(t.as_py(), shingle_words).tobytes() for t in part.column("text")]
                yield pa.RecordBatch.from_arrays([part.column("group"), part.column("id"), pa.array(found, pa.binary())],
                                                 ["group", "id", "value"])

    return texts.select("group", "id", "text").mapInArrow(sets, "group long, id long, value binary")


def index_entries(classes: DataFrame) -> DataFrame:
    """Index entries (``entry``, ``id``) of ``classes`` (``id``, ``signature``): each chunk of the
    signature, once for each place left out of it."""
    places = [(np.delete(chunk, k), n * HASHES + int(chunk[k])) for n, chunk in enumerate(np.array_split(np.arange(HASHES), CHUNKS))
              for k in range(len(chunk))]
    schema = pa.schema([("entry", pa.int64()), ("id", pa.int64())])

    def entries(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("id").to_numpy()
            signatures = np.frombuffer(b"".join(batch.column("signature").to_pylist()), "<u2").reshape(-1, HASHES)
            for kept, tag in places:
                key = np.full(len(ids), np.uint64((tag + 1) * _GOLDEN % (1 << 64)))
                for place in kept:
                    key = (key ^ signatures[:, place]) * _MIX
                    key ^= key >> np.uint64(29)
                yield pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), pa.array(ids)], schema=schema)

    return classes.select("id", "signature").mapInArrow(entries, "entry long, id long")


def near_signatures(one: bytes, others: list[bytes]) -> np.ndarray:
    table = np.frombuffer(b"".join(others), "<u2").reshape(len(others), -1)
    return (table != np.frombuffer(one, "<u2")).sum(axis=1) <= MAX_DISTANCE


def near_sets(one: bytes, others: list[bytes]) -> np.ndarray:
    """Which sorted sets have at least the required similarity with ``one``; exact."""
    mine = np.frombuffer(one, np.uint64)
    sizes = np.array([len(o) // 8 for o in others])
    result = np.zeros(len(others), bool)
    fits = np.flatnonzero((100 * np.minimum(sizes, len(mine)) >= SIMILARITY_PERCENT * np.maximum(sizes, len(mine))) & (sizes > 0))
    if len(fits) and len(mine):
        theirs = np.frombuffer(b"".join([others[k] for k in fits]), np.uint64)
        at = np.minimum(np.searchsorted(mine, theirs), len(mine) - 1)
        starts = np.concatenate([[0], np.cumsum(sizes[fits])[:-1]])
        shared = np.add.reduceat((mine[at] == theirs).astype(np.int64), starts)
        result[fits] = 100 * shared >= SIMILARITY_PERCENT * (sizes[fits] + len(mine) - shared)
    return result


def links_within(members: DataFrame, near: Callable[[bytes, list[bytes]], np.ndarray], block: int = BLOCK) -> DataFrame:
    """Links (``a``, ``b``) that connect exactly those ``members`` (``group``, ``id``, ``value``)
    of each group which a chain of ``near`` values connects.

    The member with the smallest id is the group's pivot. Everyone near it is linked to it.
    Stragglers meet all members in units of at most one block of each; inside a unit a member is
    compared only with those that it is not yet connected to.
    """
    pivots = members.groupBy("group").agg(F.min(F.struct("id", "value")).alias("pivot"), F.count("*").alias("size"))
    compared = members.join(pivots, "group").select("group", "id", "value", "size", F.col("pivot.id").alias("pivot"),
                                                    F.col("pivot.value").alias("pivot_value"))

    def to_pivot(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values, pivots = batch.column("value").to_pylist(), batch.column("pivot_value").to_pylist()
            close = np.fromiter((bool(near(p, [v])[0]) for v, p in zip(values, pivots)), bool, len(values))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("group", "id", "value", "size", "pivot")), pa.array(close)],
                ["group", "id", "value", "size", "pivot", "close"])

    marked = stored(compared.mapInArrow(to_pivot, "group long, id long, value binary, size long, pivot long, close boolean"),
                    "pivot-links")
    strays = marked.where("NOT close AND id <> pivot").groupBy("group").agg(F.count("*").alias("strays"))
    pivot_links = marked.where("close AND id <> pivot").select(F.col("pivot").alias("a"), F.col("id").alias("b"))
    # Units (i, j): block i of all members with block j of the stragglers.
    open_groups = marked.join(strays, "group").withColumn("blocks", F.ceil(F.col("size") / block)).withColumn(
        "stray_blocks", F.ceil(F.col("strays") / block))
    stray = (~F.col("close")) & (F.col("id") != F.col("pivot"))
    own = F.pmod(F.xxhash64("id"), F.col("blocks"))
    own_stray = F.pmod(F.xxhash64("id", F.lit(1)), F.col("stray_blocks"))
    every = lambda n: F.sequence(F.lit(0).cast("long"), F.col(n) - 1)
    as_member = F.transform(every("stray_blocks"), lambda j: F.struct(own.alias("i"), j.alias("j")))
    as_stray = F.transform(every("blocks"), lambda i: F.struct(i.alias("i"), own_stray.alias("j")))
    units = open_groups.select("group", "id", "value", "pivot", "close", stray.alias("stray"), F.explode(
        F.when(stray, F.array_union(as_member, as_stray)).otherwise(as_member)).alias("unit"))

    def inside(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("a", pa.int64()), ("b", pa.int64())])
        table = pa.Table.from_batches(batches)
        ids, values = table.column("id").to_pylist(), table.column("value").to_pylist()
        stray = table.column("stray").to_pylist()
        group = {i: i for i in range(len(ids))}

        def root(i: int) -> int:
            while group[i] != i:
                group[i] = i = group[group[i]]
            return i

        settled = [i for i in range(len(ids)) if not stray[i]]
        for i in settled[1:]:  # linked through the pivot already
            group[i] = settled[0]
        links = []
        for i in (i for i in range(len(ids)) if stray[i]):
            apart = [j for j in range(len(ids)) if root(j) != root(i)]
            if apart:
                for j in np.flatnonzero(near(values[i], [values[j] for j in apart])):
                    if root(apart[j]) != root(i):
                        group[root(apart[j])] = root(i)
                        links.append((ids[i], ids[apart[j]]))
        yield _columns(links, schema)

    found = units.groupBy("group", "unit").applyInArrow(inside, "a long, b long")
    return pivot_links.unionByName(found)


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest
    ``doc_id`` that a chain of near duplicates reaches) and ``kept`` (it is that document).

    Two documents are near duplicates when their shingle sets share at least 80 percent of their
    union. Null and blank texts have no shingles and are linked with nothing. Rows that repeat a
    ``doc_id`` with other text belong to each other's components; rows without one keep a null
    component and stay.
    """
    sets = stored(document_sets(docs, shingle_words), "shingle-sets")
    named = sets.where("n_shingles > 0 AND doc_id IS NOT NULL")
    classes = stored(named.groupBy("set_a", "set_b").agg(F.min("doc_id").alias("id")), "set-classes")
    copies = named.join(classes, ["set_a", "set_b"]).where("doc_id <> id").select(F.col("id").alias("a"), F.col("doc_id").alias("b"))
    firsts = named.join(classes, ["set_a", "set_b"]).where("doc_id = id").dropDuplicates(["id"]).select("id", "signature")

    entries = index_entries(firsts)
    shared = entries.groupBy("entry").agg(F.count("*").alias("_n")).where("_n > 1").select("entry")
    members = stored(entries.join(shared, "entry"), "shared-entries")
    # Near duplicates share many entries; entries with the same members need only one look.
    alike = members.groupBy("entry").agg(F.count("*").alias("n"), F.min("id").alias("low"), F.bit_xor(F.xxhash64("id")).alias("all"))
    looked_at = alike.groupBy("n", "low", "all").agg(F.min("entry").alias("entry")).select("entry")
    families = members.join(looked_at, "entry").join(firsts, "id").select(
        F.col("entry").alias("group"), "id", F.col("signature").alias("value"))
    family_of = connected_components(links_within(families, near_signatures))

    texts = docs.select(F.col("doc_id").cast("long").alias("id"), "text").join(family_of, "id").select(
        F.col("component").alias("group"), "id", "text")
    links = links_within(_shingles(texts, shingle_words), near_sets).unionByName(copies)
    component_of = connected_components(links).withColumnRenamed("id", "doc_id")
    component = F.coalesce("component", "doc_id")
    return sets.select("doc_id", "n_shingles").join(component_of, "doc_id", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept"))


def keep_one_of_each(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``docs`` with one document of each group of near duplicates, the one with the smallest
    ``doc_id``; documents without near duplicates all stay."""
    dropped = near_duplicates(docs, shingle_words).where("NOT kept").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def near_duplicate_documents(spark, folder: str) -> DataFrame:
    """Near-duplicate groups of the table ``documents`` in ``folder``, on 2-word shingles."""
    return near_duplicates(load(spark, folder, "documents"), shingle_words=2)
