"""Repeated passages, found by winnowing.

A passage is a run of ``min_words`` or more consecutive words that also stands earlier, in another
document or the same one. It may begin and end inside a line; white space, line ends included,
only separates words. The first occurrence of a run, in order of document id and place, stays; the
words of later ones are deleted.

Short stretches of words are hashed, and of all that begin within a run of ``min_words`` words, the
one with the smallest hash is its fingerprint. Equal runs have equal fingerprints, so comparing these
finds every repeat, though there is only one for every three or four words. Where a fingerprint occurs
twice, the match is extended to both sides: all runs that have this fingerprint are compared, by a hash of
all their words besides that of the stretch (96 bits together).

Tasks take a slice of documents at once and send packed arrays: first to the partition that compares
such fingerprints, then the places of repeats back to the partition that puts the slice together.
Repeats inside a slice are settled there, so a passage that many documents share is sent once a slice.
"""

import re
from typing import Iterable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..tables import load
from .staging import shuffle_partitions, stored

MIN_WORDS = 10
#: Bytes of text whose runs are sent together.
SLICE_BYTES = 4 << 20
#: Bytes of text whose words are hashed at once. Each takes some 50 bytes of memory meanwhile.
HASHED_BYTES = 1 << 18

_SPACES = b" \t\n\r\x0b\x0c"
_WORD = re.compile(r"[^ \t\n\r\x0b\x0c]+")
_FACTOR = 0x9E3779B97F4A7C15
_LETTERS = np.random.Generator(np.random.PCG64(1)).integers(1, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
_LETTERS[list(_SPACES)] = 0

#: A run: its hash, the document's id (for one without, the text's hash), the document's number in its slice and the first word's in the document.
#: Fingerprints add what :func:`_fingerprint_type` says.
_RUN = np.dtype([("run", "<u8"), ("id", "<i8"), ("unnamed", "u1"), ("doc", "<u4"), ("at", "<u4")])
#: Words to delete: the document's number in its slice, the first word's in the document, and how many.
_REPEAT = np.dtype([("doc", "<u4"), ("at", "<u4"), ("length", "<u4")])
_DOCUMENT = np.dtype([("id", "<i8"), ("unnamed", "u1"), ("text_key", "<i8"), ("words", "<u4")])
_PACKED = pa.schema([("target", pa.int32()), ("slice", pa.int64()), ("kind", pa.int32()), ("data", pa.binary())])
_SPANS = pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())]))
_PACKED_COLUMNS = "target int, slice long, kind int, data binary"
_RUNS, _REPEATS, _DOCUMENTS = range(3)


def _pack(records: np.ndarray) -> bytes:
    """Records as compressed differences, byte by byte, since neighbours are alike."""
    planes = np.ascontiguousarray(records).view(np.uint8).reshape(len(records), -1).T
    return zstandard.ZstdCompressor(level=1).compress(np.diff(planes, axis=1, prepend=np.uint8(0)).tobytes())


def _unpack(data: bytes, kind: np.dtype) -> np.ndarray:
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), np.uint8).reshape(kind.itemsize, -1)
    return np.ascontiguousarray(np.cumsum(planes, axis=1, dtype=np.uint8).T).view(kind).ravel()


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of the texts, and how many words each text has."""
    letters = np.frombuffer(b"\n".join([*texts, b""]), np.uint8)
    values = _LETTERS[letters]
    inside = values != 0
    starts = np.flatnonzero(inside & ~np.concatenate([[False], inside[:-1]]))
    text_ends = np.cumsum([len(t) + 1 for t in texts])
    counts = np.diff(np.searchsorted(starts, text_ends), prepend=0)
    if not len(starts):
        return np.zeros(0, np.uint64), counts
    # A polynomial of the word's bytes; the powers are those of the place in the slice, and so are taken back.
    powers, inverse = (np.cumprod(np.full(len(letters), f, np.uint64)) for f in (_FACTOR, pow(_FACTOR, -1, 1 << 64)))
    hashes = np.add.reduceat(values * powers, starts) * inverse[starts]
    hashes ^= hashes >> np.uint64(32)
    hashes *= np.uint64(0xD6E8FEB86659FD93)
    return hashes ^ (hashes >> np.uint64(32)), counts


def _sizes(min_words: int) -> tuple[int, int]:
    """Words in a fingerprinted stretch, and how many other words a run has."""
    return min_words - min_words // 2, min_words // 2


def _fingerprint_type(min_words: int) -> np.dtype:
    """A fingerprint is placed like a run. The runs that have it begin ``least`` to ``most`` words before
    it; ``whole`` has a hash of all words of each, by how far before it begins."""
    return np.dtype([*((n, _RUN[n]) for n in _RUN.names), ("least", "u1"), ("most", "u1"), ("whole", "<u4", (_sizes(min_words)[1] + 1,))])


def fingerprints(ids: list, keys: list, texts: list[bytes], min_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of all runs of ``min_words`` words of a slice, and its documents."""
    parts = _split(np.arange(len(texts)), np.cumsum([len(t) for t in texts]) // HASHED_BYTES)
    hashes, counts = map(np.concatenate, zip(*(word_hashes([texts[k] for k in part]) for _, part in parts)))
    documents = np.zeros(len(texts), _DOCUMENT)
    documents["unnamed"] = [i is None for i in ids]
    documents["id"] = [key if i is None else i for i, key in zip(ids, keys)]
    documents["text_key"], documents["words"] = keys, counts
    size, others = _sizes(min_words)
    n = len(hashes) - min_words + 1
    if n <= 0:
        return np.zeros(0, _fingerprint_type(min_words)), documents
    stretches = np.zeros(len(hashes) - size + 1, np.uint64)
    for k in range(size):
        stretches = stretches * np.uint64(_FACTOR) + hashes[k:k + len(stretches)]
    # The stretches at both ends of a run hold all its words.
    whole = stretches[:n] * np.uint64(0x9FB21C651E98DF25) + stretches[others:others + n]
    whole = ((whole ^ (whole >> np.uint64(32))) * np.uint64(_FACTOR) >> np.uint64(32)).astype(np.uint32)
    stretches = (stretches ^ (stretches >> np.uint64(31))) * np.uint64(0xD6E8FEB86659FD93)
    stretches ^= stretches >> np.uint64(32)
    # For each run the smallest stretch in it, the first among equals.
    smallest, offset = stretches[:n].copy(), np.zeros(n, np.uint8)
    for k in range(1, others + 1):
        offset[stretches[k:k + n] < smallest] = k
        np.minimum(smallest, stretches[k:k + n], out=smallest)
    doc = np.repeat(np.arange(len(texts), dtype=np.uint32), counts)
    starts = np.flatnonzero(doc[:n] == doc[len(doc) - n:])
    places = starts + offset[starts]
    first = np.flatnonzero(np.diff(places, prepend=-1))
    last = np.append(first[1:], len(places)) - 1
    at = places[first]
    found = np.zeros(len(at), _fingerprint_type(min_words))
    found["run"], found["doc"] = stretches[at], doc[at]
    found["id"], found["unnamed"] = documents["id"][found["doc"]], documents["unnamed"][found["doc"]]
    found["at"] = at - (np.cumsum(counts) - counts)[found["doc"]]
    found["most"], found["least"] = at - starts[first], at - starts[last]
    for k in range(others + 1):
        has = np.flatnonzero((found["least"] <= k) & (found["most"] >= k))
        found["whole"][has, k] = whole[at[has] - k]
    return found, documents


def repeated(found: np.ndarray) -> np.ndarray:
    """Numbers of the fingerprints that occur more than once."""
    order = np.argsort(found["run"])
    same = found["run"][order[1:]] == found["run"][order[:-1]]
    return order[np.concatenate([same, [False]]) | np.concatenate([[False], same])] if len(order) else order


def runs_around(found: np.ndarray, min_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All runs that have one of these fingerprints, a hash of each one's words, and the fingerprint's number."""
    others, parts = _sizes(min_words)[1], []
    for k in range(others + 1):
        chosen = np.flatnonzero((found["least"] <= k) & (found["most"] >= k))
        words = found["whole"][chosen, k]
        runs = np.zeros(len(chosen), _RUN)
        for name in ("id", "unnamed", "doc"):
            runs[name] = found[name][chosen]
        runs["at"] = found["at"][chosen] - k
        total = (found["run"][chosen] + np.uint64(k)) * np.uint64(_FACTOR) + words
        runs["run"] = total ^ (total >> np.uint64(31))
        parts.append((runs, words, chosen))
    return tuple(map(np.concatenate, zip(*parts)))


def later_repeats(runs: np.ndarray, words: np.ndarray, min_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Which of ``runs`` also stand earlier, and how many words at the end of each to delete: all,
    unless it overlaps the first occurrence."""
    order = repeated(runs)
    found = runs[order]
    by_place = np.lexsort((found["at"], found["id"], found["unnamed"], found["run"]))
    order, found = order[by_place], found[by_place]
    begins = np.flatnonzero(np.diff(found["run"], prepend=~found["run"][:1]))
    number = np.repeat(begins, np.diff(begins, append=len(found)))
    first = found[number]
    own = (found["id"] == first["id"]) & (found["unnamed"] == first["unnamed"])
    length = np.where(own, np.minimum(found["at"] - first["at"], min_words), min_words)
    length[words[order] != words[order[number]]] = 0
    return order[length > 0], length[length > 0]


def _repeats(runs: np.ndarray, length: np.ndarray, min_words: int) -> np.ndarray:
    repeats = np.zeros(len(runs), _REPEAT)
    repeats["doc"], repeats["at"], repeats["length"] = runs["doc"], runs["at"] + min_words - length, length
    return repeats


def settle_in_slice(found: np.ndarray, min_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Repeats that a slice's own fingerprints prove, and the fingerprints that others must still see.

    A run that repeats one of its slice without overlapping it goes whole, wherever the first
    occurrence of all may be, and is never that itself.
    """
    twice = repeated(found)
    runs, words, owner = runs_around(found[twice], min_words)
    later, length = later_repeats(runs, words, min_words)
    later = np.sort(later[length == min_words])
    settled = np.bincount(owner[later], minlength=len(twice)) == found["most"][twice].astype(int) - found["least"][twice] + 1
    return _repeats(runs[later], np.full(len(later), min_words), min_words), np.delete(found, twice[settled])


def _read(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _rows(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), _PACKED)], schema=_PACKED)


def _split(records: np.ndarray, by: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """The records of each number in ``by``, in their order."""
    if not len(by):
        return
    by = by.astype(np.min_scalar_type(int(by.max())))
    order = np.argsort(by, kind="stable")
    ranked = by[order]
    begins = np.flatnonzero(np.concatenate([[True], ranked[1:] != ranked[:-1]]))
    for begin, end in zip(begins, [*begins[1:], len(by)]):
        yield int(ranked[begin]), records[order[begin:end]]


def _spans(documents: np.ndarray, repeats: np.ndarray) -> Iterator[tuple[int, list[tuple[int, int]]]]:
    """Each document with repeats, by number, and its stretches of words to delete."""
    # One place is left out between documents, so that stretches in two of them never touch.
    begins = np.cumsum(documents["words"].astype(np.int64) + 1) - documents["words"] - 1
    places = int(begins[-1]) + int(documents["words"][-1]) + 2
    first = begins[repeats["doc"]] + repeats["at"]
    deleted = np.cumsum(np.bincount(first, minlength=places) - np.bincount(first + repeats["length"], minlength=places)) > 0
    edges = np.flatnonzero(np.diff(deleted, prepend=False)).reshape(-1, 2)
    doc = np.searchsorted(begins, edges[:, 0], side="right") - 1
    for k, own in _split(edges - begins[doc][:, None], doc):
        yield k, [(int(a), int(b) - 1) for a, b in own]


def repeated_words(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Documents with words to delete: ``doc_id``, ``text_key`` (hash of the text) and ``spans``,
    the first and last word (from 0) of each stretch of later repeats."""
    targets, fingerprint_type = shuffle_partitions(docs), _fingerprint_type(min_words)

    def home(number: int) -> int:
        return (number * _FACTOR % (1 << 64) >> 32) % targets

    def hash_slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            ids, keys = (batch.column(c).to_pylist() for c in ("doc_id", "text_key"))
            texts = [t or b"" for t in batch.column("text").to_pylist()]
            for _, chosen in _split(np.arange(len(texts)), np.cumsum([len(t) for t in texts]) // SLICE_BYTES):
                found, documents = fingerprints(*([column[k] for k in chosen] for column in (ids, keys, texts)), min_words)
                if len(found):
                    repeats, found = settle_in_slice(found, min_words)
                    to = (found["run"] >> np.uint64(20)) % np.uint64(targets)
                    yield _rows([(home(number), number, _DOCUMENTS, _pack(documents)),
                                 *([(home(number), number, _REPEATS, _pack(repeats))] if len(repeats) else []),
                                 *((k, number, _RUNS, _pack(some)) for k, some in _split(found, to))])
                number += 1

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers, parts, rows = [], [], []
        for _, number, kind, data in _read(batches):
            if kind != _RUNS:
                rows.append((home(number), number, kind, data))
            else:
                numbers.append(number)
                parts.append(_unpack(data, fingerprint_type))
        if parts:
            origin, found = np.repeat(np.arange(len(parts)), [len(p) for p in parts]), np.concatenate(parts)
            parts.clear()
            twice = repeated(found)
            runs, words, owner = runs_around(found[twice], min_words)
            later, length = later_repeats(runs, words, min_words)
            repeats = _repeats(runs[later], length, min_words)
            rows += [(home(numbers[k]), numbers[k], _REPEATS, _pack(some)) for k, some in _split(repeats, origin[twice[owner[later]]])]
        if rows:
            yield _rows(rows)

    def assemble(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        documents, repeats = {}, {}
        for _, number, kind, data in _read(batches):
            if kind == _DOCUMENTS:
                documents[number] = data
            else:
                repeats.setdefault(number, []).append(data)
        for number, parts in repeats.items():
            known = _unpack(documents[number], _DOCUMENT)
            found = list(_spans(known, np.concatenate([_unpack(p, _REPEAT) for p in parts])))
            own = known[[k for k, _ in found]]
            yield pa.RecordBatch.from_arrays([
                pa.array(own["id"], mask=own["unnamed"] == 1), pa.array(own["text_key"]),
                pa.array([[{"first": a, "last": b} for a, b in spans] for _, spans in found], _SPANS)], ["doc_id", "text_key", "spans"])

    keyed = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_key"), F.col("text").cast("binary"))
    runs = keyed.mapInArrow(hash_slices, _PACKED_COLUMNS).repartitionById(targets, F.col("target"))
    repeats = runs.mapInArrow(compare, _PACKED_COLUMNS).repartitionById(targets, F.col("target"))
    return repeats.mapInArrow(assemble, "doc_id long, text_key long, spans array<struct<first: int, last: int>>")


def without_words(text: str, spans: list[dict]) -> tuple[str, int, int, bool]:
    """The text without the words of ``spans``, how many lines went whole, how many words went, and
    whether none is left. Blank lines inside a deleted stretch go with it; other lines stay as they are."""
    ends = iter([*((s["first"], s["last"]) for s in sorted(spans, key=lambda s: s["first"])), (float("inf"),) * 2])
    first, last = next(ends)
    kept, n, removed, lines = [], 0, 0, text.split("\n")
    for line in lines:
        words = [m.span() for m in _WORD.finditer(line)]
        if not words:
            if not first < n <= last:
                kept.append(line)
            continue
        pieces, begin, gone = [], 0, 0
        for k, (start, _) in enumerate(words):
            if n + k > last:
                first, last = next(ends)
            if n + k >= first:
                if begin is not None:
                    pieces.append(line[begin:start])
                    begin = None
                gone += 1
            elif begin is None:
                begin = start
        n, removed = n + len(words), removed + gone
        if gone < len(words):
            # White space before a deleted stretch stays, unless the line now ends there.
            kept.append("".join(pieces).rstrip() if begin is None else "".join(pieces) + line[begin:])
    return "\n".join(kept), len(lines) - len(kept), removed, removed == n


def _shortened(text: pa.Array, spans: pa.Array) -> pa.Array:
    rows = [without_words(t, s) if s else (None, 0, 0, False)
            for t, s in zip((t.as_py() if s.is_valid else None for t, s in zip(text, spans)), spans.to_pylist())]
    columns = zip(*rows) if rows else [()] * 4
    return pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.int32(), pa.int32(), pa.bool_()))],
                                      ["text", "lines_removed", "words_removed", "emptied"])


def delete_repeats(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` with later repeats of passages deleted from ``text``, and three more columns:
    ``lines_removed`` (whole lines), ``words_removed`` and ``emptied`` (every word was part of a repeat).

    Texts without repeats, null and empty ones included, stay exactly as they are. Rows that
    repeat a ``doc_id`` and text are one document and are changed alike. Other columns are kept.
    """
    spans = stored(repeated_words(docs, min_words), "repeated-words").select(
        F.col("doc_id").alias("_doc_id"), F.col("text_key").alias("_text_key"), "spans").dropDuplicates(["_doc_id", "_text_key"])
    # Marked so that a later filter on the new columns does not shorten every text a second time.
    shorten = F.arrow_udf(_shortened, "text string, lines_removed int, words_removed int, emptied boolean").asNondeterministic()
    joined = docs.join(spans, F.col("doc_id").eqNullSafe(F.col("_doc_id")) & (F.xxhash64("text") == F.col("_text_key")), "left")
    shortened = joined.withColumn("_short", shorten("text", "spans"))
    text = F.when(F.col("spans").isNull(), F.col("text")).otherwise(F.col("_short.text"))
    return shortened.select(*[text.alias(c) if c == "text" else F.col(c) for c in docs.columns],
                            "_short.lines_removed", "_short.words_removed", "_short.emptied")


def deduplicated_lines(spark, folder: str) -> DataFrame:
    """The table ``documents`` in ``folder`` without later repeats of passages."""
    return delete_repeats(load(spark, folder, "documents").select("doc_id", "text"))
