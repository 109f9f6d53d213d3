"""Token ids in binary files from which single documents can be read.

A file is a sequence of independent Zstandard frames followed by a seek table, in the public
seekable format: any Zstandard tool can decompress it, and a reader that knows the format goes
straight to the frames it wants. Frame 0 holds the file's document ids (64-bit); each later
frame holds one document's token ids (32-bit). All numbers are little-endian. The table gives
each frame's compressed size, plain size and checksum, so damage is noticed frame by frame.

Files are written through Spark, to any storage it can write, in ascending order of document
id, and hold a bounded number of ids each.
"""

from __future__ import annotations

import struct
from typing import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import new_work_dir
from ..tables import load
from .staging import shuffle_partitions, stored
from .tokens import default_tokenizer, text_encoder

IDS_PER_FILE = 8_000_000
SKIPPABLE_FRAME = 0x184D2A5E
SEEKABLE = 0x8F92EAB1
HAS_CHECKSUMS = 0x80
#: The last byte of every file (of the number SEEKABLE); written as the text writer's line end.
LAST_BYTE = "\x8f"


def pack_file(doc_ids: Sequence[int | None], tokens: Sequence[np.ndarray]) -> bytes:
    """Bytes of one file. A document without an id is stored as the smallest 64-bit number."""
    import xxhash
    import zstandard

    compressor = zstandard.ZstdCompressor(level=3)
    named = np.array([np.iinfo("<i8").min if d is None else d for d in doc_ids], "<i8")
    frames, table = [], []
    for plain in [named.tobytes(), *(t.astype("<u4").tobytes() for t in tokens)]:
        frames.append(compressor.compress(plain))
        table.append(struct.pack("<III", len(frames[-1]), len(plain), xxhash.xxh64_intdigest(plain) & 0xFFFFFFFF))
    seek = b"".join(table) + struct.pack("<IBI", len(table), HAS_CHECKSUMS, SEEKABLE)
    return b"".join([*frames, struct.pack("<II", SKIPPABLE_FRAME, len(seek)), seek])


class TokenFile:
    """Reads documents from a file's bytes (or any buffer, such as a memory map). Only the seek
    table and the frames asked for are read and decompressed."""

    def __init__(self, data):
        self._data = memoryview(data)
        frames, flags, magic = struct.unpack("<IBI", self._data[-9:])
        if magic != SEEKABLE or not flags & HAS_CHECKSUMS:
            raise ValueError("not a token file: the seek table is missing")
        self._table = np.frombuffer(self._data[-9 - 12 * frames:-9], "<u4").reshape(-1, 3)
        self._starts = np.concatenate([[0], np.cumsum(self._table[:, 0], dtype=np.int64)])
        named = np.frombuffer(self._frame(0), "<i8")
        self.doc_ids = [None if d == np.iinfo("<i8").min else int(d) for d in named]

    def _frame(self, k: int) -> bytes:
        import xxhash
        import zstandard

        plain = zstandard.ZstdDecompressor().decompress(
            self._data[self._starts[k]:self._starts[k + 1]], max_output_size=int(self._table[k, 1]))
        if xxhash.xxh64_intdigest(plain) & 0xFFFFFFFF != self._table[k, 2]:
            raise ValueError(f"frame {k} is damaged: its checksum differs")
        return plain

    def __len__(self) -> int:
        return len(self.doc_ids)

    def tokens(self, position: int) -> np.ndarray:
        """Token ids of the document at ``position`` in the file."""
        return np.frombuffer(self._frame(position + 1), "<u4")


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, ids_per_file: int = IDS_PER_FILE) -> None:
    """Encode ``docs`` (``doc_id``, ``text``) and write them to the new folder ``path``.

    Files are numbered in ascending ``doc_id``, nulls first; documents with one id are ordered by
    a hash of their text. A null text is encoded as empty. A file ends after ``ids_per_file``
    token ids, or after a longer document.
    """

    def files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer_file)
        named, tokens, held = [], [], 0

        def packed() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([pack_file(named, tokens)[:-1]], pa.binary())], ["content"])

        for batch in batches:
            texts = (text.as_py() for text in batch.column("text"))
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), encoder.documents(texts)):
                named.append(doc_id)
                tokens.append(ids)
                held += len(tokens[-1])
                if held >= ids_per_file:
                    yield packed()
                    named, tokens, held = [], [], 0
        if named:
            yield packed()

    order = [F.col("doc_id").asc_nulls_first(), F.xxhash64("text")]
    ordered = docs.select("doc_id", "text").repartitionByRange(shuffle_partitions(docs), *order).sortWithinPartitions(*order)
    # Each row is one whole file. The text writer copies a string's bytes as they are and ends
    # the row with the given separator, here the last byte of the format.
    ordered.mapInArrow(files, "content binary").select(F.col("content").cast("string")).write.option(
        "maxRecordsPerFile", 1).option("encoding", "ISO-8859-1").option("lineSep", LAST_BYTE).text(path)


def read_token_files(spark, path: str) -> DataFrame:
    """One row per document in the files: ``file``, ``position`` in it, ``doc_id`` and ``ids``."""

    def documents(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch.column("path").to_pylist(), batch.column("content")):
                read = TokenFile(content.as_buffer())
                for k in range(0, len(read), 1000):
                    some = range(k, min(k + 1000, len(read)))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([name] * len(some)), pa.array(some, pa.int64()),
                         pa.array([read.doc_ids[i] for i in some], pa.int64()),
                         pa.array([read.tokens(i).tobytes() for i in some], pa.binary())],
                        ["file", "position", "doc_id", "ids"])

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(documents, "file string, position long, doc_id long, ids binary")


#: A file's number within the write and within its task, at the ends of the random id between them.
FILE_ORDER = (r"part-(\d+)-[^/]*$", r"-c(\d+)[^-/]*$")


def token_file_index(spark, path: str) -> DataFrame:
    """Where each document lies in the whole stream of ids: ``doc_id``, ``start`` (ids of all
    documents before it), ``n_tokens``, ``ids_crc32``, ``file`` and ``position``."""
    read = stored(read_token_files(spark, path).select(
        "file", "position", "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32")), "token-file-index")
    in_file = Window.partitionBy("file").orderBy("position").rowsBetween(Window.unboundedPreceding, -1)
    numbers = [F.regexp_extract("file", pattern, 1).cast("long") for pattern in FILE_ORDER]
    earlier = Window.orderBy(*numbers).rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    files = read.groupBy("file").agg(F.sum("n_tokens").alias("_ids")).select(
        "file", F.coalesce(F.sum("_ids").over(earlier), F.lit(0)).alias("_before"))
    return read.withColumn("_within", F.coalesce(F.sum("n_tokens").over(in_file), F.lit(0))).join(files, "file").select(
        "doc_id", (F.col("_before") + F.col("_within")).alias("start"), "n_tokens", "ids_crc32", "file", "position")


def tokenized_documents(spark, folder: str, tokenizer_file: str | None = None, out: str | None = None) -> DataFrame:
    """Write the table ``documents`` in ``folder`` as token files and describe them as read back.
    The tokenizer defaults to ``byte_bpe_50k.json`` in the folder named by ``TOKENIZER_DIR``."""
    out = out or new_work_dir(spark, "token-files")
    write_token_files(load(spark, folder, "documents"), out, tokenizer_file or default_tokenizer())
    return token_file_index(spark, out)
