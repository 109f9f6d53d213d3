"""Groups of spelling variants: words that are one inserted, deleted or replaced letter apart.

A word is described by how often it has each letter. One edit changes these counts by a squared
distance of at most two, and one product of NumPy matrices gives the distances between all words of
two blocks. Pairs within that distance are verified letter by letter.

Words are blocked by length and, within a length, by how many of their letters fall into each of a
few groups of the alphabet. One edit takes a letter from at most one group and adds one to at most
one other, so each block meets only its few neighbours: a word is compared at home, and visits the
blocks that it can reach by one edit. Each pair of blocks meets once. Blocks become finer as the
vocabulary grows, so that they stay small.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from typing import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .staging import shuffle_partitions, stored

#: Letters a word may hold, once A-Z are lower case. All of them are single bytes in Latin-1.
LETTERS = "a-zÀ-ÿ"
MIN_LETTERS = 5
MIN_COUNT = 3
#: A word's usual form is at least this many times as frequent.
TIMES_AS_FREQUENT = 2
#: Distinct words that a task counts before it passes them on.
COUNTED_AT_ONCE = 200_000
#: Characters of a long text that are searched for words at once.
CHARACTERS_AT_ONCE = 1 << 20
#: Products of two blocks that are looked at together.
PRODUCTS_AT_ONCE = 1 << 21

_COUNTED_LETTERS = 32
_GOLDEN = 0x9E3779B97F4A7C15


def _stretches(text: str) -> Iterator[str]:
    """The text in parts that do not divide words."""
    boundary, begin = re.compile(f"[^{LETTERS}]"), 0
    while len(text) - begin > CHARACTERS_AT_ONCE:
        end = boundary.search(text, begin + CHARACTERS_AT_ONCE)
        if end is None:
            break
        yield text[begin:end.start()]
        begin = end.start()
    yield text[begin:]


def lower_ascii(text: str) -> str:
    """The text with A-Z in lower case and everything else as it is."""
    return text.encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass")


def word_counts(docs: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT) -> DataFrame:
    """``word`` and ``n`` for each run of at least ``min_letters`` letters that the texts of ``docs``
    hold at least ``min_count`` times. Upper-case A-Z count as lower case; null texts hold no word."""
    words = re.compile(f"[{LETTERS}]{{{min_letters},}}")

    def counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = Counter()
        as_batch = lambda: pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())], ["word", "n"])
        for text in (text for batch in batches for text in batch.column("text")):
            for part in _stretches(lower_ascii(text.as_py() or "")):
                found.update(words.findall(part))
                if len(found) >= COUNTED_AT_ONCE:
                    yield as_batch()
                    found.clear()
        yield as_batch()

    return docs.select("text").mapInArrow(counted, "word string, n long").groupBy("word").agg(
        F.sum("n").alias("n")).where(F.col("n") >= min_count)


def letter_groups(n_words: int) -> int:
    """Groups of the alphabet that block ``n_words`` words finely enough."""
    return max(2, round(math.log2(n_words + 1) / 3))


def _letters(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All letters of the words one after another, and the number of the word each belongs to."""
    return np.frombuffer(b"".join(words), np.uint8), np.repeat(np.arange(len(words)), np.fromiter(map(len, words), np.int64, len(words)))


def _letter_counts(words: list[bytes], groups: int) -> np.ndarray:
    letters, word = _letters(words)
    return np.bincount(word * groups + letters % groups, minlength=len(words) * groups).reshape(-1, groups)


def block_visits(words: list[bytes], groups: int) -> Iterator[tuple[np.ndarray, np.ndarray, bool]]:
    """Blocks in which to compare words: numbers of words, the block of each, and whether it is
    their own. A block's name is a sum over letters, so names of neighbours follow from it."""
    factors = np.array([(2 * k + 1) * _GOLDEN ** 2 % (1 << 64) for k in range(1, groups + 1)], np.uint64)
    factors ^= factors >> np.uint64(29)
    counts = _letter_counts(words, groups)
    own, everyone = (counts.astype(np.uint64) * factors).sum(axis=1, dtype=np.uint64), np.arange(len(words))
    yield everyone, own, True
    for k in range(groups):
        yield everyone, own + factors[k], False  # one letter more
        holders = np.flatnonzero(counts[:, k])
        for other in range(k + 1, groups):  # one letter replaced
            yield holders, own[holders] - factors[k] + factors[other], False


def one_edit_apart(one: list[bytes], other: list[bytes]) -> np.ndarray:
    """Which words are exactly one inserted, deleted or replaced letter from the word beside them."""
    swap = [len(a) < len(b) for a, b in zip(one, other)]
    longer, shorter = ([b if s == first else a for a, b, s in zip(one, other, swap)] for first in (True, False))
    sizes = np.array([[len(a), len(b)] for a, b in zip(longer, shorter)]).reshape(-1, 2)
    width = int(sizes.max(initial=0)) + 1
    table = lambda words: np.array(words, f"S{width}").view(np.uint8).reshape(len(words), width)
    a, b = table(longer), table(shorter)
    differ = a != b
    replaced = (sizes[:, 0] == sizes[:, 1]) & (differ.sum(axis=1) == 1)
    # After the first difference, the longer word must go on like the shorter one from there.
    after = np.arange(width - 1) >= differ.argmax(axis=1)[:, None]
    inserted = (sizes[:, 0] == sizes[:, 1] + 1) & ~((a[:, 1:] != b[:, :-1]) & after).any(axis=1)
    return replaced | inserted


def pairs_in_block(home: list[bytes], visitors: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Near words of a block: numbers in ``home``, and in ``home`` and ``visitors`` one after the other."""
    words = home + visitors
    counts = _letter_counts(words, _COUNTED_LETTERS).astype(np.float32)
    squares = (counts ** 2).sum(axis=1)
    found = [np.zeros((2, 0), np.int64)]
    step = max(1, PRODUCTS_AT_ONCE // len(words))
    for k in range(0, len(home), step):
        rows = slice(k, min(k + step, len(home)))
        distance = squares[rows, None] + squares - 2 * counts[rows] @ counts.T
        one, two = np.nonzero(distance <= 2)
        one += k
        one, two = one[two > one], two[two > one]
        near = one_edit_apart([words[i] for i in one], [words[i] for i in two])
        found.append(np.stack([one[near], two[near]]))
    return tuple(np.concatenate(found, axis=1))


def _whole_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows that come sorted by block, a block at a time."""
    waiting = []
    for batch in (b for b in batches if len(b)):
        blocks = batch.column("block").to_numpy()
        begins = [0, *(np.flatnonzero(blocks[1:] != blocks[:-1]) + 1).tolist(), len(batch)]
        for begin, end in zip(begins, begins[1:]):
            if waiting and waiting[0].column("block")[0].as_py() != blocks[begin]:
                yield pa.Table.from_batches(waiting)
                waiting = []
            waiting.append(batch.slice(begin, end - begin))
    if waiting:
        yield pa.Table.from_batches(waiting)


def near_words(words: DataFrame) -> DataFrame:
    """For each word of ``words`` (``word``, ``n``) every word one edit away: ``word``, ``near`` and
    ``near_n``. ``words`` must be stored and hold each word once."""
    groups = letter_groups(words.count())

    def visits(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            latin = [w.encode("latin-1") for w in batch.column("word").to_pylist()]
            for chosen, blocks, at_home in block_visits(latin, groups):
                part = batch.take(pa.array(chosen))
                yield pa.RecordBatch.from_arrays([pa.array(blocks.view(np.int64)), pa.array(np.full(len(part), at_home)), *part.columns],
                                                 ["block", "at_home", "word", "n"])

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _whole_blocks(batches):
            at_home = block.column("at_home").to_numpy()
            order = np.argsort(~at_home, kind="stable")
            n_home = int(at_home.sum())
            if not n_home or len(order) == 1:
                continue
            word, n = np.array(block.column("word").to_pylist(), object)[order], block.column("n").to_numpy()[order]
            latin = [w.encode("latin-1") for w in word]
            one, two = pairs_in_block(latin[:n_home], latin[n_home:])
            if len(one):
                one, two = np.concatenate([one, two]), np.concatenate([two, one])
                yield pa.RecordBatch.from_arrays([pa.array(word[one]), pa.array(word[two]), pa.array(n[two])], ["word", "near", "near_n"])

    blocked = words.select("word", "n").mapInArrow(visits, "block long, at_home boolean, word string, n long")
    return blocked.repartition(shuffle_partitions(words), "block").sortWithinPartitions("block").mapInArrow(compare, "word string, near string, near_n long")


def roots(forms: DataFrame) -> DataFrame:
    """``word`` and the last word reached by following ``forms`` (``word``, ``form``), which has no cycles."""
    reached = stored(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        onward = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        reached = stored(reached.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"),
                                                                   F.col("next").isNotNull().alias("moved")), "roots")
        if reached.where("moved").isEmpty():
            return reached.select("word", "root")
        reached = reached.select("word", "root")


def spelling_variants(docs: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT,
                      times: int = TIMES_AS_FREQUENT) -> DataFrame:
    """The words of all texts of ``docs`` (see :func:`word_counts`) with their usual spelling.

    A word's ``form`` is its most frequent near word, the first in order of code points among equals,
    if that is at least ``times`` as frequent as the word; else null. ``root`` is where forms lead,
    the word itself if nowhere. ``n``, ``n_near`` and ``form_n`` are the word's count, the number of its
    near words and the count of its form. Documents may repeat; each row counts.
    """
    words = stored(word_counts(docs, min_letters, min_count), "words")
    best = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct(-F.col("near_n"), "near")).alias("best"))
    best = best.select("word", "n_near", F.col("best.near").alias("form"), (-F.col("best.col1")).alias("form_n"))
    usual = F.col("form_n") >= times * F.col("n")
    formed = stored(words.join(best, "word", "left").select(
        "word", F.when(usual, F.col("form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(usual, F.col("form_n")).alias("form_n")), "word-forms")
    found = roots(formed.where("form IS NOT NULL"))
    return formed.join(found, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
