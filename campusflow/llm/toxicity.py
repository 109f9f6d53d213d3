"""Toxicity scores from a weighted lexicon matched by an Aho-Corasick automaton.

Texts are folded first: lower case, accents dropped, letters of other scripts that look Latin and
digits or signs that stand for letters turned into those letters. The lexicon holds beginnings of
words with weights; exception phrases are longer passages inside which lexicon entries do not
count. One automaton finds both in a single pass over a text. The weights found are divided by
a slowly growing measure of the text's length and turned into a score between 0 and 1.

Lexicon, exceptions and scale can be given or learned from labelled documents. Learning counts
word beginnings in Spark over a bounded, hashed sample of labels, keeps those that stand in
toxic documents almost only, and picks from them greedily until every toxic document of the
sample is covered several times or nothing more can be gained.
"""

import re
import unicodedata
from bisect import bisect_left
from collections import Counter, defaultdict
from dataclasses import dataclass
from functools import lru_cache
from itertools import takewhile
from typing import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..tables import load
from .importance import labelled_sample
from .staging import stored

#: Labelled documents that a lexicon is learned from at most.
LABELLED_DOCUMENTS = 20_000
ENTRY_LETTERS = range(4, 11)
MIN_DOCUMENTS = 4
MIN_TOXIC_SHARE = 0.9
COVER_TIMES = 3
#: Lexicon candidates, and exception phrases, taken from the labelled documents at most: the most frequent.
MAX_CANDIDATES = 50_000
#: An entry gives way to a longer one that stands in at least this share of its toxic documents.
SAME_DOCUMENTS = 0.9

#: Cyrillic and Greek letters that look like Latin ones, and signs used in place of letters.
LOOKALIKES = {
    "а": "a", "в": "b", "е": "e", "к": "k", "м": "m", "н": "h", "о": "o", "р": "p", "с": "c", "т": "t", "у": "y", "х": "x",
    "і": "i", "ј": "j", "ѕ": "s", "ԁ": "d", "α": "a", "β": "b", "ε": "e", "ι": "i", "κ": "k", "ν": "v", "ο": "o", "ρ": "p",
    "τ": "t", "υ": "u", "χ": "x", "ı": "i", "ɡ": "g",
    "0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s",
}
_LETTERS = str.maketrans(LOOKALIKES)
_ACCENTS = re.compile(f"[{chr(0x300)}-{chr(0x36F)}]+")
_WORDS = re.compile(r"[^\W_]+").findall


def fold(text: str | None) -> str:
    """The text's words in folded letters, each with one space before it and one at the end."""
    text = text or ""
    if not text.isascii():
        text = _ACCENTS.sub("", unicodedata.normalize("NFKD", text))
    return " " + " ".join(_WORDS(text.lower().translate(_LETTERS))) + " "


@dataclass(frozen=True)
class Lexicon:
    """``entries`` are word beginnings with weights, ``exceptions`` phrases of whole words, all
    folded. The score is the logistic function of ``slope * strength + intercept``."""

    entries: tuple[tuple[str, float], ...]
    exceptions: tuple[str, ...] = ()
    slope: float = 4.0
    intercept: float = -3.0

    def score(self, strength: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * strength + self.intercept, -30, 30)))


@lru_cache(maxsize=4)
def _automaton(lexicon: Lexicon):
    import ahocorasick

    automaton = ahocorasick.Automaton()
    for entry, weight in lexicon.entries:
        automaton.add_word(f" {entry}", (len(entry) + 1, weight))
    for phrase in lexicon.exceptions:
        automaton.add_word(f" {phrase} ", (len(phrase) + 2, None))
    if len(automaton):
        automaton.make_automaton()
    return automaton


def strength(lexicon: Lexicon, text: str | None) -> float:
    """Weights of the entries found outside exceptions, over ``log2(2 + words / 100)``."""
    automaton, folded = _automaton(lexicon), fold(text)
    if not len(automaton):
        return 0.0
    hits, excepted = [], []
    for end, (length, weight) in automaton.iter(folded):
        if weight is None:
            excepted.append((end - length + 1, end))
        else:
            hits.append((end - length + 1, weight))
    if excepted:
        starts, ends = np.array(sorted(excepted)).T
        last_end = np.maximum.accumulate(ends)
        before = np.searchsorted(starts, [at for at, _ in hits], "right") - 1
        hits = [(at, w) for (at, w), k in zip(hits, before) if k < 0 or last_end[k] <= at]
    # A word that several entries begin counts once, with the largest weight.
    words: dict[int, float] = {}
    for at, weight in hits:
        words[at] = max(weight, words.get(at, 0.0))
    return sum(words.values()) / float(np.log2(2 + folded.count(" ") / 100))


def learn_lexicon(docs: DataFrame, labels: DataFrame, label: str = "toxic", size: int = LABELLED_DOCUMENTS,
                  max_candidates: int = MAX_CANDIDATES) -> Lexicon:
    """Learn from up to ``size`` documents of ``labels`` (``doc_id`` and a 0/1 column). Without
    toxic documents the lexicon is empty and every score is low. Entries and exceptions are picked from
    the ``max_candidates`` most frequent ones each."""
    chosen = labelled_sample(labels, label, size).dropDuplicates(["doc_id"])
    chosen = stored(chosen, "toxicity-labels")
    sample = stored(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").where("text IS NOT NULL"), "toxicity-sample")

    def beginnings(text: str) -> set[str]:
        return {w[:n] for w in set(fold(text).split()) for n in ENTRY_LETTERS if len(w) >= n}

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        toxic, clean = Counter(), Counter()
        for batch in batches:
            for text, bad in zip(batch.column("text").to_pylist(), batch.column("label").to_pylist()):
                (toxic if bad == 1 else clean).update(beginnings(text))
        names = list(toxic.keys() | clean.keys())
        yield pa.RecordBatch.from_arrays([pa.array(names, pa.string()), pa.array([toxic[n] for n in names], pa.int64()),
                                          pa.array([clean[n] for n in names], pa.int64())], ["entry", "toxic", "clean"])

    seen = sample.mapInArrow(count, "entry string, toxic long, clean long").groupBy("entry").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    telling = seen.where((F.col("toxic") >= MIN_DOCUMENTS) & (F.col("toxic") >= MIN_TOXIC_SHARE * (F.col("toxic") + F.col("clean"))))
    candidates = {r["entry"]: (r["toxic"], r["clean"]) for r in
                  telling.orderBy(F.col("toxic").desc(), "entry").limit(max_candidates).collect()}
    totals = {r["label"]: r["n"] for r in sample.groupBy("label").agg(F.count("*").alias("n")).collect()}

    def occurring(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [sorted(beginnings(t) & candidates.keys()) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.list_(pa.string()))], ["entries"])

    toxic_documents = [r["entries"] for r in
                       sample.where("label = 1").mapInArrow(occurring, "entries array<string>").collect()]
    n_toxic, n_clean = totals.get(1, 0), sum(n for k, n in totals.items() if k != 1)
    entries = tuple((e, float(np.log((candidates[e][0] + 0.5) / (n_toxic + 1)) - np.log((candidates[e][1] + 0.5) / (n_clean + 1))))
                    for e in _cover(toxic_documents))
    return _calibrate(sample, Lexicon(entries, _exceptions(sample, entries, max_candidates)))


def _cover(documents: list[list[str]]) -> list[str]:
    """Greedy choice of entries: each adds the most documents that are not yet covered
    ``COVER_TIMES`` times. It is then lengthened as far as nearly the same documents hold it, so that
    harmless words with the same first letters stay out; longer forms of it are passed over."""
    holders = defaultdict(set)
    for k, entries in enumerate(documents):
        for entry in entries:
            holders[entry].add(k)
    missing = np.full(len(documents), COVER_TIMES)
    gains = {e: len(d) for e, d in holders.items()}
    by_letters = sorted(holders)
    chosen: list[str] = []
    while gains:
        best = max(gains, key=lambda e: (gains[e], -len(e), e))
        gain = sum(missing[k] > 0 for k in holders[best])
        if gain < gains[best]:  # out of date: gains only shrink
            gains[best] = gain
            if gain < MIN_DOCUMENTS:
                del gains[best]
            continue
        del gains[best]
        if any(best.startswith(c) for c in chosen):
            continue
        longer = takewhile(lambda e: e.startswith(best), by_letters[bisect_left(by_letters, best):])
        best = max((e for e in longer if len(holders[e]) >= SAME_DOCUMENTS * len(holders[best])), key=len)
        for n in ENTRY_LETTERS:
            gains.pop(best[:n], None)
        chosen.append(best)
        for k in holders[best]:
            missing[k] -= 1
    return chosen


def _exceptions(sample: DataFrame, entries: tuple[tuple[str, float], ...], max_phrases: int) -> tuple[str, ...]:
    """Whole words and pairs of words that hold an entry but stand mostly in clean documents."""
    lexicon = Lexicon(entries)

    def phrases(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        starts = tuple(e for e, _ in lexicon.entries)
        for batch in batches:
            rows = []
            for text, bad in zip(batch.column("text").to_pylist(), batch.column("label").to_pylist()):
                if starts and strength(lexicon, text) > 0:
                    words = fold(text).split()
                    found = set()
                    for k, word in enumerate(words):
                        if word.startswith(starts):
                            found |= {word, " ".join(words[k:k + 2]), " ".join(words[max(k - 1, 0):k + 1])}
                    rows += [(phrase, int(bad == 1)) for phrase in found]
            yield pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.string()), pa.array([r[1] for r in rows], pa.int64())],
                                             ["phrase", "toxic"])

    counted = sample.mapInArrow(phrases, "phrase string, toxic long").groupBy("phrase").agg(
        F.sum("toxic").alias("toxic"), F.count("*").alias("n"))
    harmless = counted.where((F.col("n") >= MIN_DOCUMENTS) & (F.col("toxic") <= 0.25 * F.col("n")))
    return tuple(sorted(r["phrase"] for r in harmless.orderBy(F.col("n").desc(), "phrase").limit(max_phrases).collect()))


def _calibrate(sample: DataFrame, lexicon: Lexicon) -> Lexicon:
    """Fit slope and intercept to the sample's labels by logistic regression (Newton steps). The
    driver gets one pair of numbers for each labelled document of the bounded sample."""
    measured = score_texts(sample.select("doc_id", "text", "label"), lexicon).select("strength", "label").toPandas()
    x, y = measured["strength"].to_numpy(float), (measured["label"] == 1).to_numpy(float)
    if not len(y) or y.min() == y.max():
        return lexicon
    a, b = 0.0, float(np.log(y.mean() / (1 - y.mean())))
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(a * x + b, -30, 30)))
        w = p * (1 - p) + 1e-6
        gradient = np.array([((y - p) * x).sum() - 0.01 * a, (y - p).sum()])
        curve = np.array([[(w * x * x).sum() + 0.01, (w * x).sum()], [(w * x).sum(), w.sum()]])
        step = np.clip(np.linalg.solve(curve, gradient), -2, 2)
        a, b = a + step[0], b + step[1]
    return Lexicon(lexicon.entries, lexicon.exceptions, float(max(a, 0.0)), float(b))


def score_texts(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """``docs`` with ``strength`` and ``score`` in place of ``text``. A null or empty text has no
    strength. Only the text is used."""
    kept = [c for c in docs.columns if c not in ("text", "strength", "score")]

    def scores(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            strengths = np.array([strength(lexicon, t.as_py()) for t in batch.column("text")], float)
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array(strengths), pa.array(lexicon.score(strengths))],
                                             [*kept, "strength", "score"])

    rows = docs.select(*kept, "text")
    schema = rows.drop("text").schema.add("strength", "double").add("score", "double")
    return rows.mapInArrow(scores, schema)


def held_out(share: int = 5):
    """True for the documents, one in ``share``, that learning leaves out."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % share == 0, F.lit(False))


def scored_documents(spark, folder: str) -> DataFrame:
    """Toxicity of every row of the table ``documents`` in ``folder``: ``doc_id``, ``held_out``,
    ``score``, ``predicted`` and ``strength``. The lexicon is learned from ``labels``, without
    the held-out documents."""
    docs, labels = load(spark, folder, "documents"), load(spark, folder, "labels")
    lexicon = learn_lexicon(docs, labels.where(~held_out()))
    scored = score_texts(docs.select("doc_id", "text"), lexicon)
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"),
                         "strength")
