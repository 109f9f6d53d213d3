"""Quality selection by importance resampling over hashed n-grams.

Two generative models are counted from the corpus: one of target text (documents labelled as
good) and one of all raw text. Each is a distribution over hashed n-grams: byte n-grams, and word
bigrams reduced to whether a word repeats the one before. A document's importance weight is the
ratio of its probabilities under both, taken for a stretch of fixed length, since the n-grams of a
long text are far from independent. Resampling takes the k documents with the largest log weight
plus Gumbel noise, which is the same as drawing k documents without replacement in proportion to
their weights. The noise is a hash of the document's id, so reruns agree. By default k is the
number of documents on the target's side of the weight that best separates the labelled ones.

Tasks count n-grams into tables of fixed size, which is all that reaches the driver. The k-th
largest key is found from histograms, not by sorting.
"""

from typing import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..tables import load
from .staging import stored

BUCKETS = 1 << 15
NGRAMS = (2, 4)
#: Labelled documents read to count the target model, picked by a hash of their id.
LABELLED_DOCUMENTS = 20_000
#: N-grams in the stretch of text that weights are taken for.
STRETCH = 200
#: Characters of text whose n-grams are held at once. Each takes some 30 bytes of memory meanwhile.
PART_CHARACTERS = 1 << 20


def hashed_ngrams(text: str | None) -> np.ndarray:
    """Buckets of a text's n-grams. Whether a word repeats the one before (bucket 1) or not (0)
    counts once for each byte of the word, so that it weighs as much as the byte n-grams."""
    data = (text or "").encode("utf-8", "surrogatepass")
    words = data.split()
    repeats = np.fromiter(map(bytes.__eq__, words[1:], words), np.uint32, max(len(words) - 1, 0))
    found = [np.repeat(repeats, np.fromiter(map(len, words[1:]), np.int64, len(repeats)))]
    letters = np.frombuffer(data, np.uint8).astype(np.uint32)
    for n in NGRAMS:
        if len(letters) >= n:
            gram = np.full(len(letters) - n + 1, n, np.uint32)
            for k in range(n):
                gram = gram * np.uint32(257) + letters[k:len(letters) - n + 1 + k]
            found.append(np.maximum((gram * np.uint32(0x9E3779B1)) >> np.uint32(17), np.uint32(2)))
    return np.concatenate(found)


def ngram_parts(text: str | None) -> Iterator[np.ndarray]:
    """:func:`hashed_ngrams` of a text, of one part at a time if it is long. Parts end at white space
    where there is any; n-grams across two parts are left out."""
    text = text or ""
    while len(text) > PART_CHARACTERS:
        end = text.rfind(" ", 1, PART_CHARACTERS)
        end = end if end > 0 else PART_CHARACTERS
        yield hashed_ngrams(text[:end])
        text = text[end:]
    yield hashed_ngrams(text)


def labelled_sample(labels: DataFrame, label: str, size: int = LABELLED_DOCUMENTS) -> DataFrame:
    """Up to ``size`` rows of ``labels`` that have a ``doc_id`` and a ``label``, picked by hash."""
    known = labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull()).select("doc_id", F.col(label).alias("label"))
    return known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(size)


def count_models(docs: DataFrame, labels: DataFrame, label: str = "quality",
                 size: int = LABELLED_DOCUMENTS) -> tuple[np.ndarray, DataFrame]:
    """Log ratio of target to raw probability for each n-gram bucket, and the labelled sample that
    gave the target. Raw counts cover all of ``docs``."""
    sample = stored(labelled_sample(labels, label, size).dropDuplicates(["doc_id"]), "labelled-sample")
    marked = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id", "left")

    def counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        raw, target = np.zeros(BUCKETS, np.int64), np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for text, good in zip(batch.column("text"), batch.column("label").to_pylist()):
                found = sum(np.bincount(part, minlength=BUCKETS) for part in ngram_parts(text.as_py()))
                raw += found
                if good == 1:
                    target += found
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS)), pa.array(raw), pa.array(target)], ["bucket", "raw", "target"])

    summed = marked.mapInArrow(counts, "bucket long, raw long, target long").groupBy("bucket").agg(
        F.sum("raw").alias("raw"), F.sum("target").alias("target")).toPandas()
    raw, target = np.zeros(BUCKETS), np.zeros(BUCKETS)
    raw[summed["bucket"]], target[summed["bucket"]] = summed["raw"], summed["target"]
    # Both are smoothed by the raw distribution, so that unseen n-grams say nothing.
    raw_share = (raw + 1) / (raw.sum() + BUCKETS)
    target_share = (target + BUCKETS * raw_share) / (target.sum() + BUCKETS)
    return np.log(target_share / raw_share), sample


def log_weights(docs: DataFrame, ratios: np.ndarray) -> DataFrame:
    """``doc_id`` and ``log_weight`` for each row of ``docs``; a text without
    n-grams weighs 0, as the two models do not differ on it."""

    def weight(text: str | None) -> float:
        sums, counts = zip(*((ratios[part].sum(), len(part)) for part in ngram_parts(text)))
        return STRETCH * float(sum(sums) / max(sum(counts), 1))

    def weigh(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            weights = [weight(text.as_py()) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(weights, pa.float64())], ["doc_id", "log_weight"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(weigh, "doc_id long, log_weight double")


def gumbel(seed: int) -> Column:
    """Standard Gumbel noise fixed by ``doc_id``."""
    uniform = (F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 52)) + F.lit(0.5)) / F.lit(float(1 << 52))
    return -F.log(-F.log(uniform))


def kth_largest(df: DataFrame, column: str, k: int, bins: int = 4096) -> float:
    """The ``k``-th largest value of a numeric column, by counting into ever finer bins."""
    low, high = df.agg(F.min(column), F.max(column)).first()
    while low < high:
        width = (high - low) / bins
        if width == 0 or low + width == low:
            break
        inside = df.where(F.col(column).between(low, high))
        bin_of = F.least(F.floor((F.col(column) - low) / width), F.lit(bins - 1))
        found = inside.groupBy(bin_of.alias("bin")).agg(F.count("*").alias("n"), F.min(column).alias("low"), F.max(column).alias("high"))
        for row in sorted(found.collect(), key=lambda r: -r["bin"]):
            if row["n"] >= k:
                low, high = row["low"], row["high"]
                break
            k -= row["n"]
    return low


def separating_weight(weights: np.ndarray, target: np.ndarray) -> float:
    """The weight above which to expect target text, with the fewest errors on labelled documents;
    minus infinity when that is everywhere."""
    order = np.argsort(weights, kind="stable")
    ranked, good = weights[order], target[order]
    # Errors when the first n are left out: target text among them, other text behind them.
    errors = np.concatenate([[0], np.cumsum(good)]) + np.concatenate([np.cumsum(~good[::-1])[::-1], [0]])
    allowed = np.concatenate([[True], ranked[1:] > ranked[:-1], [True]]) if len(ranked) else np.array([True])
    n = int(np.flatnonzero(allowed)[errors[allowed].argmin()])
    if n == 0:
        return float("-inf")
    return float((ranked[n - 1] + ranked[n]) / 2) if n < len(ranked) else float(ranked[-1])


def resample(docs: DataFrame, labels: DataFrame, k: int | None = None, seed: int = 1, label: str = "quality") -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``): ``doc_id``, ``log_weight``, ``key``
    (with noise) and ``kept``, true for the ``k`` largest keys.

    ``labels`` has ``doc_id`` and a column that is 1 for target text. Without labelled target text
    all weights are equal. Rows that repeat a ``doc_id`` share their noise, and equal keys at the
    limit all stay.
    """
    ratios, sample = count_models(docs, labels, label)
    weighed = stored(log_weights(docs, ratios).withColumn("key", F.col("log_weight") + gumbel(seed)), "importance")
    if k is None:
        known = weighed.join(F.broadcast(sample), "doc_id").select("log_weight", "label").toPandas()
        k = weighed.where(F.col("log_weight") > separating_weight(
            known["log_weight"].to_numpy(), (known["label"] == 1).to_numpy())).count()
    if k == 0:
        return weighed.withColumn("kept", F.lit(False))
    total = weighed.count()
    limit = float("-inf") if k >= total else kth_largest(weighed, "key", k)
    return weighed.withColumn("kept", F.col("key") >= F.lit(limit))


def select_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the documents that resampling leaves out. Columns are kept."""
    dropped = resample(docs, labels).where("NOT kept").select(F.col("doc_id").alias("_dropped")).distinct()
    return docs.join(dropped, F.col("doc_id").eqNullSafe(F.col("_dropped")), "left_anti")


def resampled_documents(spark, folder: str) -> DataFrame:
    """Importance and selection of every row of the table ``documents`` in ``folder``, with the
    documents of high quality in ``labels`` as target."""
    return resample(load(spark, folder, "documents"), load(spark, folder, "labels"))
