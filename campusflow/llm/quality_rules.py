"""Quality rules as a learned decision list over document statistics.

Spark computes simple statistics of every whole text. From a bounded sample of labelled
documents, sequential covering then learns rules that recognise bad text: a rule is a
conjunction of thresholds, grown one condition at a time by information gain on one part of the
sample and pruned on the other. Documents that a rule covers are set aside and the next rule is
learned, until a rule would no longer be right more often than not. The list becomes one ordered
``CASE WHEN`` expression, which anyone can read and Spark evaluates without Python.
"""

from typing import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..tables import load
from .importance import labelled_sample
from .staging import stored

#: Labelled documents that rules are learned from at most.
LABELLED_DOCUMENTS = 20_000
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
MAX_RULES = 16
MAX_CONDITIONS = 4

STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals", "n_signs")
SYMBOLS = b"#*$%&|<>"
_SPACE = b" \t\n\v\f\r"
_CAPITALS = bytes(range(65, 91))
_SIGNS = bytes(c for c in range(33, 127) if not chr(c).isalnum())

#: Measures that rules put thresholds on, each a ratio of two statistics.
MEASURES = {
    "letters_per_word": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "signs_per_word": ("n_signs", "n_words"),
    "capital_share": ("n_capitals", "word_chars"),
    "repeated_share": ("n_repeat_words", "n_words"),
    "repeated_lines_per_word": ("n_dup_lines", "n_words"),
}

Condition = tuple[str, str, float]


def text_statistics(text: str | None) -> tuple[int, ...]:
    """``STATISTICS`` of one text; all 0 for a null or empty one. Words end at ASCII white space."""
    if not text:
        return (0,) * len(STATISTICS)
    data = text.encode("utf-8", "surrogatepass")
    words = data.split()
    n = len(words)
    count = lambda chars: len(data) - len(data.translate(None, chars))
    seen, repeated_lines = set(), 0
    for line in data.split(b"\n"):
        if line.strip():
            repeated_lines += line in seen
            seen.add(line)
    windows = list(zip(words, words[1:], words[2:]))
    repeated_words = 0
    if len(set(windows)) < len(windows):
        first: dict[tuple, int] = {}
        inside = bytearray(n)
        for k, window in enumerate(windows):
            earlier = first.setdefault(window, k)
            if earlier < k:
                inside[k:k + 3] = inside[earlier:earlier + 3] = b"\1\1\1"
        repeated_words = sum(inside)
    return (n, len(text) - count(_SPACE), count(SYMBOLS), repeated_lines, repeated_words, count(_CAPITALS), count(_SIGNS))


def document_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``STATISTICS`` for each row of ``docs``."""

    def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [text_statistics(t.as_py()) for t in batch.column("text")]
            columns = zip(*rows) if rows else [()] * len(STATISTICS)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array(c, pa.int64()) for c in columns)],
                                             ["doc_id", *STATISTICS])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        measure, "doc_id long, " + ", ".join(f"{s} long" for s in STATISTICS))


def base_failed() -> Column:
    """Too few words, or more than half of them in repeated three-word runs."""
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))


def _covers(rule: list[Condition], x: pd.DataFrame) -> np.ndarray:
    covered = np.ones(len(x), bool)
    for measure, sign, limit in rule:
        covered &= x[measure].to_numpy() > limit if sign == ">" else x[measure].to_numpy() <= limit
    return covered


def _best_condition(x: pd.DataFrame, bad: np.ndarray) -> tuple[float, Condition | None]:
    """The threshold that gains most information about bad documents among these rows."""
    p, n = bad.sum(), (~bad).sum()
    before = np.log2(p / (p + n))
    best: tuple[float, Condition | None] = (1e-9, None)
    for measure in x.columns:
        values = x[measure].to_numpy()
        order = np.argsort(values, kind="stable")
        ranked, found = values[order], np.cumsum(bad[order])
        cut = np.flatnonzero(ranked[:-1] < ranked[1:])
        if not len(cut):
            continue
        for sign, good_side, size in (("<=", found[cut], cut + 1), (">", p - found[cut], len(x) - cut - 1)):
            with np.errstate(divide="ignore", invalid="ignore"):
                gain = np.where(good_side > 0, good_side * (np.log2(good_side / size) - before), 0)
            k = int(gain.argmax())
            if gain[k] > best[0]:
                best = (float(gain[k]), (measure, sign, float((ranked[cut[k]] + ranked[cut[k] + 1]) / 2)))
    return best


def _worth(rule: list[Condition], x: pd.DataFrame, bad: np.ndarray) -> float:
    covered = _covers(rule, x)
    return (int((covered & bad).sum()) - int((covered & ~bad).sum())) / max(1, int(covered.sum()))


def learn_rules(x: pd.DataFrame, bad: np.ndarray, seed: int = 1, max_rules: int = MAX_RULES,
                max_conditions: int = MAX_CONDITIONS) -> list[list[Condition]]:
    """Ordered rules that recognise the rows of ``x`` marked ``bad``; none if none are. They stay
    readable by number (``max_rules``) and length (``max_conditions`` each)."""
    rules: list[list[Condition]] = []
    random = np.random.default_rng(seed)
    while bad.any() and len(rules) < max_rules:
        growing = random.random(len(x)) < 2 / 3
        grow, grow_bad = x[growing], bad[growing]
        prune, prune_bad = x[~growing], bad[~growing]
        rule: list[Condition] = []
        while len(rule) < max_conditions and grow_bad.any() and not grow_bad.all():
            _, condition = _best_condition(grow, grow_bad)
            if condition is None:
                break
            rule.append(condition)
            inside = _covers([condition], grow)
            grow, grow_bad = grow[inside], grow_bad[inside]
        if not rule:
            break
        rule = max((rule[:k] for k in range(1, len(rule) + 1)), key=lambda r: (_worth(r, prune, prune_bad), -len(r)))
        # Right more often than not: more than half of what it covers is bad.
        if _worth(rule, prune, prune_bad) <= 0:
            break
        rules.append(rule)
        left = ~_covers(rule, x)
        x, bad = x[left], bad[left]
    return rules


def _measure(name: str) -> Column:
    part, whole = MEASURES[name]
    return F.when(F.col(whole) > 0, F.col(part) / F.col(whole)).otherwise(F.lit(0.0))


def rule_number(rules: list[list[Condition]]) -> Column:
    """The decision list as one expression: number from 1 of the first rule that holds, else 0."""
    number = F.when(F.lit(False), 0)
    for k, rule in enumerate(rules, 1):
        holds = F.lit(True)
        for name, sign, limit in rule:
            holds &= _measure(name) > limit if sign == ">" else _measure(name) <= limit
        number = number.when(holds, k)
    return number.otherwise(0)


def judge(statistics: DataFrame, labels: DataFrame, label: str = "quality", size: int = LABELLED_DOCUMENTS,
          max_rules: int = MAX_RULES, max_conditions: int = MAX_CONDITIONS) -> DataFrame:
    """``statistics`` with ``base_failed``, the ``rule`` that rejects the document (0: none) and
    ``kept``. Rules are learned from up to ``size`` labelled documents (1 good, 0 bad) that pass
    the base limits; without bad ones among them, only those limits decide. There are at most
    ``max_rules`` rules of ``max_conditions`` conditions each."""
    sample = stored(labelled_sample(labels, label, size).dropDuplicates(["doc_id"]), "quality-labels")
    known = statistics.where(~base_failed()).join(F.broadcast(sample), "doc_id").select(
        "label", *[_measure(m).alias(m) for m in MEASURES]).toPandas()
    known = known.sort_values(list(known.columns), ignore_index=True)
    rules = learn_rules(known[list(MEASURES)], (known["label"] == 0).to_numpy(), max_rules=max_rules, max_conditions=max_conditions)
    return statistics.withColumn("base_failed", base_failed()).withColumn("rule", rule_number(rules)).withColumn(
        "kept", ~F.col("base_failed") & (F.col("rule") == 0))


def judged_documents(spark, folder: str) -> DataFrame:
    """Statistics and verdict for every row of the table ``documents`` in ``folder``."""
    statistics = stored(document_statistics(load(spark, folder, "documents")), "document-statistics")
    judged = judge(statistics, load(spark, folder, "labels"))
    first = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return judged.select(*first, *[c for c in judged.columns if c not in first])
