"""Spelling variants against brute force. All texts are made up for these tests."""

import random
import re
from collections import Counter

from campusflow.llm import spelling

DOCS = "doc_id long, text string, n long"


def frame(spark, texts):
    return spark.createDataFrame([(k, t, 1) for k, t in enumerate(texts)], DOCS)


def one_edit(a, b):
    """Whether dropping or replacing one letter makes the words equal."""
    a, b = sorted((a, b), key=len, reverse=True)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(a[:k] + a[k + 1:] == b for k in range(len(a)))


def plain_variants(texts, least=3):
    low = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    n = Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or "") for w in [w.translate(low)] if len(w) >= 5)
    n = {w: c for w, c in n.items() if c >= least}
    near = {w: [v for v in n if one_edit(w, v)] for w in n}
    best = {w: min(near[w], key=lambda v: (-n[v], v), default=None) for w in n}
    form = {w: b if b and n[b] >= 2 * n[w] else None for w, b in best.items()}
    root = dict(form)
    for w in n:
        at = w
        while form[at]:
            at = form[at]
        root[w] = at
    return {(w, form[w], root[w], n[w], len(near[w]), n[form[w]] if form[w] else None) for w in n}


def test_variants_equal_brute_force(spark):
    rng = random.Random(1)
    words = ["".join(rng.choices("abcé", k=rng.randint(4, 8))) for _ in range(120)]
    texts = [" ".join(rng.choices(words, weights=range(1, 121), k=60)).replace("ab", "AB") + ", École÷x" for _ in range(80)]
    texts += [None, "", " - 1", "x" * 300 + " " + "x" * 299 + "," + "x" * 300] + ["x" * 300 + " " + "x" * 299] * 3 + ["É" * 6, "é" * 6] * 3
    texts += ["mixed " * 3 + "mixes " * 7 + "maxes " * 15 + "maces " * 31]
    got = {tuple(r) for r in spelling.spelling_variants(frame(spark, texts)).collect()}
    assert got == plain_variants(texts)
    assert len(got) > 100 and any(r[1] != r[2] for r in got if r[1])


def test_every_block_size_gives_the_same_pairs():
    rng = random.Random(2)
    words = sorted({"".join(rng.choices("abcdexyz", k=rng.randint(5, 7))).encode() for _ in range(1500)})
    expected = {frozenset((a, b)) for k, a in enumerate(words) for b in words[k + 1:] if abs(len(a) - len(b)) < 2 and one_edit(a, b)}
    for groups in (2, 5, 9):
        home, visitors = {}, {}
        for chosen, blocks, at_home in spelling.block_visits(words, groups):
            for k, block in zip(chosen.tolist(), blocks.tolist()):
                (home if at_home else visitors).setdefault(block, []).append(words[k])
        found = []
        for block, own in home.items():
            both = own + visitors.get(block, [])
            found += [frozenset((both[a], both[b])) for a, b in zip(*spelling.pairs_in_block(own, visitors.get(block, [])))]
        assert len(found) == len(set(found)) and set(found) == expected


def test_long_texts_are_searched_in_parts(monkeypatch):
    monkeypatch.setattr(spelling, "CHARACTERS_AT_ONCE", 7)
    text = "hello wonderful, and more words " * 3 + "unbroken" * 5
    assert "".join(spelling._stretches(text)) == text
    assert [w for part in spelling._stretches(text) for w in re.findall("[a-z]+", part)] == re.findall("[a-z]+", text)


def test_no_words(spark):
    assert spelling.spelling_variants(frame(spark, [None, "", "1 2"])).count() == 0
    assert spelling.spelling_variants(frame(spark, [])).count() == 0
