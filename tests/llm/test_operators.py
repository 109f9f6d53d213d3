"""Each training-data operator on small rows, against brute force, a round trip or known answers.

All texts are made up for these tests.
"""

import hashlib
import itertools
import os
import random
import re

import numpy as np
import pytest
from tokenizers import Tokenizer

from campusflow.llm import (components, exact_dedup, importance, line_dedup, mixing, near_dedup, packing, quality_rules,
                            resharding, token_files, tokens, toxicity)

DOCS = "doc_id long, text string, source string"
ODD = [(1, None, None), (2, "", "a"), (3, " \n ", "a"), (4, "x", None), (4, "x", None), (None, "x", "b"), (5, "é" * 5000, "b")]


def words(seed, n, letters="abcdefghij"):
    rng = random.Random(seed)
    return ["".join(rng.choices(letters, k=rng.randint(2, 7))) for _ in range(n)]


@pytest.fixture(scope="module")
def tokenizer():
    return tokens.default_tokenizer()


def frame(spark, rows):
    return spark.createDataFrame(rows, DOCS)


def test_exact_groups_compare_all_bytes(spark):
    long = "y" * 5000
    texts = ["a", "a", long + "1", long + "2", long + "1", None, "", "a ", long]
    rows = {r["doc_id"]: r for r in exact_dedup.duplicate_groups(frame(spark, [(k, t, "s") for k, t in enumerate(texts)])).collect()}
    for k, text in enumerate(texts):
        same = [j for j, other in enumerate(texts) if (other or "") == (text or "")]
        assert (rows[k]["keep_id"], rows[k]["group_size"], rows[k]["kept"]) == (max(same), len(same), k == max(same))
        assert rows[k]["text_sha256"] == hashlib.sha256((text or "").encode()).hexdigest()


def test_sources_meet_targets_and_limits(spark):
    rows = [(k, " ".join(words(k, 1 + k % 40)), "abc"[k % 3] if k % 10 else None) for k in range(600)]
    docs = frame(spark, rows)
    sized = docs.select("doc_id", "source", mixing.word_count(docs["text"]).alias("size"))
    copies = mixing.with_copies(sized, mixing.source_rates(sized)).toPandas()
    by = copies.assign(taken=copies["size"] * copies["copies"]).groupby("source", dropna=False).agg(
        size=("size", "sum"), taken=("taken", "sum"), target=("target", "first"))
    assert abs(by["target"].sum() - by["size"].sum()) < 1e-6
    assert (by["target"] <= 3 * by["size"] + 1e-6).all() and copies["copies"].max() <= 3
    assert (abs(by["taken"] - by["target"]) < 0.05 * by["target"]).all()
    assert mixing.mix_sources(docs).count() == copies["copies"].sum()


def test_cheapest_flow_moves_only_the_excess():
    flow = resharding.cheapest_flow([10, 2, 6], [6, 6, 6], [[float(i != j) for j in range(3)] for i in range(3)])
    assert sum(v for (i, j), v in flow.items() if i != j) == 4
    assert [sum(v for (i, _), v in flow.items() if i == k) for k in range(3)] == [10, 2, 6]


def test_resharding_keeps_every_document_and_evens_out(spark, scratch):
    docs = spark.createDataFrame([(k, "z" * (k % 50), k % 2) for k in range(400)], "doc_id long, text string, old_shard int")
    rows = resharding.reshard(docs, 4, f"{scratch}/shards").toPandas()
    assert sorted(rows["doc_id"]) == list(range(400))
    sizes = rows.groupby("shard")["size"].sum()
    assert len(sizes) == 4 and sizes.max() - sizes.min() <= 51
    for _, shard in rows.groupby("shard"):
        assert sorted(shard["slot"]) == list(range(len(shard)))


@pytest.mark.parametrize("rows", [[], [(None, None, None), (1, "", 0), (2, None, 7), (2, None, 7), (3, "é" * 9000, None), (4, "x", -1)]], ids=["empty", "odd"])
def test_resharding_odd_rows_and_clashing_columns(spark, scratch, rows):
    docs = spark.createDataFrame([(*r, "kept", "given") for r in rows], "doc_id long, text string, old_shard int, plan string, shard string")
    found = resharding.reshard(docs, 3, f"{scratch}/shards").toPandas()
    assert len(found) == len(rows) and set(found["plan"]) <= {"kept"} and set(found["shard"]) <= {0, 1, 2}
    assert sorted(found["size"]) == sorted(len((t or "").encode()) + 1 for _, t, _ in rows)
    for _, shard in found.groupby("shard"):
        assert sorted(shard["slot"]) == list(range(len(shard)))


def test_resharding_moves_no_more_than_it_must(spark, scratch):
    # Shards 0 and 1 keep their place and are short of bytes; the 300 others are dissolved into 0, 1 and 2.
    docs = spark.createDataFrame([(k, "z" * 99, k % 2 if k < 100 else k) for k in range(400)], "doc_id long, text string, old_shard int")
    rows = resharding.reshard(docs, 3, f"{scratch}/shards").toPandas()
    assert (rows[rows["old_shard"] < 2]["shard"] == rows[rows["old_shard"] < 2]["old_shard"]).all()
    assert rows.groupby("shard").size().between(133, 134).all()


def test_shards_that_are_even_already_are_not_written(spark, scratch):
    docs = spark.createDataFrame([(k, "zz", k % 4) for k in range(80)], "doc_id long, text string, old_shard int")
    rows = resharding.reshard(docs, 4, f"{scratch}/shards").toPandas()
    assert (rows["shard"] == rows["old_shard"]).all() and not [f for f in os.listdir(f"{scratch}/shards") if f.startswith("shard=")]


def test_remembered_words_give_the_ids_of_whole_texts(tokenizer):
    encoder, library = tokens.TextEncoder(tokenizer, remembered=50), Tokenizer.from_file(tokenizer)
    rng = random.Random(5)
    texts = ["don't  stop\n\n now ", " a", "\t", "é  b", "<|endoftext|> x<|endoftext|>", "a\x1c b", "a\n\n\nb", "a\0b", None, "",
             *(" ".join(words(k, 30)) for k in range(5)), *("".join(rng.choices(" \n\tab.'é\x1c\xa0", k=12)) for _ in range(500)),
             *("".join(rng.choices([" ", " ", "\n", "it's", "'ll", "the", "12", "²", "x×y", "Ж", "中", "ª", "_", ",", "...", "\0"], k=9)) for _ in range(500))]
    for _ in range(2):
        for text, ids in zip(texts, encoder.documents(texts), strict=True):
            assert ids.tolist() == library.encode(text or "", add_special_tokens=False).ids + [tokens.END_OF_DOCUMENT]


def test_token_files_round_trip_and_notice_damage(spark, scratch, tokenizer):
    rows = [(k, t, "s") for k, t in enumerate([None, "", "one two", " ".join(words(1, 500)), "one two"])]
    token_files.write_token_files(frame(spark, rows), f"{scratch}/tokens", tokenizer, ids_per_file=100)
    found = {r["doc_id"]: np.frombuffer(r["ids"], "<u4").tolist() for r in token_files.read_token_files(spark, f"{scratch}/tokens").collect()}
    expected = tokens.text_encoder(tokenizer).documents(t for _, t, _ in rows)
    assert found == {k: ids.tolist() for (k, _, _), ids in zip(rows, expected)}
    index = token_files.token_file_index(spark, f"{scratch}/tokens").orderBy("doc_id").collect()
    assert [r["start"] for r in index] == [0, *itertools.accumulate(r["n_tokens"] for r in index[:-1])]
    packed = bytearray(token_files.pack_file([7, None], [np.arange(50, dtype="<u4"), np.arange(9, dtype="<u4")]))
    read = token_files.TokenFile(bytes(packed))
    assert read.doc_ids == [7, None] and read.tokens(1).tolist() == list(range(9))
    packed[read._starts[1] + 10] ^= 1
    with pytest.raises(Exception):
        token_files.TokenFile(bytes(packed)).tokens(0)


def test_token_files_of_one_task_keep_their_order():
    for k in (0, 1, 12):
        path = f"/data/part-9/x-c3/part-00012-0a1b4c5d-c1f3-c9e7-8a7b-00c1d2e3f4a5-c{k:03d}.bin"
        assert [int(re.search(pattern, path)[1]) for pattern in token_files.FILE_ORDER] == [12, k]


def test_long_texts_weigh_the_same_in_parts(monkeypatch):
    text = " ".join(words(9, 3000))
    whole = importance.hashed_ngrams(text)
    monkeypatch.setattr(importance, "PART_CHARACTERS", 1000)
    parts = list(importance.ngram_parts(text))
    assert len(parts) > 10 and 0 <= len(whole) - sum(map(len, parts)) < 20 * len(parts)
    assert sum(map(len, importance.ngram_parts("x" * 5000))) > 9000


def test_packing_places_every_id_once(spark, tokenizer):
    rows = ODD + [(100 + k, " ".join(words(k, 5 + 37 * k)), "s") for k in range(30)]
    pieces = packing.cut_documents(frame(spark, rows), tokenizer, capacity=64).toPandas()
    packed = packing.pack(spark.createDataFrame(pieces, packing.PIECE_COLUMNS), capacity=64).toPandas()
    assert len(packed) == len(pieces) and packed["length"].sum() == pieces["length"].sum()
    for _, one in packed.sort_values("offset").groupby("sequence_id"):
        assert one["offset"].tolist() == [0, *one["length"].cumsum()[:-1]] and one["length"].sum() <= 64
    assert packed["sequence_id"].nunique() <= 1.1 * packed["length"].sum() / 64 + 1


def test_near_duplicates_equal_brute_force(spark):
    base = [words(k, 60) for k in range(6)]
    rng, texts = random.Random(3), []
    for text in base:
        for _ in range(12):
            copy = list(text)
            for k in rng.sample(range(60), rng.randint(0, 6)):
                copy[k] = "new%d" % rng.randrange(10**6)
            texts.append(" ".join(copy))
    texts += [None, "", "one", "ONE", " one "]
    got = {r["doc_id"]: r for r in near_dedup.near_duplicates(frame(spark, [(k, t, "s") for k, t in enumerate(texts)]), 2).collect()}
    sets = []
    for text in texts:
        w = (text or "").lower().split()
        sets.append({tuple(w[k:k + 2]) for k in range(max(len(w) - 1, 1))} if w else set())
    low = list(range(len(texts)))
    for _ in texts:
        for a, b in itertools.combinations(range(len(texts)), 2):
            if low[a] != low[b] and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low[a] = low[b] = min(low[a], low[b])
    assert {k: (r["n_shingles"], r["component_id"], r["kept"]) for k, r in got.items()} == {
        k: (len(sets[k]), low[k], low[k] == k) for k in range(len(texts))}


def test_stragglers_are_found_across_blocks(spark):
    # Numbers are near when they differ by one; the pivot, 0, is near 1 only, so the rest are stragglers.
    rows = spark.createDataFrame([(1, k, bytes([k])) for k in range(40) if k != 20], "group long, id long, value binary")
    near = lambda one, others: np.array([abs(o[0] - one[0]) <= 1 for o in others], bool)
    found = components.connected_components(near_dedup.links_within(rows, near, block=7)).collect()
    assert {r["id"]: r["component"] for r in found} == {k: 0 if k < 20 else 21 for k in range(40) if k != 20}


def test_later_passages_go_and_the_rest_stays(spark):
    passage, own = " ".join(words(1, 60)), [" ".join(words(10 + k, 12)) for k in range(4)]
    short = ["a b c d", "e f g h", "i j k l"]
    texts = {1: f"{own[0]}\n{passage}", 2: f"{own[1]}\n{passage}\n\n{own[2]}", 3: "\n".join(short + [own[3]]), 4: "\n".join(["x", *short, "y"]),
             5: passage, 6: "a b c d", 7: None, 8: ""}
    got = {r["doc_id"]: r for r in line_dedup.delete_repeats(frame(spark, [(k, t, "s") for k, t in texts.items()])).collect()}
    expected = {**texts, 2: f"{own[1]}\n\n{own[2]}", 4: "x\ny", 5: ""}
    assert {k: r["text"] for k, r in got.items()} == expected
    assert [k for k, r in got.items() if r["emptied"]] == [5]


def test_passages_inside_lines_go(spark):
    passage, own = " ".join(words(1, 50)), [" ".join(words(20 + k, 8)) for k in range(6)]
    shortest, less = " ".join(words(2, 10)), " ".join(words(3, 9))
    texts = {1: f"{own[0]} {passage} {own[1]}\n{shortest} {less}", 2: f"{own[2]}\n{own[3]}  {passage} {own[4]}\n{own[5]}",
             3: f"x {shortest}\ny {less}", 4: passage.replace(" ", "\n", 20) + " z", 5: "la " * 30}
    got = {r["doc_id"]: r for r in line_dedup.delete_repeats(frame(spark, [(k, t, "s") for k, t in texts.items()])).collect()}
    expected = {**texts, 2: f"{own[2]}\n{own[3]}  {own[4]}\n{own[5]}", 3: f"x\ny {less}", 4: "z", 5: " ".join(["la"] * 10)}
    assert {k: r["text"] for k, r in got.items()} == expected
    assert {k: r["words_removed"] for k, r in got.items()} == {1: 0, 2: 50, 3: 10, 4: 50, 5: 20}


def test_deleted_words_equal_brute_force(spark):
    rng = random.Random(4)
    texts = [" ".join(rng.choices("ab", k=rng.randint(0, 40))) for _ in range(60)]
    first, expected = {}, {}
    for k, text in enumerate(texts):
        w = text.split()
        gone = set()
        for at in range(len(w) - 5):
            doc, begin = first.setdefault(tuple(w[at:at + 6]), (k, at))
            gone |= set(range(at if doc != k else max(at, begin + 6), at + 6)) if (doc, begin) != (k, at) else set()
        expected[k] = " ".join(x for j, x in enumerate(w) if j not in gone)
    got = line_dedup.delete_repeats(frame(spark, [(k, t, "s") for k, t in enumerate(texts)]), 6).collect()
    assert {r["doc_id"]: r["text"] for r in got} == expected


def test_equal_runs_share_a_fingerprint_and_slices_settle_their_own():
    text = words(5, 400, "abcd")
    texts = [" ".join(text), "x " + " ".join(text[37:60]) + " y z", " ".join(text[50:60]), " ".join(text[51:60]) + " end"]
    found, documents = line_dedup.fingerprints([1, 2, 3, None], [0] * 4, [t.encode() for t in texts], 10)
    assert documents["words"].tolist() == [400, 26, 10, 10]
    runs = found["most"].astype(int) - found["least"] + 1
    assert np.bincount(found["doc"], runs).tolist() == [391, 17, 1, 1] and len(found) < 0.4 * runs.sum()
    of = [set(found["run"][found["doc"] == k].tolist()) for k in range(4)]
    assert of[2] <= of[1] & of[0]
    repeats, left = line_dedup.settle_in_slice(found, 10)
    assert {(r["doc"], r["at"]) for r in repeats} == {(1, k) for k in range(1, 15)} | {(2, 0)}
    assert set(left["doc"].tolist()) == {0, 1, 3} and (left["doc"] == 0).sum() == (found["doc"] == 0).sum()


def test_runs_with_equal_hashes_and_other_words_stay():
    runs, same, other = np.zeros(3, line_dedup._RUN), 2, 3
    runs["id"] = [1, 2, 3]
    later, length = line_dedup.later_repeats(runs, np.array([same, other, same]), 10)
    assert later.tolist() == [2] and length.tolist() == [10]


def test_importance_keeps_target_text(spark):
    rows = [(k, " ".join(words(k, 80)) if k % 4 else " ".join(w.upper() + "!!" for w in words(k, 80)), "s") for k in range(200)]
    labels = spark.createDataFrame([(k, int(k % 4 > 0)) for k in range(0, 200, 3)], "doc_id long, quality int")
    kept = {r["doc_id"] for r in importance.resample(frame(spark, rows), labels).where("kept").collect()}
    assert kept == {k for k in range(200) if k % 4}
    assert importance.resample(frame(spark, rows), labels, k=17).where("kept").count() == 17


def test_rules_reject_unseen_bad_text(spark):
    rows = [(k, " ".join(words(k, 80)) if k % 4 else " ".join(w + "###" for w in words(k, 80)), "s") for k in range(300)]
    labels = spark.createDataFrame([(k, int(k % 4 > 0)) for k in range(150)], "doc_id long, quality int")
    verdict = quality_rules.judge(quality_rules.document_statistics(frame(spark, rows)), labels).collect()
    assert all(r["kept"] == (r["doc_id"] % 4 > 0) for r in verdict)


def test_statistics_of_one_text():
    text = "a b c a b c\na b c\n\nx #é\nx #é"
    n_words, word_chars, symbols, lines, repeated, _, _ = quality_rules.text_statistics(text)
    assert (n_words, word_chars, symbols, lines, repeated) == (13, 15, 2, 1, 9)
    assert quality_rules.text_statistics(None) == (0,) * len(quality_rules.STATISTICS)


def test_lexicon_folds_letters_and_respects_exceptions():
    lexicon = toxicity.Lexicon((("trash", 5.0),), ("trash can",))
    assert toxicity.strength(lexicon, "such Trа$h!") > 0 and toxicity.strength(lexicon, "7R4SHY") > 0
    assert toxicity.strength(lexicon, "a trash can") == toxicity.strength(lexicon, None) == 0


def test_exceptions_cover_only_what_lies_inside_them():
    lexicon = toxicity.Lexicon((("trash", 5.0), ("scum", 5.0)), ("trash can", "old trash can lid", "pond scum"))
    text = "old trash can lid, trash, can trash can trash; pond scum scum"
    assert toxicity.strength(lexicon, text) == pytest.approx(10 / np.log2(2 + 0.13))


def test_lexicon_leaves_words_with_the_same_first_letters(spark):
    rows = [(k, " ".join(words(k, 30) + (["pathetic", "moron"] if k % 4 == 0 else [])), "s") for k in range(200)]
    labels = spark.createDataFrame([(k, int(k % 4 == 0)) for k in range(200)], "doc_id long, toxic int")
    lexicon = toxicity.learn_lexicon(frame(spark, rows), labels)
    assert lexicon.score(toxicity.strength(lexicon, "The path to Morocco.")) < 0.5 < lexicon.score(toxicity.strength(lexicon, "Pathetic m0ron!"))


def test_toxicity_on_held_out_documents(spark):
    insults = ["blorgy", "snarfle", "grumpkin"]
    rows = [(k, " ".join(words(k, 40) + ([insults[k % 3], insults[(k + 1) % 3]] if k % 5 == 0 else [])), "s") for k in range(400)]
    labels = spark.createDataFrame([(k, int(k % 5 == 0)) for k in range(300)], "doc_id long, toxic int")
    scored = toxicity.score_texts(frame(spark, rows), toxicity.learn_lexicon(frame(spark, rows), labels)).where("doc_id >= 300").collect()
    assert all((r["score"] >= 0.5) == (r["doc_id"] % 5 == 0) for r in scored)


@pytest.mark.parametrize("rows", [ODD, []], ids=["odd", "empty"])
def test_odd_and_empty_tables(spark, scratch, tokenizer, rows):
    docs = frame(spark, rows)
    labels = spark.createDataFrame([(1, None, 1), (None, 1, 0), (4, 1, 0)], "doc_id long, quality int, toxic int").limit(len(rows))
    results = [exact_dedup.duplicate_groups(docs), line_dedup.delete_repeats(docs), near_dedup.near_duplicates(docs),
               importance.resample(docs, labels), toxicity.score_texts(docs, toxicity.learn_lexicon(docs, labels)),
               quality_rules.judge(quality_rules.document_statistics(docs), labels),
               packing.pack(packing.cut_documents(docs.where("doc_id IS NULL OR doc_id < 5"), tokenizer))]
    counts = [r.count() for r in results]
    assert counts[:-1] == [len(rows)] * (len(results) - 1)
    mixing.mix_sources(docs).count()
    token_files.write_token_files(docs, os.path.join(scratch, "t"), tokenizer)
    if rows:
        assert token_files.token_file_index(spark, os.path.join(scratch, "t")).count() == len(rows)
