"""Forest flattening on the worked example, dirty edges and a chain deeper than 100 levels."""

import random

from campusflow.plans.categories import flatten_categories, repair

SCHEMA = "cat_id long, parent_id long, position int, name string"


def _flat(spark, rows):
    return {r.cat_id: (r.root_id, r.depth, list(r.path), r.preorder)
            for r in flatten_categories(spark.createDataFrame(rows, SCHEMA)).collect()}


def test_worked_example(spark):
    rows = [(1, None, 0, "Root"), (2, 1, 0, "level1-1"), (3, 2, 0, "level2-1"), (4, 3, 0, "level3-1"),
            (5, 1, 1, "level1-2"), (6, 1, 2, "level1-3")]
    got = _flat(spark, rows)
    assert {k: v[1] for k, v in got.items()} == {1: 0, 2: 1, 3: 2, 4: 3, 5: 1, 6: 1}
    assert {k: v[3] for k, v in got.items()} == {1: 0, 2: 1, 3: 2, 4: 3, 5: 4, 6: 5}
    assert got[4][2] == [1, 2, 3, 4]


def test_dirty_edges(spark):
    rows = [(1, None, None, None), (2, 1, None, "b"), (3, 1, 0, "c"), (4, 1, 0, "d"),
            (10, 11, 0, "cycle"), (11, 10, 0, "cycle"), (12, 10, 0, "below cycle"),
            (20, 99, 0, "orphan"), (21, 20, 0, "below orphan"), (30, None, 0, "other root"),
            (40, 40, 0, "own parent"), (41, 40, 0, "below own parent")]
    got = _flat(spark, rows)
    assert set(got) == {1, 2, 3, 4, 30}
    assert [got[i][3] for i in (3, 4, 2)] == [1, 2, 3]
    assert got[30] == (30, 0, [30], 0)


def test_deep_chain(spark):
    depth = 130
    rows = [(0, None, 0, "r")] + [(i, i - 1, 0, "n") for i in range(1, depth + 1)] + [(1000, 0, 1, "side")]
    got = _flat(spark, rows)
    assert got[depth][1] == depth and got[depth][2] == list(range(depth + 1)) and got[depth][3] == depth
    assert got[1000][3] == depth + 1


def test_many_siblings_keep_their_order(spark):
    n = 120
    rows = [(0, None, 0, "r")] + [(i, 0, n - i, "child") for i in range(1, n + 1)] + [(1000 + i, i, None, "leaf") for i in range(1, n + 1)]
    got = _flat(spark, rows)
    assert [got[i][3] for i in range(n, 0, -1)] == list(range(1, 2 * n, 2))
    assert all(got[1000 + i][3] == got[i][3] + 1 for i in range(1, n + 1))


def test_paths_are_not_expanded_into_rows(spark, capsys):
    rows = [(0, None, 0, "r")] + [(i, i - 1, 0, "n") for i in range(1, 20)]
    flat = flatten_categories(spark.createDataFrame(rows, SCHEMA))
    flat.explain()
    plan = capsys.readouterr().out
    assert "Physical Plan" in plan and "explode" not in plan


def test_repaired_forest_has_only_roots_and_stays_as_it_is(spark):
    rng = random.Random(5)
    n = 400
    parents = {k: rng.choice([None, rng.randrange(n + 40), rng.randrange(n + 40)]) for k in range(n)}
    parents |= {n + k: n + (k + 1) % 130 for k in range(130)} | {900: 900, 901: n + 7}  # a long cycle, a self-parent and a tail
    rows = [(k, p, rng.choice([None, 0, 1, 2]), f"c{k}") for k, p in parents.items()]
    repaired = repair(spark.createDataFrame(rows, "cat_id long, parent_id long, position int, name string")).checkpoint()
    got = {r["cat_id"]: r for r in repaired.collect()}

    def cycle(k):
        seen, at = [], parents.get(k)
        while at is not None and at not in seen:
            seen.append(at)
            at = parents.get(at)
        return seen if k in seen else []

    for k, parent in parents.items():
        fault = "cycle" if min(cycle(k), default=None) == k else "orphan" if parent is not None and parent not in parents else None
        assert (got[k]["fault"], got[k]["parent_id"]) == (fault, None if fault else parent)
    for parent in {r["parent_id"] for r in got.values()}:
        family = sorted((r for r in got.values() if r["parent_id"] == parent), key=lambda r: r["position"])
        given = {k: (p is None, p or 0, k) for k, _, p, _ in rows}
        assert [r["position"] for r in family] == list(range(len(family)))
        assert [r["cat_id"] for r in family] == sorted((r["cat_id"] for r in family), key=given.get)
    again = repair(repaired.drop("fault"))
    assert again.where("fault IS NOT NULL").count() == 0 and again.drop("fault").exceptAll(repaired.drop("fault")).count() == 0
    assert repair(repaired.drop("fault").limit(0)).count() == 0
