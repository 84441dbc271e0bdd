"""Searches for keys and dependencies against testing every column set."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from relata.operators import discovery


def tables():
    draw = random.Random(8)
    for n, spread in ((0, 3), (1, 3), (40, 3), (60, 6), (200, 9)):
        rows = [tuple(draw.choice([None, *range(spread)]) if c == 4 else draw.randrange(spread) for c in range(5))
                for _ in range(n)]
        rows = [(*r, r[0] * 10 + r[1] if draw.random() > 0.005 else -1) for r in rows]
        yield rows + rows[:3]


def test_all_minimal_keys_are_found(spark, tmp_dir, monkeypatch):
    monkeypatch.setattr(discovery, "SAMPLE", 5)
    for rows in tables():
        different, keys = set(rows), []
        for width in range(1, 7):
            for x in combinations(range(6), width):
                values = [tuple(r[i] for i in x) for r in different]
                if (not any(None in v for v in values) and len(set(values)) == len(values)
                        and not any(set(k) <= set(x) for k in keys)):
                    keys.append(x)
        got = discovery.minimal_keys(spark.createDataFrame(rows, "a int, b int, c int, d int, e int, f int"), tmp_dir)
        assert sorted(map(tuple, got)) == sorted(tuple("abcdef"[i] for i in k) for k in keys)


def test_repeated_rows_with_odd_numbers_are_one_row(spark, tmp_dir):
    rows = [(1, float("nan"), None), (1, float("nan"), None), (2, 0.0, "x"), (2, -0.0, "x")]
    assert discovery.minimal_keys(spark.createDataFrame(rows, "a int, b double, c string"), tmp_dir) == [["a"], ["b"]]
    rows.append((2, 0.0, "y"))  # differs only in a column with NULLs
    assert discovery.minimal_keys(spark.createDataFrame(rows, "a int, b double, c string"), tmp_dir) == []


def test_whole_rows_are_not_shuffled_for_keys(spark, tmp_dir, monkeypatch):
    plans, compared, stage, shared = [], [], discovery.write_staged, discovery._shared_values
    monkeypatch.setattr(discovery, "SAMPLE", 2)
    monkeypatch.setattr(discovery, "write_staged", lambda df, *more: plans.append(
        df._jdf.queryExecution().executedPlan().toString()) or stage(df, *more))
    monkeypatch.setattr(discovery, "_shared_values", lambda rows, sets: compared.extend(sets) or shared(rows, sets))
    rows = spark.range(3000).selectExpr("id", "id % 1000 AS b", "id % 1009 AS c")
    assert discovery.minimal_keys(rows, tmp_dir) == [["id"], ["b", "c"]]
    assert len(plans) == 1 and "Exchange" not in plans[0]
    assert sorted(map(sorted, compared)) == [[0], [1, 2]]  # those that fail in one part need no look at all rows


@pytest.mark.parametrize("block_rows", [1 << 18, 20])
def test_all_minimal_dependencies_are_found(spark, tmp_dir, monkeypatch, block_rows):
    monkeypatch.setattr(discovery, "BLOCK_ROWS", block_rows)
    for rows in tables():
        found = []
        for width in range(1, 6):
            for x in combinations(range(6), width):
                for a in set(range(6)) - set(x):
                    groups = defaultdict(Counter)
                    for r in rows:
                        groups[tuple(r[i] for i in x)][r[a]] += 1
                    exceptions = len(rows) - sum(max(g.values()) for g in groups.values())
                    if exceptions <= 0.01 * len(rows) and not any(set(y) < set(x) and b == a for y, b, _ in found):
                        found.append((x, a, exceptions))
        got = discovery.minimal_dependencies(
            spark.createDataFrame(rows, "a int, b int, c int, d int, e int, f int"), tmp_dir)
        want = [(tuple("abcdef"[i] for i in x), "abcdef"[a], n) for x, a, n in found] if rows else []
        assert sorted((tuple(x), a, n) for x, a, n in got) == sorted(want)


def test_rows_of_a_table_are_dealt_once_for_all_column_sets(spark, tmp_dir, monkeypatch):
    dealt, pack = [], discovery._blocks
    monkeypatch.setattr(discovery, "_blocks", lambda rows, column, *more: dealt.append(column) or pack(rows, column, *more))
    rows = [(i, i % 7, i % 11, i % 13, i % 3) for i in range(300)]
    assert len(discovery.minimal_dependencies(spark.createDataFrame(rows, "a int, b int, c int, d int, e int"), tmp_dir)) > 4
    assert dealt == [None]


def test_sets_of_columns_with_few_values_need_no_blocks_of_their_own(spark, tmp_dir, monkeypatch):
    dealt, across, pack, count = [], [], discovery._blocks, discovery._exceptions
    monkeypatch.setattr(discovery, "BLOCK_ROWS", 64)
    monkeypatch.setattr(discovery, "_blocks", lambda rows, column, *more: dealt.append(column) or pack(rows, column, *more))
    monkeypatch.setattr(discovery, "_exceptions", lambda pairs, *more: across.extend(
        pairs if more[-1] else []) or count(pairs, *more))
    rows = [(i, i % 2, i % 4, i % 3) for i in range(300)]
    found = discovery.minimal_dependencies(spark.createDataFrame(rows, "a int, b int, c int, d int"), tmp_dir)
    assert found == [(["a"], "b", 0), (["a"], "c", 0), (["a"], "d", 0), (["c"], "b", 0)]
    assert dealt == [0]
    assert across == [(frozenset([2]), 1)]  # groups that lie in one block are not counted again
