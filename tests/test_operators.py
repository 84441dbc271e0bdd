"""Generic operators on small frames built by the tests, including NULL keys and repeats."""

from __future__ import annotations

from pyspark.sql import functions as F

from relata.operators import (
    fill_from_peers, keep_first, key_violations, peer_value_conflicts,
    running_total,
)


def test_running_total_matches_default_window_frame(spark):
    from pyspark.sql import Window
    rows = [("a", 1, None), ("a", 2, 1.0), ("a", 2, 2.0), ("a", 3, None), ("b", 1, 5.0),
            (None, 1, 1.0), (None, 1, 2.0), ("c", None, 4.0), ("c", 1, 1.0)]
    df = spark.createDataFrame(rows, "k string, t int, x double")
    got = running_total(df, ["k"], "t", "x", "total")
    expected = df.withColumn("total", F.sum("x").over(Window.partitionBy("k").orderBy("t")))
    assert sorted(map(repr, got.collect())) == sorted(map(repr, expected.collect()))


def test_keep_first_orders_text_in_binary_order_with_nulls_first(spark):
    df = spark.createDataFrame([("k", "9", "b"), ("k", "10", "z"), ("k", "10", None), (None, "1", "a")],
                               "key string, id string, other string")
    got = sorted(map(tuple, keep_first(df, ["key"], ["id"]).collect()), key=repr)
    assert got == sorted([("k", "10", None), (None, "1", "a")], key=repr)


def test_fill_from_peers_keeps_every_row(spark):
    df = spark.createDataFrame([("p", None), ("p", "b"), ("p", "a"), ("p", None), ("q", None), (None, None)],
                               "key string, v string")
    out = fill_from_peers(df, "key", "v")
    assert out.count() == 6
    assert sorted(repr(tuple(r)) for r in out.collect()) == sorted(map(repr, [
        ("p", "a"), ("p", "b"), ("p", "a"), ("p", "a"), ("q", None), (None, None)]))


def test_peer_conflicts_and_key_violations(spark):
    df = spark.createDataFrame([("p", "a"), ("p", "a "), ("q", "a"), ("q", None), (None, "x"), (None, "y")],
                               "key string, v string")
    # NULL keys form one group, as in SQL GROUP BY.
    got = {r.key: r.n for r in peer_value_conflicts(df, "key", "v", "n").collect()}
    assert got == {"p": 2, None: 2}
    viol = {r.key_value: r.occurrences for r in key_violations(df, "key").collect()}
    assert viol == {"p": 2, "q": 2, None: 2}



def test_results_do_not_depend_on_partitioning(spark):
    from pyspark.sql import functions as F
    rows = [("k%d" % (i % 5), i % 7, None if i % 4 == 0 else "v%d" % (i % 3), float(i % 11)) for i in range(200)]
    df = spark.createDataFrame(rows, "k string, t int, v string, x double")

    def run(frame):
        return (
            sorted(repr(tuple(r)) for r in keep_first(frame, ["k", "t"], ["v"]).collect()),
            sorted(repr(tuple(r)) for r in fill_from_peers(frame, "k", "v").collect()),
            sorted(repr(tuple(r)) for r in running_total(frame, ["k"], "t", "x", "s").collect()),
        )

    assert run(df.repartition(1)) == run(df.repartition(7, F.col("t"))) == run(df.repartition(3))
