"""Results stay the same when one key holds a third of the rows and adaptive
execution splits its partitions (thresholds lowered so the split happens on
small test data)."""

from __future__ import annotations

import contextlib
import datetime as dt

from relata.operators import fill_from_peers, keep_first

SPLIT_SKEW = {
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
}


@contextlib.contextmanager
def settings(spark, conf):
    old = {k: spark.conf.get(k, None) for k in conf}
    for k, v in conf.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def _both(spark, build):
    plain = sorted(repr(tuple(r)) for r in build().collect())
    with settings(spark, SPLIT_SKEW):
        split = sorted(repr(tuple(r)) for r in build().collect())
    return plain, split


def test_hot_parcel_fill_and_dedup(spark):
    # One parcel holds a third of the rows; ids and addresses made up for the test.
    rows = [("P0" if i % 3 == 0 else f"P{i}", None if i % 5 == 0 else f"{i % 4} A ST, X", f"{i}")
            for i in range(600)]
    df = spark.createDataFrame(rows, "parcelid string, propertyaddress string, uniqueid string")
    plain, split = _both(spark, lambda: fill_from_peers(df, "parcelid", "propertyaddress"))
    assert plain == split and len(plain) == 600
    plain, split = _both(spark, lambda: keep_first(df, ["parcelid", "propertyaddress"], ["uniqueid"]))
    assert plain == split
