"""Normalization of the transaction log: reference SQL and hand-built edge cases."""

from __future__ import annotations

import datetime as dt

import pytest

from relata.plans import normalization as norm
from relata.sources.store import Store
from relata.schemas import SHOP_TRANSACTIONS
from tests.oracle import assert_same

CASES = [
    (norm.norm_load_audit, norm.LOAD_AUDIT_SQL),
    (norm.norm_split_name, norm.SPLIT_NAME_SQL),
    (norm.norm_extract_customers, norm.EXTRACT_CUSTOMERS_SQL),
    (norm.norm_extract_items, norm.EXTRACT_ITEMS_SQL),
    (norm.norm_fact_table, norm.FACT_TABLE_SQL),
    (norm.norm_multivalued_names, norm.MULTIVALUED_NAMES_SQL),
    (norm.norm_candidate_keys, norm.CANDIDATE_KEYS_SQL),
    (norm.norm_customer_dependency, norm.CUSTOMER_DEPENDENCY_SQL),
    (norm.norm_item_dependency, norm.ITEM_DEPENDENCY_SQL),
    (norm.norm_lossless_join_check, norm.LOSSLESS_JOIN_SQL),
    (norm.norm_name_length_check, norm.NAME_LENGTH_SQL),
    (norm.normalize_transactions, norm.NORMALIZE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, data_dir, job, sql):
    assert_same(job(spark, data_dir), data_dir, sql)


T0 = dt.datetime(2021, 3, 1, 9, 0, 0)


# Customer names, ids and items below are made up for the tests.
def tx(tid, name, cid="C1", state="S", item="I1", desc="d", price=1.5, disc=0.1):
    return (tid, T0, cid, name, state, item, desc, price, disc)


def test_split_name_edge_cases(spark):
    names = ["Ana Ruiz", "Ana", "Ana de Ruiz", "Ana  Ruiz", None, " Ana Ruiz", "Ana\tRuiz"]
    df = spark.createDataFrame([tx(str(i), n) for i, n in enumerate(names)], SHOP_TRANSACTIONS)
    out = norm.split_name(df)
    assert out.columns[-2:] == ["customer_name", "customer_surname"]
    assert "customername" not in out.columns
    got = {r.transactionid: (r.customer_name, r.customer_surname) for r in out.collect()}
    assert [got[str(i)] for i in range(len(names))] == [
        ("Ana", "Ruiz"), ("Ana", ""), ("Ana", "de"), ("Ana", ""), (None, None), ("", "Ana"),
        ("Ana\tRuiz", "")]


def test_customer_with_two_states_keeps_two_rows_and_is_reported(spark):
    df = spark.createDataFrame([tx("1", "Ana Ruiz"), tx("2", "Ana Ruiz", state="T"),
                                tx("3", "Ana Ruiz")], SHOP_TRANSACTIONS)
    assert norm.customers(norm.split_name(df)).count() == 2
    viol = norm.dependency_violations(df, ["customerid"], norm.CUSTOMER_ATTRIBUTES).collect()
    assert [(r.customerid, r.variants) for r in viol] == [("C1", 2)]
    check = norm.lossless_join_check(df).collect()[0]
    assert (check.split_rows, check.joined_rows, check.lossless) == (3, 6, False)


def test_lossless_when_dependencies_hold(spark):
    df = spark.createDataFrame([tx("1", "Ana Ruiz"), tx("1", "Ana Ruiz"), tx("2", "Bo Li", cid="C2")],
                               SHOP_TRANSACTIONS)
    check = norm.lossless_join_check(df).collect()[0]
    assert (check.split_rows, check.joined_rows, check.lossless) == (3, 3, True)
    mv = norm.multivalued_names(df).collect()[0]
    assert (mv.total_rows, mv.multivalued_rows, mv.duplicate_rows) == (3, 3, 1)


def test_float_prices_compare_as_single_precision(spark):
    df = spark.createDataFrame([tx("1", "A", price=0.1), tx("2", "A", price=0.1)], SHOP_TRANSACTIONS)
    assert norm.items(df).count() == 1
    assert dict(norm.items(df).dtypes)["retail_price"] == "float"


def test_normalize_writes_tables_and_conflicts(spark, tmp_dir):
    rows = [tx("1", "Ana Ruiz"), tx("1", "Ana Ruiz"), tx("2", "Ana Ruiz", state="T"),
            tx("3", "Bo Li", cid="C2", item="I2", price=2.0), tx("4", "Bo Li", cid="C2", item="I2", price=2.5)]
    df = spark.createDataFrame(rows, SHOP_TRANSACTIONS)
    with Store(spark, tmp_dir) as store:
        counts = {r.table_name: r.rows for r in norm.normalize(df, store).collect()}
    assert counts == {"customers": 3, "items": 3, "transactions": 5}
    cust = {(r.customerid, r.variants) for r in store.read("customer_conflicts").collect()}
    item = {(r.item, r.variants) for r in store.read("item_conflicts").collect()}
    assert cust == {("C1", 2)} and item == {("I2", 2)}
    audit = store.read("input_audit").collect()[0]
    assert (audit.rows, audit.distinct_rows) == (5, 4)


def literal_lossless_check(df):
    """The check computed literally: build J by joins, compare with S as multisets."""
    split = norm.split_name(df)
    joined = (norm.fact(df).join(norm.customers(split), "customerid")
              .join(norm.items(df), "item").select(*split.columns))
    counts = norm.multiset_compare(split, joined).collect()[0]
    return counts.a_rows, counts.b_rows, counts.equal


def test_lossless_check_equals_literal_multiset_comparison(spark, data_dir):
    from relata.sources.tables import read_table
    df = read_table(spark, data_dir, "shop_transactions")
    got = norm.lossless_join_check(df).collect()[0]
    assert (got.split_rows, got.joined_rows, got.lossless) == literal_lossless_check(df)


def test_lossless_check_with_null_keys(spark):
    rows = [tx("1", "Ana Ruiz"), tx("2", "Bo Li", cid=None), tx("3", "Cy Wu", cid="C3", item=None)]
    df = spark.createDataFrame(rows, SHOP_TRANSACTIONS)
    got = norm.lossless_join_check(df).collect()[0]
    assert (got.split_rows, got.joined_rows, got.lossless) == (3, 1, False)
    assert literal_lossless_check(df) == (3, 1, False)


def test_days_append_to_the_tables_of_the_whole_log(spark, data_dir, tmp_dir):
    from relata.sources.tables import read_table
    log = read_table(spark, data_dir, "shop_transactions")
    store = Store(spark, tmp_dir)
    report = norm.append_days(log, store).collect()
    split = norm.split_name(log)
    for name, whole in (("customers", norm.customers(split)), ("items", norm.items(split)),
                        ("transactions", norm.fact(split))):
        table = store.read(name)
        assert norm.multiset_compare(table, whole).first()["equal"]
        mine = [r for r in report if r.table_name == name]
        assert sum(r.added_rows for r in mine) == mine[-1].total_rows == table.count()
    again = norm.append_days(log, store).collect()
    assert len(again) == len(report) and all(r.added_rows == 0 for r in again)


def test_late_sales_of_a_stored_day_are_added(spark, data_root, tmp_dir):
    log = spark.read.parquet(f"{data_root}/sf0.001/shop_transactions.parquet")
    day = log.selectExpr("to_date(min(timestampsec)) as day").first()["day"]
    rows = log.where(log.timestampsec.cast("date") == day).collect()
    first, whole = (spark.createDataFrame(x, log.schema) for x in (rows[:1], rows + rows[:1]))
    store = Store(spark, tmp_dir)
    for delivery in (first, whole, whole):
        norm.append_day(delivery, day, store)
    stored = store.read("transactions")
    assert stored.count() == len(rows) + 1 > 2
    assert norm.multiset_compare(stored, norm.fact(norm.split_name(whole))).first()["equal"]
