"""Property-sales cleaning: reference SQL on stored tables and hand-built edge cases."""

from __future__ import annotations

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from relata.plans import cleaning
from relata.schemas import PROPERTY_SALES, PROPERTY_SALES_COLUMNS
from relata.sources.store import Store
from tests.oracle import assert_same

CASES = [
    (cleaning.clean_sale_date, cleaning.SALE_DATE_SQL),
    (cleaning.clean_missing_address, cleaning.MISSING_ADDRESS_SQL),
    (cleaning.clean_fill_address, cleaning.FILL_ADDRESS_SQL),
    (cleaning.clean_missing_address_after_fill, cleaning.MISSING_AFTER_FILL_SQL),
    (cleaning.clean_split_address, cleaning.SPLIT_ADDRESS_SQL),
    (cleaning.clean_vacant_flag, cleaning.VACANT_FLAG_SQL),
    (cleaning.clean_deduplicate, cleaning.DEDUPLICATE_SQL),
    (cleaning.parcel_sales_lookup, cleaning.PARCEL_LOOKUP_SQL),
    (cleaning.clean_address_conflicts, cleaning.ADDRESS_CONFLICTS_SQL),
    (cleaning.clean_property_sales, cleaning.CLEAN_PROPERTY_SALES_SQL),
    (cleaning.clean_sale_price, cleaning.SALE_PRICE_SQL),
    (cleaning.clean_split_owner_address, cleaning.SPLIT_OWNER_ADDRESS_SQL),
    (cleaning.clean_typed_property_sales, cleaning.TYPED_PROPERTY_SALES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, data_dir, job, sql):
    assert_same(job(spark, data_dir), data_dir, sql)


def sale(uid, parcel="P1", address="1 A ST, X", date="March 7, 2019", vacant="N", **kw):
    values = dict.fromkeys(PROPERTY_SALES_COLUMNS)
    values.update(uniqueid=uid, parcelid=parcel, propertyaddress=address, saledate=date,
                  saleprice="100", legalreference="L1", soldasvacant=vacant, **kw)
    return Row(**values)


def frame(spark, rows):
    return spark.createDataFrame(rows, PROPERTY_SALES)


def test_sale_dates(spark):
    dates = ["March 7, 2019", "MARCH 07, 2019", None, "February 30, 2019", "2019-03-07", "",
             "  April  9,  2013 ", "March 7,2019"]
    df = frame(spark, [sale(str(i), date=d) for i, d in enumerate(dates)])
    got = {r.uniqueid: r.saledate for r in cleaning.standardize_sale_dates(df).collect()}
    assert [got[str(i)] for i in range(len(dates))] == [
        "2019-03-07", "2019-03-07", None, None, None, None, "2013-04-09", None]
    bad = {r.uniqueid for r in cleaning.unparsed_sale_dates(df).collect()}
    assert bad == {"3", "4", "5", "7"}


def test_fill_keeps_row_count_and_values(spark):
    rows = [sale("1", address=None), sale("2", address="2 B ST, X"), sale("3", address="1 A ST, X"),
            sale("4", parcel="Q", address=None), sale("5", parcel=None, address=None),
            sale("6", parcel="R", address=""), sale("7", parcel="R", address=None)]
    out = {r.uniqueid: r.propertyaddress for r in cleaning.fill_addresses(frame(spark, rows)).collect()}
    assert out == {"1": "1 A ST, X", "2": "2 B ST, X", "3": "1 A ST, X", "4": None, "5": None,
                   "6": "", "7": ""}


def test_split_and_recode(spark):
    df = frame(spark, [sale("1", address="1 A ST, X", vacant="Y"), sale("2", address="1 A ST,X", vacant="y"),
                       sale("3", address=None, vacant=None), sale("4", address="a, b, c", vacant="Yes")])
    split = {r.uniqueid: (r.propertysplitaddress, r.propertysplitcity)
             for r in cleaning.split_addresses(df).collect()}
    assert split == {"1": ("1 A ST", "X"), "2": ("1 A ST,X", ""), "3": (None, None), "4": ("a", "b")}
    flags = {r.uniqueid: r.soldasvacant for r in cleaning.recode_vacant_flag(df).collect()}
    assert flags == {"1": "Yes", "2": "y", "3": None, "4": "Yes"}


def test_deduplicate_keeps_smallest_text_id_and_is_idempotent(spark):
    rows = [sale("9", address=None), sale("10", address=None), sale("11", address="other")]
    once = cleaning.deduplicate_sales(frame(spark, rows))
    assert sorted(r.uniqueid for r in once.collect()) == ["10", "11"]
    twice = cleaning.deduplicate_sales(once)
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, once.collect()))


def test_full_clean_finds_duplicates_only_after_fill(spark, tmp_dir):
    rows = [sale("1", date="March 7, 2019"), sale("2", address=None, date="MARCH 07, 2019"),
            sale("3", parcel="Z", address=None)]
    with Store(spark, tmp_dir) as store:
        store.change({"property_sales": frame(spark, rows)})
        out = cleaning.clean_stored_sales(store)
    got = sorted((r.uniqueid, r.propertysplitcity, r.soldasvacant, r.saledate) for r in out.collect())
    assert got == [("1", "X", "No", "2019-03-07"), ("3", None, "No", "2019-03-07")]
    assert len(out.columns) == 21 and store.rows("unparsed_sale_dates") == 0
    counts = {r.stage: r.null_addresses for r in store.read("null_addresses").collect()}
    assert counts == {"before_fill": 2, "after_fill": 1}


def test_failed_replacement_leaves_stored_table_unchanged(spark, tmp_dir, monkeypatch):
    from relata.sources import sinks
    targets = [f"{tmp_dir}/one", f"{tmp_dir}/two"]
    for target in targets:
        frame(spark, [sale("1")]).write.parquet(target)
    rename, calls = sinks._rename, []

    def fails_once(spark, old, new, **more):
        calls.append(old)
        if len(calls) == 4:  # the second table's new rows, after its old ones were set aside
            raise OSError("made up for the test")
        return rename(spark, old, new, **more)

    monkeypatch.setattr(sinks, "_rename", fails_once)
    with pytest.raises(OSError):
        sinks.replace_all({t: frame(spark, [sale("2"), sale("3")]) for t in targets})
    for target in targets:
        assert [r.uniqueid for r in spark.read.parquet(target).collect()] == ["1"]


def test_clean_that_fails_part_way_leaves_stored_table_unchanged(spark, tmp_dir):
    target = f"{tmp_dir}/stored"
    frame(spark, [sale("1"), sale("2")]).write.parquet(target)
    broken = spark.read.parquet(target).withColumn(
        "uniqueid", F.when(F.col("uniqueid") == "2", F.raise_error(F.lit("bad"))).otherwise("1"))
    from relata.sources.sinks import overwrite
    with pytest.raises(Exception):
        overwrite(broken, target)
    assert spark.read.parquet(target).count() == 2


def test_sale_prices(spark):
    prices = ["123456", "$123,456", " 1,000 ", "$1,2,3", "12.5", "", None, "$"]
    df = frame(spark, [sale(str(i)).asDict() | {"saleprice": p} for i, p in enumerate(prices)])
    got = {r.uniqueid: r.sale_price for r in cleaning.parse_sale_prices(df).collect()}
    assert [got[str(i)] for i in range(len(prices))] == [123456, 123456, 1000, None, None, None, None, None]


def test_typed_values_and_quarantine(spark):
    rows = [sale("1", date="March 7, 2019", acreage="0.5", bedrooms="3", landvalue="$1,000"),
            sale("2", date="2019-03-07", acreage="half", bedrooms="3.5", landvalue="12")]
    cleaned = cleaning.clean(frame(spark, rows))
    typed = {r.uniqueid: r for r in cleaning.type_property_sales(cleaned).collect()}
    assert typed["1"].acreage == 0.5 and typed["1"].bedrooms == 3 and typed["1"].landvalue == 1000
    assert str(typed["1"].saledate) == "2019-03-07" and typed["2"].saledate is None
    assert typed["2"].acreage is None and typed["2"].bedrooms is None
    bad = {r.uniqueid: sorted(r.failed_columns) for r in cleaning.untyped_values(cleaned).collect()}
    assert bad == {"2": ["acreage", "bedrooms"]}


def test_clean_is_stable_under_repartitioning(spark, data_dir):
    from relata.sources.tables import read_table
    raw = read_table(spark, data_dir, "property_sales")

    def run(frame):
        return sorted(repr(tuple(r)) for r in cleaning.clean(frame).collect())

    assert run(raw.repartition(1)) == run(raw.repartition(5, "parcelid")) == run(raw.repartition(3))
