"""Reports, streams and loads on small tables, with expected rows worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest

from relata.plans import cleaning, loading, normalization
from relata.schemas import CASE_SERIES, SCHEMAS, VACCINATION_SERIES
from relata.streaming import jobs


def rows(df):
    return [tuple(r) for r in df.collect()]


def table(spark, schema, *values):
    """Rows that name only some columns; the others are NULL."""
    names = schema.fieldNames()
    return spark.createDataFrame([tuple(v.get(n) for n in names) for v in values], schema)


@pytest.fixture(scope="module")
def shop(spark):
    def frame(name, *values):
        return spark.createDataFrame(list(values), SCHEMAS[name])

    return {
        "category": frame("category", (1, "Tools", D(10)), (2, "Toys", D(0))),
        "product": frame("product", (1, "Saw", 1, D(10)), (2, "Axe", 1, D(20)), (3, "Kite", 2, D(5))),
        "buyer": frame("buyer", (1, "Ann"), (2, "Bo")),
        "salesrep": frame("salesrep", (7, "Rea", 1)),
        "order_header": frame("order_header", (1, dt.date(2014, 1, 1), 1, 7),
                              (2, dt.date(2015, 2, 1), 2, None)),
        "orderdetail": frame("orderdetail", (1, 1, 1, None, 3), (2, 1, 2, D("0.5"), 1),
                             (3, 2, 3, D(0), 4), (4, 2, 1, None, 1), (5, 2, 99, None, 1)),
    }


def day(n):
    return dt.datetime(2021, 1, n)


def series_tables(spark):
    a, b = {"continent": "X", "location": "A"}, {"continent": "X", "location": "B"}
    world = {"location": "World"}
    cases = table(spark, CASE_SERIES,
                  a | dict(date=day(1), population=100.0, total_cases=10.0, total_deaths=1.0,
                           new_cases=10.0, new_deaths=1.0, total_deaths_per_million=10.0),
                  a | dict(date=day(2), population=100.0, total_cases=30.0, total_deaths=4.0,
                           new_cases=20.0, new_deaths=3.0, total_deaths_per_million=40.0),
                  b | dict(date=day(1), population=0.0, total_deaths=2.0, total_deaths_per_million=20.0),
                  world | dict(date=day(1), population=900.0, total_deaths=99.0, new_cases=99.0))
    vaccinations = table(spark, VACCINATION_SERIES,
                         a | dict(date=day(1), people_vaccinated=20.0, new_vaccinations=20.0, median_age=30.0),
                         a | dict(date=day(2), people_vaccinated=50.0, new_vaccinations=None),
                         b | dict(date=day(1), people_vaccinated=5.0, median_age=20.0),
                         world | dict(date=day(1), people_vaccinated=9.0))
    return cases, vaccinations


def test_item_price_history(spark):
    values = [("i", p, day(d)) for p, d in ((1.0, 1), (2.0, 1), (1.0, 2), (3.0, 3), (1.0, 4), (None, 5))]
    log = spark.createDataFrame(values * 2, "item string, retail_price float, timestampsec timestamp_ntz")
    assert sorted(rows(normalization.item_price_history(log)), key=lambda r: r[2]) == [
        ("i", 1.0, day(1), day(3)), ("i", 3.0, day(3), day(4)), ("i", 1.0, day(4), None)]


def test_prices_by_city(spark):
    def sold(i, price, address="1 A ST, TOWN", date="May 1, 2015"):
        return dict(uniqueid=str(i), parcelid="p", propertyaddress=address, saledate=date,
                    saleprice=price, legalreference="r")

    raw = table(spark, SCHEMAS["property_sales"], sold(1, "100"), sold(2, "$100", None),
                sold(3, "1,000", date="MAY  01, 2015 "), sold(4, "n/a", date="never"))
    assert sorted(rows(cleaning.prices_by_city(raw)), key=str) == sorted(
        [("TOWN", 2015, 2, 550.0), ("TOWN", None, 1, None)], key=str)


def test_second_load_replaces_the_first(spark, tmp_dir):
    empty = {name: spark.createDataFrame([], SCHEMAS[name]) for name in (
        "category", "branch", "salesrep", "buyer", "product", "order_header", "orderdetail")}
    bad = empty | {"buyer": spark.createDataFrame([(1, None)], SCHEMAS["buyer"])}
    good = empty | {"buyer": spark.createDataFrame([(1, "Ann")], SCHEMAS["buyer"])}
    loading.load_constrained(bad, tmp_dir).collect()
    counts = {r.table_name: tuple(r)[1:] for r in loading.load_constrained(good, tmp_dir).collect()}
    assert counts["buyer"] == (1, 0)


@pytest.mark.parametrize("job", [jobs.stream_daily_series_ingest, jobs.stream_vaccination_running_totals])
def test_streams_go_on_where_they_stopped(spark, tmp_dir, job):
    cases, vaccinations = series_tables(spark)
    late = table(spark, CASE_SERIES, dict(continent="X", location="A", date=day(3), population=100.0))
    cases.coalesce(1).write.parquet(f"{tmp_dir}/case_series.parquet")
    vaccinations.coalesce(1).write.parquet(f"{tmp_dir}/vaccination_series.parquet")
    first = job(spark, tmp_dir)
    before, folder = first.count(), first.inputFiles()[0].rsplit("/", 1)[0]
    late.coalesce(1).write.mode("append").parquet(f"{tmp_dir}/case_series.parquet")
    table(spark, VACCINATION_SERIES, dict(continent="X", location="A", date=day(3))).write.mode(
        "append").parquet(f"{tmp_dir}/vaccination_series.parquet")
    again = job(spark, tmp_dir)
    assert again.count() == before + 1
    assert again.inputFiles()[0].startswith(folder.rsplit("/", 2)[0])
