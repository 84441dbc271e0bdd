"""Constrained and typed loads, repeatable reloads and CSV loads by position."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from relata.plans import loading
from relata.schemas import SALES_CONSTRAINTS, SCHEMAS
from relata.sources.csv import load_csv, write_csv
from relata.sources.store import Store
from tests.oracle import assert_same


def test_load_sales_schema_matches_reference_sql(spark, data_dir):
    assert_same(loading.load_sales_schema(spark, data_dir), data_dir, loading.LOAD_SALES_SCHEMA_SQL)


def test_load_daily_series_matches_reference_sql(spark, data_dir):
    assert_same(loading.load_daily_series(spark, data_dir), data_dir, loading.LOAD_DAILY_SERIES_SQL)


def test_reload_is_repeatable(spark, data_dir):
    first = sorted(map(tuple, loading.reload_property_sales(spark, data_dir).collect()),
                   key=lambda r: tuple((v is None, v or "") for v in r))
    second = loading.reload_property_sales(spark, data_dir)
    assert_same(second, data_dir, loading.RELOAD_PROPERTY_SALES_SQL)
    assert len(first) == second.count()


def _empty_sales(spark):
    return {s.name: spark.createDataFrame([], SCHEMAS[s.name]) for s in SALES_CONSTRAINTS}


def test_rejection_cascades_to_children(spark, tmp_dir):
    import datetime as dt
    tables = _empty_sales(spark)
    tables["buyer"] = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c"), (2, "c"), (3, None)],
                                            SCHEMAS["buyer"])
    tables["order_header"] = spark.createDataFrame(
        [(10, dt.date(2014, 1, 1), 1, None), (11, dt.date(2014, 1, 1), 2, None),
         (12, dt.date(2014, 1, 1), 3, None)], SCHEMAS["order_header"])
    tables["orderdetail"] = spark.createDataFrame(
        [(100, 10, 5, None, 1), (101, 11, 5, None, 1)], SCHEMAS["orderdetail"])
    tables["product"] = spark.createDataFrame([(5, "p", 1, 1)], "productid bigint, productname string, "
                                              "categoryid bigint, price int").select(
        "productid", "productname", "categoryid", F.col("price").cast("decimal(10,2)"))
    tables["category"] = spark.createDataFrame([(1, "c", 5)], "categoryid bigint, categoryname string, "
                                               "tax int").select(
        "categoryid", "categoryname", F.col("tax").cast("decimal(4,2)"))
    counts = {r.table_name: (r.loaded_rows, r.rejected_rows)
              for r in loading.load_constrained(tables, tmp_dir).collect()}
    # buyer 1 has two names (duplicate key), buyer 2 repeats (one copy rejected), buyer 3 has no name.
    assert counts["buyer"] == (1, 4)
    assert counts["order_header"] == (1, 2)
    assert counts["orderdetail"] == (1, 1)
    rejected = Store(spark, tmp_dir).read("buyer", ["rejected"])
    reasons = {r.reason for r in rejected.collect()}
    assert reasons == {"duplicate_key", "duplicate_row", "null_required"}
    for name, (loaded, rejected) in counts.items():
        assert loaded + rejected == tables[name].count()


def test_a_load_that_fails_at_one_table_leaves_all_as_they_were(spark, tmp_dir):
    tables = _empty_sales(spark)
    tables["buyer"] = spark.createDataFrame([(1, "a")], SCHEMAS["buyer"])
    loading.load_constrained(tables, tmp_dir)
    before = Store(spark, tmp_dir).version()
    folders = sorted(os.listdir(f"{tmp_dir}/rows"))
    last = SALES_CONSTRAINTS[-1]
    tables["buyer"] = spark.createDataFrame([(1, "b"), (2, "c")], SCHEMAS["buyer"])
    tables[last.name] = spark.range(1).select(*(
        F.raise_error(F.lit("broken")).cast(f.dataType).alias(f.name) for f in SCHEMAS[last.name].fields))
    with pytest.raises(Exception, match="broken"):
        loading.load_constrained(tables, tmp_dir)
    store = Store(spark, tmp_dir)
    assert store.version() == before and [r.customername for r in store.read("buyer", ["accepted"]).collect()] == ["a"]
    assert sorted(os.listdir(f"{tmp_dir}/rows")) == folders and len(folders) == 1  # empty tables need none


def test_typed_load_failure_leaves_targets_unchanged(spark, tmp_dir):
    good = spark.createDataFrame([(1,)], "x int")
    target_a, target_b = f"{tmp_dir}/a", f"{tmp_dir}/b"
    good.write.parquet(target_a)
    good.write.parquet(target_b)
    bad_source = spark.createDataFrame([("x",)], "v string").select(F.col("v").cast("int").alias("x"))
    with pytest.raises(Exception):
        loading.load_typed({"a": good, "b": bad_source}, {"a": target_a, "b": target_b})
    assert spark.read.parquet(target_a).count() == 1 and spark.read.parquet(target_b).count() == 1


CSV_TEXT = 'a,b,c\n,"",plain\n"x ""y"", z","two\nlines",3\n'


def test_csv_quotes_nulls_and_newlines(spark, tmp_dir):
    src = f"{tmp_dir}/in"
    os.makedirs(src)
    with open(f"{src}/part.csv", "w") as fh:
        fh.write(CSV_TEXT)
    schema = "a string, b string, c string"
    from pyspark.sql.types import StructType
    rows = load_csv(spark, src, StructType.fromDDL(schema), f"{tmp_dir}/staging").collect()
    got = sorted((tuple(r) for r in rows), key=repr)
    assert got == sorted([(None, "", "plain"), ('x "y", z', "two\nlines", "3")], key=repr)


def test_csv_wrong_field_count_fails_whole_load(spark, tmp_dir):
    src = f"{tmp_dir}/in"
    os.makedirs(src)
    with open(f"{src}/part.csv", "w") as fh:
        fh.write("a,b,c\n1,2,3\n4,5\n")
    from pyspark.sql.types import StructType
    with pytest.raises(Exception):
        load_csv(spark, src, StructType.fromDDL("a string, b string, c string"), f"{tmp_dir}/staging")


def test_csv_bad_integer_fails(spark, tmp_dir):
    src = f"{tmp_dir}/in"
    os.makedirs(src)
    with open(f"{src}/part.csv", "w") as fh:
        fh.write("a,b\n1,x\n")
    from pyspark.sql.types import StructType
    with pytest.raises(Exception):
        load_csv(spark, src, StructType.fromDDL("a int, b int"), f"{tmp_dir}/staging")


def test_csv_round_trip(spark, tmp_dir):
    from relata.schemas import PROPERTY_SALES, PROPERTY_SALES_COLUMNS
    values = ["", None, 'q "x", y', "multi\nline", "  pad  "]
    rows = [tuple(values[(i + j) % len(values)] for j in range(len(PROPERTY_SALES_COLUMNS)))
            for i in range(len(values))]
    df = spark.createDataFrame(rows * 2, PROPERTY_SALES)
    write_csv(df, f"{tmp_dir}/csv")
    back = load_csv(spark, f"{tmp_dir}/csv", PROPERTY_SALES, f"{tmp_dir}/staging")
    assert sorted(map(repr, back.collect())) == sorted(map(repr, df.collect()))


def test_related_csv_load(spark, tmp_dir):
    import datetime as dt
    from decimal import Decimal
    tables = {
        "category": [(1, "c", Decimal("5"))], "branch": [(1, "b")], "salesrep": [(1, "r", 1)],
        "buyer": [(1, "ann"), (2, "bo")], "product": [(1, "p", 1, Decimal("2.50")), (2, "q", 7, Decimal("1"))],
        "order_header": [(1, dt.date(2014, 1, 2), 1, None), (2, dt.date(2014, 1, 3), 3, 1)],
        "orderdetail": [(1, 1, 1, None, 2), (2, 2, 1, Decimal("0.5"), 1), (3, 1, 2, None, 1)],
    }
    paths = {}
    for name, rows in tables.items():
        paths[name] = f"{tmp_dir}/csv/{name}"
        write_csv(spark.createDataFrame(rows, SCHEMAS[name]), paths[name])
    counts = {r.table_name: (r.loaded_rows, r.rejected_rows)
              for r in loading.load_related_csv(spark, paths, f"{tmp_dir}/out").collect()}
    assert counts == {"category": (1, 0), "branch": (1, 0), "salesrep": (1, 0), "buyer": (2, 0),
                      "product": (1, 1), "order_header": (1, 1), "orderdetail": (1, 2)}


def test_create_append_and_column_steps(spark, tmp_dir):
    from pyspark.sql import types as T

    from relata.operators.columns import add_columns, drop_columns, update_column
    from relata.sources.sinks import append_rows, create_table
    df = spark.createDataFrame([(1, "a")], "id int, name string")
    target = f"{tmp_dir}/t"
    create_table(df, target)
    with pytest.raises(Exception):
        create_table(df, target)
    out = append_rows(spark.createDataFrame([(2, "b")], "x int, y string"), target)
    assert sorted(tuple(r) for r in out.collect()) == [(1, "a"), (2, "b")]
    with pytest.raises(ValueError):
        drop_columns(df, "nope")
    wider = add_columns(df, {"score": T.DoubleType()})
    assert wider.dtypes[-1] == ("score", "double")
    updated = update_column(wider, "id", F.col("id") * 2.5)
    assert updated.columns == wider.columns and dict(updated.dtypes)["id"] == "int"


def test_staged_rows_survive_replacing_their_source(spark, tmp_dir):
    from relata.sources.sinks import overwrite, write_staged
    source = f"{tmp_dir}/source"
    spark.createDataFrame([(1,), (2,)], "x int").write.parquet(source)
    staged = write_staged(spark.read.parquet(source).where("x > 1"), f"{tmp_dir}/staging")
    overwrite(spark.createDataFrame([], "x int"), source)
    assert [r.x for r in staged.collect()] == [2]
    assert spark.read.parquet(source).count() == 0


def test_related_csv_load_fails_whole_on_a_malformed_file(spark, tmp_dir):
    paths = {}
    for name in SCHEMAS:
        if name not in {c.name for c in SALES_CONSTRAINTS}:
            continue
        paths[name] = f"{tmp_dir}/csv/{name}"
        write_csv(spark.createDataFrame([], SCHEMAS[name]), paths[name])
    bad = f"{tmp_dir}/csv/bad_orderdetail"
    os.makedirs(bad)
    with open(f"{bad}/part.csv", "w") as fh:
        fh.write("orderdetailid,orderid,productid,discount,quantity\n1,2,3,0.1\n")
    paths["orderdetail"] = bad
    out = f"{tmp_dir}/out"
    with pytest.raises(Exception):
        loading.load_related_csv(spark, paths, out)
    written = [n for n in os.listdir(out)] if os.path.isdir(out) else []
    assert not any(n in paths for n in written)


def test_append_with_new_columns_widens_the_table(spark):
    from relata.sources.sinks import append_wider
    spark.createDataFrame([(1, "a")], "id int, name string").write.saveAsTable("widened")
    table = append_wider(spark.createDataFrame([("b", 0.5, 2)], "name string, score double, id int"), "widened")
    assert table.columns == ["id", "name", "score"]
    assert sorted(map(tuple, table.collect())) == [(1, "a", None), (2, "b", 0.5)]
    assert append_wider(table.where("false"), "widened").count() == 2
