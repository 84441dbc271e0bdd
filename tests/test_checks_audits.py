"""Constraint checks and audits: reference SQL on stored tables, planted violations."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from relata.operators.audit import approx_distinct_rows, row_audit
from relata.operators.quality import candidate_key_report, dependency_violations
from relata.plans import audits, checks
from relata.sources.tables import read_table
from tests.oracle import assert_same

CASES = [
    (checks.sales_primary_key_check, checks.PRIMARY_KEY_CHECK_SQL),
    (checks.sales_foreign_key_check, checks.FOREIGN_KEY_CHECK_SQL),
    (checks.sales_not_null_check, checks.NOT_NULL_CHECK_SQL),
    (checks.sales_name_length_check, checks.NAME_LENGTH_CHECK_SQL),
    (audits.table_row_audit, audits.TABLE_ROW_AUDIT_SQL),
    (audits.null_profile, audits.NULL_PROFILE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, data_dir, job, sql):
    assert_same(job(spark, data_dir), data_dir, sql)


def test_approx_distinct_within_five_percent(spark, data_dir):
    est = {r.table_name: r for r in audits.approx_distinct_rows(spark, data_dir).collect()}
    for name in audits.LARGE_TABLES:
        exact = read_table(spark, data_dir, name).distinct().count()
        r = est[name]
        assert r.approx_distinct_rows <= r.rows
        assert abs(r.approx_distinct_rows - exact) <= 0.05 * exact + 1


def test_row_audit_counts_rows_with_nulls(spark):
    df = spark.createDataFrame([(1, None), (1, None), (2, 3)], "a int, b int")
    r = row_audit(df).collect()[0]
    assert (r.rows, r.distinct_rows) == (3, 2)


def test_fingerprint_tells_null_positions_apart(spark):
    df = spark.createDataFrame([("x", None), (None, "x"), ("x", None)], "a string, b string")
    r = approx_distinct_rows(df).collect()[0]
    assert (r.rows, r.approx_distinct_rows) == (3, 2)


def test_candidate_keys_and_dependencies(spark):
    df = spark.createDataFrame(
        [("t1", "c1", "s1"), ("t2", "c1", "s2"), ("t3", None, "s1"), ("t3", "c2", "s1")],
        "tid string, cid string, state string")
    rep = {r.key_columns: r for r in candidate_key_report(df, [["tid"], ["cid", "state"]]).collect()}
    assert not rep["tid"].is_key and rep["tid"].distinct_values == 3
    assert rep["cid,state"].null_rows == 1 and not rep["cid,state"].is_key
    viol = dependency_violations(df, ["cid"], ["state"]).collect()
    assert [(r.cid, r.variants) for r in viol] == [("c1", 2)]


def test_orphans_ignore_null_foreign_keys(spark):
    tables = {c.name: spark.createDataFrame([], read_table.__globals__["SCHEMAS"][c.name])
              for c in checks.SALES_CONSTRAINTS}
    tables["salesrep"] = spark.createDataFrame([(1, "a", 1), (2, "b", None), (3, "c", 9)],
                                               "salesrepid bigint, salesrepname string, branchid bigint")
    tables["branch"] = spark.createDataFrame([(1, "x")], "branchid bigint, branchname string")
    rows = checks.foreign_key_violations(tables).where(F.col("child") == "salesrep.branchid").collect()
    assert [(r.child_key, r.missing_value) for r in rows] == [(3, 9)]
