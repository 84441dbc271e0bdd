"""The declared schemas match the stored tables, field by field and in order."""

from __future__ import annotations

import os

import pytest

from relata.schemas import RAW_TABLES, SALES_CONSTRAINTS, SCHEMAS


@pytest.mark.parametrize("name", RAW_TABLES)
def test_declared_schema_matches_stored_table(spark, data_dir, name):
    stored = spark.read.parquet(os.path.join(data_dir, f"{name}.parquet")).schema
    declared = SCHEMAS[name]
    assert [(f.name, f.dataType) for f in stored.fields] == [(f.name, f.dataType) for f in declared.fields]


def test_constraints_name_declared_columns():
    for spec in SALES_CONSTRAINTS:
        columns = SCHEMAS[spec.name].fieldNames()
        assert spec.key == columns[0]
        assert set(spec.optional) | set(spec.names) <= set(columns)
        for fk in spec.foreign_keys:
            assert fk.column in columns and fk.parent_column in SCHEMAS[fk.parent].fieldNames()
