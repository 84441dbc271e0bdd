"""Loads that enforce declared schemas and constraints, and repeatable reloads.

* ``load_constrained``  loads the sales tables parents first: identical rows
  collapse, rows breaking a NOT NULL, width, key or foreign-key constraint are
  quarantined with a reason, and children are checked against the *accepted*
  parents, so rejection cascades.
* ``load_typed``        loads tables under declared schemas, staging all of
  them before any target is replaced.
* ``reload``            empties a stored table and loads its source again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from relata.functions.text import over_width
from relata.operators.audit import row_audit
from relata.schemas import (
    NAME_WIDTH, PROPERTY_SALES, SALES_CONSTRAINTS, SALES_TABLES, SCHEMAS, TableConstraints,
)
from relata.session import checkpoint_root, source_key, work_dir
from relata.sources.csv import load_csv
from relata.sources.sinks import overwrite, replace_all, write_staged
from relata.sources.store import Store
from relata.sources.tables import read_table

#: Rejection reasons, in the order they are tested.
NULL_REQUIRED = "null_required"
NAME_TOO_LONG = "name_too_long"
DUPLICATE_KEY = "duplicate_key"
MISSING_PARENT = "missing_parent"
DUPLICATE_ROW = "duplicate_row"


def _any(conditions: list[Column]) -> Column:
    return reduce(lambda a, b: a | b, conditions, F.lit(False))


def check_table(df: DataFrame, spec: TableConstraints,
                accepted_parents: dict[str, DataFrame], staging_root: str | None = None) -> DataFrame:
    """Collapse identical rows and attach ``_copies`` and a rejection ``reason``
    (NULL when the row is accepted).

    The key counts are written under ``staging_root``, if one is given, before rows
    meet them: adaptive execution can split a key shared by very many rows only
    where both sides of a join are plain tables, as the written parents are.
    """
    def stage(frame: DataFrame, name: str) -> DataFrame:
        return write_staged(frame, staging_root, f"{spec.name}-{name}") if staging_root else frame

    cols = df.columns
    collapsed = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    key_rows = collapsed.groupBy(spec.key).agg(F.count(F.lit(1)).alias("_key_rows"))
    repeated = stage(key_rows.where("_key_rows > 1"), "repeated-keys")
    checked = collapsed.join(repeated, spec.key, "left")
    reason = (F.when(_any([F.col(c).isNull() for c in spec.required(df.schema)]), F.lit(NULL_REQUIRED))
               .when(_any([over_width(n, NAME_WIDTH) for n in spec.names]), F.lit(NAME_TOO_LONG))
               .when(F.col("_key_rows") > 1, F.lit(DUPLICATE_KEY)))
    for i, fk in enumerate(spec.foreign_keys):
        parent = accepted_parents[fk.parent].select(
            F.col(fk.parent_column).alias(fk.column), F.lit(True).alias(f"_parent{i}"))
        checked = checked.join(parent, fk.column, "left")
        reason = reason.when(F.col(fk.column).isNotNull() & F.col(f"_parent{i}").isNull(),
                             F.lit(f"{MISSING_PARENT}:{fk.column}"))
    return checked.select(*cols, "_copies", reason.alias("reason"))


def load_constrained(tables: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """Load the sales tables parents first under their constraints.

    The tables are kept in the :class:`Store` at ``out_dir``, each in two parts:
    ``accepted`` holds the clean rows (one per collapsed row), ``rejected`` the
    quarantined rows with their ``reason``.  All tables change in one step, so a load
    that fails or is stopped at any table leaves every one as it was.  The
    ``rows`` column counts the input rows an entry stands for, so extra copies
    of an accepted row appear once as a ``duplicate_row`` rejection.  Children
    are checked against the accepted rows of their parents as written, which
    also cuts the lineage between tables.

    Returns one row per table: ``table_name, loaded_rows, rejected_rows``; the
    two counts add up to the input row count.
    """
    with Store(tables[SALES_CONSTRAINTS[0].name].sparkSession, out_dir) as store:
        version, loaded, accepted, counts = store.version(), {}, {}, []
        for spec in SALES_CONSTRAINTS:
            outcomes = load_outcomes(tables[spec.name], spec, accepted, store.scratch())
            folder = store.staged(outcomes, "status")
            loaded[spec.name] = store.described(folder, outcomes.schema, "status")
            written = store.spark.read.schema(outcomes.schema).parquet(folder)
            accepted[spec.name] = written.where("status = 'accepted'").select(*tables[spec.name].columns)
            counts.append(written.agg(F.lit(spec.name).alias("table_name"), *(
                F.coalesce(F.sum(F.when(F.col("status") == status, F.col("rows"))), F.lit(0)).cast("bigint").alias(name)
                for status, name in (("accepted", "loaded_rows"), ("rejected", "rejected_rows")))))
        store.commit(version, loaded)
    return reduce(DataFrame.unionByName, counts)


def load_outcomes(df: DataFrame, spec: TableConstraints, accepted_parents: dict[str, DataFrame],
                  staging_root: str) -> DataFrame:
    """The entries of one table's load: its columns, ``reason``, ``rows`` and ``status``."""
    cols = df.columns
    checked = check_table(df, spec, accepted_parents, staging_root)
    entry = F.struct(
        F.when(F.col("reason").isNull(), F.lit("accepted")).otherwise(F.lit("rejected")).alias("status"),
        F.col("reason"),
        F.when(F.col("reason").isNull(), F.lit(1)).otherwise(F.col("_copies")).cast("bigint").alias("rows"))
    extra_copies = F.when(
        F.col("reason").isNull() & (F.col("_copies") > 1),
        F.struct(F.lit("rejected").alias("status"), F.lit(DUPLICATE_ROW).alias("reason"),
                 (F.col("_copies") - 1).cast("bigint").alias("rows")))
    return (checked.select(*cols, F.explode(F.array_compact(F.array(entry, extra_copies))).alias("_o"))
                   .select(*cols, "_o.reason", "_o.rows", "_o.status"))


def load_related_csv(spark: SparkSession, paths: dict[str, str], out_dir: str,
                     multiline: bool = True) -> DataFrame:
    """Load the sales tables from headed CSV files (``paths`` maps table name to
    files) by position into their declared schemas, then apply
    :func:`load_constrained`.  A malformed file fails the whole load before any
    table is written."""
    with Store(spark, out_dir) as store:
        return load_constrained({name: load_csv(spark, paths[name], SCHEMAS[name], store.scratch(), multiline)
                                 for name in SALES_TABLES}, out_dir)


def load_typed(sources: dict[str, DataFrame], targets: dict[str, str]) -> dict[str, DataFrame]:
    """Write each source to its target, all or nothing.

    Every source is first written in full beside its target (which is where a value
    that does not fit its declared type fails).  Then the folders are exchanged; if
    one exchange fails, those before it are taken back.
    """
    return replace_all({targets[name]: df for name, df in sources.items()})


def reload(source: DataFrame, target: str) -> DataFrame:
    """Empty the stored table at ``target`` and load every ``source`` row once.

    Running it again, or again after a stopped run, gives the same rows: the
    write replaces the folder's contents and commits only complete output.
    """
    return overwrite(source, target)


# Jobs over a data folder -----------------------------------------------------

SERIES_TABLES = ["case_series", "vaccination_series"]


def load_sales_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the sales tables parents first, quarantining rows that break a constraint."""
    tables = {s.name: read_table(spark, data_dir, s.name) for s in SALES_CONSTRAINTS}
    return load_constrained(tables, work_dir(spark, "load_sales_schema"))


def load_daily_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load both daily series under their declared schemas; audit rows against unique rows."""
    with Store(spark, work_dir(spark, "load_daily_series")) as store:
        store.change({t: read_table(spark, data_dir, t) for t in SERIES_TABLES})
        return reduce(DataFrame.unionByName, [
            row_audit(store.read(t)).select(F.lit(t).alias("table_name"), "rows", "distinct_rows")
            for t in SERIES_TABLES])


def reload_property_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload the stored copy of ``property_sales`` kept for ``data_dir`` (twice over
    the same target is the same as once)."""
    source = spark.read.schema(PROPERTY_SALES).parquet(f"{data_dir.rstrip('/')}/property_sales.parquet")
    with Store(spark, f"{checkpoint_root(spark)}/relata/stored_tables/{source_key(data_dir)}") as store:
        store.change({"property_sales": source})
        return store.read("property_sales")


# Reference SQL (DuckDB) ------------------------------------------------------

def _constrained_load_sql() -> str:
    ctes, selects = [], []
    for s in SALES_CONSTRAINTS:
        t = s.name
        required = s.required(SCHEMAS[t])
        conds = [f"WHEN {' OR '.join(f'c.{col} IS NULL' for col in required)} THEN 'null'"]
        if s.names:
            conds.append("WHEN " + " OR ".join(
                f"coalesce(length(rtrim(c.{n}, ' ')) > {NAME_WIDTH}, false)" for n in s.names)
                + " THEN 'long'")
        conds.append("WHEN k._key_rows > 1 THEN 'dupkey'")
        for fk in s.foreign_keys:
            conds.append(f"WHEN c.{fk.column} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {fk.parent}_ok p "
                         f"WHERE p.{fk.parent_column} = c.{fk.column}) THEN 'orphan'")
        ctes.append(f"{t}_c AS (SELECT *, COUNT(*) AS _copies FROM {t} GROUP BY ALL)")
        ctes.append(f"{t}_k AS (SELECT {s.key}, COUNT(*) AS _key_rows FROM {t}_c GROUP BY {s.key})")
        ctes.append(f"{t}_ok AS (SELECT c.* FROM {t}_c c LEFT JOIN {t}_k k ON c.{s.key} = k.{s.key} "
                    f"WHERE (CASE {' '.join(conds)} END) IS NULL)")
        selects.append(f"SELECT '{t}' AS table_name, (SELECT COUNT(*) FROM {t}_ok) AS loaded_rows, "
                       f"(SELECT COUNT(*) FROM {t}) - (SELECT COUNT(*) FROM {t}_ok) AS rejected_rows")
    return "WITH " + ",\n".join(ctes) + "\n" + "\nUNION ALL\n".join(selects)


LOAD_SALES_SCHEMA_SQL = _constrained_load_sql()

LOAD_DAILY_SERIES_SQL = """
SELECT 'case_series' AS table_name, (SELECT COUNT(*) FROM case_series) AS rows,
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM case_series)) AS distinct_rows
UNION ALL
SELECT 'vaccination_series', (SELECT COUNT(*) FROM vaccination_series),
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM vaccination_series))
"""

RELOAD_PROPERTY_SALES_SQL = "SELECT * FROM property_sales"
