"""Normalization of the retail transaction log (first to third normal form).

The unnormalized log repeats customer and item attributes on every sale.  The
job splits the customer name into two columns (1NF), extracts the customer
attributes that depend on ``customerid`` (2NF) and the item attributes that
depend on ``item`` (3NF), and keeps a slim fact table.  Dimension rows are the
*distinct* attribute rows: a customer whose attributes vary keeps one row per
variant, and the dependency checks report such keys instead of resolving them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from relata.functions.text import over_width, trimmed_field
from relata.operators.audit import row_audit
from relata.operators.columns import drop_columns
from relata.operators.discovery import minimal_dependencies, minimal_keys
from relata.operators.quality import candidate_key_report, dependency_violations
from relata.session import work_dir
from relata.sources.sinks import write_staged
from relata.sources.store import Store
from relata.sources.tables import read_table

CUSTOMER_ATTRIBUTES = ["customername", "shipping_state", "loyalty_discount"]
CUSTOMER_COLUMNS = ["customerid", "customer_name", "customer_surname", "shipping_state",
                    "loyalty_discount"]
ITEM_COLUMNS = ["item", "description", "retail_price"]
FACT_COLUMNS = ["transactionid", "timestampsec", "customerid", "item"]
#: Proposed candidate keys of a transaction row.
CANDIDATE_KEYS = [["transactionid"], ["timestampsec", "customerid"]]
#: Declared width of the split name columns (varchar(20)).
NAME_PART_WIDTH = 20
NAME_DELIMITER = " "


def split_name(df: DataFrame) -> DataFrame:
    """Replace ``customername`` by ``customer_name`` and ``customer_surname``: the first
    and second fields cut at each single space, each trimmed of spaces.  Further
    tokens are dropped; NULL stays NULL."""
    return (df.withColumns({"customer_name": trimmed_field("customername", NAME_DELIMITER, 1),
                            "customer_surname": trimmed_field("customername", NAME_DELIMITER, 2)})
              .transform(lambda d: drop_columns(d, "customername")))


def customers(split: DataFrame) -> DataFrame:
    return split.select(*CUSTOMER_COLUMNS).distinct()


def items(df: DataFrame) -> DataFrame:
    return df.select(*ITEM_COLUMNS).distinct()


def fact(df: DataFrame) -> DataFrame:
    return df.select(*FACT_COLUMNS)


def multivalued_names(df: DataFrame, column: str = "customername",
                      delimiter: str = NAME_DELIMITER) -> DataFrame:
    """One row: ``total_rows``, ``multivalued_rows`` (trimmed cell still holds the
    delimiter) and ``duplicate_rows`` (rows minus distinct rows), in one aggregation."""
    multi = F.coalesce(F.trim(F.col(column)).contains(delimiter), F.lit(False))
    per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    return per_row.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("total_rows"),
        F.coalesce(F.sum(F.when(multi, F.col("_n"))), F.lit(0)).cast("bigint").alias("multivalued_rows"),
        (F.coalesce(F.sum("_n"), F.lit(0)) - F.count(F.lit(1))).cast("bigint").alias("duplicate_rows"))


def name_width_violations(split: DataFrame, width: int = NAME_PART_WIDTH) -> DataFrame:
    return (split.where(over_width("customer_name", width) | over_width("customer_surname", width))
                 .select("transactionid", "customer_name", "customer_surname"))


def multiset_compare(a: DataFrame, b: DataFrame) -> DataFrame:
    """One row: ``a_rows``, ``b_rows`` and ``equal`` (same rows, same multiplicities).

    ``a`` and ``b`` have the same columns.  A single aggregation over both inputs
    counts each distinct row on both sides; repeats collapse map-side.
    """
    cols = a.columns
    tagged = (a.select(*cols, F.lit(1).alias("_a"), F.lit(0).alias("_b"))
               .unionByName(b.select(*cols, F.lit(0).alias("_a"), F.lit(1).alias("_b"))))
    per_row = tagged.groupBy(*cols).agg(F.sum("_a").alias("_na"), F.sum("_b").alias("_nb"))
    return per_row.agg(
        F.coalesce(F.sum("_na"), F.lit(0)).cast("bigint").alias("a_rows"),
        F.coalesce(F.sum("_nb"), F.lit(0)).cast("bigint").alias("b_rows"),
        F.coalesce(F.max(F.abs(F.col("_na") - F.col("_nb"))) == 0, F.lit(True)).alias("equal"))


def lossless_join_check(df: DataFrame) -> DataFrame:
    """Does the fact table joined back to both dimensions reproduce the split log?

    One row: ``split_rows``, ``joined_rows`` and ``lossless``.  The join is
    inner on ``customerid`` and ``item`` (NULL keys never match), so a fact
    row yields one joined row per customer variant of its id times per item
    variant of its item, and the join equals the split log exactly when no
    key is NULL and every key has a single variant.  The check therefore
    needs only the variant count per key and the count of each
    (customerid, item) pair, aggregated map-side; the log's other columns
    never reach a shuffle.
    """
    customer_variants = (customers(split_name(df)).groupBy("customerid")
                         .agg(F.count(F.lit(1)).alias("_nc")))
    item_variants = items(df).groupBy("item").agg(F.count(F.lit(1)).alias("_ni"))
    pairs = df.groupBy("customerid", "item").agg(F.count(F.lit(1)).alias("_rows"))
    joined = (pairs.join(customer_variants, "customerid", "left")
                   .join(item_variants, "item", "left"))
    null_key = F.col("customerid").isNull() | F.col("item").isNull()
    return joined.agg(
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("split_rows"),
        F.coalesce(F.sum(F.when(~null_key, F.col("_rows") * F.col("_nc") * F.col("_ni"))),
                   F.lit(0)).cast("bigint").alias("joined_rows"),
        F.coalesce(F.max(F.when(null_key, F.lit(2)).otherwise(F.greatest("_nc", "_ni"))) <= 1,
                   F.lit(True)).alias("lossless"))


def normalize(df: DataFrame, store: Store) -> DataFrame:
    """Store the customer, item and transaction tables of a log; report their sizes.

    The same step stores ``input_audit`` (rows against unique rows), ``customer_conflicts``
    and ``item_conflicts`` (keys whose attributes vary).  The full log is shuffled three
    times: for the audit, for the distinct customer attribute rows and for the items.  All
    else derives from those rows, which are far fewer than the log's.
    """
    attributes = write_staged(df.select("customerid", *CUSTOMER_ATTRIBUTES).distinct(), store.scratch(), "customers")
    priced = write_staged(items(df), store.scratch(), "items")

    def conflicts(rows: DataFrame, key: str) -> DataFrame:
        return rows.groupBy(key).agg(F.count(F.lit(1)).alias("variants")).where("variants > 1")

    store.change({"customers": customers(split_name(attributes)), "items": priced, "transactions": fact(df),
                  "input_audit": row_audit(df), "customer_conflicts": conflicts(attributes, "customerid"),
                  "item_conflicts": conflicts(priced, "item")})
    return df.sparkSession.createDataFrame([(name, store.rows(name)) for name in ("customers", "items", "transactions")],
                                           "table_name string, rows bigint")


def append_day(sales: DataFrame, day: dt.date, store: Store) -> list[tuple]:
    """Add one day's ``sales`` to the stored customer, item and transaction tables.

    All three change in one step.  Transactions are kept by day, so only that day's are read:
    of equal ones as many are added as exceed the stored ones.  A day that is loaded again,
    with late sales or after a stopped run, thus adds only what is missing.  Customer and
    item rows are added if they are not stored yet.
    Returns the day, table name, added rows and total rows of each table.
    """
    split = split_name(sales)
    new = {"customers": customers(split), "items": items(split), "transactions": fact(split)}
    before = {name: store.rows(name) for name in new}
    if "transactions" in store:
        new = {name: rows.exceptAll(store.read(name, [str(day)])) if name == "transactions" else
               rows.subtract(store.read(name)) for name, rows in new.items()}
    new["transactions"] = new["transactions"].withColumn("_day", F.lit(str(day)))
    store.change(new, {"transactions": "_day"}, append=True)
    return [(day, name, store.rows(name) - before[name], store.rows(name)) for name in new]


def append_days(log: DataFrame, store: Store) -> DataFrame:
    """Load a log into the normalized tables day by day, earliest first.

    The log is read once and dealt to days.  Returns ``load_date``, ``table_name``,
    ``added_rows`` and ``total_rows``.  Rows without a time belong to no day and are left out.
    """
    spark, date = log.sparkSession, F.to_date("timestampsec")
    dealt = store.staged(log.where(date.isNotNull()).withColumn("_day", date.cast("string")), "_day")
    by_day = spark.read.schema(f"{', '.join(f'`{c}` {kind}' for c, kind in log.dtypes)}, _day string").parquet(dealt)
    report = []
    for day in sorted(r["_day"] for r in by_day.select("_day").distinct().collect()):
        report += append_day(by_day.where(F.col("_day") == day).drop("_day"), dt.date.fromisoformat(day), store)
    return spark.createDataFrame(report, "load_date date, table_name string, added_rows bigint, total_rows bigint")


# Jobs over a data folder -----------------------------------------------------

def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "shop_transactions")


def normalize_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the customer, item and fact tables of the transaction log; report their sizes."""
    with Store(spark, work_dir(spark, "normalize_transactions")) as store:
        return normalize(_log(spark, data_dir), store)


def append_daily_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the normalized tables current by adding each day's sales; report what each day adds."""
    with Store(spark, work_dir(spark, "append_daily_transactions")) as store:
        return append_days(_log(spark, data_dir), store)


def item_price_history(df: DataFrame) -> DataFrame:
    """Each item's prices with the period in which they held.

    A moment's price is the lowest of that moment.  ``valid_to`` is the start of the item's
    next period, NULL for the last; a price that returns starts a new period.
    """
    moments = (df.where(F.col("retail_price").isNotNull()).groupBy("item", "timestampsec")
               .agg(F.min("retail_price").alias("retail_price")))
    in_time = Window.partitionBy("item").orderBy("timestampsec")
    changes = moments.withColumn("_before", F.lag("retail_price").over(in_time)).where(
        ~F.col("retail_price").eqNullSafe(F.col("_before")))
    return changes.select("item", "retail_price", F.col("timestampsec").alias("valid_from"),
                          F.lead("timestampsec").over(in_time).alias("valid_to"))


def norm_item_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item prices by period, so that normalized transactions still find the price paid."""
    return item_price_history(read_table(spark, data_dir, "shop_transactions"))


def norm_key_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every minimal candidate key of the transaction log."""
    keys = minimal_keys(_log(spark, data_dir), work_dir(spark, "norm_key_search"))
    return spark.createDataFrame([(",".join(k),) for k in keys], "key_columns string")


def norm_dependency_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which columns of the transaction log determine which others, but for 1% of the rows."""
    found = minimal_dependencies(_log(spark, data_dir), work_dir(spark, "norm_dependency_search"))
    return spark.createDataFrame([(",".join(x), a, n) for x, a, n in found],
                                 "determinant string, dependent string, exceptions bigint")


def norm_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total and unique row counts of the transaction log."""
    return row_audit(_log(spark, data_dir))


def norm_split_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """The transaction log with the customer name split into first name and surname."""
    return split_name(_log(spark, data_dir))


def norm_extract_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct customer attribute rows of the split log."""
    return customers(split_name(_log(spark, data_dir)))


def norm_extract_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct item attribute rows of the log."""
    return items(_log(spark, data_dir))


def norm_fact_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log reduced to its fact columns."""
    return fact(_log(spark, data_dir))


def norm_multivalued_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of multi-valued name cells and duplicate rows."""
    return multivalued_names(_log(spark, data_dir))


def norm_candidate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each proposed column set identifies a transaction row."""
    return candidate_key_report(_log(spark, data_dir), CANDIDATE_KEYS)


def norm_customer_dependency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer ids whose name, state or discount vary."""
    return dependency_violations(_log(spark, data_dir), ["customerid"], CUSTOMER_ATTRIBUTES)


def norm_item_dependency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items whose description or price vary."""
    return dependency_violations(_log(spark, data_dir), ["item"], ["description", "retail_price"])


def norm_lossless_join_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether fact and dimensions join back to the split log exactly."""
    return lossless_join_check(_log(spark, data_dir))


def norm_name_length_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose split name parts exceed 20 characters."""
    return name_width_violations(split_name(_log(spark, data_dir)))


# Reference SQL (DuckDB) ------------------------------------------------------

_SPLIT = """
SELECT transactionid, timestampsec, customerid, shipping_state, item, description, retail_price,
       loyalty_discount,
       trim(split_part(customername, ' ', 1), ' ') AS customer_name,
       trim(split_part(customername, ' ', 2), ' ') AS customer_surname
FROM shop_transactions
"""

LOAD_AUDIT_SQL = """
SELECT (SELECT COUNT(*) FROM shop_transactions) AS rows,
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM shop_transactions)) AS distinct_rows
"""

SPLIT_NAME_SQL = _SPLIT

EXTRACT_CUSTOMERS_SQL = f"""
SELECT DISTINCT customerid, customer_name, customer_surname, shipping_state, loyalty_discount
FROM ({_SPLIT})
"""

EXTRACT_ITEMS_SQL = "SELECT DISTINCT item, description, retail_price FROM shop_transactions"

FACT_TABLE_SQL = "SELECT transactionid, timestampsec, customerid, item FROM shop_transactions"

MULTIVALUED_NAMES_SQL = """
SELECT COUNT(*) AS total_rows,
       COUNT(*) FILTER (WHERE contains(trim(customername, ' '), ' ')) AS multivalued_rows,
       COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM shop_transactions)) AS duplicate_rows
FROM shop_transactions
"""

CANDIDATE_KEYS_SQL = """
SELECT 'transactionid' AS key_columns, COUNT(*) AS rows,
       (SELECT COUNT(*) FROM (SELECT DISTINCT transactionid FROM shop_transactions)) AS distinct_values,
       COUNT(*) FILTER (WHERE transactionid IS NULL) AS null_rows
FROM shop_transactions
UNION ALL
SELECT 'timestampsec,customerid', COUNT(*),
       (SELECT COUNT(*) FROM (SELECT DISTINCT timestampsec, customerid FROM shop_transactions)),
       COUNT(*) FILTER (WHERE timestampsec IS NULL OR customerid IS NULL)
FROM shop_transactions
"""
CANDIDATE_KEYS_SQL = f"""
SELECT *, distinct_values = rows AND null_rows = 0 AS is_key FROM ({CANDIDATE_KEYS_SQL})
"""

CUSTOMER_DEPENDENCY_SQL = """
SELECT customerid, COUNT(*) AS variants
FROM (SELECT DISTINCT customerid, customername, shipping_state, loyalty_discount FROM shop_transactions)
GROUP BY customerid HAVING COUNT(*) > 1
"""

ITEM_DEPENDENCY_SQL = """
SELECT item, COUNT(*) AS variants
FROM (SELECT DISTINCT item, description, retail_price FROM shop_transactions)
GROUP BY item HAVING COUNT(*) > 1
"""

NAME_LENGTH_SQL = f"""
SELECT transactionid, customer_name, customer_surname FROM ({_SPLIT})
WHERE length(rtrim(customer_name, ' ')) > 20 OR length(rtrim(customer_surname, ' ')) > 20
"""

LOSSLESS_JOIN_SQL = f"""
WITH s AS ({_SPLIT}),
c AS ({EXTRACT_CUSTOMERS_SQL}),
i AS ({EXTRACT_ITEMS_SQL}),
j AS (SELECT f.transactionid, f.timestampsec, f.customerid, c.shipping_state, f.item, i.description,
             i.retail_price, c.loyalty_discount, c.customer_name, c.customer_surname
      FROM shop_transactions f JOIN c ON f.customerid = c.customerid JOIN i ON f.item = i.item),
d AS (SELECT * FROM (SELECT *, 1 AS side FROM s UNION ALL SELECT *, -1 AS side FROM j))
SELECT (SELECT COUNT(*) FROM s) AS split_rows, (SELECT COUNT(*) FROM j) AS joined_rows,
       (SELECT COUNT(*) FROM s) = (SELECT COUNT(*) FROM j)
       AND NOT EXISTS (SELECT 1 FROM (SELECT SUM(side) AS b FROM d
                       GROUP BY transactionid, timestampsec, customerid, shipping_state, item,
                                description, retail_price, loyalty_discount, customer_name,
                                customer_surname) WHERE b <> 0) AS lossless
"""

NORMALIZE_SQL = f"""
SELECT 'customers' AS table_name, (SELECT COUNT(*) FROM ({EXTRACT_CUSTOMERS_SQL})) AS rows
UNION ALL SELECT 'items', (SELECT COUNT(*) FROM ({EXTRACT_ITEMS_SQL}))
UNION ALL SELECT 'transactions', (SELECT COUNT(*) FROM shop_transactions)
"""
