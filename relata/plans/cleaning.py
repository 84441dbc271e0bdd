"""Cleaning of property sales landed as text.

Steps, in the order the full job applies them (the order matters: duplicates
are found on standardized dates and filled addresses):

1. ``standardize_sale_dates``  long-form English dates become ISO text.
2. ``fill_addresses``          a missing address is taken from another sale of the parcel.
3. ``split_addresses``         street and city fields cut at the first comma-space.
4. ``recode_vacant_flag``      ``Y``/``N`` read ``Yes``/``No``.
5. ``deduplicate_sales``       one row per parcel, address, date, price and legal reference.

Every step is a projection except the fill (an aggregation plus a join over
only the rows with a gap) and the deduplication (an aggregation that picks the
kept row map-side), so the job shuffles the full table once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from relata.functions.dates import iso_date_text, parse_long_date
from relata.functions.numeric import parse_amount
from relata.functions.text import field
from relata.operators.columns import update_column
from relata.operators.dedup import keep_first
from relata.operators.fill import fill_from_peers, peer_value_conflicts
from relata.schemas import PROPERTY_SALES_COLUMNS
from relata.session import work_dir
from relata.sources.sinks import write_staged
from relata.sources.store import Store
from relata.sources.tables import read_table

#: Columns that identify one sale when deduplicating.
SALE_KEY = ["parcelid", "propertyaddress", "saledate", "saleprice", "legalreference"]
#: Delimiter between street and city in an address.
ADDRESS_DELIMITER = ", "
#: Vacancy flag recoding (exact, case-sensitive).
VACANT_CODES = {"Y": "Yes", "N": "No"}
#: Parcel spot-checked by default in the lookup.
DEFAULT_PARCEL = "110 03 0A 061.00"


def standardize_sale_dates(df: DataFrame, column: str = "saledate") -> DataFrame:
    """Rewrite ``column`` as ISO ``yyyy-MM-dd`` text; values that are not a real
    long-form date become NULL.  The column stays text and keeps its position."""
    return update_column(df, column, iso_date_text(parse_long_date(column)))


def unparsed_sale_dates(df: DataFrame, column: str = "saledate") -> DataFrame:
    """Rows whose non-NULL date does not parse: ``uniqueid`` and the raw text."""
    return (df.where(F.col(column).isNotNull() & parse_long_date(column).isNull())
              .select("uniqueid", F.col(column).alias("raw_saledate")))


def missing_addresses(df: DataFrame) -> DataFrame:
    """Sales whose address is NULL (empty text is not NULL)."""
    return df.where(F.col("propertyaddress").isNull()).select("uniqueid", "parcelid")


def fill_addresses(df: DataFrame) -> DataFrame:
    """Fill a NULL address with the smallest address of another sale of the same parcel."""
    return fill_from_peers(df, "parcelid", "propertyaddress")


def split_addresses(df: DataFrame) -> DataFrame:
    """Append ``propertysplitaddress`` and ``propertysplitcity`` (untrimmed fields 1 and 2)."""
    return df.withColumns({
        "propertysplitaddress": field("propertyaddress", ADDRESS_DELIMITER, 1),
        "propertysplitcity": field("propertyaddress", ADDRESS_DELIMITER, 2),
    })


def recode_vacant_flag(df: DataFrame, column: str = "soldasvacant") -> DataFrame:
    expr = F.col(column)
    for code, label in reversed(list(VACANT_CODES.items())):
        expr = F.when(F.col(column) == F.lit(code), F.lit(label)).otherwise(expr)
    return update_column(df, column, expr)


def deduplicate_sales(df: DataFrame) -> DataFrame:
    """One row per sale key (NULLs equal): the smallest ``uniqueid`` as text, then
    the smallest remaining columns left to right."""
    return keep_first(df, SALE_KEY, ["uniqueid"])


def parse_sale_prices(df: DataFrame) -> DataFrame:
    """``uniqueid``, the raw ``saleprice`` text and ``sale_price``, its whole-dollar
    value (NULL when the text is not a plain or comma-grouped amount)."""
    return df.select("uniqueid", "saleprice", parse_amount(F.col("saleprice")).alias("sale_price"))


def split_owner_addresses(df: DataFrame) -> DataFrame:
    """Append ``ownersplitaddress``, ``ownersplitcity`` and ``ownersplitstate``: fields
    1-3 of ``owneraddress`` cut at comma-space, untrimmed, empty past the end."""
    return df.withColumns({
        "ownersplitaddress": field("owneraddress", ADDRESS_DELIMITER, 1),
        "ownersplitcity": field("owneraddress", ADDRESS_DELIMITER, 2),
        "ownersplitstate": field("owneraddress", ADDRESS_DELIMITER, 3),
    })


#: Typed form of the cleaned text columns: whole amounts (dollar signs and
#: thousands commas allowed), decimals and small counts.
AMOUNT_COLUMNS = ["saleprice", "landvalue", "buildingvalue", "totalvalue"]
DECIMAL_COLUMNS = ["acreage"]
COUNT_COLUMNS = ["yearbuilt", "bedrooms", "fullbath", "halfbath"]
DECIMAL_SHAPE = r"^[0-9]+(\.[0-9]+)?$"
COUNT_SHAPE = r"^[0-9]+$"


def typed_value(name: str) -> Column:
    """The typed value of a cleaned text column (NULL when the text does not fit)."""
    text = F.trim(F.col(name))
    if name in AMOUNT_COLUMNS:
        return parse_amount(F.col(name))
    if name in DECIMAL_COLUMNS:
        return F.when(text.rlike(DECIMAL_SHAPE), text.try_cast("double"))
    if name in COUNT_COLUMNS:
        return F.when(text.rlike(COUNT_SHAPE), text.try_cast("int"))
    if name == "saledate":
        return F.to_date(F.col(name), "yyyy-MM-dd")
    return F.col(name)


def type_property_sales(cleaned: DataFrame) -> DataFrame:
    """Convert the cleaned text columns to numbers and a date, keeping column order."""
    return cleaned.select(*[typed_value(c).alias(c) for c in cleaned.columns])


def untyped_values(cleaned: DataFrame) -> DataFrame:
    """Rows with a non-NULL text value that does not convert: ``uniqueid`` and the
    names of the failing columns."""
    checked = [c for c in cleaned.columns if c in AMOUNT_COLUMNS + DECIMAL_COLUMNS + COUNT_COLUMNS]
    failing = F.array_compact(F.array(*[
        F.when(F.col(c).isNotNull() & typed_value(c).isNull(), F.lit(c)) for c in checked]))
    return (cleaned.select("uniqueid", failing.alias("failed_columns"))
                   .where(F.size("failed_columns") > 0))


def parcel_sales(df: DataFrame, parcel: str = DEFAULT_PARCEL) -> DataFrame:
    return df.where(F.col("parcelid") == F.lit(parcel))


def address_conflicts(df: DataFrame) -> DataFrame:
    """Parcels whose sales give two or more distinct addresses (exact text)."""
    return peer_value_conflicts(df, "parcelid", "propertyaddress", "addresses")


def clean(df: DataFrame) -> DataFrame:
    """All five steps in order: 19 text columns in, the same 19 plus two split columns out."""
    return (df.transform(standardize_sale_dates).transform(fill_addresses)
              .transform(split_addresses).transform(recode_vacant_flag)
              .transform(deduplicate_sales))


def null_address_counts(before: DataFrame, after: DataFrame) -> DataFrame:
    """Two rows: NULL address count before and after the fill."""
    def count(df, stage):
        return df.agg(F.count_if(F.col("propertyaddress").isNull()).alias("null_addresses")) \
                 .select(F.lit(stage).alias("stage"), "null_addresses")
    return count(before, "before_fill").unionByName(count(after, "after_fill"))


def clean_stored_sales(store: Store, name: str = "property_sales") -> DataFrame:
    """Clean the stored property sales and replace the table's contents.

    In the same step the store gets ``unparsed_sale_dates``, the quarantine of sale dates,
    and ``null_addresses``, the counts of missing addresses before and after the fill.  A
    run that fails or is stopped leaves all three tables as they were.
    """
    raw = store.read(name)
    dated = standardize_sale_dates(raw)
    filled = write_staged(fill_addresses(dated), store.scratch(), "filled")
    store.change({
        name: deduplicate_sales(recode_vacant_flag(split_addresses(filled))),
        "unparsed_sale_dates": unparsed_sale_dates(raw),
        "null_addresses": null_address_counts(dated, filled),
    })
    return store.read(name)


def prices_by_city(df: DataFrame) -> DataFrame:
    """Sales and median price per city and year, from raw sales.

    Dates, addresses and amounts are cleaned first, and sales entered twice count once.
    """
    sales = (fill_addresses(standardize_sale_dates(df))
             .select("parcelid", "propertyaddress", "saledate", "legalreference",
                     parse_amount(F.col("saleprice")).alias("amount")).distinct())
    return (sales.groupBy(field("propertyaddress", ADDRESS_DELIMITER, 2).alias("city"),
                          F.year(F.to_date("saledate", "yyyy-MM-dd")).alias("sale_year"))
            .agg(F.count(F.lit(1)).alias("sales"), F.median("amount").alias("median_price")))


# Jobs over a data folder -----------------------------------------------------

def _sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "property_sales")


def clean_sale_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sale dates as ISO text; unparsable dates are quarantined."""
    raw = _sales(spark, data_dir)
    out = work_dir(spark, "clean_sale_date")
    unparsed_sale_dates(raw).write.mode("overwrite").parquet(f"{out}/quarantine_saledate")
    return standardize_sale_dates(raw)


def clean_missing_address(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales whose address is missing before any fill."""
    return missing_addresses(_sales(spark, data_dir))


def clean_fill_address(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing addresses filled from another sale of the same parcel; NULL counts recorded."""
    raw = _sales(spark, data_dir)
    filled = fill_addresses(raw)
    out = work_dir(spark, "clean_fill_address")
    null_address_counts(raw, filled).write.mode("overwrite").parquet(f"{out}/null_addresses")
    return filled


def clean_missing_address_after_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales whose address is still missing after the fill."""
    return missing_addresses(fill_addresses(_sales(spark, data_dir)))


def clean_split_address(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales with street and city split from the address."""
    return split_addresses(_sales(spark, data_dir))


def clean_vacant_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales with the vacancy flag recoded from Y/N to Yes/No."""
    return recode_vacant_flag(_sales(spark, data_dir))


def clean_deduplicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per sale key, keeping the smallest id."""
    return deduplicate_sales(_sales(spark, data_dir))


def clean_sale_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sale prices parsed to whole dollars; unparsable prices are quarantined."""
    raw = _sales(spark, data_dir)
    out = work_dir(spark, "clean_sale_price")
    parsed = parse_sale_prices(raw)
    (parsed.where(F.col("saleprice").isNotNull() & F.col("sale_price").isNull())
           .write.mode("overwrite").parquet(f"{out}/quarantine_saleprice"))
    return parsed


def property_prices_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """The housing market: number of sales and median price per city and year."""
    return prices_by_city(_sales(spark, data_dir))


def clean_split_owner_address(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales with street, city and state split from the owner address."""
    return split_owner_addresses(_sales(spark, data_dir))


def clean_typed_property_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned sales with typed columns; unconvertible values are quarantined."""
    raw = _sales(spark, data_dir)
    cleaned = clean(raw)
    out = work_dir(spark, "clean_typed_property_sales")
    unparsed_sale_dates(raw).write.parquet(f"{out}/quarantine_saledate")
    staged = write_staged(cleaned, out, "cleaned")
    untyped_values(staged).write.mode("overwrite").parquet(f"{out}/quarantine_values")
    return type_property_sales(staged)


def parcel_sales_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every sale of one parcel, to spot-check that its sales share an address."""
    return parcel_sales(_sales(spark, data_dir))


def clean_address_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parcels whose sales give more than one address."""
    return address_conflicts(_sales(spark, data_dir))


def clean_property_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the raw sales as a table, clean it, and replace the table's contents."""
    with Store(spark, work_dir(spark, "clean_property_sales")) as store:
        store.change({"property_sales": _sales(spark, data_dir)})
        return clean_stored_sales(store)


# Reference SQL (DuckDB) ------------------------------------------------------

_COLS = ", ".join(PROPERTY_SALES_COLUMNS)
_ALL_REST = ", ".join(f"{c} NULLS FIRST" for c in PROPERTY_SALES_COLUMNS if c != "uniqueid")

_PARSED_DATE = """CASE WHEN regexp_full_match(regexp_replace(trim(saledate, ' '), ' +', ' ', 'g'),
                       '[A-Za-z]+ [0-9]{1,2}, [0-9]{4}')
     THEN strftime(try_strptime(regexp_replace(trim(saledate, ' '), ' +', ' ', 'g'), '%B %d, %Y'), '%Y-%m-%d')
END"""

SALE_DATE_SQL = f"""
SELECT {', '.join(f'{_PARSED_DATE} AS saledate' if c == 'saledate' else c for c in PROPERTY_SALES_COLUMNS)}
FROM property_sales
"""

MISSING_ADDRESS_SQL = "SELECT uniqueid, parcelid FROM property_sales WHERE propertyaddress IS NULL"

_FILLED = """
SELECT s.* REPLACE (COALESCE(s.propertyaddress, l.fill) AS propertyaddress)
FROM property_sales s
LEFT JOIN (SELECT parcelid, MIN(propertyaddress) AS fill FROM property_sales
           WHERE propertyaddress IS NOT NULL GROUP BY parcelid) l
  ON s.propertyaddress IS NULL AND s.parcelid = l.parcelid
"""

FILL_ADDRESS_SQL = f"SELECT {_COLS} FROM ({_FILLED})"

MISSING_AFTER_FILL_SQL = f"SELECT uniqueid, parcelid FROM ({_FILLED}) WHERE propertyaddress IS NULL"

SPLIT_ADDRESS_SQL = f"""
SELECT {_COLS},
       split_part(propertyaddress, ', ', 1) AS propertysplitaddress,
       split_part(propertyaddress, ', ', 2) AS propertysplitcity
FROM property_sales
"""

VACANT_FLAG_SQL = f"""
SELECT {', '.join("CASE WHEN soldasvacant = 'Y' THEN 'Yes' WHEN soldasvacant = 'N' THEN 'No' ELSE soldasvacant END AS soldasvacant" if c == 'soldasvacant' else c for c in PROPERTY_SALES_COLUMNS)}
FROM property_sales
"""

_DEDUP_TEMPLATE = """
SELECT {cols} FROM (
  SELECT *, row_number() OVER (
    PARTITION BY parcelid, propertyaddress, saledate, saleprice, legalreference
    ORDER BY uniqueid NULLS FIRST, {rest}) AS rn
  FROM ({source})) WHERE rn = 1
"""

DEDUPLICATE_SQL = _DEDUP_TEMPLATE.format(cols=_COLS, rest=_ALL_REST, source="SELECT * FROM property_sales")

PARCEL_LOOKUP_SQL = f"SELECT {_COLS} FROM property_sales WHERE parcelid = '{DEFAULT_PARCEL}'"

ADDRESS_CONFLICTS_SQL = """
SELECT parcelid, COUNT(DISTINCT propertyaddress) AS addresses
FROM property_sales WHERE propertyaddress IS NOT NULL
GROUP BY parcelid HAVING COUNT(DISTINCT propertyaddress) >= 2
"""

_CLEAN_SOURCE = f"""
SELECT f.*, split_part(propertyaddress, ', ', 1) AS propertysplitaddress,
       split_part(propertyaddress, ', ', 2) AS propertysplitcity
FROM (
  SELECT d.* REPLACE (COALESCE(d.propertyaddress, l.fill) AS propertyaddress,
                      CASE WHEN soldasvacant = 'Y' THEN 'Yes' WHEN soldasvacant = 'N' THEN 'No'
                           ELSE soldasvacant END AS soldasvacant)
  FROM ({SALE_DATE_SQL}) d
  LEFT JOIN (SELECT parcelid, MIN(propertyaddress) AS fill FROM property_sales
             WHERE propertyaddress IS NOT NULL GROUP BY parcelid) l
    ON d.propertyaddress IS NULL AND d.parcelid = l.parcelid) f
"""

CLEAN_PROPERTY_SALES_SQL = _DEDUP_TEMPLATE.format(
    cols=_COLS + ", propertysplitaddress, propertysplitcity",
    rest=_ALL_REST + ", propertysplitaddress NULLS FIRST, propertysplitcity NULLS FIRST",
    source=_CLEAN_SOURCE)

SALE_PRICE_SQL = r"""
SELECT uniqueid, saleprice,
       CASE WHEN regexp_full_match(trim(saleprice, ' '), '\$?([0-9]+|[0-9]{1,3}(,[0-9]{3})+)')
            THEN TRY_CAST(regexp_replace(trim(saleprice, ' '), '[$,]', '', 'g') AS BIGINT) END AS sale_price
FROM property_sales
"""

SPLIT_OWNER_ADDRESS_SQL = f"""
SELECT {_COLS},
       split_part(owneraddress, ', ', 1) AS ownersplitaddress,
       split_part(owneraddress, ', ', 2) AS ownersplitcity,
       split_part(owneraddress, ', ', 3) AS ownersplitstate
FROM property_sales
"""

_TYPED = {
    **{c: f"CASE WHEN regexp_full_match(trim({c}, ' '), '\\$?([0-9]+|[0-9]{{1,3}}(,[0-9]{{3}})+)') "
          f"THEN TRY_CAST(regexp_replace(trim({c}, ' '), '[$,]', '', 'g') AS BIGINT) END" for c in AMOUNT_COLUMNS},
    **{c: f"CASE WHEN regexp_full_match(trim({c}, ' '), '[0-9]+(\\.[0-9]+)?') "
          f"THEN TRY_CAST(trim({c}, ' ') AS DOUBLE) END" for c in DECIMAL_COLUMNS},
    **{c: f"CASE WHEN regexp_full_match(trim({c}, ' '), '[0-9]+') "
          f"THEN TRY_CAST(trim({c}, ' ') AS INTEGER) END" for c in COUNT_COLUMNS},
    "saledate": "CAST(saledate AS DATE)",
}

TYPED_PROPERTY_SALES_SQL = "SELECT " + ", ".join(
    f"{_TYPED[c]} AS {c}" if c in _TYPED else c
    for c in PROPERTY_SALES_COLUMNS + ["propertysplitaddress", "propertysplitcity"]
) + f" FROM ({CLEAN_PROPERTY_SALES_SQL})"
