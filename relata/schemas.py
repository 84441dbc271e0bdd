"""Declared schemas of the eleven raw tables and the constraints of the sales schema.

Column order is part of each declaration: CSV files bind fields by position.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T


_TYPES = {
    "string": T.StringType(), "bigint": T.LongType(), "int": T.IntegerType(),
    "float": T.FloatType(), "double": T.DoubleType(), "date": T.DateType(),
    "timestamp_ntz": T.TimestampNTZType(), "decimal(4,2)": T.DecimalType(4, 2),
    "decimal(5,4)": T.DecimalType(5, 4), "decimal(10,2)": T.DecimalType(10, 2),
}


def _ddl(spec: str) -> T.StructType:
    """Schema from ``"name type, name type"`` text (types from the table above)."""
    fields = []
    for item in spec.split(", "):
        name, type_name = item.strip().split(" ", 1)
        fields.append(T.StructField(name, _TYPES[type_name], True))
    return T.StructType(fields)


# Retail transaction log, unnormalized (customer and item attributes repeated per sale).
SHOP_TRANSACTIONS = _ddl(
    "transactionid string, timestampsec timestamp_ntz, customerid string, customername string, "
    "shipping_state string, item string, description string, retail_price float, "
    "loyalty_discount float")

# Property sales, every column landed as text.
PROPERTY_SALES_COLUMNS = [
    "uniqueid", "parcelid", "landuse", "propertyaddress", "saledate", "saleprice",
    "legalreference", "soldasvacant", "ownername", "owneraddress", "acreage", "taxdistrict",
    "landvalue", "buildingvalue", "totalvalue", "yearbuilt", "bedrooms", "fullbath", "halfbath",
]
PROPERTY_SALES = T.StructType([T.StructField(c, T.StringType()) for c in PROPERTY_SALES_COLUMNS])

_SERIES_KEYS = "iso_code string, continent string, location string, date timestamp_ntz"

CASE_SERIES_MEASURES = [
    "population", "total_cases", "new_cases", "new_cases_smoothed", "total_deaths", "new_deaths",
    "new_deaths_smoothed", "total_cases_per_million", "new_cases_per_million",
    "new_cases_smoothed_per_million", "total_deaths_per_million", "new_deaths_per_million",
    "new_deaths_smoothed_per_million", "reproduction_rate", "icu_patients",
    "icu_patients_per_million", "hosp_patients", "hosp_patients_per_million",
    "weekly_icu_admissions", "weekly_icu_admissions_per_million", "weekly_hosp_admissions",
    "weekly_hosp_admissions_per_million",
]
CASE_SERIES = _ddl(_SERIES_KEYS + "".join(f", {c} double" for c in CASE_SERIES_MEASURES))

_VACC_BEFORE_UNITS = [
    "new_tests", "total_tests", "total_tests_per_thousand", "new_tests_per_thousand",
    "new_tests_smoothed", "new_tests_smoothed_per_thousand", "positive_rate", "tests_per_case",
]
_VACC_AFTER_UNITS = [
    "total_vaccinations", "people_vaccinated", "people_fully_vaccinated", "new_vaccinations",
    "new_vaccinations_smoothed", "total_vaccinations_per_hundred",
    "people_vaccinated_per_hundred", "people_fully_vaccinated_per_hundred",
    "new_vaccinations_smoothed_per_million", "stringency_index", "population_density",
    "median_age", "aged_65_older", "aged_70_older", "gdp_per_capita", "extreme_poverty",
    "cardiovasc_death_rate", "diabetes_prevalence", "female_smokers", "male_smokers",
    "handwashing_facilities", "hospital_beds_per_thousand", "life_expectancy",
    "human_development_index",
]
VACCINATION_SERIES = _ddl(
    _SERIES_KEYS
    + "".join(f", {c} double" for c in _VACC_BEFORE_UNITS)
    + ", tests_units string"
    + "".join(f", {c} double" for c in _VACC_AFTER_UNITS))

# Constrained sales schema (first column of each table is its primary key).
CATEGORY = _ddl("categoryid bigint, categoryname string, tax decimal(4,2)")
BRANCH = _ddl("branchid bigint, branchname string")
SALESREP = _ddl("salesrepid bigint, salesrepname string, branchid bigint")
PRODUCT = _ddl("productid bigint, productname string, categoryid bigint, price decimal(10,2)")
BUYER = _ddl("customerid bigint, customername string")
ORDER_HEADER = _ddl("orderid bigint, orderdate date, customerid bigint, salesrepid bigint")
ORDERDETAIL = _ddl(
    "orderdetailid bigint, orderid bigint, productid bigint, discount decimal(5,4), quantity int")

SCHEMAS: dict[str, T.StructType] = {
    "category": CATEGORY,
    "branch": BRANCH,
    "salesrep": SALESREP,
    "product": PRODUCT,
    "buyer": BUYER,
    "order_header": ORDER_HEADER,
    "orderdetail": ORDERDETAIL,
    "shop_transactions": SHOP_TRANSACTIONS,
    "property_sales": PROPERTY_SALES,
    "case_series": CASE_SERIES,
    "vaccination_series": VACCINATION_SERIES,
}

#: The eleven raw tables, in the order audits report them.
RAW_TABLES = list(SCHEMAS)


@dataclass(frozen=True)
class ForeignKey:
    column: str
    parent: str
    parent_column: str


@dataclass(frozen=True)
class TableConstraints:
    """Declared constraints of one sales table."""

    name: str
    key: str
    optional: tuple[str, ...] = ()
    names: tuple[str, ...] = ()
    foreign_keys: tuple[ForeignKey, ...] = field(default_factory=tuple)

    def required(self, schema: T.StructType) -> list[str]:
        return [c for c in schema.fieldNames() if c not in self.optional]


#: Maximum length of a declared name column (varchar(50)).
NAME_WIDTH = 50

#: Sales tables in load order: every parent precedes its children.
SALES_CONSTRAINTS: list[TableConstraints] = [
    TableConstraints("category", "categoryid", names=("categoryname",)),
    TableConstraints("branch", "branchid", names=("branchname",)),
    TableConstraints("salesrep", "salesrepid", names=("salesrepname",),
                     foreign_keys=(ForeignKey("branchid", "branch", "branchid"),)),
    TableConstraints("buyer", "customerid", names=("customername",)),
    TableConstraints("product", "productid", names=("productname",),
                     foreign_keys=(ForeignKey("categoryid", "category", "categoryid"),)),
    TableConstraints("order_header", "orderid", optional=("salesrepid",),
                     foreign_keys=(ForeignKey("customerid", "buyer", "customerid"),
                                   ForeignKey("salesrepid", "salesrep", "salesrepid"))),
    TableConstraints("orderdetail", "orderdetailid", optional=("discount",),
                     foreign_keys=(ForeignKey("orderid", "order_header", "orderid"),
                                   ForeignKey("productid", "product", "productid"))),
]
SALES_TABLES = [c.name for c in SALES_CONSTRAINTS]
