"""Figures that follow the raw tables through time: active customers, demand, prices, daily panels."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from relata.functions.dates import parse_long_date
from relata.functions.numeric import parse_amount
from relata.plans.series import countries
from relata.session import work_dir
from relata.sources.sinks import write_staged
from relata.sources.store import Store
from relata.sources.tables import read_table, read_tables

#: Days over which a customer counts as active after an order.
ACTIVE_DAYS = 30
#: Precision of the stored customer sketches: a standard error of about 1.1%.
SKETCH_BITS = 13


# Active customers ---------------------------------------------------------------

def add_orders(store: Store, orders: DataFrame) -> None:
    """Summarize new orders by day and add the summaries to those stored.

    A summary is a sketch of the day's customers.  Late orders give their day one more sketch;
    earlier orders are never read again.  Orders without a date are left out.
    """
    store.change({"customer_days": orders.where(F.col("orderdate").isNotNull()).groupBy(
        F.col("orderdate").alias("day")).agg(F.hll_sketch_agg("customerid", SKETCH_BITS).alias("customers"))}, append=True)


def active_customers(store: Store, days: int = ACTIVE_DAYS) -> DataFrame:
    """About how many customers ordered in the ``days`` up to each day, from the stored summaries.

    Every day between the first and the last order has a row.
    """
    known = store.read("customer_days")
    last = known.agg(F.min("day").alias("first"), F.max("day").alias("last")).where("first is not null")
    calendar = last.select(F.explode(F.sequence("first", "last")).alias("day"))
    counts = (known.select(F.explode(F.sequence("day", F.date_add("day", days - 1))).alias("day"), "customers")
              .groupBy("day").agg(F.hll_sketch_estimate(F.hll_union_agg("customers")).alias("active_customers")))
    return calendar.join(counts, "day", "left").select(
        "day", F.coalesce("active_customers", F.lit(0)).cast("bigint").alias("active_customers"))


# Demand -------------------------------------------------------------------------

def demand_forecast(lines: DataFrame, orders: DataFrame, product: DataFrame, staging_root: str) -> DataFrame:
    """Units of each product by month for the latest year and the coming one, with forecasts.

    A forecast is the product's monthly mean over the year before, times how busy all
    products together were in the same month of that year.  Forecasts for the latest year,
    which can be compared with its ``units``, use no order of that year.
    """
    month = F.trunc("orderdate", "month").alias("month")
    sold = (lines.join(orders.select("orderid", "orderdate"), "orderid").groupBy("productid", month)
            .agg(F.sum("quantity").alias("units")).join(product.select("productid").distinct(), "productid"))
    sold = write_staged(sold, staging_root, "monthly-units")
    last = F.lit(sold.agg(F.max("month")).first()[0]).cast("date")
    # 1 for the coming year, 0 for the latest, -1 for the one before
    year = F.floor((F.months_between("month", last) + 11) / 12).cast("int")
    sold = sold.withColumn("year", year)
    mean = sold.groupBy("productid", (F.col("year") + 1).alias("year")).agg((F.sum("units") / 12).alias("mean"))
    totals = sold.groupBy("month", "year").agg(F.sum("units").alias("all"))
    busy = totals.withColumn("busy", F.try_divide(F.col("all") * 12, F.sum("all").over(Window.partitionBy("year")))).select(
        F.add_months("month", 12).alias("month"), "busy")
    months = F.explode(F.sequence(F.add_months(last, -11), F.add_months(last, 12), F.expr("interval 1 month")))
    grid = product.select("productid", months.alias("month")).withColumn("year", year)
    units = sold.select("productid", "month", "units")
    return (grid.join(units, ["productid", "month"], "left").join(mean, ["productid", "year"], "left")
            .join(busy, "month", "left").select(
        "productid", "month", F.when(F.col("year") == 0, F.coalesce("units", F.lit(0))).cast("bigint").alias("units"),
        F.greatest(F.lit(0.0), F.coalesce(F.col("mean") * F.coalesce("busy", F.lit(0.0)), F.lit(0.0))).alias("forecast")))


# Prices -------------------------------------------------------------------------

def resale_ratios(sales: DataFrame) -> DataFrame:
    """Successive sales of one parcel in different years, summed up by both years.

    ``earlier`` and ``later`` year, ``resales`` and ``growth``, the sum of the logarithms of
    the later price over the earlier one.  A parcel's price on a day is its largest amount.
    """
    priced = sales.select("parcelid", parse_long_date("saledate").alias("day"), parse_amount(F.col("saleprice")).alias("price"))
    daily = priced.where("day is not null and price > 0").groupBy("parcelid", "day").agg(F.max("price").alias("price"))
    in_time = Window.partitionBy("parcelid").orderBy("day")
    pairs = daily.select(F.year(F.lag("day").over(in_time)).alias("earlier"), F.year("day").alias("later"),
                         (F.log("price") - F.log(F.lag("price").over(in_time))).alias("growth"))
    return pairs.where("earlier != later").groupBy("earlier", "later").agg(
        F.count("*").alias("resales"), F.sum("growth").alias("growth"))


def price_index(ratios: list[tuple[int, int, int, float]]) -> list[tuple[int, int, float | None]]:
    """Fit one price level per year to resales by least squares; 100 in the first year.

    A year that no chain of resales links to the first has no level.
    """
    years = sorted({y for a, b, _, _ in ratios for y in (a, b)})
    linked = set(years[:1])
    while more := {y for a, b, _, _ in ratios if linked & {a, b} for y in (a, b)} - linked:
        linked |= more
    place = {y: i for i, y in enumerate(sorted(linked)[1:])}
    matrix, growth = np.zeros((len(place), len(place))), np.zeros(len(place))
    for a, b, n, total in ratios:
        for year, other, sign in ((a, b, -1), (b, a, 1)):
            if year in place:
                matrix[place[year], place[year]] += n
                growth[place[year]] += sign * total
                if other in place:
                    matrix[place[year], place[other]] -= n
    levels = np.linalg.solve(matrix, growth) if place else growth
    level = {y: 100 * float(np.exp(levels[i])) for y, i in place.items()} | {y: 100.0 for y in years[:1]}
    return [(y, sum(n for _, b, n, _ in ratios if b == y), level.get(y)) for y in years]


# Daily panel --------------------------------------------------------------------

def daily_panel(cases: DataFrame, vaccinations: DataFrame) -> DataFrame:
    """One row per country and day without gaps, from both daily series.

    Totals are the day's largest, or the latest earlier ones; new cases and deaths are the
    changes of the totals.  ``population`` is the country's largest.
    """
    totals = ["total_cases", "total_deaths", "people_vaccinated"]
    day = F.to_date("date").alias("date")
    both = countries(cases).select("location", day, "population", *totals[:2]).unionByName(
        countries(vaccinations).select("location", day, totals[2]), allowMissingColumns=True)
    daily = both.where("date is not null").groupBy("location", "date").agg(*(F.max(c).alias(c) for c in ("population", *totals)))
    in_time = Window.partitionBy("location").orderBy("date")
    # Each reported day also stands for the days up to the next report.
    until = F.coalesce(F.date_sub(F.lead("date").over(in_time), 1), F.col("date"))
    filled = daily.select(
        "location", "date", until.alias("until"), F.max("population").over(Window.partitionBy("location")).alias("population"),
        *(F.last(c, ignorenulls=True).over(in_time).alias(c) for c in totals))
    news = {f"new_{x}": F.col(f"total_{x}") - F.coalesce(F.lag(f"total_{x}").over(in_time), F.lit(0.0)) for x in ("cases", "deaths")}
    days = filled.withColumns(news).withColumn("day", F.explode(F.sequence("date", "until")))

    def change(x: str):
        """On a day without a report nothing is new, unless there is no total yet."""
        return F.when(F.col("day") == F.col("date"), F.col(f"new_{x}")).otherwise(F.col(f"total_{x}") * 0).alias(f"new_{x}")

    return days.select("location", F.col("day").alias("date"), "population", "total_cases", change("cases"),
                       "total_deaths", change("deaths"), "people_vaccinated")


# Jobs over a data folder -----------------------------------------------------

def sales_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers active in the 30 days up to each day."""
    with Store(spark, work_dir(spark, "sales_active_customers")) as store:
        add_orders(store, read_table(spark, data_dir, "order_header"))
        return active_customers(store)


def sales_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units of each product by month: the latest year with its forecast, and the coming year."""
    tables = read_tables(spark, data_dir, "orderdetail", "order_header", "product")
    return demand_forecast(*tables, work_dir(spark, "sales_demand_forecast"))


def property_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """House prices from year to year, from parcels that were sold again."""
    # One row for each pair of years.
    ratios = [tuple(r) for r in resale_ratios(read_table(spark, data_dir, "property_sales")).collect()]
    return spark.createDataFrame(price_index(ratios), "sale_year int, resales bigint, price_index double")


def series_daily_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both daily series as one gapless table per country and day."""
    return daily_panel(*read_tables(spark, data_dir, "case_series", "vaccination_series"))
