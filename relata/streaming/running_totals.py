"""Running vaccination totals per country, kept current as both daily series arrive.

Each micro-batch (both streams unioned, tagged by kind) is processed in
``foreachBatch``:

1. The batch's rows are appended to a row store under
   ``rows/month=<m>/batch=<id>``.  A replayed batch overwrites exactly its own
   folders, so the store never doubles a row.
2. ``m0``, the earliest month the batch touches, bounds what can change: the
   per-day pair totals and running totals of months before ``m0`` stay valid.
3. Only the row-store months that can change are listed and read: the batch's
   own months and the later months that already hold pairs.  There the case
   rows of countries are paired with vaccination rows of the same location and
   date, per-day totals are recomputed, and the running total is the
   carried-in sum of earlier months plus a window over the recomputed days.
4. The recomputed months of the daily-total table and of the result table are
   staged and then replaced by dynamic partition overwrite.

Steady arrivals touch only the current month; a late row rewrites from its
month on, which corrects every later total of its location.  Each step is a
deterministic function of the store, so replaying a batch after a failure
gives the same tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

from relata.functions.numeric import percentage
from relata.schemas import CASE_SERIES, VACCINATION_SERIES
from relata.sources.sinks import write_staged
from relata.streaming.ingest import file_stream

RESULT_COLUMNS = ["continent", "location", "date", "population", "new_vaccinations",
                  "cumsum_peoplevaccinated", "percentage_people_vaccinated"]
RESULT_SCHEMA = T.StructType([
    T.StructField("continent", T.StringType()), T.StructField("location", T.StringType()),
    T.StructField("date", T.TimestampNTZType()), T.StructField("population", T.DoubleType()),
    T.StructField("new_vaccinations", T.DoubleType()),
    T.StructField("cumsum_peoplevaccinated", T.DoubleType()),
    T.StructField("percentage_people_vaccinated", T.DoubleType())])


def _month(c: str = "date"):
    return F.trunc(F.to_date(F.col(c)), "month")


def _read_if_present(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None before its first write."""
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def _replace_months(df: DataFrame, path: str) -> None:
    """Replace only the month partitions present in ``df``."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy("month").parquet(path))


class VaccinationTotals:
    """Incremental version of the running vaccination totals.

    ``state_dir`` holds the row store, the daily totals and the result table
    (``result``); ``checkpoint`` holds the stream progress.  Both must be on
    shared storage on a cluster.
    """

    def __init__(self, spark: SparkSession, state_dir: str, checkpoint: str):
        self.spark = spark
        self.rows_dir = f"{state_dir}/rows"
        self.daily_dir = f"{state_dir}/daily"
        self.result_dir = f"{state_dir}/result"
        self.staging_dir = f"{state_dir}/_staging"
        self.checkpoint = checkpoint

    # Stream definition -------------------------------------------------------

    @staticmethod
    def tagged(cases: DataFrame, vaccinations: DataFrame) -> DataFrame:
        """Both streams in one shape: ``kind`` ('d' or 'v') and the columns the totals use."""
        d = cases.where(F.col("continent").isNotNull()).select(
            F.lit("d").alias("kind"), "continent", "location", "date", "population",
            F.lit(None).cast("double").alias("new_vaccinations"))
        v = vaccinations.select(
            F.lit("v").alias("kind"), F.lit(None).cast("string").alias("continent"), "location",
            "date", F.lit(None).cast("double").alias("population"), "new_vaccinations")
        return d.unionByName(v)

    def start(self, cases_source: str, vaccinations_source: str, available_now: bool = True,
              max_files_per_trigger: int | None = None):
        cases = file_stream(self.spark, cases_source, CASE_SERIES, max_files_per_trigger)
        vacc = file_stream(self.spark, vaccinations_source, VACCINATION_SERIES, max_files_per_trigger)
        writer = (self.tagged(cases, vacc).writeStream.foreachBatch(self.process_batch)
                  .option("checkpointLocation", self.checkpoint))
        if available_now:
            writer = writer.trigger(availableNow=True)
        return writer.start()

    def run_until_caught_up(self, cases_source: str, vaccinations_source: str,
                            max_files_per_trigger: int | None = None) -> DataFrame:
        self.start(cases_source, vaccinations_source, True, max_files_per_trigger).awaitTermination()
        return self.result()

    def result(self) -> DataFrame:
        """The current totals (empty, with the result schema, before any input arrived)."""
        stored = _read_if_present(self.spark, self.result_dir)
        if stored is None:
            return self.spark.createDataFrame([], RESULT_SCHEMA)
        return stored.select(*RESULT_COLUMNS)

    # Micro-batch -------------------------------------------------------------

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = batch.withColumn("month", _month()).withColumn("batch", F.lit(batch_id))
        batch_months = {r["month"] for r in rows.select("month").distinct().collect()}
        if not batch_months:
            return
        m0 = min(batch_months)
        # Month-first layout: a replayed batch replaces exactly its own folders.
        (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("month", "batch").parquet(self.rows_dir))

        previous = _read_if_present(spark, self.daily_dir)
        later_months = set()
        if previous is not None:
            later_months = {r["month"] for r in previous.where(F.col("month") >= F.lit(m0))
                            .select("month").distinct().collect()}
            carried = (previous.where(F.col("month") < F.lit(m0))
                       .groupBy("location").agg(F.sum("step").alias("carried")))
        else:
            carried = spark.createDataFrame([], "location string, carried double")

        # Only the month folders that can change are listed and read.
        months = ",".join(f"month={m.isoformat()}" for m in sorted(batch_months | later_months))
        recent = (spark.read.option("basePath", self.rows_dir)
                  .parquet(f"{self.rows_dir}/{{{months}}}"))
        d = recent.where(F.col("kind") == "d").select("continent", "location", "date", "population", "month")
        v = recent.where(F.col("kind") == "v").select("location", "date", "new_vaccinations")
        pairs = write_staged(d.join(v, ["location", "date"]), self.staging_dir, f"pairs-{batch_id}")
        daily = pairs.groupBy("location", "date", "month").agg(F.sum("new_vaccinations").alias("step"))

        w = (Window.partitionBy("location").orderBy("date")
                   .rowsBetween(Window.unboundedPreceding, Window.currentRow))
        running = (daily.select("location", "date", F.sum("step").over(w).alias("_run"))
                   .join(carried, "location", "left")
                   .select("location", "date",
                           F.when(F.col("_run").isNull() & F.col("carried").isNull(), F.lit(None))
                            .otherwise(F.coalesce("_run", F.lit(0.0)) + F.coalesce("carried", F.lit(0.0)))
                            .cast("double").alias("cumsum_peoplevaccinated")))
        result = (pairs.join(running, ["location", "date"])
                  .withColumn("percentage_people_vaccinated",
                              percentage(F.col("cumsum_peoplevaccinated"), F.col("population")))
                  .select(*RESULT_COLUMNS, "month"))

        daily_staged = write_staged(daily, self.staging_dir, f"daily-{batch_id}")
        result_staged = write_staged(result, self.staging_dir, f"result-{batch_id}")
        _replace_months(daily_staged, self.daily_dir)
        _replace_months(result_staged, self.result_dir)
