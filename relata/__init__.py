"""relata: relational cleaning, normalization and reporting jobs on Spark.

The library turns raw tabular data into clean, checked tables and reports:

* ``sources``   - typed loads (CSV by position, Parquet), staged writes and
  repeatable reloads.
* ``functions`` - Column expressions (date standardization, text fields,
  exact money arithmetic, safe percentages).
* ``operators`` - reusable DataFrame steps: audits, constraint checks,
  deduplication, peer fills, running totals.
* ``plans``     - end-to-end jobs built from those steps: normalization of a
  transaction log, cleaning of property sales, exploration of daily series
  and sales reporting.
* ``streaming`` - incremental versions of the series jobs on Structured
  Streaming.

Every job is a lazy DataFrame plan.  ``relata.jobs`` names the jobs that run
over a data folder, and ``python -m relata JOB DATA_DIR`` runs one.
"""

__version__ = "0.1.0"
