"""End-to-end jobs.  Each public job takes ``(spark, data_dir)``, reads the raw
tables it needs from ``data_dir`` and returns a DataFrame; the DataFrame-level
building blocks they compose are exported alongside."""
