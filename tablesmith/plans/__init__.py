"""End-to-end jobs over the working tables.

Every job is a function ``(spark, folder) -> DataFrame`` that reads the
Parquet tables in ``folder`` and composes operators into one Spark plan.
"""
