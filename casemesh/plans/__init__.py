"""End-to-end jobs: the per-feed loads, the reports and the range loads.

Every ``*_job(spark, folder, ...)`` reads the raw tables under ``folder`` and
returns a lazy DataFrame; the pure pipeline functions take the tables as
DataFrames so that they compose and test without files.
"""
