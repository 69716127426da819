"""Runnable jobs: each reads its tables from a folder and returns a DataFrame.

Every job takes ``(spark, base, **parameters)``; ``base`` is the folder that
holds one Parquet dataset per source table. Defaults reproduce the nightly
dashboard settings (as of 2024-06-20, July fiscal start, FY2024).
"""
