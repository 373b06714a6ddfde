"""Whole jobs and datasets built from the operators.

Functions here take a Spark session and the folder holding the input
tables (``<name>.parquet``) and return a DataFrame; jobs that store tables
also take a ``TableStore`` or target paths.
"""
