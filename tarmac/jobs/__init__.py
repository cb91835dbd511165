"""Runnable jobs: each takes a session and a data folder and returns a DataFrame.

A data folder holds one Parquet table per name (``flight_records.parquet``,
``weather_payloads.parquet`` and so on). Jobs that must store a table write
it under the session's shared checkpoint folder and return a read of it.
"""
