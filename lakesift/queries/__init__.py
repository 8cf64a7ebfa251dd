"""Predefined queries that run each job against a folder of Parquet tables.

Each query takes a SparkSession and that folder and returns a DataFrame. The tables store a landing folder and a
bucket as rows (``landing_files``, ``landing_lines``, ``lake_files``, ``lake_lines``), the typed feeds
(``weather_readings``, ``crash_incidents``) and job definitions (``mapping_jobs``, ``mapping_entries``). For jobs that
need physical files, the inputs are extracted to scratch storage, where the outputs are also written.

Most queries have a ``.sql`` file of the same name alongside them with an independent DuckDB reference query.
"""
