"""Runnable jobs: each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` is the folder holding the input tables as ``NAME.parquet``.
Jobs that store a table write it under the session's warehouse folder and
return the stored rows read back.
"""
