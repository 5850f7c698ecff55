"""Whole jobs: each reads the raw tables of a data folder and returns a result.

Every function here takes ``(spark, data_dir)``; ``data_dir`` is the folder
holding one Parquet file per raw table.
"""
