"""Ready-to-run jobs: each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` is a folder of Parquet tables named ``activity_log.parquet``,
``log_lines.parquet``, ``model_runs.parquet``, ``model_scores.parquet`` and
``importance_scores.parquet``. Jobs read only the columns and rows they use;
Catalyst pushes the filters and the column list into the Parquet scan.
"""
