"""Ready-to-run jobs over a warehouse folder or a folder of Parquet tables.

Every job is a function ``(spark, data_dir) -> DataFrame``. Jobs that write output also take an
``output_dir``; without one they write to a scratch folder that lasts as long as the application.
``data_dir`` is treated as read-only.

Each ``<area>_sql`` module holds DuckDB SQL reference implementations of the ``<area>`` jobs, used by the tests.
"""
