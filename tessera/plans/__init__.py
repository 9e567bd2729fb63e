"""Named jobs over the landing folder and the master-data tables.

Each job is a function ``job(spark, data_dir) -> DataFrame`` where ``data_dir``
holds one Parquet folder per table (``<data_dir>/<table>.parquet``).
"""
