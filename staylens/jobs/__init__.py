"""Jobs: read the named tables of a data folder, run a plan, persist where the job asks.

Every job has the signature ``job(spark, data_dir) -> DataFrame``; ``data_dir``
holds one Parquet dataset per table (``<data_dir>/<table>.parquet``).
"""
