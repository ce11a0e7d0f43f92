"""Jobs of the form ``f(spark, data_dir, **params) -> DataFrame``.

Each job reads the input tables of a data folder (one Parquet file per
table) and composes operators.  Jobs that persist results write to a new
folder under the shared checkpoint root (``spark.checkpoint.dir``) and
return the written table.
"""
