"""End-to-end jobs over a directory of the shop's Parquet tables.

Every job is a function ``(spark, data_dir) -> DataFrame``. Jobs that write output also take
``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.
"""
