"""Jobs that apply the operators and models to the input tables.

Every job takes a Spark session and the directory of the Parquet tables, and returns a DataFrame. Jobs that write
output also take ``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``. A ``.sql`` file
next to a job defines its expected result in plain single-node SQL.
"""
