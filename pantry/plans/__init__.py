"""Whole jobs. Each job function takes (spark, data_dir), reads the catalogue tables
from ``data_dir`` and returns a DataFrame. Jobs that write keep their output in a new
folder under ``spark.checkpoint.dir``."""
