"""End-to-end jobs. Each ``(spark, tables_dir)`` function reads the named input tables
from a folder of Parquet tables and runs one job with its standard parameters."""
