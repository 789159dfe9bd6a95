"""Jobs: read the catalog's tables from a folder, run an operator, and return or write the result.

Each job function takes a SparkSession and the folder holding the tables
(`<root>/<table>.parquet`).  Parameters have the defaults a scheduled run uses.
"""
