"""Ready-made jobs over a folder of Parquet tables.

Each function takes a SparkSession and the folder holding the tables
(``documents.parquet``, ``corpus_lines.parquet``, ...) and returns the
job's result as a DataFrame.  Jobs that write folders put them in a fresh
folder under the session's checkpoint folder.  Beside each job, where a SQL
statement can state its result exactly, a constant holds that statement in
DuckDB's dialect; the tests compare the two.
"""
