"""Entry points for running each job and report on a folder of tables.

A plan takes a SparkSession and the folder of the input tables, and returns a DataFrame. Plans that
write also take ``out``, which defaults to a new folder under ``spark.checkpoint.dir``. Plans that
post do a dry run against a mock server unless their ``settings`` specify a real one.

``sql/`` contains the equivalent DuckDB query for each plan that can be expressed in SQL.
"""
