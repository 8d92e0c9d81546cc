"""Built-in reports. Each takes a SparkSession and the input table folder and returns a DataFrame.

Reports that write data use a new folder under `spark.checkpoint.dir`. Each module has a companion
`<module>_sql` with equivalent DuckDB queries for the results that can be expressed in SQL.
"""
