"""Named queries: functions that take a SparkSession and a data directory and return a DataFrame.

Each query runs an operator or job on the datasets in that directory. Job output is written to scratch
space; call the job directly to persist it. Where a query can be expressed in SQL, an adjacent
`<name>.sql` file defines the same result in plain DuckDB SQL.
"""
