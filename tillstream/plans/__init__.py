"""Jobs: each reads its tables from a folder of Parquet tables and returns its result.

Every job function takes ``(spark, folder)``.  Reference SQL constants next to
a job state the same result in plain SQL over the same tables (registered
as views under their table names); the tests compare the two.
"""
