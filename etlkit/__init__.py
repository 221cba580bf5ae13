"""etlkit: retail ETL and analytics jobs as PySpark DataFrame functions.

functions  column expressions (money, dates, numbers, text, JSON)
operators  DataFrame operators (word counts, sales, validation, nesting, merges)
sources    readers for files, JDBC and DB-API databases
sinks      catalog tables, catalog management, repeatable writes
plans      jobs over a folder of retail tables
streaming  incremental file-stream jobs
"""

__version__ = "0.1.0"
