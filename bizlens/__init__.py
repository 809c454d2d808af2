"""bizlens: Spark jobs for a small business database and its service logs.

The package answers inventory, customer and order questions, masks personal
data, checks data quality, searches the data dictionary and raises alerts from
service logs. Every job is a composition of DataFrame operations so that Spark
plans, partitions and shuffles the work; nothing collects table data to the
driver.

Layout:

* ``sources``   typed readers and writers for tables, dictionary files and JDBC
* ``functions`` column expressions (status aliases, masking, text handling)
* ``operators`` DataFrame-in, DataFrame-out business queries
* ``plans``     runnable jobs that read a table folder and apply operators
* ``streaming`` Structured Streaming versions of the log and status jobs
"""

__version__ = "0.1.0"
