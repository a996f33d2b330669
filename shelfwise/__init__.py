"""shelfwise: retail sales and inventory warehouse jobs on Spark.

The package loads raw retail tables (sales lines from two channels, weekly
stock-count files, daily customer master copies and lookups), keeps type-2
customer history, and maintains a daily sales fact and a weekly sales and
inventory fact with weeks of supply and a low-stock flag.

Layout:

- ``sources``    reading raw tables, stock-count text files and JDBC sources
- ``functions``  column expressions for measures and row comparison
- ``operators``  reusable DataFrame -> DataFrame steps and table writes
- ``plans``      the jobs: facts, incremental refreshes, customer history,
                 dimensions and reports
- ``streaming``  Structured Streaming variants of the loads
"""

__version__ = "0.1.0"
