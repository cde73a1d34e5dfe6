"""stayflow: short-term-rental booking analytics on Apache Spark.

The package turns exported confirmation mail, review notices, calendar
events, iCalendar feed snapshots and stored booking pages into validated,
deduplicated tables and reports. Every operator is a function from
DataFrames to a DataFrame built from Spark's own column expressions, so
Catalyst plans, prunes and distributes the work.
"""

__version__ = "0.1.0"
