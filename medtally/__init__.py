"""medtally: hospital operations reporting and table replication on Spark.

The library computes monthly outpatient, inpatient and laboratory statistics
per facility, keeps a daily snapshot table of them, copies recently entered
rows of catalog-listed tables to several targets (in batch or with Structured
Streaming) and turns scheduler outcomes into run logs.  Every job is a chain of
DataFrame operators that takes an explicit ``as_of`` time instead of reading a
database clock, so any day can be recomputed or backfilled.
"""

__version__ = "0.1.0"
