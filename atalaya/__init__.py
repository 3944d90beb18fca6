"""atalaya: batch and streaming analytics for a game catalog and its live feeds, on Spark.

The library ingests four raw feeds (relational game events, forum documents, server
log lines and sensor readings) into date-partitioned datasets, computes catalog KPIs
from a star schema and upserts them into a dated summary, counts recent activity per
game and enriches it with catalog attributes, and checks every dataset for growth,
freshness and missed batch runs.  Everything is expressed with DataFrames, Spark SQL
and Structured Streaming so that Catalyst plans the work and executors do it.
"""

__version__ = "0.1.0"
