"""stumpline: a Spark-native warehouse for ball-by-ball cricket match records.

Match documents (one JSON object per match) land in a folder.  The jobs in
this package load them into a raw document table, flatten them into staging
tables, keep a warehouse of teams, players, matches and deliveries with stable
surrogate keys (as one batch rebuild or as repeatable incremental loads, also
from a stream), and compute player statistics, tournament leaderboards,
phase-of-play rates and data-quality reports.  Everything is expressed with
DataFrames, Spark SQL and Structured Streaming.
"""

__version__ = "0.1.0"
