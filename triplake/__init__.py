"""triplake: a Spark-native trip-record lake.

Lands monthly trip files (bronze), cleans and enriches them (silver), rolls them
up into daily demand and revenue metrics (gold), publishes gold as a serving
table, and answers the demand, revenue and promotion questions built on top.

Every transformation is a plain ``DataFrame -> DataFrame`` function so that
Catalyst sees one declarative plan: filters and column pruning reach the Parquet
scan, aggregations run partial-then-final, and nothing row-level leaves the JVM.
"""

__version__ = "0.1.0"
