"""pulseboard: real-time shop analytics on Apache Spark.

App logs and the database change feed go in; day-partitioned tables of
daily active users, typed events and masked orders come out, together with
the reports a live dashboard asks for (daily active users, new devices and
order amount by day and hour, today against yesterday, sales search and
breakdowns).

Layout:

* ``sources``   -- readers for the raw tables and streams, and table sinks.
* ``functions`` -- column expressions (log parsing, time buckets, masks).
* ``operators`` -- DataFrame -> DataFrame building blocks.
* ``plans``     -- the reports, each a function of (spark, data_dir, ...).
* ``streaming`` -- Structured Streaming jobs that keep the tables current.
"""

__version__ = "0.1.0"
