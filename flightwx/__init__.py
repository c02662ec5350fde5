"""flightwx: an incremental flight-departure and airport-weather warehouse on Spark.

Raw on-time flight rows and airport weather observations arrive in deliveries.
The library types and validates them, deduplicates and upserts them into keyed
staging tables, turns observations into classified validity intervals per
airport, gives flights durable airport keys and departure timestamps, and joins
every departure to the weather valid at its scheduled time.  Every step is a
DataFrame function built from Spark's own expressions, so Catalyst plans it and
the work is spread over the cluster.

Sub-packages:

* ``functions`` - Column -> Column parsers and classifiers.
* ``sources``   - readers of stored tables and of delivered CSV text.
* ``operators`` - DataFrame -> DataFrame building blocks (validation, delivery
  upserts, validity intervals, interval joins, cursors, table writes).
* ``plans``     - the warehouse jobs and reports built from the operators.
* ``streaming`` - Structured Streaming front ends for the same jobs.
"""

__version__ = "0.1.0"
