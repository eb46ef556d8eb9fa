"""Game-telemetry analytics on Spark.

The package cleans the raw game event log (app launches, matches and in-app
purchases, one JSON message each) and computes the daily and per-minute player
and revenue metrics over it, in batch and as Structured Streaming jobs.

Layout:

* ``functions`` - column expressions: JSON field decoding, time and window
  arithmetic, the country-code mapping.
* ``operators`` - ``DataFrame -> DataFrame`` building blocks: decoding,
  quarantine, cleaning, contract validation, metrics, as-of attribution.
* ``sources`` - readers and writers for the raw log, the player export and
  the lookup tables, plus the shared work folder.
* ``plans`` - whole batch jobs and the named queries that run them over a
  folder of tables.
* ``streaming`` - the continuous cleaner, the per-minute KPI streams and the
  streaming tables kept current from the log.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
