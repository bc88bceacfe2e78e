"""Connected-car telemetry on Spark: the same DataFrame operators for batch tables and
Structured Streaming.

* ``fleetpulse.sources`` reads and writes topics (Kafka or Parquet stand-ins) and the
  raw text archive.
* ``fleetpulse.operators`` holds DataFrame-to-DataFrame transforms: decoding, driver
  alerts, recommendations, the regional extract, messages, archive, charts, latest state,
  sequences, the regional view and analytics.
* ``fleetpulse.streaming`` holds the streaming jobs and the upserted state tables.
* ``fleetpulse.plans`` has one function per job over a tables folder,
  ``(spark, tables_dir) -> DataFrame``.
* ``python -m fleetpulse`` runs a job or the streaming application from the command line.
"""
