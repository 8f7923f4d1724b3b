"""roadlens: road-crash analytics on Spark.

Turns a raw crash feed into a star schema (calendar, roadway, crash fact),
builds time and contributing-factor marts in batch or as a stream, gates
every load on data-quality rules evaluated in Spark, and answers trend,
severity, ranking and significance questions as composable DataFrame
functions.

Layout:

* ``roadlens.functions`` - Column-level helpers (parsing, rounding, shares, t-test p-values).
* ``roadlens.sources``   - declared schemas, readers and writers (Parquet, CSV, JDBC, versioned tables).
* ``roadlens.operators`` - reusable DataFrame operators (ranking, top-k, ids, quality rules, Welch test).
* ``roadlens.plans``     - the crash domain: star schema, marts, analytics, pipelines.
* ``roadlens.streaming`` - Structured Streaming jobs that keep marts current.
* ``roadlens.jobs``      - ready-to-run jobs taking ``(spark, data_dir)``.
"""

__version__ = "0.1.0"
