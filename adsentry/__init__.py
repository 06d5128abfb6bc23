"""adsentry: ad-traffic fraud analytics on Apache Spark.

Works on tables or streams of ad displays and clicks. It counts per-window
address activity, click counts and display-to-click reaction times, raises
alerts on suspicious addresses and users, enriches every event with those
metrics, cleans suspicious traffic out of a capture, and reports click-through
rates, distributions and top offenders.

Layout:

- ``functions``  column expressions (event predicates, CTR, tokenizers, formatting)
- ``sources``    table readers and the wire-format decoder for broker messages
- ``operators``  DataFrame -> DataFrame building blocks (detector, analysis
                 profiles, cleaning, dashboard panels, distributions, text)
- ``sinks``      idempotent table writers (document upserts, alert logs)
- ``streaming``  Structured Streaming jobs (detector, raw indexing, archive,
                 word counts)
- ``plans``      ready-to-run jobs taking ``(spark, data_dir)``
"""

__version__ = "0.1.0"
