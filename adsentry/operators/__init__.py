"""DataFrame-to-DataFrame building blocks.

- ``detector``       windowed metrics, click matching by arrival, alerts, enrichment
- ``alerts``         alert log lines, alert summaries, removal of flagged traffic
- ``buckets``        time buckets of the offline analysis
- ``profiles``       address and user profiles per bucket, matching by event time
- ``cleaning``       the three-stage traffic cleaner and its report
- ``ctr``            capture summary and click-through rates
- ``distributions``  box-plot statistics, histogram, joint counts, sketches
- ``dashboard``      dashboard filters and panels over enriched documents
- ``dedupe``         replay removal for broker records and documents
- ``lateness``       watermark lateness, lag profile, replay backfill
- ``documents``      index documents (enriched and raw)
- ``wordcount``      word counts and the word-splitting table function
- ``comparison``     detector versus cleaner verdicts
"""
