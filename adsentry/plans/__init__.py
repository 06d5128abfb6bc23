"""Ready-to-run jobs. Every job takes ``(spark, data_dir)``, reads the stored
tables it needs from ``data_dir`` and returns a DataFrame.

- ``detection``  the detector over a decoded capture, its alerts and outputs
- ``analysis``   offline analysis: buckets, profiles, CTR, distributions and the cleaner
- ``dashboard``  dashboard filters and panels over enriched documents
- ``messages``   broker-record decoding, streaming jobs and word counts
"""
