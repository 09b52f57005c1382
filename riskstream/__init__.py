"""riskstream: payment and click risk analytics on Spark.

The package turns landed payment and click messages, a product catalog and a
per-user feature history into fraud alerts, bot windows, data-quality reports,
feature snapshots and scoring decisions.  Every job is a DataFrame function, so
the same logic runs as a batch backfill and inside Structured Streaming.

Layout:

* ``sources``   - readers for the landed tables and message decoding, sinks.
* ``functions`` - column expressions: text cleanup, event time, fraud rules.
* ``operators`` - DataFrame -> DataFrame building blocks (joins, windows, aggregates).
* ``plans``     - named jobs that read a table folder and return a result.
* ``streaming`` - Structured Streaming versions of the continuous jobs.

``python -m riskstream <module>.<job> <table_dir> <output>`` runs one job.
"""

__version__ = "0.1.0"
