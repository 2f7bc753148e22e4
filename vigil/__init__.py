"""vigil: service-health analytics on Spark.

Raw HTTP health checks are cleaned and de-duplicated, rolled up to one KPI row
per service and UTC day, loaded into a small star schema (two dimensions, two
fact tables) with idempotent keyed upserts, and served through a catalogue of
rankings, trends, monthly and per-service reports, status classes and lookups.
Every step is a DataFrame transformation, so the same code runs on a laptop
and on a cluster, in batch or in Structured Streaming.
"""

__version__ = "0.1.0"
