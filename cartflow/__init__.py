"""cartflow: order analytics for an online store, built on Spark.

The library turns polled shopping carts into enriched order events, lands
the JSON order stream into raw order and order-item tables, models those as
a star schema (staging views, dimensions, a fact and KPI tables) and answers
revenue questions over them.  Every step is a DataFrame transformation, so
the same code runs as a batch job, inside a micro-batch of a streaming
query, and on a cluster of any size.

Layout:

* ``sources``   - table schemas, readers, message files and the warehouse folder
* ``functions`` - column expressions shared by all jobs (money, time, text, JSON checks)
* ``operators`` - DataFrame -> DataFrame steps (enrichment, ingest, models, analyses)
* ``plans``     - multi-step jobs that store tables (mart refresh, merges, end to end)
* ``streaming`` - Structured Streaming jobs
* ``jobs``      - one runnable job per query, taking (spark, data_dir)
"""

__all__ = ["config", "jobs"]
