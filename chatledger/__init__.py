"""chatledger: customer-courier chat analytics on Spark.

The library reads a broker feed of mixed JSON records (chat messages and order
records), routes them into two typed, append-only tables and summarizes every
order's conversation. Everything is expressed with DataFrame / Spark SQL
operators so that the same code runs on a laptop and on a large cluster.

Sub-packages:

* ``functions``  - column expressions: JSON parsing, absent-key defaults,
  typed conversion, sender roles, time helpers.
* ``sources``    - reading the feed and landed tables, writing tables, views.
* ``operators``  - DataFrame-to-DataFrame jobs: ingest, summary, reports,
  per-order sequences, sketches, graphs, models.
* ``streaming``  - Structured Streaming jobs over the feed.
* ``plans``      - named jobs that take a SparkSession and a data folder.
"""

__all__ = ["schema"]
