"""lodgelens: distributed analytics over hotel reviews on Apache Spark.

The package turns raw review exports (rated, dated, geolocated text) into a
typed table and answers questions about hotels, cities, periods, words, tags,
landmark distances and review sentiment. Every operator is a DataFrame to
DataFrame function built from Spark SQL and MLlib built-ins, so Catalyst plans
and distributes the work.

Layout:

* ``sources``   - readers with declared schemas (raw reviews, monuments,
  scoring requests).
* ``functions`` - column expressions: lenient parsing, address rules, text
  tokens, great-circle distance.
* ``operators`` - DataFrame operators: curation, catalogues, per-hotel and
  per-city aggregates, word and tag statistics, distances, sketches and the
  sentiment model.
* ``plans``     - runnable jobs ``(spark, data_dir) -> DataFrame`` that read the
  tables and compose operators.
* ``streaming`` - Structured Streaming jobs that keep curated data and
  summaries current with exactly-once restarts.
"""

__version__ = "0.1.0"
