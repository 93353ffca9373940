"""tickwise: a Spark-native market-data pipeline for daily stock bars.

The package turns per-ticker daily price files into an audited, cleaned,
labelled and featurised table, explores it, trains and evaluates a random
forest that predicts next-day direction, publishes feature rows as JSON
messages, keeps running per-ticker statistics and scores messages with
Structured Streaming, and summarises the resulting signals as report tables.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark SQL
expressions, so Catalyst plans, prunes and pushes down the whole pipeline.

Layout:

* ``schemas``      declared record types and column lists
* ``session``      session builder and the shared work folder
* ``functions``    column expressions (parsing, ratios, JSON codec)
* ``sources``      file listings, CSV bars, landed tables, message topics
* ``operators``    quality audits, cleaning, features, statistics, scaling,
                   splits, the model, running statistics, reports
* ``streaming``    Structured Streaming jobs over a message topic
* ``plans``        end-to-end jobs over a folder of landed tables
"""

__version__ = "0.1.0"
