"""basketry: grocery basket analytics and reorder prediction on Apache Spark.

The package turns raw order histories into typed tables, profiles them,
derives user, product and user-product features, builds labelled training
sets, trains MLlib classifiers and scores a stream of incoming orders into a
store of each customer's latest predictions.  Every step is a DataFrame,
MLlib or Structured Streaming plan; nothing is collected to the driver.

Layout:
    sources    reading and writing tables, datasets and the order topic
    functions  column expressions (key hashing, id parsing, event codecs)
    operators  DataFrame -> DataFrame building blocks (features, joins, ML)
    plans      end-to-end jobs that take a session and a data folder
    streaming  micro-batch scoring, the prediction store and lookups
"""

__version__ = "0.1.0"
