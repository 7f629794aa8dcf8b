"""feedlens: cleaning, reporting and streaming ingest for social-post feeds on Spark.

Three feeds describe each post: the pin (the post itself), its geo record (where
and when it was posted) and its user record (who posted it). The feeds arrive as
JSON messages, either landed from a message bus (batch) or read from record
streams (Structured Streaming). One set of column rules cleans both paths, and
the reports run as ordinary DataFrame plans that Catalyst optimises.

Subpackages:

* ``functions``  Column -> Column rules (integer text, timestamps, placeholders, JSON).
* ``operators``  DataFrame -> DataFrame building blocks (weighted joins, top-k, medians).
* ``sources``    Readers and writers (landed topics, CSV, JDBC, record logs, envelopes).
* ``plans``      Cleaners, reports, feed checks and the batch refresh job.
* ``streaming``  Streaming ingest, restart-safe sinks and stateful stream queries.
"""

__version__ = "0.1.0"
