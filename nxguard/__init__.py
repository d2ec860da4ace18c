"""Detect denial-of-service traffic in name-server query logs with Spark.

The package turns raw resolver logs, labelled lab traffic and a live message
topic into per-query features (per-minute domain and client rates, name
shape, a character-bigram name score), flags attacks with a published rule
tree or a trained classifier, and reports how well the flags match labels.

Layout:

* ``functions`` – column expressions (no actions, no shuffles).
* ``sources`` – readers and writers of tables, text files and streams.
* ``operators`` – DataFrame-to-DataFrame building blocks.
* ``plans`` – end-to-end jobs over a data folder, one function per job.
* ``streaming`` – Structured Streaming jobs over the message topic.
"""

__version__ = "0.1.0"
