"""marquee: Spark-native analytics for a video-subscription service.

The package is organised by layer:

- ``sources``    reading the raw tables and writing result files and snapshots
- ``functions``  reusable ``Column`` builders (label normalisation, prices, text, vectors, statistics)
- ``operators``  ``DataFrame -> DataFrame`` building blocks (loads, quality rules, windows, search, models)
- ``plans``      the named jobs: each takes ``(spark, base_dir)`` and returns a ``DataFrame``
- ``streaming``  Structured Streaming versions of the ingestion and alerting jobs
"""

__version__ = "0.1.0"
