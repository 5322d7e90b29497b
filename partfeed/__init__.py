"""partfeed: turn auto-parts catalogues into shopping product feeds with Spark.

The package is a set of lazy ``DataFrame -> DataFrame`` operators
(:mod:`partfeed.operators`), the end-to-end feed pipelines built from them
(:mod:`partfeed.plans`), readers and writers for the delimited files feeds are
exchanged in (:mod:`partfeed.sources`), Structured Streaming jobs for files
arriving in a folder (:mod:`partfeed.streaming`), and ready-to-run jobs over a
folder of tables (:mod:`partfeed.jobs`). The caller owns the Spark session.
"""

__version__ = "0.1.0"
