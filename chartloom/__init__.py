"""Music chart analytics on Spark, from search results to snapshots, marts, reports and feeds."""

__version__ = "0.1.0"
