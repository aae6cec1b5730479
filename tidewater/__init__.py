"""tidewater: a Spark-native pipeline for streams of JSON customer records.

Raw topic records land in a bronze table, are parsed and validated into a typed
silver table, and feed gold results: the current version of every customer,
profile quality, processing latency, and demographic and geographic counts that
are maintained incrementally as newer versions arrive.  Audit queries check the
stored tables.  Everything is expressed with DataFrames and Structured Streaming.
"""

__version__ = "0.1.0"
