"""runlens: run-log analytics on Spark.

Decode and validate topic records, label them with prioritised rules, store
them as partitioned Parquet, and search, rank, aggregate and maintain the
stored log table, in batch or as streams.  See ``runlens.plans`` for the
named jobs and ``runlens.operators`` for the DataFrame operators they use.
"""

__version__ = "0.1.0"
