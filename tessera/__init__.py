"""Spark-native batch analytics for three kinds of work.

* Film catalogue analytics: raw text dumps become typed, bucketed Parquet
  tables that answer join, weighted-rating and top-k questions
  (``tessera.plans.catalog``).
* Channel posts: history, metadata and text features feeding a ridge model of
  log views (``tessera.plans.posts``, ``tessera.streaming.posts``).
* Face embeddings: exact and approximate neighbour retrieval, top-n accuracy,
  triplet mining and a learned projection (``tessera.plans.faces``,
  ``tessera.plans.training``, ``tessera.plans.images``).

Every function takes and returns DataFrames; the ``tessera.jobs`` modules bind
them to a folder of Parquet tables as ``(spark, data_dir) -> DataFrame``.
"""

import sys

from pyspark import cloudpickle

__all__ = ["__version__"]
__version__ = "0.1.0"

# Functions that run on executors (pandas kernels, UDFs) are shipped by value,
# so executors need only PySpark, NumPy and pandas, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
