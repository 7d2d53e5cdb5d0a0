"""Text corpus preparation for LLM training: filtering, deduplication, packing and search.

Spark handles partitioning and shuffles; within each task, numpy processes bounded Arrow batches.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
