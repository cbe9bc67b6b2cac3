"""viewlake: page-view analytics on Spark.

Decodes and validates JSON page-view messages from a partitioned topic, sets
bad messages aside in a dead-letter table, removes replayed and re-sent copies,
routes and batches messages, and keeps mergeable minute and hour rollups of
views, view time, unique users and bounces, with retention and replay-safe
batch and streaming loads. Everything is expressed with DataFrames and
Structured Streaming so that Catalyst plans the work.
"""

__version__ = "0.1.0"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Python tasks (mapInPandas, applyInPandasWithState) carry this package's code
# with them, so executors need no separate install of it.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
