"""Preparation of text corpora for language-model training: filters, near-duplicate
removal, secret scans, mixing, packing, sharding, vector search and page extraction."""

import sys

from pyspark import cloudpickle

# functions travel to executors by value, so only the Spark driver imports the package
cloudpickle.register_pickle_by_value(sys.modules[__name__])
