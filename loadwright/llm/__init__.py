"""Preparing text corpora for language-model training, as Spark jobs.

Deduplication (repeated passages, near copies), quality rules, benchmark decontamination,
source mixing, WARC archives, chat formatting, license and toxicity scans. Each module is
one operator working on DataFrames; ``queries`` applies them to a folder of tables.

Functions that run in Python workers are shipped by value, so the workers need numpy and
pyarrow but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
