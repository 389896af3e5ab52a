"""Operators that prepare a text corpus for training language models.

Operators take DataFrames with ``doc_id`` and ``text`` columns. Unless documented otherwise, other columns pass through,
output columns overwrite input columns of the same name, and empty input produces an empty result.

Each text is a single Spark value, so it must be smaller than 2 GB, and a task holds a few copies of it in memory.
Otherwise, long texts are processed in chunks of a few megabytes. Individual words are never split, and processing one
can take up to 50 times its size in memory.

The package is pickled by value for the Python workers, so it does not need to be installed on the executors.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
