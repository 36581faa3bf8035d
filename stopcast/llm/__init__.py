"""Operators that turn a table of documents into training data for language models.

Each module holds one operator with its general interface and a thin query
``(spark, folder) -> DataFrame`` that applies it to ``documents.parquet`` of the
folder. Nothing outside this subpackage depends on it.
"""

import sys

from pyspark.cloudpickle import register_pickle_by_value

# Functions that run in Python workers are sent with the job, so the executors
# need not have this package installed.
register_pickle_by_value(sys.modules[__name__])
