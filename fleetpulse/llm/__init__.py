"""Preparing text corpora for language-model training.

Each module holds one operator as functions from DataFrames to DataFrames; ``queries`` applies
them to the tables of a folder. Python code that runs in tasks is pickled by value, so the
executors need not have this package installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
