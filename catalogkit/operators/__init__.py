"""Catalog operators: plain functions from DataFrames to a DataFrame."""

import sys

from pyspark import cloudpickle

# Functions run in tasks are sent with their code, so that workers need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
