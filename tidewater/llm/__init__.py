"""Operators for preparing text corpora: filtering, de-duplication, mixing, packing, archiving and search."""

import sys

from pyspark import cloudpickle

# Functions that run in Python workers travel with the job, so executors need not have this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
