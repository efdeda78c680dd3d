"""Python functions applied to columns: row at a time and vectorised.

Built-in ``length`` is the fast path inside pipelines; these exist to run
user code on Spark.  Both return the number of Unicode code points and
NULL for NULL input.
"""

from __future__ import annotations

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

# Ship this module's functions to Python workers by value, so workers do not
# need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _code_points(s):
    return None if s is None else len(s)


name_length_rows = F.udf(_code_points, IntegerType())


@F.pandas_udf(IntegerType())
def name_length_pandas(names: pd.Series) -> pd.Series:
    return names.str.len().astype("Int32")
