"""Operators that turn raw text and web pages into training data for language models.

Each module defines one operator, which takes and returns DataFrames, followed by a job that takes
``(spark, data_dir)`` and applies it to a folder of tables. Nothing else in the library imports
this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need the third-party dependencies but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
