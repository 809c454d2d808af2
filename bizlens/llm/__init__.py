"""Operators that prepare text corpora for language-model training.

Each module holds one operator, DataFrame in and DataFrame out; ``queries``
applies them with standard settings to the tables below a base folder.

The functions that run inside Spark tasks are sent by value, so executors need
no copy of this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
