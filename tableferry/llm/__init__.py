"""Operators that prepare LLM training data. Each module defines one operator, and ``queries`` applies them.

Operators that add columns overwrite any input column of the same name and preserve all others.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
