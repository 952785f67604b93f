"""Text corpus preprocessing for language model training.

Each operator is a DataFrame function in its own module, and ``jobs`` applies them to a directory
of tables. Operators that return their input rows preserve all input columns, except that an output
column replaces an input column of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
