"""Operators that turn a raw text corpus into training data. Nothing else in the library depends on them.

Unless documented otherwise, an operator returns its input rows with its output columns added. An input column
with the same name as an output column is overwritten; all others pass through, regardless of name. Texts are
always processed in full, regardless of length, and IDs are integers.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
