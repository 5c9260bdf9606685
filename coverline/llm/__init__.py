"""Text preprocessing for language model training: filter, deduplicate, mix, format and pack.

Unless documented otherwise, an operator returns its input rows with columns added. An added column
overwrites any input column of the same name; all other columns pass through, regardless of name.
Texts of any length are processed without truncation, and empty input produces an empty result.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it ships with tasks and need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
