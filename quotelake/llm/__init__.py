"""Text corpus preprocessing for language model training.

Operators take *documents*: a DataFrame with an integer `doc_id` and a string `text`. Unless
documented otherwise, they treat null text as empty, never truncate text, return an empty result
for empty input and ignore extra columns. Operators that pass whole rows through preserve extra
columns, overwriting any that share a name with an output column.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
