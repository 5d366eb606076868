"""Operators that prepare a text corpus for training a language model.

Unless documented otherwise, null text is treated as empty, every input row produces a result, and
an output column overwrites an input column of the same name. Other columns pass through unchanged.
"""

import sys

from pyspark import cloudpickle

# Serialize this package's code with each task, so it need not be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
