"""Text preprocessing operators for language model training. Nothing else in the library depends on them.

This package is pickled by value and shipped with each job, so executors need NumPy, pandas, PyArrow and ``tokenizers``,
but do not need this library installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
