"""Text, conversation and embedding preparation for language model training.

Nothing else in the library imports this subpackage.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that a notebook's executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
