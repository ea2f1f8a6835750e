"""Text corpus preparation for language-model training: filtering, deduplication, mixing, packing.

Nothing else in the library depends on this package. See ``corpus`` for how its operators handle
nulls, duplicate rows and extra columns.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so that it need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
