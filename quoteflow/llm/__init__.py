"""Text corpus preparation for language model training: filtering, deduplication, mixing, sharding and encoding.

Every operator takes a DataFrame with an integer ``doc_id`` and a ``text`` column. Other columns may have any name.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions and their helpers by value, so this package need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
