"""Text preprocessing for language model training: extraction, filtering, deduplication, encoding and storage.

Document operators expect an integer ``doc_id`` and a string ``text`` column. Unless documented otherwise, they
preserve all input rows and columns, and an output column replaces any input column of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it only needs to be installed on the driver.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
