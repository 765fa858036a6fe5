"""Training-data operators: deduplication, filtering, scoring, counting and packing of text.

Each module holds one operator as functions from DataFrames to DataFrames;
``queries`` applies them to the tables of one folder.  The task-side code of
this package is shipped to the executors by value, so they need numpy and
pyarrow but not this package itself.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
