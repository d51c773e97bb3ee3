"""Training-data operators over document, page and embedding tables.

Each module holds one operator with a general interface (DataFrames and
parameters in, DataFrames out); ``jobs`` applies them to a folder of tables.
Nothing else in the library imports this subpackage.

Python that runs inside Spark tasks is shipped by value, so executors need
pyarrow and numpy but no copy of this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
