"""Models fitted to the pickups.

Every fit is a series of Spark aggregations over all rows. NumPy is used only on data of a bounded
size: a few candidates per centre, one Arrow batch, or a group known to be small.
"""

import sys

from pyspark import cloudpickle

# Pickle the functions that run inside tasks by value, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
