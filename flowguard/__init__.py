"""Network-flow warehousing and intrusion detection on Apache Spark."""

import sys

from pyspark import cloudpickle

# Pickle by value so that the NumPy helpers are serialised with the tasks that use them
# and executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
