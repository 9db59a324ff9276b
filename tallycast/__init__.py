"""Revenue analytics and forecasting on Spark: builds reports and 30-day forecasts from invoice files."""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so the package does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
