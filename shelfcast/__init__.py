"""Retail demand forecasting on Spark.

DataFrame transformations that turn wide-format daily sales, weekly prices and a calendar into
features, Tweedie boosted trees and multi-day forecasts.
"""

import sys

from pyspark import cloudpickle

# Pickle executor-side functions by value, so the package need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
