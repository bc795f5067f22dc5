"""Gradient-boosted trees that scale to many small models or a few very large ones."""

import sys

from pyspark import cloudpickle

# Pickle this small package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
