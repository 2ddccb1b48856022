"""Operators that turn raw pages and documents into training data for language models."""

import sys

from pyspark import cloudpickle

# Pickle task functions by value, so executors need dependencies such as NumPy but not this package itself.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
