"""Operators that prepare a text corpus for language-model training. See README.md in this folder."""

import sys

from pyspark import cloudpickle

# Pickle this subpackage's functions by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
