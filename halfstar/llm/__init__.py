"""Operators that turn a web crawl into training data for language models.

The rest of the library doesn't depend on this package. Its operators take and return DataFrames;
:mod:`halfstar.llm.queries` applies them to the tables in a data folder.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
