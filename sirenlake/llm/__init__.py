"""Preparing text corpora for training language models.

Operators take a DataFrame with ``doc_id`` and ``text``; some also need ``lang`` or ``source``.
Reporting operators return only their own columns and filtering operators only the input columns,
so extra input columns cannot cause name collisions. An empty input always gives an empty result.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value, so executors only need the third-party libraries installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
