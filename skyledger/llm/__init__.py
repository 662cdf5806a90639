"""Operators that turn a raw text corpus into training data for language models.

Inputs are document tables with an integer ``doc_id`` and a ``text`` column. Unless documented otherwise, a *word* is a
run of characters other than ASCII whitespace, and an output column replaces an input column of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it ships with the tasks and does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
