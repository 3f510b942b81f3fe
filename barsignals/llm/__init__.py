"""Prepare training data from a raw text corpus: extract, score, filter, deduplicate, decontaminate and tokenize.

Operators take a DataFrame with the columns `doc_id` (an integer) and `text`. Unless documented otherwise:

* null text is treated as an empty string, and text is never truncated;
* each input row produces one output row, even if its id is null or duplicated, and empty input produces empty output;
* all other input columns are ignored, regardless of their names.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors only need its dependencies installed, not the package itself.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
