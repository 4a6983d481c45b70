"""Prepare a text corpus for training a language model: filter, deduplicate, mask, mix and pack.

The operators take a DataFrame of documents with the columns ``doc_id`` and ``text``. Unless
documented otherwise, each preserves all input rows and columns and adds its own columns. An input
column with the same name as an added one is overwritten, and no other names are reserved. Null
text is treated as empty, and an empty input produces an empty result.
"""

from pyspark import cloudpickle

import gaugeline

# Pickle the package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(gaugeline)
