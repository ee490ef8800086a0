"""Preparation of text corpora for language-model training.

Each module holds one operator over plain DataFrames: web archives,
pseudonyms, line and document de-duplication, quality rules, sharding,
benchmark decontamination, tokenizing, likelihood scores, licence scans, trees
of conversation beginnings and texts rearranged for filling in the middle.
"""

import sys

from pyspark import cloudpickle

# Functions of this package travel to the workers whole, so that it need not
# be installed on them.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
