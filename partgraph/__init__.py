"""partgraph: batch analytics of weighted part-to-part relations on Spark.

Cleans catalogue extracts and part numbers, flags directly related and
bridge-related part pairs as functionally equivalent or not, attaches
manufacturers, expands equivalence groups, counts distinct searchers per
part and rewrites tab-separated text datasets, all as DataFrame plans.
"""

__version__ = "0.1.0"
