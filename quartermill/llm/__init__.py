"""Jobs that prepare a text corpus for training language models.

Each module defines one job: a DataFrame transformation, followed by a ready-to-run query or report that
applies it. Nothing else in the library depends on this package.

Aggregates are rebalanced before being joined back to their source rows. This lets adaptive execution split
skewed join keys, which it cannot do when one side comes directly from an aggregation.
"""

import sys

from pyspark import cloudpickle

# Pickle these modules' functions by value so the package need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
