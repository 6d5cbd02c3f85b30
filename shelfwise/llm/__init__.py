"""Operators that prepare a text corpus for training language models.

This package depends on the rest of shelfwise, but not the reverse.
"""

import sys

from pyspark import cloudpickle

# Serialize this package's code with task closures, so executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
