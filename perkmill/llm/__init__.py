"""Operators that turn a web corpus into training data for language models.

They build on the package's shared helpers. Nothing outside this subpackage imports them.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
