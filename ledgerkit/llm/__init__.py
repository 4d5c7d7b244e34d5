"""Operators that prepare text corpora for language-model training.

Executors need not have this package installed: the code that runs inside
tasks travels with them.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
