"""Operators that prepare text corpora for language-model training.

Each module holds one operator with a general DataFrame interface;
``queries`` applies them to whole tables of a data folder.

Functions of this package that run inside tasks are sent along with the job,
so executors need no copy of it.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
