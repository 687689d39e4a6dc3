"""Operators that prepare text corpora for language-model training.

Each module holds one operator as DataFrame -> DataFrame functions plus a
thin job of ``(spark, folder)`` that applies it to a corpus folder. Nothing
else in marketlens imports this subpackage.
"""

import sys

from pyspark import cloudpickle

# Functions that run inside Python workers travel with each task, so the
# executors need numpy and pyarrow but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
