"""Preparation of large text corpora for language-model training.

Each module holds one operator with a general interface and the ``run_*`` job
that applies it to the tables of a folder. Python functions of this package run
inside Spark tasks; they are shipped with the tasks, so executors need no copy
of the package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
