"""Text corpus preparation for language model training: filtering, deduplication, mixing, tokenization.

Nothing else in Twofold depends on this package. Each operator has its own module, whose
docstring explains the algorithm; :mod:`twofold.llm.queries` applies them to a directory of tables.
"""

import sys

from pyspark import cloudpickle

# Serialize task code with each job, so executors need dependencies such as NumPy and PyArrow, but not Twofold.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
