"""Text corpus preprocessing for language model training.

Document operators take a DataFrame with an integer `doc_id` and a string `text`. Each docstring
describes how nulls, empty texts, ties and duplicate rows are handled. Three rules apply to all
operators: texts are never truncated, empty input produces empty output, and other columns are
never read, so their names can't collide. When an operator passes other columns through, an
output column overwrites any input column of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
