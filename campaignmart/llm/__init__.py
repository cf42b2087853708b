"""Operators that prepare a text corpus for training language models. Nothing else in the library imports them.

The input is *documents*: a DataFrame with an integer `doc_id` and a `text` column. Unless documented otherwise:

- null text is treated as an empty string, and long text is never truncated;
- a smaller `doc_id` means an earlier document, and rows with the same `doc_id` are treated as duplicates;
- extra columns are ignored regardless of name; if passed through, they are overwritten by same-named output columns;
- empty input produces empty output.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors only need numpy and pyarrow installed, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
