"""Operators that turn raw pages and documents into training data for language models.

Nothing else in the library depends on this package. Its operators handle edge cases consistently:

- Null text is treated as an empty string, and text is never truncated.
- Duplicate rows are treated as separate rows and get identical results. Empty input produces empty output.
- An operator that adds columns overwrites existing columns of the same name and preserves all others. An operator
  that returns a new table reads only its documented input columns.
"""

import sys

from pyspark import cloudpickle

# Pickle the package by value to ship its code with each task, so it need not be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
