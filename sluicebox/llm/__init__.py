"""Text preprocessing for language model training: extract, filter, deduplicate, redact and pack.

Nothing else in the library depends on this package. Its operators share these conventions:

* Null text is treated as an empty string, and text is always processed in full.
* Every input row is processed: duplicate rows yield duplicate results, and empty input yields
  empty output.
* Operators return the input columns listed in ``keep``, followed by their output columns. Other
  columns are ignored regardless of name. An output column replaces a kept column of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
