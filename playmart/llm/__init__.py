"""Text preprocessing for language-model training: extraction, filtering, deduplication and packing.

The operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column, and
handle edge cases consistently:

* Null text is treated as an empty string. Texts are never truncated.
* Rows with a null id cannot be referenced, so they are excluded from counts and results.
* Other columns are ignored, regardless of name. Operators that return documents pass those columns
  through unchanged.
* Empty input produces an empty result with the usual schema.

Each operator documents how it handles empty texts, ties and duplicate rows. Nothing else in the
library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so the library does not have to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
