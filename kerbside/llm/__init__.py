"""Text and embedding preparation for language model training: filtering, deduplication, tokenization and search.

The text operators accept any DataFrame with an integer id and a text column, and handle edge cases consistently:

- Null text is treated as an empty string.
- Rows with a null id are included, and rank after rows with an id.
- Rows with the same id and text are treated as one document and get the same result.
- Other columns pass through unchanged, unless a result column with the same name replaces them.

Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Serialize task code by value, so executors need its dependencies installed but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
