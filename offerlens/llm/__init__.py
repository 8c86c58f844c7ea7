"""Text corpus preprocessing for language model training.

Nothing else in the library imports this package. Its operators share these input rules:

- Operators read only their documented columns, so extra columns never cause name collisions.
- Null text is treated as empty, and text of any length is processed without truncation.
- Rows with a null id are dropped. Rows are deduplicated by id, keeping the greatest text. Only
  the secret scan, which accepts multiple versions of a file, reports on every row.
- Empty input produces an empty result.
"""

from pyspark import cloudpickle

import offerlens

# Pickle task code by value, so executors need the dependencies installed but not this library.
cloudpickle.register_pickle_by_value(offerlens)
