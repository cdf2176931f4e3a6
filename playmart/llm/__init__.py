"""Text preprocessing for language-model training: filtering, deduplication, scoring, formatting and packing.

Operators take a DataFrame with `doc_id`, `text` and any additional columns. Unless documented otherwise:

- Null text is treated as empty. Documents are processed whole, so each must fit in a task's memory.
- Row-level operators return every row, including those with a null or duplicate id.
- Operators that compare documents identify them by id; see `corpus.deduplicate_by_id`.
- An output column overwrites any input column with the same name.
- Empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle functions by value so they ship with each task and the package need not be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
