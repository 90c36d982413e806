"""Operators that prepare a text corpus for training a language model.

They take a table with ``doc_id`` and ``text`` and share these rules:

* Null text is treated as empty, and an empty table produces an empty result.
* Texts are processed whole. A task needs memory for one slice of a batch, or for its longest text.
* Row-wise operators return a result for every row, regardless of its id.
* Operators that compare documents identify them by id. They drop rows with a null id and
  deduplicate by id, keeping the row whose text sorts last.
* Extra columns never affect an operator. If passed through, they are overwritten by output columns
  of the same name.
"""

import sys

from pyspark import cloudpickle

# Serialize the code with each task, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
