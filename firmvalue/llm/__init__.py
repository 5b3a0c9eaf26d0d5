"""Operators that prepare text corpora and embeddings for training language models.

Nothing else in the library depends on this package. Its operators share three conventions:

* They read only the specified columns. Other columns are passed through or ignored regardless of their names, and an
  output column replaces an input column of the same name.
* Empty input produces an empty result with the usual schema.
* Intermediate tables are written to the shared checkpoint directory, so completed steps survive executor loss.
"""

from firmvalue.parallel import register_pickle_by_value

register_pickle_by_value(__name__)
