"""Preparing text corpora for language-model training.

Each module holds one operator on a table of documents (``doc_id``, ``text``, ``source``):

* ``quality``          quality rules combined by weak supervision
* ``simhash``          near-duplicate groups by SimHash fingerprints
* ``line_dedup``       lines repeated across documents
* ``decontamination``  benchmark items found inside documents
* ``toxicity``         toxic text, learned from positive examples and unlabelled text
* ``secrets``          credentials and other random strings
* ``url_filter``       allow and block rules for page addresses
* ``token_counts``     tokens per document under a unigram model
* ``mixing``           source weights by temperature
* ``sharding``         shards of equal bytes
* ``minhash``          fingerprints of texts, and near copies found through them
* ``hard_negatives``   rows of another label that score almost like a positive
* ``manifest``         one root hash for a dataset, and a proof for each row

``queries`` applies them to a folder of tables. The operators read only the columns they are
told to read, so other columns may have any name. A result column replaces an input column of
the same name.
"""

import sys

from pyspark import cloudpickle

# Tasks receive this package's functions themselves, so executors need no copy of it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
