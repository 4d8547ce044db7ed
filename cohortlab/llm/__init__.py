"""Operators that turn a raw text corpus into training data.

``language``      rank-order language identification.
``quality``       a gradient-boosted quality classifier over document statistics.
``simhash``       near-duplicate clustering.
``substrings``    deduplication of passages that appear in an earlier document.
``licences``      detection of licence notices and their positions.
``fingerprints``  fingerprints that are robust to edits and shifts.
``neighbours``    approximate nearest neighbour search over embeddings.
``mixing``        per-document repeat counts that resample sources to target weights.
``sharding``      balanced shards that co-locate linked documents.
``packing``       bin packing of token chunks into sequences to reduce padding.
``sequences``     conversion of documents to packed sequences of token ids.
``bpe``           byte-level BPE encoding and decoding.
``filter_audit``  what each filter removes under every filter ordering.
``manifest``      a Merkle root of the corpus, and an inclusion proof for each document.
``queries``       jobs that run each operator on the tables in a corpus directory.

Documents are rows with an integer ``doc_id`` and a ``text`` column. Nothing else in the library
imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors only need third-party packages installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
