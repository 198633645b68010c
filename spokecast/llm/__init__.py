"""Text corpus preprocessing for language-model training.

=====================  ============================================================
``repeats``            deduplicate repeated passages with suffix arrays
``jaccard_join``       match and drop near-duplicates with a MinHash LSH forest
``decontamination``    find and remove benchmark passages
``toxicity``           score toxicity categories with a classifier chain
``quality``            score text quality with a byte-level convolutional network
``licences``           detect licence texts and notices by canonical digest
``surrogates``         pseudonymise PII with keyed surrogate values
``mixing``             resample sources to target weights with balanced sampling
``sharding``           split a corpus into shards of near-equal size
``neighbours``         search embeddings with a hierarchical k-means tree
=====================  ============================================================

Documents are a DataFrame with an integer ``doc_id`` and a ``text`` column. Each task processes
text in batches of a few hundred kilobytes; a longer document is processed whole.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
