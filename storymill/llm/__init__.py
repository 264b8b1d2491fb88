"""Text corpus preprocessing for language model training.

| Module | Purpose |
|---|---|
| ``language`` | Identify languages with Kneser-Ney character models |
| ``quality`` | Apply line-level filters and reject documents with too much text removed |
| ``near_duplicates`` | Cluster near-duplicate texts with HyperMinHash |
| ``embedding_duplicates`` | Cluster near-duplicate embeddings with a robust-pruned graph |
| ``substrings`` | Remove spans that already occur in an earlier document |
| ``scoring`` | Score texts with a gated recurrent language model |
| ``mixing`` | Mix sources to target weights by Sainte-Laguë apportionment |
| ``sharding`` | Shuffle documents into shards with a Feistel permutation |
| ``token_files`` | Store token ids as indexed Parquet lists |
| ``packing`` | Pack tokens into sequences by deficit round-robin |

Documents are rows with a ``doc_id`` (bigint) and a ``text``. Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Serialize this package's code with each task, so executors only need its third-party dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
