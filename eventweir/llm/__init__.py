"""Operators that prepare text, web pages and embeddings as training data for language models.

| module | operator |
| --- | --- |
| `language_id` | language identification by nearest TF-IDF centroid |
| `token_counts` | byte-level BPE token counting |
| `bpe` | BPE encoding and decoding |
| `lattice_model` | text likelihood marginalised over all subword segmentations |
| `pii` | pseudonymisation of PII and secrets with keyed surrogates |
| `html_extraction` | main content extraction from web pages using per-host wrapper induction |
| `simhash` | near-duplicate text clustering |
| `embedding_links` | near-duplicate vector clustering |
| `neighbours` | approximate nearest neighbour search |
| `mixing` | source mixing to target weights on a curriculum schedule |

Operators take and return DataFrames; `queries` applies them to the tables in a data directory. When
an operator passes input columns through, any that share a name with an output column are
overwritten. Other extra columns do not affect the operator.
"""
