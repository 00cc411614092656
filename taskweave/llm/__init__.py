"""Operators that prepare a text corpus for training language models.

Each operator is a DataFrame -> DataFrame function in a module of its own:

    ngram_join    documents whose word shingles overlap, with their groups
    byte_bpe      byte-level BPE ids with offsets, and back to bytes
    graph_search  nearest neighbours through a pruned directed graph
    toxicity      a subword-embedding classifier
    url_rules     allow and block rules for URLs and their aliases
    token_files   token ids in ORC files with row indexes and Bloom filters
    packing       documents packed into fixed-length training sequences
    vector_dedup  near-duplicate embeddings through neighbour descent
    repeated_text byte runs that an earlier document already holds
    secrets       credentials in text, without the false findings
    backtrack_bpe byte-level BPE by backtracking over longest matches
    token_alignment  which tokens of two tokenizers cover the same bytes
    spelling      rare spellings grouped under the usual one

`queries` applies them to whole corpus tables.  Nothing outside this package
imports it.
"""
