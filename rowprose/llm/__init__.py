"""Operators that prepare text corpora for training language models.

    toxicity       Kneser-Ney models of toxic and non-toxic text
    simhash        near-duplicate document clustering
    passages       paragraph- and passage-level deduplication
    quality        quality rules with adaptive thresholds per language and source
    language       nearest-centroid language identification
    cross_entropy  similarity to a target corpus
    urls           URL rules, with a character-level model as the fallback for unmatched URLs
    mixing         token budgets across domains, languages and sources
    bpe            byte-level BPE encoding and decoding
    alignment      token alignment between two tokenizers
    neighbours     approximate nearest neighbour search over embeddings
    exact_search   exact top-k search over embeddings
    prefix_trie    common prefixes across conversations

*Documents* are rows with an integer `doc_id` and a `text`. Operators that report on documents return `doc_id` and their
own output columns, one row per input row. Operators that filter or rewrite documents return the input columns. In both
cases, extra input columns have no effect, regardless of their names. `queries` runs the operators on a data directory.
"""
