"""Operators that prepare text for training language models.

    arrays            whole Arrow batches of text as byte arrays: words, hashes, windows
    chat              event-sourced chat logs rendered into training text with a loss mask
    bpe               byte-level BPE encoding and decoding in DuckDB, one table per partition
    quality           a byte-level convolutional quality classifier
    decontamination   benchmark passages in documents, found with spaced seeds
    substring_dedup   repeated word passages by relative Lempel-Ziv factors
    near_dedup        near copies by a chosen-path similarity join
    suffix_dedup      repeated byte strings by suffix arrays
    token_shards      token sequences in a keyed training order, as fixed-stride files
    toxicity          a sparse FTRL-proximal toxicity model
    fingerprints      order-sensitive MinHash fingerprints
    line_dedup        repeated lines by sorted hashes, as bitmaps over each document's lines
    hard_negatives    near vectors of another label, found between angular bounds
    token_alignment   tokens of two tokenizers matched by the bytes that they cover

Each module works on any DataFrame with an id column and a text column.
"""
