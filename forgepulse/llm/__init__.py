"""Operators that prepare text corpora for training language models.

Each module holds one operator; they share only ``words`` (vectorised word
hashing), ``byte_bpe`` (token ids) and the rest of the library's helpers.
"""
