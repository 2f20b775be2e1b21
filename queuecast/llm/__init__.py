"""Operators that prepare a text corpus for training: identify, score, filter, deduplicate, mix and tokenize it.

Unless an operator documents otherwise, words are delimited by space, tab, line feed, vertical tab, form feed and
carriage return. Null text is treated as an empty string. Operators that add columns overwrite columns of the same
name and pass all others through. Empty input always produces an empty DataFrame with the operator's usual schema.
Words, shingles and paragraphs are compared by 64-bit hashes.
"""
