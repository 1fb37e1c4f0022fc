"""Operators that prepare text corpora for training language models.

All operators follow the same conventions. Null text is treated as an empty string. Duplicate rows are preserved, and
empty input produces an empty result with the same schema. Other columns pass through unchanged, except that an output
column overwrites any input column of the same name.
"""
