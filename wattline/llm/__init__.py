"""Prepare text corpora for language-model training: filter, deduplicate, tokenize, format.

Operators take and return DataFrames. Unless documented otherwise, null text is treated as empty,
texts are processed in full, empty input produces empty output, and columns that an operator
doesn't reference are ignored or passed through. A ``with_*`` operator overwrites input columns
that have the same names as its outputs.
"""
