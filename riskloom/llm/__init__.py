"""Operators for preparing language model training data from a text corpus.

All operators follow these conventions; operator-specific behavior is described in each docstring.

- Null text is treated as an empty string, and text is never truncated.
- Ids are only row labels. Rows with null or duplicate ids, and duplicate rows, are processed normally.
- An empty input produces an empty result with the usual schema.
- Input columns that an operator does not read and that are not listed in ``keep`` are ignored, regardless
  of name. An output column replaces a passthrough column of the same name.
- Token ids are serialized as binary values of little-endian unsigned 32-bit integers.
"""
