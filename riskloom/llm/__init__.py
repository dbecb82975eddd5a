"""Text preprocessing for language model training: filtering, deduplication, tokenisation, packing and sharding.

Except for the embedding and conversation operators, every operator takes a DataFrame of documents with an integer
``doc_id`` and a string ``text``. These conventions apply unless its docstring says otherwise:

- Null text is treated as empty, and invalid UTF-8 bytes are read as U+FFFD. Texts are always read in full.
- ``doc_id`` may be null or non-unique. Rows with the same id but different text are distinct documents, and rows
  with the same id and text are duplicates of one document.
- Other columns are ignored regardless of their names, and filters pass them through unchanged.
- Tasks process a few megabytes at a time. A longer text is never split, so its size determines task memory usage.
- Empty input produces an empty result with the usual schema.
"""
