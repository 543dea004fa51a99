"""Operators that prepare a text corpus for training a language model.

The phrase mining, triplet mining and page archiving operators document their own inputs and outputs. All others take
a DataFrame with an integer ``doc_id`` and a string ``text``, and handle edge cases the same way:

- Null text is treated as empty, and invalid UTF-8 bytes are read as U+FFFD.
- Each text is processed in full. A task needs roughly 100 times the text's size in memory.
- Each input row produces one output row. Duplicate rows get identical results, and ``doc_id`` may be null or duplicated.
- Empty input produces an empty result with the usual schema.
- An output column replaces an input column of the same name. Other input columns never affect the result.
"""
