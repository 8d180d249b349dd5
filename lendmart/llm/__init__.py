"""Text corpus preprocessing for language model training.

The text operators take a DataFrame with ``doc_id`` and ``text`` columns and follow the same rules:

* Null text is treated as empty, and invalid UTF-8 is replaced with U+FFFD. Text is never truncated.
* Every input row yields one output row, including duplicates and rows with a null id.
* Other columns pass through unchanged, unless an output column of the same name overwrites them.
* Empty input produces an empty result with the usual schema.
"""
