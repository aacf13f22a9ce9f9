"""Operators that prepare a text corpus for training language models.

Every text operator takes a DataFrame with ``doc_id`` and ``text`` columns and reads it through
``corpus.prepare_texts``, so edge cases are handled consistently:

* Null text is treated as an empty string, and invalid UTF-8 bytes are replaced with U+FFFD.
* Rows with a null id cannot be referenced and are dropped.
* Rows are deduplicated by id, keeping the maximum text value.
* Other columns are ignored, regardless of their names.
* Empty input produces an empty result with the usual schema.
* Texts are read in full. Task memory scales with the longest document, not the corpus size.

Embedding operators apply similar rules through ``vectors.to_fixed_point_vectors``.
"""
