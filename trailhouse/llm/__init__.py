"""Prepare a text corpus for training, from web archives to packed token sequences.

The operators take ``documents`` (``doc_id``, ``text`` and, where needed, ``lang`` or ``source``)
or ``pages`` (``page_id``, ``url``, ``html``). They share these conventions:

- Every row is processed, including duplicate rows and rows with null or non-unique ids. Wherever
  ids are compared, nulls rank last.
- Null text is treated as empty, and texts are never truncated.
- Extra columns are ignored regardless of name. Filter operators pass them through unchanged.
- Empty input produces an empty result with the usual schema.

Decisions are computed on narrow tables of ids, digests and metrics, materialized in the shared
workspace to limit recomputation after an executor failure. Texts are shuffled only to apply those
decisions.
"""
