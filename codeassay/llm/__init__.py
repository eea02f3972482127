"""Prepare text for language-model training: extract, filter, deduplicate, format and tokenise.

Nothing else in the library imports this package. Its operators share these conventions:

- They take and return DataFrames. Documents need ``text``, and ``doc_id`` where rows are compared.
- Other columns pass through, except that an output column overwrites one of the same name.
- Null text is treated as empty, duplicate rows each get a result, and empty input gives no rows.
- Texts are never truncated, regardless of length.
- Intermediate tables are written to ``spark.checkpoint.dir``, so jobs tolerate executor loss.
"""

from codeassay.session import ship_module_to_executors

ship_module_to_executors(__name__)
