"""Operators that turn web pages and raw documents into training data for language models.

Nothing else in the library depends on this package. All operators follow these conventions:

- They read an integer id column and a text column, both with configurable names. Other columns never cause name
  collisions, and functions that filter or rewrite documents pass them through unchanged.
- Null text is treated as empty, invalid UTF-8 bytes are treated as U+FFFD, and text is never truncated.
- Null and duplicate ids are allowed. Empty input produces an empty result with the usual schema.
- Intermediate results are checkpointed to ``spark.checkpoint.dir``, so losing an executor only reruns its tasks.
"""
