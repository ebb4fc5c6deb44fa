"""Prepare text corpora for language-model training: filter, deduplicate, redact, mix, pack and shard them.

All operators follow these conventions and document any additional ones:

* A corpus has an integer ``doc_id`` column and a ``text`` column. Null text is treated as empty, and null
  ids sort last. Ids need not be unique.
* Texts are processed whole. Task memory scales with the longest text, not with the size of the corpus.
* Operators that add columns overwrite existing columns of the same name and preserve all others.
* Empty input produces an empty result with the usual schema.
* Intermediate tables are written to ``spark.checkpoint.dir``, so they survive executor loss.
"""
