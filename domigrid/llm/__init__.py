"""Operators that prepare text corpora and embeddings for training language models.

Nothing else in the library imports this subpackage. It also requires ``tokenizers``, ``xxhash`` and
``pyahocorasick`` on the executors.

Document operators treat each row as a separate document, even if ids are null or duplicated, and
treat null text as an empty string. Output columns overwrite existing columns of the same name.
"""
