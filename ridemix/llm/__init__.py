"""Text corpus preprocessing for language model training.

The operators are ``quality``, ``minhash``, ``repeats``, ``fingerprints``, ``toxicity``, ``pii``,
``secret_scan``, ``mixing``, ``pieces`` and ``warc``. ``queries`` runs each one with its default
parameters on the tables in a data directory. Nothing else in the library depends on them.
"""
