"""Preparing text for language-model training.

* ``quality``        scores from preference pairs.
* ``near_dups``      near-duplicate documents by one-permutation MinHash.
* ``decontaminate``  benchmark passages inside documents.
* ``privacy``        personal data and the words that give it away.
* ``packing``        token sequences of a fixed length.
* ``chat``           conversations as training text with a loss mask.
* ``neighbours``     approximate nearest neighbours of vectors.
* ``sharding``       shards that follow a Hilbert curve over metadata.
* ``page_text``      the main text of web pages.
* ``fixity``         damaged records among archive replicas.
* ``queries``        ``(spark, folder)`` entry points over a folder of tables.

Nothing outside this package imports it.
"""
