"""Operators that prepare a text corpus for training a language model.

They archive pages (``warc``), filter documents (``quality``, ``licences``), deduplicate (``exact_dedup``,
``simhash``, ``substring_dedup``, ``suffix_dedup``), search text (``lexical_search``), mix sources (``mixing``),
tokenize (``bpe``), build shards (``sharding``), and whiten and search embeddings (``whitening``, ``cover_search``).
Nothing else in the library depends on them.
"""
