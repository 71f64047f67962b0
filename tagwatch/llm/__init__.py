"""Preparing text corpora for language-model training: cleaning, deduplication,
mixing, formatting, archiving and packing, each as a Spark job over a table of
documents (``doc_id``, ``text``, ``source``, ...)."""
