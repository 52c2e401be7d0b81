"""Operators for preparing language-model training text.

Each module holds one operator with its own general interface:

* :mod:`quality`: text quality by votes of labelled neighbours
* :mod:`toxicity`: toxic text by a sparse linear model
* :mod:`privacy`: personal data and the terms that reveal it
* :mod:`repeats`: long word runs that earlier documents already hold
* :mod:`language_model`: log-probability of texts under a small causal model
* :mod:`url_rules`: allow and block rules on hosts and paths
* :mod:`neighbours`: nearest vectors through a tree of clusters
* :mod:`near_duplicates`: groups of near-equal documents
* :mod:`leaks`: passages of test items inside training documents
* :mod:`byte_pairs`: byte-level subword ids and back
* :mod:`spelling`: frequent words one letter apart, with their usual spelling
* :mod:`infill`: examples for filling in the middle of a text
* :mod:`set_join`: groups of documents that share most of their shingles

:mod:`words` holds the shared tokenisation of Arrow text columns and
:mod:`jobs` the queries over the document tables.
"""
