"""Operators that prepare text corpora for training language models.

- ``quality``, ``toxicity``: classifiers fitted on labelled rows
- ``language_model``: n-gram log-probabilities from a counting Bloom filter
- ``decontamination``: benchmark passages found in documents
- ``substrings``: passages that repeat across documents
- ``simhash``: near-duplicate documents by fingerprint distance
- ``disclosure``: personal data, and terms that give it away
- ``url_templates``: page filter by URL template
- ``packing``: documents packed into fixed-length sequences
- ``top_k``: exact inner-product search
- ``hard_negatives``: rows of other labels that score nearly as high as an anchor's own
- ``whitening``: uncorrelated components of embeddings
- ``fingerprints``: which paragraphs differ between versions of a document

``words``, ``vectors``, ``bloom`` and ``components`` are their shared parts; ``queries``
applies each operator to the tables of a data folder.
"""
