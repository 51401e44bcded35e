"""Corpus preparation for language-model training.

Each module holds one operator that takes and returns DataFrames:

- ``topk_search``      exact best matches by inner product, with MaxScore pruning
- ``decontamination``  documents that repeat benchmark passages word for word
- ``near_duplicates``  groups of documents whose SimHash fingerprints nearly agree
- ``sharding``         shards of near-equal bytes from one histogram sort
- ``toxicity``         a convolutional text classifier for toxic documents
- ``url_filter``       allow or block decisions for URLs, by rules and boosted trees
- ``personal_data``    e-mail, network, card, phone and bank-account spans
- ``mixing``           mixing sources to target weights, block by block
- ``secret_scan``      credentials in texts, and how widely each is copied
- ``manifest``         a Merkle tree of all documents, and its versions for changed ones
- ``whitening``        vectors along their main components, at unit variance
- ``exact_duplicates`` documents with the same text, white space aside
- ``token_counts``     longest-match token counts without building the tokens

``queries`` applies each of them to a folder of tables.
"""
