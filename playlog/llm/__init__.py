"""Prepare text corpora for training language models.

Operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. Those that
add columns overwrite any existing column with the same name and leave all others unchanged.

=================  ===========================================================================
``bpe``            BPE encoding and decoding between text and token IDs
``token_counts``   token counting without producing token IDs
``fingerprints``   compact MinHash fingerprints and similarity estimation
``licences``       known licence texts and notices
``line_dedup``     incremental, reversible line deduplication across documents
``language``       language identification
``simhash``        near-duplicate clustering
``quality``        model-based quality scoring
``packing``        sequence packing with a fixed mixture of sources
``search``         exact maximum inner product search
``queries``        entry points that apply each operator to a directory of tables
=================  ===========================================================================

Nothing else in playlog imports this package.
"""
