"""Preparation of text corpora for training language models, one module per operator.

=================  =========================================================
``url_filter``     host and path rules, then a weighted vocabulary of terms
``language``       language of each text, by code length
``warc``           web archives: write, split into members, index, read back
``exact_dedup``    copies that differ at most in letter case
``simhash``        near copies, by 64-bit fingerprints
``repeats``        long passages that occur more than once
``decontaminate``  passages of benchmark items
``quality``        boosted trees over document statistics
``toxicity``       subword embeddings with a linear softmax
``mixing``         target weights over domains, languages and sources
``ranked_search``  the best documents for each item of a query set
``periodic``       stretches that repeat with a short period
``personal_data``  addresses and numbers of persons
=================  =========================================================

Operators take DataFrames and options; each module's ``*_job(spark, base_dir)`` applies its operator to the
tables of one folder.
"""
