"""Operators that turn raw web text into training data for language models.

Each module holds one operator that works on DataFrames of any size:

* ``quality_rules``    a cascade of text rules, ordered by what each rejects for its cost
* ``simhash_dedup``    near-duplicate groups by SimHash distance
* ``secret_scan``      secrets in source and configuration text
* ``toxicity``         expected severity of abusive language
* ``html_text``        main text of web pages
* ``sharding``         shards of bounded size by extendible hashing
* ``packing``          fixed-length training sequences with little waste
* ``mixing``           documents drawn to target weights of domains, languages and sources
* ``fingerprints``     bottom-k sketches of documents
* ``passage_dedup``    removal of passages that earlier documents hold already
* ``chat_format``      conversations as token ids with a loss mask
* ``spelling``         groups of words that differ by one character
* ``ranked_search``    the best documents for each of many query texts

``frames`` and ``graph`` hold what several of them share, ``queries`` applies each to
the landed tables.  Intermediate tables are written below the folder that
``spark.checkpoint.dir`` names, so a lost executor costs a retry and not the job.
"""
