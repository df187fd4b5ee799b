"""Spark-native analytics for schedule and budget risk of capital projects.

The package turns pooled ERP extracts (projects, contracts, pay items,
commitments, work postings, pay details, pay estimates and change orders)
into delay and overrun labels, leakage-free setup features, payment burn
series and cumulative spend curves, data-quality profiles, and trained,
evaluated and monitored risk models.

Layout:

* ``sources``   typed table reads, snapshots, exports and merges
* ``functions`` reusable column expressions (bands, keys, tokens, hashes)
* ``operators`` DataFrame -> DataFrame building blocks
* ``plans``     end-to-end jobs of the form ``job(spark, data_dir)``
* ``streaming`` Structured Streaming and incremental batch jobs
"""

__version__ = "0.1.0"
