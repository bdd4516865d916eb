"""tradewind: commerce, retrieval and CRM-signal analytics as Spark jobs.

Operators are plain functions over DataFrames (usable with ``df.transform``);
plans wire them into whole jobs that read a folder of raw tables and write
typed tables, marts, corpora and logs.
"""

__version__ = "0.1.0"
