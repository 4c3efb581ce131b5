"""tablecraft: composable PySpark DataFrame jobs.

Sales analysis, customer segmentation, forum and text statistics, survey
summaries, clustering and regression, skew-resistant joins, file ingestion,
table upkeep and streaming counts, all expressed with the DataFrame / SQL API so
that Catalyst and adaptive execution choose the physical plan.
"""

__version__ = "0.1.0"
