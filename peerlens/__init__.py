"""peerlens: analytics of Internet interconnection registry data on Apache Spark.

Loads paged API records into keyed registry tables with validation, referential
checks and repeatable upserts; cleans and classifies them; builds network,
exchange, market and facility marts; and serves dashboard, top-k, KPI, graph and
data-quality reports, all as DataFrame jobs.
"""

__version__ = "0.1.0"
