"""cloudbill: monthly cloud bills for every account at once, on Spark.

The library turns cost-and-usage ledger rows into bills: totals by provider
and service, breakdowns by region, usage pattern and line item, savings
sections, leaders, nested JSON documents and paged text statements.  Every
function takes and returns DataFrames, so Catalyst plans the whole chain and
the work is spread over the cluster by bill key.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
