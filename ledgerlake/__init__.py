"""ledgerlake: multi-tenant finance and business analytics on Apache Spark.

Every report is a ``DataFrame -> DataFrame`` function that answers for all
tenants at once.  ``ledgerlake.plans`` wires those functions to tables stored
as Parquet, ``ledgerlake.streaming`` runs the live and landing jobs as
Structured Streaming queries.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]
