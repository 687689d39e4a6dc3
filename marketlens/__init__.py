"""marketlens: marketplace seller analytics on Spark.

Ingests advertising and settlement report lines, resolves SKUs and free-text
campaign names to product models, splits campaign measures across products,
allocates account-level fees by sales, and produces advertising KPIs,
settlement summaries and data-quality audits. Every operator is a
DataFrame -> DataFrame (or Column -> Column) function, so jobs compose with
``DataFrame.transform`` and Catalyst sees one plan end to end.
"""

__all__ = ["schemas"]
