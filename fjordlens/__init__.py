"""fjordlens: Nordic equity research on Spark.

The package turns stored market-data API responses (versioned JSON payloads)
into curated panel tables (prices, fundamentals, holdings, labels), builds a
point-in-time monthly feature matrix, trains walk-forward stock-ranking
models with MLlib, reports portfolio returns and costs, and audits the
completeness of what was stored.  Everything is expressed as DataFrame
transformations so Catalyst plans the work and the cluster runs it.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
