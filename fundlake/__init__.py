"""fundlake: a Spark-native data lake for listed real-estate funds.

Saved vendor JSON responses, regulator ZIP/CSV filings and exchange fixed-width
quote files are scanned into append-only raw tables, deduplicated and upserted
into canonical tables, turned into per-fund yield, liquidity, risk and
valuation metrics, and published as a versioned serving dataset behind a
quality gate.  Every step is a DataFrame-in, DataFrame-out function so that
Catalyst plans the whole job.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
