"""Spark analytics for marketplace order data.

The package turns the cleaned ("silver") order tables -- order headers, customers,
items, payments, products and reviews -- into an order-level sales fact and the
reports built on it (revenue, seasonality, delivery delays, baskets, freight,
price outliers, repeat buyers), data-quality and type-migration checks, and
RFM / K-Means customer segmentation.  Every job is a composition of DataFrame,
SQL and MLlib operations, so it runs unchanged from a laptop to a cluster.

Layout:

* ``sources``    -- declared table schemas, readers and the silver ingest job.
* ``functions``  -- column expressions: exact money sums, rounding, whole days,
  distributed exact quantiles.
* ``operators``  -- reusable building blocks: per-order rollups, join checks,
  column audits, versioned publishing and latest-version-per-key tables.
* ``plans``      -- the marts, reports, quality jobs and customer analytics.
* ``streaming``  -- Structured Streaming jobs that keep tables current.
* ``jobs``       -- one entry point per job, taking (spark, tables_dir).
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
