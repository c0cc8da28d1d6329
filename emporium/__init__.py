"""emporium: a Spark-native analytics engine for marketplace order data.

The package ingests the raw marketplace tables, checks and cleans them, builds
order, customer and product feature tables that reconcile to their sources, a
star schema, business reports, and an order event stream with validation,
deduplication and quarantine. Every job is a DataFrame plan; nothing passes
whole through the Spark driver.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
