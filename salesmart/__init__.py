"""salesmart: an order-to-cash sales mart built on Spark DataFrames.

Raw order, buyer, part, offer and supplier tables are staged, priced with
three-decimal money rounding, shaped into a star schema (dimensions plus an
order fact and a line fact), summarised into monthly and yearly reports, sliced
into business metrics by time grain and dimension, and guarded by data tests, a
schema contract and freshness monitoring.

Every step is a plain function from DataFrames to a DataFrame, so Catalyst sees
the whole plan and picks joins, pushes filters and prunes columns.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
