"""catalogkit: Spark jobs for product catalogs and their customer reviews.

The library turns raw multi-line product dumps and JSON Lines exports into one
typed, nested catalog DataFrame, searches and profiles it, follows its
similar-product graph, merges change and review feeds into it, and recommends
products to customers.  Every operator is a plain function from DataFrames to a
DataFrame, built from Spark's own functions so that Catalyst plans it and the
work is spread over the cluster.
"""

from catalogkit.schema import CANONICAL_SCHEMA, WIRE_SCHEMA

__all__ = ["CANONICAL_SCHEMA", "WIRE_SCHEMA"]
