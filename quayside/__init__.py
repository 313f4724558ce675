"""Spark pipelines for promo campaigns, food-delivery orders and bank transactions.

The package is organised by role:

* ``sources`` read tables, broker messages and key-value documents;
* ``functions`` hold column expressions (keys, JSON tests, checks);
* ``operators`` hold reusable DataFrame operators (latest-per-key, lookups);
* ``plans`` compose the operators into the three job families;
* ``sinks`` write idempotent batch, partitioned and topic outputs;
* ``streaming`` runs the same plans as Structured Streaming queries.
"""

__all__ = ["functions", "operators", "plans", "sinks", "sources", "streaming"]
