"""winback: funnel, intent and cart-recovery analytics on Spark.

The package turns a shop's behaviour log (``user_events``), its shoppers
(``users``), its catalogue (``products``) and its offer ledger
(``sent_offers``) into funnel counts, intent tiers, margin-safe offers,
channel messages, ledger updates and campaign KPIs.

Layout:

* ``sources``   -- declared schemas, typed readers and writers, table store.
* ``functions`` -- column-level helpers (rounding, ratios, text formats).
* ``operators`` -- pure ``DataFrame -> DataFrame`` building blocks.
* ``plans``     -- jobs that read tables from a folder and run operators.
* ``streaming`` -- Structured Streaming versions of the incremental jobs.
"""

from winback.policy import Policy, DEFAULT_POLICY

__all__ = ["Policy", "DEFAULT_POLICY"]
__version__ = "0.1.0"
