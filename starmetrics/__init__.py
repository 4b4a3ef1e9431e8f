"""Engagement analytics for star events on Spark.

The package turns landed star-listing pages into per-source raw star tables,
stages and combines them into one event fact, and builds the marts and
dashboard reports that read it: popularity, gap-filled daily series, audience
overlap, per-user activity and cadence, leaderboards and drill-downs, with
data-quality checks gating each refresh.

Every operator is a plain ``DataFrame -> DataFrame`` function, so Catalyst
sees one declarative plan and handles pruning, pushdown and join strategy.
"""

__version__ = "0.1.0"
