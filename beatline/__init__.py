"""beatline: case-records analytics on Apache Spark.

Raw first-information reports are cleaned, keyed and geo-filled, normalised
into dimensions and facts, aggregated for dashboards, forecast per series,
clustered into spatial hotspots, linked into co-accused networks, scoped to a
role's jurisdiction, quality-checked, and followed live with Structured
Streaming.  Every job is a DataFrame plan that Catalyst optimises; Python runs
only inside Arrow-batched pandas functions where a per-series solver is needed.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]
