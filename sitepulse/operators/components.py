"""Sites connected through shared login users.

Nodes are exact site domains; every site that a user logged in to is linked
to the smallest of them, which keeps the same components and leaves a graph over
sites only. Tables are stored before they are joined, so that adaptive execution
can split a user or a component that holds a large share of the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitepulse.operators.connected import connected_components
from sitepulse.storage import ScratchTables


def site_components(logins: DataFrame) -> DataFrame:
    """``(site_domain, component, component_sites)`` for every site with logins."""
    tables = ScratchTables(logins.sparkSession, "site-components")
    visits = tables.store(logins.select("site_domain", "user_name").distinct())
    users = visits.where(F.col("user_name") != "")
    anchors = tables.store(users.groupBy("user_name").agg(F.min("site_domain").alias("b")))
    # An empty name is no user: its sites are linked with themselves only.
    alone = visits.select(F.col("site_domain").alias("a"), F.col("site_domain").alias("b"))
    edges = users.join(anchors, "user_name").select(F.col("site_domain").alias("a"), "b").union(alone)
    roots = connected_components(edges).select(F.col("node").alias("site_domain"), F.col("root").alias("component"))
    sizes = tables.store(roots.groupBy("component").agg(F.count(F.lit(1)).alias("component_sites")))
    return roots.join(sizes, "component").select("site_domain", "component", "component_sites")
