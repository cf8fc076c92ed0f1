"""Group accounts connected by suspicious payments into fraud rings, so each ring can be handled as one case."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysieve.operators.graphs import connected_components
from paysieve.operators.skew import HotKeys, salted_join
from paysieve.storage import materialize


def find_account_rings(transfers: DataFrame) -> DataFrame:
    """Return each account in ``transfers`` with its ring's ID (the smallest account ID), size and payment count."""
    edges = materialize(
        transfers.select("tx_id", "sender_id", "recipient_id").distinct()
    )
    members = connected_components(edges, "sender_id", "recipient_id").toDF(
        "user_id", "ring_id"
    )
    sent_counts = edges.groupBy(F.col("sender_id").alias("user_id")).agg(
        F.count("*").alias("n_sent")
    )
    ring_stats = (
        members.join(sent_counts, "user_id", "left")
        .groupBy("ring_id")
        .agg(F.count("*").alias("ring_size"), F.sum("n_sent").alias("ring_payments"))
    )
    hot_keys = HotKeys.find(members, "ring_id")
    members_with_stats = salted_join(
        members, ring_stats, ["ring_id"], "inner", hot=hot_keys, spread_by=["user_id"]
    )
    return members_with_stats.select("user_id", "ring_id", "ring_size", "ring_payments")
