"""Shared helpers for similarity joins: collapse exact duplicates into one node, and aggregate links per node.

For each linked node, a comparison task emits the number of rows it links to within that task and the
smallest node in its local connected component. That is one row per node, however dense the graph is.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, expr

from citymart.llm.corpus import Columns
from citymart.operators.components import compute_component_labels, find_component_roots
from citymart.operators.skew import salted_lookup_join, with_group_aggregates

LINK_SUMMARY_SCHEMA = "node long, n_links long, root long"


def group_exact_duplicates(df: DataFrame) -> DataFrame:
    """Map each ``id`` to its ``node`` (the smallest id with the same ``fingerprint``) and group size, ``copies``."""
    aggregates = {"node": F.min("id"), "copies": count("*")}
    return with_group_aggregates(
        df.select("id", "fingerprint"), ["fingerprint"], ["id"], aggregates
    ).drop("fingerprint")


def summarize_links(
    nodes: np.ndarray, copies: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> Columns:
    """Return each linked node's link count and root. ``src`` and ``dst`` index ``nodes`` and list each link once."""
    n_links = np.bincount(src, copies[dst], len(nodes)) + np.bincount(
        dst, copies[src], len(nodes)
    )
    is_linked = n_links > 0
    roots = nodes[find_component_roots(src, dst, len(nodes))]
    return {
        "node": nodes[is_linked],
        "n_links": n_links[is_linked].astype(np.int64),
        "root": roots[is_linked],
    }


def with_links_and_components(
    df: DataFrame, members_df: DataFrame, summary_df: DataFrame
) -> DataFrame:
    """Add ``n_links`` and ``component_id`` to ``df``.

    ``members_df`` comes from :func:`group_exact_duplicates`, and ``summary_df`` is the materialized output of
    :func:`summarize_links`.
    """
    components_df = compute_component_labels(
        summary_df.filter("node != root").selectExpr("node AS a", "root AS b")
    )
    by_node_df = (
        summary_df.groupBy("node")
        .agg(F.sum("n_links").alias("elsewhere"))
        .join(components_df, "node", "left")
    )
    by_id_df = salted_lookup_join(members_df, by_node_df, ["node"], ["id"])
    return df.join(by_id_df, "id", "left").select(
        *df.columns,
        expr("coalesce(copies - 1, 0) + coalesce(elsewhere, 0)").alias("n_links"),
        coalesce("component", "node", "id").alias("component_id"),
    )
