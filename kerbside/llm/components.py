"""Distributed connected components for graphs that may be too large for a single task.

A link is an edge ``node, parent`` of 64-bit integers with ``parent < node``. The algorithm
alternates two steps: pointer jumping moves each node to its parent's smallest parent, and each task
contracts a bounded bucket of links into star graphs. Neither step changes connectivity or increases
the number of links. At convergence, each component is a single star rooted at its smallest node.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, lit, pmod, xxhash64

from kerbside.operators.skew import skew_aware_join
from kerbside.workspace import materialize

LINK_SCHEMA = "node bigint, parent bigint"

# Approximate maximum number of links per bucket, and minimum number of buckets.
_BUCKET_LINKS = 1 << 20
_MIN_BUCKETS = 64


def build_star_links(left: np.ndarray, right: np.ndarray) -> pa.Table:
    """Reduce the pairs to a minimal edge set linking each node to its component's smallest node."""
    nodes, indices = np.unique(np.concatenate([left, right]), return_inverse=True)
    distinct_pairs = np.unique(indices[: len(left)] * len(nodes) + indices[len(left) :])
    src, dst = np.divmod(distinct_pairs, max(1, len(nodes)))
    root = np.arange(len(nodes))
    while (unmerged := src != dst).any():
        src, dst = src[unmerged], dst[unmerged]
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(next_root := root[root], root):
            root = next_root
        src, dst = root[src], root[dst]
    has_parent = root != np.arange(len(nodes))
    return pa.table({"node": nodes[has_parent], "parent": nodes[root[has_parent]]})


def connected_components(links: DataFrame) -> DataFrame:
    """Return each linked ``node`` with its ``root``, the smallest node in its component."""
    while True:
        links = materialize(links, "links")
        # Each parent also counts as its own parent, so all nodes have one parent only in a star.
        endpoints = links.select(
            explode(array("node", "parent")).alias("node"), "parent"
        )
        converged = F.min("parent") == F.max("parent")
        roots = endpoints.groupBy("node").agg(
            F.min("parent").alias("root"), converged.alias("settled")
        )
        roots = materialize(roots, "roots")
        if roots.filter(~col("settled")).isEmpty():
            return roots.drop("settled")
        parent_roots = roots.filter(~col("settled")).select(
            col("node").alias("parent"), "root"
        )
        joined = skew_aware_join(
            links, parent_roots, "parent", spread_by="node", how="left"
        )
        num_buckets = max(_MIN_BUCKETS, math.ceil(links.count() / _BUCKET_LINKS))
        links = (
            joined.select("node", coalesce("root", "parent").alias("parent"))
            .withColumn("bucket", pmod(xxhash64("node"), lit(num_buckets)))
            .groupBy("bucket")
            .applyInArrow(_contract_bucket, LINK_SCHEMA)
        )


def _contract_bucket(bucket: pa.Table) -> pa.Table:
    return build_star_links(bucket["node"].to_numpy(), bucket["parent"].to_numpy())
