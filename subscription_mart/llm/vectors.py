"""Near copies among embedding vectors: exact threshold pairs by dual traversal of cover trees."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from subscription_mart.llm.components import connected_components
from subscription_mart.llm.text import stored

# Different vectors of one label in a block; blocks are compared pair by pair.
BLOCK = 2048
# Radius of the first level.  Unrelated vectors are about 1.4 apart, so larger balls would separate nothing.
TOP_RADIUS = 0.5
_SLACK = 1e-9


@dataclass
class CoverTree:
    """Nested balls over unit vectors.  Each level covers its points within half the radius of the level above.

    ``order`` lists the points so that every node owns a contiguous part,
    from ``first`` to ``last``.  ``reach`` is the true distance from the
    node's centre to its farthest point; it is 0 for single points.
    """

    points: np.ndarray
    order: np.ndarray
    centre: np.ndarray
    reach: np.ndarray
    first: np.ndarray
    last: np.ndarray
    children: list[np.ndarray]

    @classmethod
    def build(cls, points: np.ndarray) -> CoverTree:
        order = np.arange(len(points))
        centre, reach, first, last, children = [0], [2.0], [0], [len(points)], [np.empty(0, dtype=np.int64)]
        open_nodes = [(0, 2 * TOP_RADIUS)]
        while open_nodes:
            node, radius = open_nodes.pop()
            start, stop = first[node], last[node]
            if stop - start == 1:
                continue
            balls: list[tuple[np.ndarray, float]] = []
            while len(balls) < 2:  # halve until the node falls apart
                radius /= 2
                balls, rest = [], order[start:stop]
                while len(rest):
                    distance = _distance(points[rest] @ points[rest[0]])
                    near = distance <= radius if radius > _SLACK else np.arange(len(rest)) == 0
                    near[0] = True
                    balls.append((rest[near], float(distance[near].max()) if near.sum() > 1 else 0.0))
                    rest = rest[~near]
            children[node] = np.arange(len(centre), len(centre) + len(balls))
            for members, farthest in balls:
                open_nodes.append((len(centre), radius))
                order[start:start + len(members)] = members
                centre.append(members[0])
                reach.append(farthest)
                first.append(start)
                start += len(members)
                last.append(start)
                children.append(np.empty(0, dtype=np.int64))
        return cls(points, order, np.array(centre), np.array(reach), np.array(first), np.array(last), children)

    def below(self, node: int) -> np.ndarray:
        return self.children[node] if len(self.children[node]) else np.array([node])

    def single(self, nodes: np.ndarray) -> np.ndarray:
        return self.last[nodes] - self.first[nodes] == 1


def _distance(cosine: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * cosine, 0))


def linked_points(left: CoverTree, right: CoverTree, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """All pairs (point of ``left``, point of ``right``) with at least this cosine.

    A pair of nodes whose balls are farther apart than the threshold is
    dropped with all its points.  If both trees are the same, each pair of
    different points is returned once.
    """
    same, limit = left is right, float(_distance(np.array(cosine)))
    found = []
    open_pairs = [(0, 0)]
    while open_pairs:
        a, b = open_pairs.pop()
        rows, columns = left.below(a), right.below(b)
        similar = left.points[left.centre[rows]] @ right.points[right.centre[columns]].T
        near = _distance(similar) <= left.reach[rows][:, None] + right.reach[columns][None, :] + limit + _SLACK
        if same and a == b:
            near = np.triu(near)
        points = left.single(rows)[:, None] & right.single(columns)[None, :]
        i, j = np.nonzero(near & points & (similar >= cosine))
        i, j = left.centre[rows[i]], right.centre[columns[j]]
        found.append(np.stack([i, j])[:, i != j] if same else np.stack([i, j]))
        i, j = np.nonzero(near & ~points)
        open_pairs += zip(rows[i].tolist(), columns[j].tolist())
    return tuple(np.concatenate(found, axis=1))


def smallest_reachable(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``n`` nodes the smallest node that the links lead to."""
    label = np.arange(n)
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, label[a], low)
        np.minimum.at(new, label[b], low)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def _compare_blocks(cosine: float):
    def compare(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["block", "node"], ignore_index=True)
        points = np.stack(group["unit"])
        sides = [np.flatnonzero(group["block"] == b) for b in sorted(group["block"].unique())]
        if len(sides) == 1 and group["left_block"][0] != group["right_block"][0]:
            a = b = np.empty(0, dtype=np.int64)  # the other block is empty
        else:
            trees = [CoverTree.build(points[side]) for side in sides]
            a, b = linked_points(trees[0], trees[-1], cosine)
            a, b = sides[0][a], sides[-1][b]
        copies, n = group["copies"].to_numpy(), len(group)
        links = np.bincount(a, copies[b], n) + np.bincount(b, copies[a], n)
        root = group["node"].to_numpy()[smallest_reachable(n, a, b)]
        return pd.DataFrame({"node": group["node"], "links": links.astype(np.int64), "root": root})[links > 0]

    return compare


def _unit(vector: Column) -> Column:
    """The vector in double precision scaled to length 1; null if it is null, empty, zero or not finite throughout."""

    def scaled(values) -> np.ndarray | None:
        if values is None or not len(values):
            return None
        x = np.array(values, dtype=np.float64)  # missing components become NaN
        largest = np.abs(x).max()
        if not 0 < largest < np.inf:
            return None
        x /= largest  # keeps squares within range
        return x / np.sqrt(x @ x)

    @F.pandas_udf("array<double>")
    def unit(batch: pd.Series) -> pd.Series:
        return pd.Series([scaled(v) for v in batch], dtype=object)

    return unit(vector)


def near_copies(vectors: DataFrame, vec_id: str = "vec_id", embedding: str = "embedding", label: str = "label",
                cosine: float = 0.98) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row of ``vectors``.

    Two vectors link if they have the same label and at least this cosine,
    in double precision.  ``component_id`` is the smallest id that links lead
    to, and ``kept`` marks the row that bears it.  Rows with a null label, or
    a vector that is null, empty, zero or not finite, link with nothing.
    Vectors of different lengths never link.

    Equal vectors are one node with a count, however many they are.  The
    nodes of a label are dealt into blocks of about ``BLOCK``, and each pair
    of blocks is one task: it never holds more than two blocks, and returns
    one row per linked node, not per link.  Exact search among vectors that
    lie far apart in many dimensions needs all pairs of blocks, so work grows
    with the square of a label's different vectors.
    """
    rows = stored(vectors.select(F.col(vec_id).alias("vec_id"), F.col(label).alias("label"), _unit(F.col(embedding)).alias("unit"))
                  .withColumn("node", F.when(F.col("label").isNotNull() & F.col("unit").isNotNull(),
                                             F.xxhash64("label", "unit"))), "unit-vectors")
    nodes = stored(rows.where("node is not null").groupBy("node", "label").agg(
        F.first("unit").alias("unit"), F.count("*").alias("copies")).withColumn("size", F.size("unit")), "vector-nodes")
    sizes = nodes.groupBy("label", "size").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    dealt = nodes.join(sizes, ["label", "size"]).withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
    pairs = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "label", "size", F.least("block", "other").alias("left_block"), F.greatest("block", "other").alias("right_block"),
        "block", "node", "copies", "unit")
    linked = stored(pairs.groupBy("label", "size", "left_block", "right_block").applyInPandas(
        _compare_blocks(cosine), "node long, links long, root long"), "linked-vectors")
    components = connected_components(linked, "node", "root").withColumnRenamed("component", "group")
    described = (rows.join(nodes.select("node", "copies"), "node", "left")
                 .join(linked.groupBy("node").agg(F.sum("links").alias("links")), "node", "left")
                 .join(components, "node", "left")
                 .withColumn("group", F.coalesce("group", "node")))
    smallest = described.where("group is not null").groupBy("group").agg(F.min("vec_id").alias("smallest"))
    component = F.coalesce("smallest", "vec_id")
    return described.join(smallest, "group", "left").select(
        "vec_id", (F.coalesce("links", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1).alias("n_links"),
        component.alias("component_id"), F.col("vec_id").eqNullSafe(component).alias("kept"))
