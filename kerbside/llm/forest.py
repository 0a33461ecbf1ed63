"""A binary random forest classifier evaluated as a Spark SQL expression."""

import json
import re
from collections.abc import Callable
from typing import NamedTuple

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_NODES_SCHEMA = (
    "array<struct<feature: int, threshold: double, low: int, high: int, vote: double>>"
)


class Forest(NamedTuple):
    """Decision trees stored as one flat, JSON-serialisable list of ``nodes``.

    A row goes to child ``low`` if its ``feature`` is at most the ``threshold``, else to ``high``.
    A leaf points to itself and stores its prediction in ``vote``.
    """

    roots: list[int]
    nodes: list[dict]
    depth: int

    def share_of_votes(self, features: Column) -> Column:
        """Return the fraction of trees that predict class 1 for a feature array."""
        return with_constant(
            self.nodes, _NODES_SCHEMA, lambda nodes: self._vote(nodes, features)
        )

    def _vote(self, nodes: Column, features: Column) -> Column:
        def descend(node_index: Column, _: Column) -> Column:
            node = nodes[node_index]
            is_low = features[node["feature"]] <= node["threshold"]
            return F.when(is_low, node["low"]).otherwise(node["high"])

        def add_vote(votes: Column, root: Column) -> Column:
            leaf = F.aggregate(F.array_repeat(F.lit(0), self.depth), root, descend)
            return votes + nodes[leaf]["vote"]

        return F.aggregate(F.lit(self.roots), F.lit(0.0), add_vote) / len(self.roots)


def with_constant(
    value: list, data_type: str, func: Callable[[Column], Column]
) -> Column:
    """Apply ``func`` to a large literal, embedded in the plan once however often it is used."""
    return F.transform(F.array(F.from_json(F.lit(json.dumps(value)), data_type)), func)[
        0
    ]


def fit_forest(examples: DataFrame, trees: int, depth: int, seed: int) -> Forest:
    """Fit a random forest on ``features`` (an array of doubles) and ``label`` (0 or 1).

    With no training examples, the forest predicts 0.5 for every row.
    """
    if examples.isEmpty():
        return Forest([0], [_leaf(0, 0.5)], 0)
    classifier = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=seed)
    model = classifier.fit(
        examples.withColumn("features", array_to_vector(F.col("features")))
    )

    # The debug string lists each tree in preorder, with an "Else" line before each high branch.
    roots, nodes, split_stack = [], [], []
    for line in map(str.strip, model.toDebugString.splitlines()):
        if line.startswith("Tree "):
            roots.append(len(nodes))
        elif split := re.fullmatch(r"If \(feature (\d+) <= (\S+)\)", line):
            split_stack.append({"feature": int(split[1]), "threshold": float(split[2])})
            nodes.append(split_stack[-1])
            split_stack[-1]["low"] = len(nodes)
        elif line.startswith("Else "):
            split_stack.pop()["high"] = len(nodes)
        elif line.startswith("Predict: "):
            nodes.append(_leaf(len(nodes), float(line.removeprefix("Predict: "))))
    if len(nodes) != model.totalNumNodes:
        raise RuntimeError("the fitted forest is described in an unknown layout")
    return Forest(roots, nodes, depth)


def _leaf(node_index: int, vote: float) -> dict:
    return {
        "feature": 0,
        "threshold": 0.0,
        "low": node_index,
        "high": node_index,
        "vote": vote,
    }
