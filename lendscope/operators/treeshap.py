"""Exact path-dependent TreeSHAP for Spark's boosted-tree models, run per partition.

The tree ensemble is read from the model's saved node table (node id,
children, split feature and threshold, value and training cover), which is
small and bounded by trees x 2^(depth+1) nodes, and shipped to the tasks with
the function.  Each task explains a batch of rows at once: along any root-to-
leaf path the "zero" fractions (cover shares) are the same for every row and
only the "one" fractions depend on the row, so the recursion of Lundberg et al.
(2020, Algorithm 2) is evaluated with numpy vectors over the batch.

For every row, base_value + sum(attributions) equals the model's margin
(the sum of weighted tree outputs before the logistic link).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession


@dataclass
class Tree:
    left: np.ndarray
    right: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray
    cover: np.ndarray
    weight: float

    def expected_value(self) -> float:
        leaves = self.left < 0
        return float(self.weight * np.sum(self.value[leaves] * self.cover[leaves]) / self.cover[0])

    def predict(self, x: np.ndarray) -> np.ndarray:
        node = np.zeros(x.shape[0], dtype=np.int64)
        for _ in range(64):
            internal = self.left[node] >= 0
            if not internal.any():
                break
            f = self.feature[node]
            go_left = x[np.arange(x.shape[0]), np.maximum(f, 0)] <= self.threshold[node]
            node = np.where(internal, np.where(go_left, self.left[node], self.right[node]), node)
        return self.weight * self.value[node]


def read_trees(spark: SparkSession, model_path: str, weights: list[float]) -> list[Tree]:
    """The trees of a saved Spark tree-ensemble model (``<path>/data``), as arrays indexed by node id."""
    nodes = spark.read.parquet(f"{model_path.rstrip('/')}/data").select(
        "treeID", "nodeData.id", "nodeData.prediction", "nodeData.impurityStats", "nodeData.leftChild",
        "nodeData.rightChild", "nodeData.split.featureIndex", "nodeData.split.leftCategoriesOrThreshold",
    ).toPandas()
    trees = []
    for tree_id, g in nodes.groupby("treeID"):
        size = int(g["id"].max()) + 1
        arr = {k: np.zeros(size, dtype=t) for k, t in
               [("left", np.int64), ("right", np.int64), ("feature", np.int64), ("threshold", float),
                ("value", float), ("cover", float)]}
        ids = g["id"].to_numpy()
        arr["left"][ids] = g["leftChild"].to_numpy()
        arr["right"][ids] = g["rightChild"].to_numpy()
        arr["feature"][ids] = g["featureIndex"].to_numpy()
        arr["threshold"][ids] = [t[0] if len(t) else 0.0 for t in g["leftCategoriesOrThreshold"]]
        arr["value"][ids] = g["prediction"].to_numpy()
        arr["cover"][ids] = [s[0] for s in g["impurityStats"]]
        trees.append(Tree(weight=float(weights[int(tree_id)]), **arr))
    return trees


def _extend(d, z, o, w, pz, po, pi):
    size = len(d)
    d, z = d + [pi], z + [pz]
    o = np.vstack([o, po[None, :]])
    first = np.ones_like(po) if size == 0 else np.zeros_like(po)
    w = np.vstack([w, first[None, :]])
    for i in range(size - 1, -1, -1):
        w[i + 1] += po * w[i] * (i + 1) / (size + 1)
        w[i] = pz * w[i] * (size - i) / (size + 1)
    return d, z, o, w


def _unwound_weights(z, o, w, i):
    """Weights of the path with element ``i`` removed (one row per remaining element)."""
    size = len(z)
    oi, zi = o[i], z[i]
    nz = oi != 0
    safe_o = np.where(nz, oi, 1.0)
    n = w[size - 1].copy()
    out = w[: size - 1].copy()
    for j in range(size - 2, -1, -1):
        t = out[j].copy()
        w_one = n * size / ((j + 1) * safe_o)
        w_zero = out[j] * size / (zi * (size - 1 - j)) if zi != 0 else np.zeros_like(t)
        out[j] = np.where(nz, w_one, w_zero)
        n = np.where(nz, t - out[j] * zi * (size - 1 - j) / size, n)
    return out


def _unwind(d, z, o, w, i):
    neww = _unwound_weights(z, o, w, i)
    return d[:i] + d[i + 1:], z[:i] + z[i + 1:], np.delete(o, i, axis=0), neww


def tree_shap(tree: Tree, x: np.ndarray, phi: np.ndarray) -> None:
    """Add one tree's attributions for the rows of ``x`` to ``phi`` (rows x features)."""
    n = x.shape[0]

    def recurse(node, d, z, o, w, pz, po, pi):
        d, z, o, w = _extend(d, z, o, w, pz, po, pi)
        if tree.left[node] < 0:
            for i in range(1, len(d)):
                total = _unwound_weights(z, o, w, i).sum(axis=0)
                phi[:, d[i]] += tree.weight * total * (o[i] - z[i]) * tree.value[node]
            return
        f = int(tree.feature[node])
        go_left = x[:, f] <= tree.threshold[node]
        iz, io = 1.0, np.ones(n)
        if f in d[1:]:
            k = d.index(f, 1)
            iz, io = z[k], o[k]
            d, z, o, w = _unwind(d, z, o, w, k)
        lc, rc = int(tree.left[node]), int(tree.right[node])
        c = tree.cover[node]
        recurse(lc, d, z, o, w, iz * tree.cover[lc] / c, io * go_left, f)
        recurse(rc, d, z, o, w, iz * tree.cover[rc] / c, io * ~go_left, f)

    recurse(0, [], [], np.zeros((0, n)), np.zeros((0, n)), 1.0, np.ones(n), -1)


def explain_batch(trees: list[Tree], x: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
    """(attributions rows x features, margins, base value) of a batch."""
    phi = np.zeros_like(x, dtype=float)
    margin = np.zeros(x.shape[0])
    for t in trees:
        tree_shap(t, x, phi)
        margin += t.predict(x)
    base = float(sum(t.expected_value() for t in trees))
    return phi, margin, base


def explain(df: DataFrame, trees: list[Tree], key: str, features_col: str, feature_names: list[str]) -> DataFrame:
    """Per row: key, base value, margin and one attribution per feature (in ``feature_names`` order).

    Runs in ``mapInPandas``; each Arrow batch is explained with vectorised
    numpy, and the trees travel with the function.
    """
    import sys

    from pyspark import cloudpickle
    from pyspark.ml.functions import vector_to_array

    # Ship this module's code with the function, so executors need not have
    # the package installed to explain a batch.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    arr = df.select(key, vector_to_array(features_col).alias("_x"))
    names = list(feature_names)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            if b.empty:
                continue
            x = np.vstack(b["_x"].to_numpy()).astype(float)
            phi, margin, base = explain_batch(trees, x)
            out = pd.DataFrame(phi, columns=names)
            out.insert(0, "margin", margin)
            out.insert(0, "base_value", base)
            out.insert(0, key, b[key].to_numpy())
            yield out

    schema = ", ".join([f"{key} string", "base_value double", "margin double",
                        *[f"`{c}` double" for c in names]])
    return arr.mapInPandas(run, schema)
