"""Isolation forest (Liu, Ting and Zhou, ICDM 2008) fitted and applied with Spark.

Fitting counts the rows of each combination of feature values and draws a pool from
the counts; how many copies of a value reach the pool, and each tree's candidates,
follows from its count and a seeded hash, so the forest depends only on the data and
the seed, never on the partitioning.  Each tree is grown from at most
``max_samples`` rows in ``applyInPandas`` (one small group per tree).  The
model is a table of at most ``n_trees * (2 ** (depth + 1) - 1)`` nodes; it is
broadcast and every row is scored in Arrow batches by a pandas UDF.  Rows
scoring strictly above the exact ``1 - contamination`` percentile of all
scores are anomalies (-1), the rest inliers (1).  The percentile is the
nearest-rank one, so at most a ``contamination`` share is ever flagged; ties
at the cut can only lower the share.
"""

from __future__ import annotations

import math
import sys
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ordercraft.operators.quantiles import nearest_rank_percentile, stats_columns
from ordercraft.schema import FEATURES
from ordercraft.sources.scratch import run_folder

# The tree-growing and scoring functions run in executor Python workers; they
# travel by value, so executors need no copy of this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

EULER_GAMMA = 0.5772156649015329
NODE_SCHEMA = (
    "tree int, node int, depth int, feature int, threshold double, "
    "left_child int, right_child int, size int"
)
_HASH_SPACE = float(1 << 53)


def average_path_length(n: np.ndarray | float) -> np.ndarray:
    """c(n): mean path length of an unsuccessful search in a binary search tree of n keys."""
    n = np.asarray(n, dtype=float)
    out = np.zeros_like(n)
    big = n > 2
    out[n == 2] = 1.0
    m = n[big]
    out[big] = 2.0 * (np.log(m - 1.0) + EULER_GAMMA) - 2.0 * (m - 1.0) / m
    return out


def _uniform_hash(*cols: Column) -> Column:
    """A value in [0, 1) fixed by the column values; xxhash64 spreads it evenly."""
    return F.pmod(F.xxhash64(*cols), F.lit(1 << 53)).cast("double") / F.lit(_HASH_SPACE)


def _grow_tree(rows: np.ndarray, rng: np.random.Generator, depth_limit: int):
    """Nodes of one isolation tree as tuples (node, depth, feature, threshold, left, right, size)."""
    nodes = []
    stack = [(0, rows, 0)]
    nodes.append(None)
    while stack:
        node_id, data, depth = stack.pop()
        size = len(data)
        lo = data.min(axis=0) if size else np.zeros(rows.shape[1])
        hi = data.max(axis=0) if size else np.zeros(rows.shape[1])
        candidates = np.flatnonzero(hi > lo)
        if depth >= depth_limit or size <= 1 or candidates.size == 0:
            nodes[node_id] = (node_id, depth, -1, 0.0, -1, -1, size)
            continue
        feature = int(rng.choice(candidates))
        u = rng.random()
        while u == 0.0:
            u = rng.random()
        threshold = float(lo[feature] + (hi[feature] - lo[feature]) * u)
        if threshold <= lo[feature]:
            threshold = float(np.nextafter(lo[feature], hi[feature]))
        go_left = data[:, feature] < threshold
        left_id, right_id = len(nodes), len(nodes) + 1
        nodes.extend([None, None])
        nodes[node_id] = (node_id, depth, feature, threshold, left_id, right_id, size)
        stack.append((right_id, data[~go_left], depth + 1))
        stack.append((left_id, data[go_left], depth + 1))
    return nodes


def _drawn(rows: DataFrame, share: float, seed: Column, xcols: list[str]) -> DataFrame:
    """About ``share`` of all copies: each row keeps its share, rounded up or down by a seeded hash."""
    if share >= 1.0:
        return rows
    wanted = F.col("copies") * F.lit(share)
    kept = F.floor(wanted) + (_uniform_hash(seed, *map(F.col, xcols)) < wanted - F.floor(wanted)).cast("long")
    return rows.withColumn("copies", kept).where("copies > 0")


@dataclass
class IsolationForestModel:
    """A fitted forest: its node table plus what scoring needs."""

    features: tuple[str, ...]
    sample_size: int
    n_trees: int
    nodes: pd.DataFrame = field(repr=False)

    def nodes_frame(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(self.nodes, NODE_SCHEMA)

    def _arrays(self) -> dict:
        nodes = self.nodes.sort_values(["tree", "node"]).reset_index(drop=True)
        sizes = nodes.groupby("tree").size()
        base = dict(zip(sizes.index, sizes.cumsum().shift(fill_value=0)))
        start = nodes["tree"].map(base).to_numpy()
        feature = nodes["feature"].to_numpy()
        leaf = feature < 0
        left = np.where(leaf, np.arange(len(nodes)), nodes["left_child"].to_numpy() + start)
        right = np.where(leaf, np.arange(len(nodes)), nodes["right_child"].to_numpy() + start)
        path = nodes["depth"].to_numpy() + average_path_length(nodes["size"].to_numpy())
        roots = np.array(sorted(base.values()), dtype=np.int64)
        return {
            "feature": np.where(leaf, 0, feature).astype(np.int64),
            "threshold": nodes["threshold"].to_numpy(),
            "left": left.astype(np.int64),
            "right": right.astype(np.int64),
            "leaf": leaf,
            "path": np.where(leaf, path, 0.0),
            "roots": roots,
            "steps": int(nodes["depth"].max()) + 1 if len(nodes) else 0,
            "norm": float(average_path_length(self.sample_size)),
        }

    def score_column(self, spark: SparkSession) -> Column:
        """Anomaly score 2 ** (-mean path length / c(sample size)) of the feature columns."""
        shared = spark.sparkContext.broadcast(self._arrays())

        @F.pandas_udf("double")
        def isolation_score(*cols: pd.Series) -> pd.Series:
            model = shared.value
            x = np.column_stack([c.to_numpy(dtype=float) for c in cols])
            flat = x.ravel()
            row_base = (np.arange(len(x)) * x.shape[1])[:, None]
            idx = np.broadcast_to(model["roots"], (len(x), len(model["roots"]))).copy()
            # A leaf's children are the leaf itself, so rows that reached a
            # leaf stay there while the others descend one level per step.
            for _ in range(model["steps"]):
                value = np.take(flat, row_base + np.take(model["feature"], idx))
                go_left = value < np.take(model["threshold"], idx)
                idx = np.where(go_left, np.take(model["left"], idx), np.take(model["right"], idx))
            mean_path = np.take(model["path"], idx).mean(axis=1)
            norm = model["norm"] if model["norm"] > 0 else 1.0
            return pd.Series(np.power(2.0, -mean_path / norm))

        return isolation_score(*[F.col(f).cast("double") for f in self.features])

    def score(self, df: DataFrame, name: str = "anomaly_score") -> DataFrame:
        return df.withColumn(name, self.score_column(df.sparkSession))


@dataclass(frozen=True)
class IsolationForest:
    """Estimator settings; the defaults are the paper's (100 trees of 256 rows)."""

    features: tuple[str, ...] = FEATURES
    n_trees: int = 100
    max_samples: int = 256
    contamination: float = 0.05
    seed: int = 42
    pool_factor: int = 2
    candidate_factor: float = 4.0

    def fit(self, complete: DataFrame) -> IsolationForestModel:
        """Grow the forest from rows whose features are all present."""
        spark = complete.sparkSession
        xcols = [f"x{i}" for i in range(len(self.features))]
        # Equal rows are drawn together as a number of copies, so a value that a third
        # of all rows share is one row here and still has its share of every sample.
        x = complete.groupBy(*[F.col(f).cast("double").alias(c) for f, c in zip(self.features, xcols)]).agg(
            F.count("*").alias("copies")
        )
        n = complete.count()
        psi = min(self.max_samples, n)
        if psi == 0:
            return IsolationForestModel(self.features, 0, self.n_trees, pd.DataFrame(columns=NODE_SCHEMA_COLUMNS))
        pool_size = min(n, self.pool_factor * self.n_trees * psi)
        pool = _drawn(x, pool_size / n, F.lit(self.seed), xcols)
        depth_limit = max(0, math.ceil(math.log2(psi))) if psi > 1 else 0
        # A tree takes psi rows of a few times as many candidates from the pool.  If any
        # tree gets fewer than psi (the root size says so), all grow from the whole pool.
        share = min(1.0, self.candidate_factor * psi / pool_size)
        table = self._grow(pool, xcols, psi, depth_limit, share)
        roots = table[table["node"] == 0]
        if share < 1.0 and (len(roots) < self.n_trees or (roots["size"] < psi).any()):
            table = self._grow(pool, xcols, psi, depth_limit, 1.0)
        return IsolationForestModel(self.features, psi, self.n_trees, table)

    def _grow(self, pool: DataFrame, xcols: list[str], psi: int, depth_limit: int, share: float) -> pd.DataFrame:
        trees = pool.select("*", F.explode(F.sequence(F.lit(0), F.lit(self.n_trees - 1))).alias("tree"))
        trees = _drawn(trees, share, F.hash(F.lit(self.seed), F.col("tree")), xcols)
        seed = self.seed

        def grow(pdf: pd.DataFrame) -> pd.DataFrame:
            tree = int(pdf["tree"].iloc[0])
            pdf = pdf.sort_values(xcols)
            rng = np.random.default_rng([seed, tree])
            data = np.repeat(pdf[xcols].to_numpy(dtype=float), pdf["copies"], axis=0)
            nodes = _grow_tree(data[rng.permutation(len(data))[:psi]], rng, depth_limit)
            out = pd.DataFrame(nodes, columns=NODE_SCHEMA_COLUMNS[1:])
            out.insert(0, "tree", tree)
            return out

        nodes = trees.groupBy("tree").applyInPandas(grow, NODE_SCHEMA)
        # Bounded by n_trees * (2 ** (depth_limit + 1) - 1) rows, whatever the data size.
        return nodes.toPandas()

    def label(
        self,
        complete: DataFrame,
        model: IsolationForestModel | None = None,
        name: str = "anomaly",
        staging: str | None = None,
    ) -> DataFrame:
        """``complete`` with ``name`` = -1 for anomalies and 1 for the rest.

        Rows are scored once and written with their score to ``staging`` (by
        default a fresh folder under the checkpoint root); the cut-off passes
        read only the score column of that table, and the labels compare
        against it, so the forest never runs twice over a row.
        """
        model = model or self.fit(complete)
        if model.sample_size == 0:
            return complete.withColumn(name, F.lit(1).cast("int"))
        scored, cut = self.scored(complete, model, staging)
        flag = F.when(F.col("_score") > F.lit(cut), F.lit(-1)).otherwise(F.lit(1)).cast("int")
        return scored.withColumn(name, flag).drop("_score")

    def scored(
        self, complete: DataFrame, model: IsolationForestModel, staging: str | None = None
    ) -> tuple[DataFrame, float]:
        """``complete`` as staged with its ``_score``, and the score above which a row is an anomaly."""
        spark = complete.sparkSession
        staging = staging or run_folder(spark, "isolation-scores")
        score_stats = Observation("isolation_scores")
        scored_rows = complete.withColumn("_score", model.score_column(spark))
        scored_rows.observe(score_stats, *stats_columns("_score")).write.mode("overwrite").parquet(staging)
        scored = spark.read.parquet(staging)
        return scored, nearest_rank_percentile(scored, "_score", 1.0 - self.contamination, stats=score_stats.get)


NODE_SCHEMA_COLUMNS = [part.strip().split(" ")[0] for part in NODE_SCHEMA.split(",")]


def anomaly_count(labelled: DataFrame, name: str = "anomaly") -> DataFrame:
    """Anomalies out of all scored rows."""
    return labelled.agg(
        F.count_if(F.col(name) == -1).alias("anomalies"),
        F.count(F.lit(1)).alias("scored_rows"),
    )


def anomaly_points(labelled: DataFrame, name: str = "anomaly") -> DataFrame:
    """Sales, discount and profit of every scored row, tagged Normal or Anomaly."""
    return labelled.select(
        "sales",
        "discount",
        "profit",
        F.when(F.col(name) == -1, F.lit("Anomaly")).otherwise(F.lit("Normal")).alias("label"),
    )
