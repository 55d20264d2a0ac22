"""What vector search and vector near-duplicates share: usable vectors, their shards and indexes."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, functions as F

from ordercraft.llm.shared import written

#: Vectors per shard at most on average, so that a shard and its index fit in one task.
SHARD_ROWS = 65_536
#: Small tables are still spread over so many shards.
LEAST_SHARDS = 8


def usable_vectors(embeddings: DataFrame) -> DataFrame:
    """(vec_id, vector) of the rows that can be compared.

    Left out are NULL and zero vectors and those with NULL, NaN or infinite components.
    Only vectors of equal length can be compared with each other.
    """
    broken = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return embeddings.select("vec_id", F.col("embedding").alias("vector")).where(
        F.col("embedding").isNotNull() & ~broken & F.exists("embedding", lambda x: x != 0)
    )


def shard_count(rows: int, shard_rows: int = SHARD_ROWS) -> int:
    return max(LEAST_SHARDS, -(-rows // shard_rows))


def matrix(vectors: pd.Series) -> np.ndarray:
    """Vectors as rows of doubles."""
    return np.array(vectors.tolist(), np.float64).reshape(len(vectors), -1)


#: Bytes of an index in one row of its table.
PART_BYTES = 1 << 24


def built_indexes(entries: DataFrame, shards: int, build: Callable[[pd.DataFrame], object]) -> DataFrame:
    """(length, shard, part, index): what ``build`` makes of each shard, made once and written.

    ``entries`` has first and vector.  A shard holds vectors of one length; its index is
    cut into parts so that no row is large.
    """

    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        # a fixed random order, whatever order the rows arrived in
        index = cloudpickle.dumps(build(rows.sort_values("first").sample(frac=1, random_state=1)))
        cuts = range(0, len(index), PART_BYTES)
        return pd.DataFrame({
            "length": len(rows["vector"].iloc[0]), "shard": rows["shard"].iloc[0],
            "part": range(len(cuts)), "index": [index[at:at + PART_BYTES] for at in cuts],
        })

    filed = entries.select("*", F.size("vector").alias("length"), F.pmod(F.xxhash64("first"), F.lit(shards)).cast("int").alias("shard"))
    made = filed.groupBy("length", "shard").applyInPandas(pack, "length int, shard int, part int, index binary")
    return written(made, "indexes")


def asked_of_indexes(
    indexes: DataFrame, queries: DataFrame, shards: int, blocks: int, answer: Callable[[object, pd.DataFrame], pd.DataFrame], schema: str,
) -> DataFrame:
    """``answer`` of every index to every block of the ``queries`` (first, vector) of its length."""
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    block = F.pmod(F.xxhash64("first"), F.lit(blocks)).cast("int")
    asked = queries.select("*", F.size("vector").alias("length"), every(shards).alias("shard"), block.alias("block"))

    def ask(index: pd.DataFrame, wanted: pd.DataFrame) -> pd.DataFrame:
        if not len(index) or not len(wanted):
            return pd.DataFrame({c.split()[0]: [] for c in schema.split(", ")})
        return answer(cloudpickle.loads(b"".join(index.sort_values("part")["index"])), wanted)

    keys = ("length", "shard", "block")
    return (
        indexes.select("*", every(blocks).alias("block")).groupBy(*keys).cogroup(asked.groupBy(*keys))
        .applyInPandas(ask, schema)
    )
