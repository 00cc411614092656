"""Clusters of near copies from banded min-hash signatures, found in one pass over the texts.

A signature holds the least value of a text's shingles under many hash functions.  Two
texts agree in one such value with a probability equal to their similarity, so bands of
ROWS values meet in one of BANDS tables for 99.9 % of the pairs at a similarity of 0.8,
for 14 % at 0.5 and for 0.01 % at 0.2.  That suits uses to which a loose cluster does no
harm; `ngram_join` finds groups exactly.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taskweave.llm.components import connected_components
from taskweave.llm.hashing import mix
from taskweave.llm.stored import stored

BANDS, ROWS = 38, 8
# So many shingles are hashed at once, which bounds the memory for a long text.
AT_ONCE = 4096

_seeds = mix(np.arange(1, 2 * BANDS * ROWS + 1, dtype=np.uint64)).astype(np.uint32).reshape(2, -1, 1)
FACTORS, OFFSETS = _seeds[0] | np.uint32(1), _seeds[1]
ROW_FACTORS = mix(np.arange(1, ROWS + 1, dtype=np.uint64)) | np.uint64(1)


def band_keys(shingles: np.ndarray) -> np.ndarray:
    """One key for each band of a set of 64-bit shingle hashes, which must not be empty."""
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    parts = (values[at : at + AT_ONCE] for at in range(0, len(values), AT_ONCE))
    least = np.minimum.reduce([(part * FACTORS + OFFSETS).min(axis=1) for part in parts])
    bands = (least.reshape(BANDS, ROWS) * ROW_FACTORS).sum(axis=1, dtype=np.uint64)
    return mix(bands + np.arange(BANDS, dtype=np.uint64)).view(np.int64)


def clusters(signed: DataFrame) -> DataFrame:
    """(node, component) for each node of `signed(node, bands)` that shares a band with another node.

    Repeated nodes count once.  In each table all nodes are linked to the smallest one, so a
    large cluster costs no more links than it has nodes.
    """
    keys = signed.where("node is not null").groupBy("node").agg(F.any_value("bands").alias("bands")).select("node", F.explode("bands").alias("key"))
    keys = stored(keys, "bands")
    shared = keys.groupBy("key").agg(F.min("node").alias("low"), F.max("node").alias("high")).where("low < high")
    links = keys.join(shared, "key").where("node <> low").select(F.col("node").alias("a"), F.col("low").alias("b"))
    return connected_components(links.distinct())
