"""Detect cliques of near-duplicate documents without pairwise comparisons.

The *centroid* of a leaf is the set of shingles present in most texts of one of its blocks. Suppose it has P
shingles, and two texts are missing m and m' of them and have e and e' extra shingles. Their intersection is
then at least P - m - m' and their union at most P + e + e'. This lower bound on Jaccard similarity lies between
the two texts' values of (P - 2m) / (P + 2e), so all texts whose value meets the threshold are pairwise similar.
A poor centroid shrinks the clique but never causes false positives.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from floodsift.functions.sql import to_aliased_columns
from floodsift.llm.documents import map_groups, checkpoint_and_release
from floodsift.llm.shingles import distinct_tokens, shingle_hashes
from floodsift.operators.joins import Lookup

_BLOCK_KEY = ["leaf", "block"]


def _shingle_sets(block: pa.Table, width: int) -> tuple[np.ndarray, np.ndarray]:
    bounds, hashes = shingle_hashes(block["text"], width)
    return distinct_tokens(np.repeat(np.arange(len(block)), np.diff(bounds)), hashes)


def _compute_centroid(block: pa.Table, width: int) -> tuple:
    shingles, doc_counts = np.unique(_shingle_sets(block, width)[1], return_counts=True)
    return block["leaf"][:1], [shingles[2 * doc_counts > len(block)].tobytes()]


def _filter_near_centroid(
    centre: pa.Table, block: pa.Table, width: int, threshold: float
) -> tuple:
    centroid_shingles = np.frombuffer(centre["shingles"][0].as_py(), np.uint64)
    doc_indices, shingles = _shingle_sets(block, width)
    num_shared = np.bincount(doc_indices, np.isin(shingles, centroid_shingles))
    num_missing = len(centroid_shingles) - num_shared
    num_extra = np.bincount(doc_indices) - num_shared
    is_near = (len(centroid_shingles) - 2 * num_missing) / (
        len(centroid_shingles) + 2 * num_extra
    ) >= threshold
    return block.select(["leaf", "doc_id", "copies"]).filter(is_near).columns


def proven_cliques(members: DataFrame, width: int, threshold: float) -> DataFrame:
    """Return ``doc_id, class_id, n_links`` for the documents near their leaf's centroid.

    ``class_id`` is the clique's minimum document ID, and ``n_links`` counts the document's links within it.
    ``members`` has one row per document, with its ``text``, its number of ``copies``, a ``leaf`` and a
    ``block`` of bounded size.
    """
    members = checkpoint_and_release(members)
    blocks = checkpoint_and_release(members.select(*_BLOCK_KEY).distinct())
    first_blocks = Lookup(
        blocks.groupBy("leaf").agg(*to_aliased_columns(block="min(block)"))
    )
    sample_docs = members.join(first_blocks.hinted(), _BLOCK_KEY)
    centroids = Lookup(
        map_groups(
            [sample_docs],
            ["leaf"],
            partial(_compute_centroid, width=width),
            "leaf BIGINT, shingles BINARY",
        )
    )

    dfs = [centroids.join(blocks, ["leaf"], "block"), members]
    filter_fn = partial(_filter_near_centroid, width=width, threshold=threshold)
    clique_docs = checkpoint_and_release(
        map_groups(
            dfs, _BLOCK_KEY, filter_fn, "leaf BIGINT, doc_id BIGINT, copies BIGINT"
        )
    )
    totals = Lookup(
        clique_docs.groupBy("leaf").agg(
            *to_aliased_columns(class_id="min(doc_id)", documents="sum(copies)")
        )
    )
    return totals.join(clique_docs, ["leaf"], "doc_id").selectExpr(
        "doc_id", "class_id", "documents - copies AS n_links"
    )
