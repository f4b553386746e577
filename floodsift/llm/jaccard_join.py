"""Similarity self-join of documents on the Jaccard similarity of their word shingles.

Exact duplicates are collapsed into one representative, and :mod:`floodsift.llm.chosen_paths` buckets
candidate pairs into leaves. Each leaf, regardless of size, is split into bounded tiles and searched by brute
force: short sketches filter the candidates, and only the remaining documents are verified exactly on their
text. Each pair is assigned to the largest leaf containing both documents, so it is verified and counted once
without being materialized as a row.

Large leaves can avoid the quadratic cost. Once most of a leaf is known to belong to one class, comparisons
within that class can be skipped. Counting links also requires that class to be a clique, which
:mod:`floodsift.llm.cliques` proves in a single pass over the texts.
"""

import math
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit

from floodsift.functions.sql import to_aliased_columns
from floodsift.llm.arrays import lengths_to_bounds, flatten_list_array, to_list_array
from floodsift.llm.chosen_paths import NUM_SAMPLES, assign_leaves
from floodsift.llm.cliques import proven_cliques
from floodsift.llm.documents import (
    map_groups,
    map_batches,
    deduplicate_by_id,
    require,
    checkpoint_and_release,
    texts,
    exclude_ids,
)
from floodsift.llm.shingles import (
    compute_digests,
    count_intersections,
    min_hashes,
    shingle_hashes,
)
from floodsift.operators.components import connected_components
from floodsift.operators.joins import Lookup, repartition_small_input

SHINGLE_WORDS = 5
THRESHOLD = 0.8
TARGET_RECALL = 0.999
LEAF_SIZE = 256

# Leaves with at most this many blocks have too few tiles to justify the extra clique detection stages.
MAX_PLAIN_BLOCKS = 16

_BLOCK_SHINGLES = 400_000
_SKETCH_DEVIATIONS = 5
_MEMBER_HASH = "xxhash64(leaf, doc_id)"
_TILE_KEY = ["leaf", "low", "high"]
_PARTNER_FIELDS = ["other_doc_id", "similarity"]
_TILE_MEMBER_SCHEMA = "leaf BIGINT, low INT, high INT, block INT, doc_id BIGINT, copies BIGINT, larger_leaves ARRAY<BIGINT>"
_LINK_SCHEMA = """doc_id BIGINT, n_links BIGINT, root BIGINT,
    partners ARRAY<STRUCT<other_doc_id: BIGINT, similarity: DOUBLE>>"""


def _sets(docs: DataFrame, width: int, seed: int) -> DataFrame:
    def compute_signatures(batch: pa.RecordBatch) -> tuple:
        bounds, hashes = shingle_hashes(batch["text"], width)
        samples = min_hashes(bounds, hashes, NUM_SAMPLES, seed)
        sketches = (samples >> 4).astype(np.uint8)
        bits = np.packbits(sketches[:, :64] >> 7).view(np.int64)
        sample_lists = to_list_array(
            np.arange(len(batch) + 1) * NUM_SAMPLES, samples.ravel()
        )
        return (
            batch["doc_id"],
            compute_digests(bounds, hashes),
            np.diff(bounds),
            sample_lists,
            list(map(bytes, sketches)),
            bits,
        )

    schema = "doc_id BIGINT, digest BINARY, shingles BIGINT, samples ARRAY<INT>, sketch BINARY, bits BIGINT"
    return checkpoint_and_release(
        map_batches(repartition_small_input(docs), compute_signatures, schema)
    )


def _assign_blocks(
    members: DataFrame, block: str, reach: str, leaf: str = "leaf"
) -> DataFrame:
    """Assign each leaf member a ``block``, to be compared with all of the leaf's blocks numbered below ``reach``."""
    return members.select(
        "doc_id",
        "members",
        *to_aliased_columns(leaf=leaf, block=f"int({block})", reach=f"int({reach})"),
    )


def _assign_all_pairs_blocks(members: DataFrame) -> DataFrame:
    """Hash-partition each leaf into blocks so that all pairs are compared."""
    return _assign_blocks(
        members, block=f"pmod({_MEMBER_HASH}, blocks)", reach="blocks"
    )


def _assign_blocks_skipping_largest_class(
    members: DataFrame, classes: DataFrame
) -> DataFrame:
    """Partition each leaf into blocks so that all pairs are compared except those within its largest class."""
    with_class = members.join(classes, "doc_id", "left").withColumn(
        "class_id", coalesce("class_id", "doc_id")
    )
    class_sizes = with_class.groupBy("leaf", "class_id").count()
    largest_classes = class_sizes.groupBy("leaf").agg(
        *to_aliased_columns(main="max(struct(count, class_id))")
    )
    multi_class_leaves = (
        Lookup(largest_classes)
        .join(with_class, ["leaf"], "doc_id")
        .filter("main.count < members")
    )
    other_blocks = "ceil(blocks * (members - main.count) / members)"
    return _assign_blocks(
        multi_class_leaves,
        block=f"if(class_id = main.class_id, {other_blocks} + pmod({_MEMBER_HASH}, blocks), pmod({_MEMBER_HASH}, {other_blocks}))",
        reach=f"{other_blocks} + if(class_id = main.class_id, 0, blocks)",
    )


def _replicate_to_tiles(assignments: DataFrame, signatures: DataFrame) -> DataFrame:
    """Replicate each member, with its list of larger leaves, to every tile (block pair) that includes its block."""
    return (
        assignments.groupBy("doc_id")
        .agg(
            *to_aliased_columns(
                leaves="sort_array(collect_set(struct(members, leaf, block, reach)), false)"
            )
        )
        .join(signatures.select("doc_id", "copies", "sketch"), "doc_id")
        .selectExpr("*", "posexplode(leaves) AS (rank, own)")
        .filter("own.reach > 0")
        .selectExpr("*", "explode(sequence(0, own.reach - 1)) AS other")
        .select(
            *to_aliased_columns(
                leaf="own.leaf",
                low="least(own.block, other)",
                high="greatest(own.block, other)",
            ),
            *(
                "own.block",
                "doc_id",
                "copies",
                expr("slice(leaves.leaf, 1, rank) AS larger_leaves"),
                "sketch",
            ),
        )
    )


def _tile_pair_mask(tile: pa.Table) -> np.ndarray:
    """Return a symmetric boolean mask of the row pairs assigned to this tile."""
    blocks = tile["block"].to_numpy()
    in_tile = (
        blocks[:, None] != blocks
        if tile["low"][0] != tile["high"][0]
        else ~np.eye(len(tile), dtype=bool)
    )
    return in_tile & (
        count_intersections(len(tile), *flatten_list_array(tile["larger_leaves"])) == 0
    )


def _screen(tile: pa.Table, threshold: float) -> tuple:
    """Keep rows whose sketch similarity to a paired row reaches the threshold, allowing for sampling error."""
    min_matches = (
        NUM_SAMPLES * threshold
        - _SKETCH_DEVIATIONS * math.sqrt(NUM_SAMPLES * threshold * (1 - threshold))
        - 1
    )
    sketches = np.frombuffer(b"".join(tile["sketch"].to_pylist()), np.uint8).reshape(
        -1, NUM_SAMPLES
    )
    pair_mask = _tile_pair_mask(tile)
    is_candidate = np.zeros(len(tile), bool)
    for row in np.flatnonzero(pair_mask.any(axis=1)):
        if not is_candidate[row]:
            other_rows = np.flatnonzero(pair_mask[row])
            candidates = other_rows[
                np.count_nonzero(sketches[other_rows] == sketches[row], axis=1)
                >= min_matches
            ]
            is_candidate[candidates] = True
            is_candidate[row] = len(candidates) > 0
    return tile.drop_columns("sketch").filter(is_candidate).columns


def _find_component_roots(adjacency: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Return the minimum label in each row's component, so a tile can emit a forest instead of all its links."""
    while True:
        new_labels = np.where(adjacency, labels, labels[:, None]).min(axis=1)
        if np.array_equal(new_labels, labels):
            return labels
        labels = new_labels


def _verify(tile: pa.Table, width: int, threshold: float) -> tuple:
    bounds, hashes = shingle_hashes(tile["text"], width)
    overlap = count_intersections(
        len(tile), np.repeat(np.arange(len(tile)), np.diff(bounds)), hashes
    )
    similarity = overlap / (overlap.diagonal()[:, None] + overlap.diagonal() - overlap)
    adjacency = _tile_pair_mask(tile) & (similarity >= threshold)
    doc_ids = tile["doc_id"].to_numpy()
    forward_links = adjacency & (doc_ids[:, None] < doc_ids)
    matches = doc_ids[forward_links.nonzero()[1]], similarity[forward_links]
    match_lists = to_list_array(
        lengths_to_bounds(forward_links.sum(axis=1)),
        pa.StructArray.from_arrays(matches, _PARTNER_FIELDS),
    )
    return (
        doc_ids,
        adjacency @ tile["copies"].to_numpy(),
        _find_component_roots(adjacency, doc_ids),
        match_lists,
    )


def _build_forest(links: DataFrame) -> DataFrame:
    return checkpoint_and_release(
        links.filter("n_links > 0")
        .selectExpr("doc_id AS tail", "root AS head")
        .distinct()
    )


def _assign_classes(forest: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``class_id`` for each representative with at least one link."""
    components = connected_components(forest, finish_locally=False)
    class_ids = Lookup(
        components.groupBy("component").agg(*to_aliased_columns(class_id="min(member)"))
    )
    return class_ids.join(components, ["component"], "member").selectExpr(
        "member AS doc_id", "class_id"
    )


class JaccardJoin:
    """Links documents whose ``shingle_words``-word shingle sets have a Jaccard similarity of at least ``threshold``.

    Text is split on whitespace and lowercased. Every link is verified exactly. A pair at the threshold is
    found with probability at least ``target_recall``, and recall increases with similarity. A text shorter
    than one shingle links only to its exact duplicates; null, empty and blank texts count as duplicates of
    each other. Input is deduplicated with ``deduplicate_by_id``, so a repeated row does not link to itself.
    Texts are never truncated, extra columns are ignored, and empty input produces empty output.
    """

    def __init__(
        self,
        docs: DataFrame,
        threshold: float = THRESHOLD,
        shingle_words: int = SHINGLE_WORDS,
        target_recall: float = TARGET_RECALL,
        leaf_size: int = LEAF_SIZE,
        seed: int = 0,
    ):
        require(
            0 < threshold <= 1 and 0 < target_recall < 1,
            "threshold and target_recall must lie between 0 and 1.",
        )
        require(
            shingle_words > 0 and leaf_size > 1,
            "shingle_words must be positive and leaf_size at least 2.",
        )
        doc_texts = texts(deduplicate_by_id(docs))
        signatures = _sets(doc_texts, shingle_words, seed)
        digest_groups = signatures.groupBy("digest").agg(
            *to_aliased_columns(representative_id="min(doc_id)", copies="count(*)")
        )
        with_representative = checkpoint_and_release(
            Lookup(digest_groups.filter("copies > 1"))
            .join(signatures, ["digest"], "doc_id", "left")
            .withColumn("representative_id", coalesce("representative_id", "doc_id"))
            .fillna({"copies": 1})
        )
        self._membership = with_representative.select(
            "doc_id", "representative_id", "copies"
        )
        self._rows = doc_texts
        self._sets = with_representative.filter("doc_id = representative_id")
        self._screen = partial(_screen, threshold=threshold)
        self._verify = partial(_verify, width=shingle_words, threshold=threshold)
        self._prove = partial(proven_cliques, width=shingle_words, threshold=threshold)
        num_blocks = expr(
            f"least(members, ceil(greatest(members / {leaf_size}, volume / {_BLOCK_SHINGLES})))"
        )
        self._leaves = assign_leaves(
            self._sets, threshold, target_recall, leaf_size, seed
        ).withColumn("blocks", num_blocks)

    def _links(self, assignments: DataFrame) -> DataFrame:
        candidates = checkpoint_and_release(
            map_groups(
                [_replicate_to_tiles(assignments, self._sets)],
                _TILE_KEY,
                self._screen,
                _TILE_MEMBER_SCHEMA,
            )
        )
        candidate_texts = self._rows.join(
            Lookup(candidates.select("doc_id").distinct()).hinted(), "doc_id"
        )
        return map_groups(
            [candidates.join(candidate_texts, "doc_id")],
            _TILE_KEY,
            self._verify,
            _LINK_SCHEMA,
        )

    @cached_property
    def _all_links(self) -> DataFrame:
        return self._links(_assign_all_pairs_blocks(self._leaves))

    def _cliques_in(self, large_leaves: DataFrame) -> DataFrame:
        """Find cliques, testing each document only in its largest leaf so that the cliques are disjoint."""
        largest_leaves = (
            _assign_all_pairs_blocks(large_leaves)
            .groupBy("doc_id")
            .agg(*to_aliased_columns(home="max(struct(members, leaf, block))"))
        )
        assignments = Lookup(
            largest_leaves.join(self._sets, "doc_id").select(
                "doc_id", "copies", "home.leaf", "home.block"
            )
        )
        return checkpoint_and_release(
            self._prove(self._rows.join(assignments.hinted(), "doc_id"))
        )

    def _counted_links(self) -> DataFrame:
        """Return ``doc_id, n_links, root`` rows whose partial counts sum to each representative's link count."""
        is_large = col("blocks") > MAX_PLAIN_BLOCKS
        if self._leaves.filter(is_large).isEmpty():
            return self._all_links.drop("partners")
        large_leaves = checkpoint_and_release(self._leaves.filter(is_large).distinct())
        cliques = self._cliques_in(large_leaves)
        # A clique ranks above every leaf and produces no tiles, which prevents double-counting its pairs.
        clique_blocks = _assign_blocks(
            cliques.withColumn("members", lit(2**63 - 1)),
            "0",
            "0",
            "xxhash64('clique', class_id)",
        )
        search_blocks = _assign_all_pairs_blocks(self._leaves.filter(~is_large)).union(
            _assign_blocks_skipping_largest_class(large_leaves, cliques)
        )
        links = self._links(search_blocks.union(clique_blocks)).drop("partners")
        return links.union(cliques.select("doc_id", "n_links", "class_id"))

    def _with_copies(self, classes: DataFrame) -> DataFrame:
        by_representative = Lookup(
            classes.withColumnRenamed("doc_id", "representative_id")
        )
        joined = by_representative.join(
            self._membership, ["representative_id"], "doc_id", "left"
        )
        return joined.withColumn("class_id", coalesce("class_id", "representative_id"))

    def membership(self) -> DataFrame:
        """Return ``doc_id`` and ``representative_id``, the smallest id among documents with the same words."""
        return self._membership.drop("copies")

    def pairs(self) -> DataFrame:
        """Return ``doc_id, other_doc_id, similarity`` once per pair of linked representatives, smaller id first."""
        return self._all_links.selectExpr("doc_id", "inline(partners)")

    def classes_with_link_counts(self) -> DataFrame:
        """Return :meth:`classes` plus ``n_links``, the number of similar documents, including exact duplicates."""
        links = checkpoint_and_release(self._counted_links())
        link_counts = links.groupBy("doc_id").agg(
            *to_aliased_columns(n_links="sum(n_links)")
        )
        with_counts = self._with_copies(
            _assign_classes(_build_forest(links)).join(link_counts, "doc_id")
        )
        return with_counts.selectExpr(
            "doc_id", "class_id", "coalesce(n_links, 0) + copies - 1 AS n_links"
        )

    def classes(self) -> DataFrame:
        """Return one row per document: ``doc_id`` and ``class_id``, the smallest id in its connected component.

        The first pass compares documents only within each block. Leaves from different runs are partitioned
        into blocks differently, so this is enough to connect nearly all of a large class.
        """
        isolated_blocks = _assign_blocks(
            self._leaves,
            block="0",
            reach="1",
            leaf=f"xxhash64(leaf, pmod({_MEMBER_HASH}, blocks))",
        )
        forest = _build_forest(self._links(isolated_blocks))
        classes = _assign_classes(forest)
        unresolved_blocks = checkpoint_and_release(
            _assign_blocks_skipping_largest_class(
                self._leaves.filter("blocks > 1").distinct(), classes
            )
        )
        if not unresolved_blocks.isEmpty():
            classes = _assign_classes(
                forest.union(_build_forest(self._links(unresolved_blocks)))
            )
        return self._with_copies(classes).select("doc_id", "class_id")


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Keep the row with the smallest id in each :class:`JaccardJoin` class, preserving all columns."""
    docs = deduplicate_by_id(docs)
    return exclude_ids(
        docs, JaccardJoin(docs, **options).classes().filter("doc_id != class_id")
    )
