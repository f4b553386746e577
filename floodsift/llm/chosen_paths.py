"""Recursive bucketing for the Chosen Path similarity join (Christiani, Pagh and Sivertsen, ICDE 2018).

Each recursion level is one Spark step. Every set is first reduced to a fixed number of sampled tokens.
A bucket selects 1 / threshold sample positions on average and partitions its members by the token at each.
A similar pair is therefore expected to share at least one child bucket, while dissimilar pairs separate
quickly. A bucket becomes a leaf when it is small or its members are too similar for a split to separate them.
"""

import math
from functools import reduce

from pyspark.sql import DataFrame

from floodsift.functions.sql import to_aliased_columns
from floodsift.llm.documents import require, checkpoint_and_release
from floodsift.operators.joins import Lookup

NUM_SAMPLES = 128

_INITIAL_DEPTH = 2
_EXPECTED_DEPTH = 6
_MAX_DEPTH = 16
_MAX_RUNS = 1_000
_SIMILARITY_RATIO = 0.7
_SKETCH_BITS = 64
_SIZE_AGGREGATES = {"members": "count(*)", "volume": "sum(shingles)"}


def _survival_probability(match_rate: float, threshold: float, depth: int) -> float:
    """Return the probability that a pair with the given sample match rate shares a path of length ``depth``."""
    extra_child_prob, num_children = math.modf(1 / threshold)
    survival = 1.0
    for _ in range(depth):
        survival = 1 - (1 - match_rate * survival) ** num_children * (
            1 - extra_child_prob * match_rate * survival
        )
    return survival


def estimate_recall(threshold: float, depths: list[int]) -> float:
    """Estimate the probability that a pair exactly at the threshold shares a leaf, given each run's depth."""
    recall = 0.0
    for matches in range(NUM_SAMPLES + 1):
        prob = (
            math.comb(NUM_SAMPLES, matches)
            * threshold**matches
            * (1 - threshold) ** (NUM_SAMPLES - matches)
        )
        miss_prob = {
            depth: 1 - _survival_probability(matches / NUM_SAMPLES, threshold, depth)
            for depth in set(depths)
        }
        recall += prob * (1 - math.prod(miss_prob[depth] for depth in depths))
    return recall


def _split_paths(paths: DataFrame, threshold: float) -> DataFrame:
    num_children = f"floor({1 / threshold}D + pmod(xxhash64(path), 1000003) / 1000003)"
    token = f"samples[pmod(xxhash64(path, child), {NUM_SAMPLES})]"
    return paths.selectExpr(
        "*", f"explode(sequence(1, {num_children})) AS child"
    ).selectExpr("* EXCEPT (path, child)", f"xxhash64(path, child, {token}) AS path")


def _estimate_mean_similarity(members: DataFrame) -> DataFrame:
    """Estimate the mean similarity within each bucket from one bit of each of 64 samples.

    Two sets match on each bit with probability (1 + similarity) / 2.
    """
    bit_means = ", ".join(f"avg(getbit(bits, {bit}))" for bit in range(_SKETCH_BITS))
    similarity = f"aggregate(array({bit_means}), 0D, (total, share) -> total + pow(2 * share - 1, 2)) / {_SKETCH_BITS}"
    return members.groupBy("path").agg(*to_aliased_columns(similarity=similarity))


def _descend_to_leaves(
    sets: DataFrame, runs: range, threshold: float, leaf_size: int, seed: int
) -> list[DataFrame]:
    """Split buckets recursively for the given runs and return one DataFrame of leaf members per level."""
    run_numbers = f"explode(sequence({runs.start}, {runs.stop - 1})) AS run"
    paths = sets.selectExpr("*", run_numbers).selectExpr(
        "* EXCEPT (run)", f"xxhash64({seed}L, run) AS path"
    )
    for _ in range(_INITIAL_DEPTH - 1):
        paths = _split_paths(paths, threshold)
    levels = []
    for depth in range(_INITIAL_DEPTH, _MAX_DEPTH + 1):
        bucketed = _split_paths(paths, threshold).drop("samples")
        # Derive the leaf ID from its members so that a leaf found by multiple runs is searched only once.
        aggregates = to_aliased_columns(
            **_SIZE_AGGREGATES, leaf="bit_xor(xxhash64(doc_id))"
        )
        buckets = Lookup(
            checkpoint_and_release(
                bucketed.groupBy("path").agg(*aggregates).filter("members > 1")
            ),
            stored=True,
        )
        # The first level has about as many buckets as the corpus has documents, so it is never broadcast.
        join = buckets.salted_join if depth == _INITIAL_DEPTH else buckets.join
        members = checkpoint_and_release(join(bucketed, ["path"], "doc_id"))
        oversized = _estimate_mean_similarity(
            members.filter(f"members > {leaf_size} AND {depth} < {_MAX_DEPTH}")
        )
        to_split = Lookup(
            oversized.filter(f"similarity < {_SIMILARITY_RATIO * threshold}").select(
                "path"
            )
        )
        if not to_split.count:
            return [*levels, members]
        levels.append(to_split.join(members, ["path"], "doc_id", "left_anti"))
        next_level = Lookup(
            to_split.join(members, ["path"], "doc_id").select("doc_id", "path")
        )
        paths = sets.join(next_level.hinted(), "doc_id")


def _merge_leaves(members: DataFrame) -> DataFrame:
    """Merge leaves that have the same minimum member hash, then repeat with a second hash.

    Each run finds most of a large near-duplicate cluster. Merging avoids searching that cluster once per run.
    """
    for step in range(2):
        merged_ids = Lookup(
            members.groupBy("leaf").agg(
                *to_aliased_columns(name=f"min(xxhash64({step}, doc_id))")
            )
        )
        relabeled = merged_ids.join(members, ["leaf"], "doc_id").selectExpr(
            "doc_id", "shingles", "name AS leaf"
        )
        members = checkpoint_and_release(relabeled.distinct())
    return Lookup(
        members.groupBy("leaf").agg(*to_aliased_columns(**_SIZE_AGGREGATES))
    ).join(members, ["leaf"], "doc_id")


def assign_leaves(
    sets: DataFrame, threshold: float, target_recall: float, leaf_size: int, seed: int
) -> DataFrame:
    """Return one row per set and assigned ``leaf``, with the leaf's size (``members``) and shingle count (``volume``).

    Runs are added until the recall estimated from the depths actually reached meets ``target_recall``.
    """
    sets = sets.select("doc_id", "samples", "bits", "shingles")
    depths = []
    leaf_dfs = []
    while estimate_recall(threshold, depths) < target_recall:
        planned = [max(depths, default=_EXPECTED_DEPTH)]
        while estimate_recall(threshold, depths + planned) < target_recall:
            planned.append(planned[0])
            require(
                len(depths + planned) <= _MAX_RUNS,
                f"{_MAX_RUNS:,} runs cannot reach a recall of {target_recall}.",
            )
        levels = _descend_to_leaves(
            sets, range(len(depths), len(depths + planned)), threshold, leaf_size, seed
        )
        depths += [_INITIAL_DEPTH + len(levels) - 1] * len(planned)
        leaf_dfs += levels
    members = reduce(DataFrame.unionByName, leaf_dfs)
    columns = ["doc_id", "leaf", *_SIZE_AGGREGATES]
    small = members.filter(f"members <= {leaf_size}").select(columns)
    oversized = members.filter(f"members > {leaf_size}")
    return (
        small
        if oversized.isEmpty()
        else small.union(_merge_leaves(oversized).select(columns))
    )
