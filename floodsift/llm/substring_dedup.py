"""Detect near-duplicate passages across documents using collinear chaining.

1. Every word k-mer is a seed, with k small enough that every duplicate passage contains some. Each seed is joined
   to its source, the earliest document that contains it, so a passage in a million documents produces a million
   matches rather than a quadratic number.
2. Wherever a document has enough shared seeds for a passage, an excerpt is shuffled to each seed's source.
3. The matches against each source are chained with gap penalties, and the chains are aligned word by word.
4. The source may contain only part of the passage. However, all later documents with that seed have excerpts under
   the same source, so unmatched excerpts are compared with the others, earliest first, until they align or no
   candidates remain. The resulting document pairs are aligned in full.

As the corpus grows, more seeds match by chance, each with a different source. Before steps 3 and 4, candidate sites
are therefore prefiltered on source ids alone, and excerpts are extracted only for those a single document could match.

Both seeds and excerpts can be larger than the input text. Overlapping excerpts are therefore merged into one segment
(``stretch``), and every exchange runs in passes. Each pass shuffles less data than the input text and releases its
shuffle files before the next one starts.
"""

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from floodsift.functions.sql import to_aliased_columns
from floodsift.llm.arrays import (
    lengths_to_bounds,
    coverage_mask,
    ngram_hashes,
    find_list_indices,
    concat_ranges,
    run_bounds,
    to_list_array,
    window_starts,
)
from floodsift.llm.documents import (
    run_in_passes,
    map_groups,
    map_batches,
    deduplicate_by_id,
    checkpoint_and_release,
    texts,
    total_bytes,
)
from floodsift.llm.exchange import DenseKeyExchange, find_earliest_documents
from floodsift.llm.passages import (
    Excerpts,
    PassageRules,
    Source,
    find_repeat_candidates,
)
from floodsift.llm.screening import RelativeScreen, SourceScreen
from floodsift.llm.spans import remove_ranges
from floodsift.llm.words import TokenizedTexts
from floodsift.operators.joins import Lookup
from floodsift.session import get_core_count

EXCERPT_BYTES_PER_GROUP = 128 << 10
EXCERPT_BYTES_PER_BLOCK = 4 << 20
MIN_PASS_BYTES = 64 << 20

_TEXT_SHARE_PER_PASS = 0.75
_SEED_BYTES_PER_TEXT_BYTE = 1.4
_ALIGNMENT_BATCH_BYTES = 1 << 20
_SCREEN_BYTES_PER_RUN = 32

# Extracting an excerpt scans its segment from the start, so cap the word offset at which an excerpt can begin.
_STRETCH_WORDS = 1024

_SITE_KEY = ("source_id", "doc_id", "first_word")
_EXCERPT_FIELDS = ("source_id", "excerpt_start", "n_chars", "first_word", "seeded")
_SITE_FIELDS_DDL = """source_id: BIGINT, excerpt_start: BIGINT, n_chars: BIGINT, first_word: BIGINT,
    seeded: ARRAY<STRUCT<start: BIGINT, end: BIGINT>>"""
_STRETCH_SCHEMA = f"doc_id BIGINT, stretch_start BIGINT, stretch STRING, sites ARRAY<STRUCT<{_SITE_FIELDS_DDL}>>"
_UNSCREENED_SCHEMA = f"""doc_id BIGINT, stretch_start BIGINT, stretch STRING,
    sites ARRAY<STRUCT<{_SITE_FIELDS_DDL}, first_seed: BIGINT, end_seed: BIGINT>>,
    seeds_before BIGINT, holders ARRAY<BIGINT>, n_seeds ARRAY<BIGINT>, runs_in_excerpts BIGINT"""
_PASSAGE_SCHEMA = """doc_id BIGINT, start BIGINT, end BIGINT, source_doc_id BIGINT, source_start BIGINT, source_end BIGINT,
    n_words BIGINT, identity DOUBLE, first_word BIGINT"""
_HAS_UNCOVERED_SEEDS = """forall(seeded, seed -> exists(known, span -> span.start <= seed.start AND span.end >= seed.end))
    IS NOT TRUE"""


class _SizeStats(NamedTuple):
    """Total text bytes, total segment bytes, and the number of seed runs across all excerpts."""

    texts: int
    stretches: int
    runs: int


def _seeds(
    words: TokenizedTexts, doc_ids: np.ndarray, rules: PassageRules
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each seed's hash, document id, and start index in the flattened word array."""
    counts = np.maximum(np.diff(words.bounds) - rules.seed_words + 1, 0)
    positions = window_starts(words.bounds, rules.seed_words)
    return (
        ngram_hashes(words.hashes, rules.seed_words)[positions],
        np.repeat(doc_ids, counts),
        positions,
    )


def _extract_seeds(
    rows: pa.Table, rules: PassageRules
) -> tuple[np.ndarray, np.ndarray]:
    return _seeds(TokenizedTexts(rows["text"]), rows["doc_id"].to_numpy(), rules)[:2]


def _to_struct_array(**fields) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def _stretches(
    parent_segments: pa.Table, rows: np.ndarray, sites: pa.StructArray
) -> tuple:
    """Merge overlapping excerpts with nearby starts into segments. ``rows`` maps each site to its parent segment."""
    order = np.lexsort([sites.field("first_word").to_numpy(), rows])
    rows, sites = rows[order], sites.take(order)
    starts, n_chars, first_words = (
        sites.field(name).to_numpy()
        for name in ("excerpt_start", "n_chars", "first_word")
    )
    local_starts = starts - parent_segments["stretch_start"].to_numpy()[rows]
    local_ends = local_starts + n_chars
    parent_texts = parent_segments["stretch"].to_pylist()
    row_offsets = rows * local_ends.max()
    is_disjoint = row_offsets + local_starts >= np.maximum.accumulate(
        np.append(0, (row_offsets + local_ends)[:-1])
    )
    bounds = run_bounds(np.cumsum(is_disjoint), first_words // _STRETCH_WORDS)
    first_sites = bounds[:-1]
    ranges = zip(
        rows[first_sites].tolist(),
        local_starts[first_sites].tolist(),
        np.maximum.reduceat(local_ends, first_sites).tolist(),
    )
    segments = [parent_texts[row][start:stop] for row, start, stop in ranges]
    return (
        parent_segments["doc_id"].to_numpy()[rows[first_sites]],
        starts[first_sites],
        segments,
        to_list_array(bounds, sites),
    )


def _holder_runs(
    sites: pa.ListArray, text: np.ndarray, source_ids: np.ndarray
) -> tuple:
    """Run-length encode each segment's seeds by source id, and count the runs across its excerpts."""
    runs = run_bounds(text, source_ids)
    first_sites = sites.offsets.to_numpy()[:-1]
    first_runs = find_list_indices(runs, sites.values.field("first_seed").to_numpy())
    end_runs = runs.searchsorted(sites.values.field("end_seed").to_numpy())
    counts = np.maximum.reduceat(end_runs, first_sites) - first_runs[first_sites]
    run_indices = concat_ranges(first_runs[first_sites], counts)
    list_arrays = (
        to_list_array(lengths_to_bounds(counts), column[run_indices])
        for column in (source_ids[runs[:-1]], np.diff(runs))
    )
    return (
        runs[first_runs[first_sites]],
        *list_arrays,
        np.add.reduceat(end_runs - first_runs, first_sites),
    )


def _find_dense_seeds(
    words: TokenizedTexts, doc_ids: np.ndarray, answers: pa.Table, rules: PassageRules
) -> tuple[np.ndarray, ...]:
    """Return the row index, first word and source id of shared seeds that are dense enough to form a passage."""
    keys, seed_doc_ids, first_words = _seeds(words, doc_ids, rules)
    is_shared, source_ids = find_earliest_documents(keys, seed_doc_ids, answers)
    first_words = first_words[is_shared]
    source_ids = source_ids[is_shared]
    row_indices = words.text_of(first_words)
    starts = np.arange(len(row_indices))
    ends = (
        rules.reach(
            row_indices, first_words - words.bounds[row_indices], rules.seed_words
        )
        + 1
    )
    has_min_seeds = ends - starts >= rules.min_seeds
    is_dense = coverage_mask(
        len(row_indices), starts[has_min_seeds], ends[has_min_seeds]
    )
    return row_indices[is_dense], first_words[is_dense], source_ids[is_dense]


def _build_sites(rows: pa.Table, answers: pa.Table, rules: PassageRules) -> tuple:
    """Build segments and their sites. A site is a cluster of seeds with the same source, plus its excerpt."""
    words = TokenizedTexts(rows["text"])
    doc_ids = rows["doc_id"].to_numpy()
    seed_rows, seed_starts, seed_source_ids = _find_dense_seeds(
        words, doc_ids, answers, rules
    )
    duplicate_indices = np.flatnonzero(seed_source_ids < doc_ids[seed_rows])
    if not len(duplicate_indices):
        return ()
    duplicate_indices = duplicate_indices[
        np.lexsort([seed_source_ids[duplicate_indices], seed_rows[duplicate_indices]])
    ]
    row_indices, source_ids = (
        seed_rows[duplicate_indices],
        seed_source_ids[duplicate_indices],
    )
    positions = seed_starts[duplicate_indices] - words.bounds[row_indices]
    gaps = np.diff(positions, prepend=0) - rules.seed_words
    runs, site_bounds = (
        run_bounds(row_indices, source_ids, np.cumsum(gaps > max_gap))
        for max_gap in (0, 2 * rules.min_words)
    )
    spans = _to_struct_array(
        start=positions[runs[:-1]], end=positions[runs[1:] - 1] + rules.seed_words
    )

    row_indices, source_ids = (
        row_indices[site_bounds[:-1]],
        source_ids[site_bounds[:-1]],
    )
    doc_offsets = words.bounds[row_indices]
    first_words = doc_offsets + np.maximum(
        positions[site_bounds[:-1]] - rules.min_words, 0
    )
    end_words = np.minimum(
        doc_offsets
        + positions[site_bounds[1:] - 1]
        + rules.seed_words
        + rules.min_words,
        words.bounds[row_indices + 1],
    )
    starts, ends = words.span(first_words, end_words)
    sites = _to_struct_array(
        source_id=source_ids,
        excerpt_start=starts,
        n_chars=ends - starts,
        first_word=first_words - doc_offsets,
        seeded=to_list_array(np.searchsorted(runs, site_bounds), spans),
        first_seed=seed_starts.searchsorted(first_words),
        end_seed=seed_starts.searchsorted(end_words - rules.seed_words, side="right"),
    )
    full_docs = pa.table(
        {
            "doc_id": doc_ids,
            "stretch_start": np.zeros_like(doc_ids),
            "stretch": rows["text"],
        }
    )
    segments = _stretches(full_docs, row_indices, sites)
    return *segments, *_holder_runs(segments[-1], seed_rows, seed_source_ids)


def _screened(
    stretches: DataFrame,
    screen_cls: type[SourceScreen | RelativeScreen],
    rules: PassageRules,
    sizes: _SizeStats,
) -> DataFrame:
    """Return one row for each site that passes the prefilter, with its excerpt."""

    def filter_sites(rows: pa.Table, answers: pa.Table) -> tuple:
        screen = screen_cls(rows, rules.min_seeds)
        selected = np.flatnonzero(
            screen.kept(find_earliest_documents(*screen.offers(), answers)[1])
        )
        sites = _to_struct_array(
            **{name: screen.sites.field(name) for name in _EXCERPT_FIELDS}
        )
        return (
            _stretches(rows, screen.rows[selected], sites.take(selected))
            if len(selected)
            else ()
        )

    shuffle_bytes = max(sizes.stretches, _SCREEN_BYTES_PER_RUN * sizes.runs)
    exchange = DenseKeyExchange(
        stretches, shuffle_bytes, _pass_count(shuffle_bytes, sizes.texts)
    )
    answers = exchange.ask(
        lambda rows: screen_cls(rows, rules.min_seeds).offers(), "stretch"
    )
    return _with_excerpts(exchange.use(answers, filter_sites, _STRETCH_SCHEMA))


def _with_excerpts(stretches: DataFrame) -> DataFrame:
    """Explode segments into one row per site and extract each site's excerpt."""
    excerpt_expr = "substring(stretch, int(excerpt_start - stretch_start) + 1, int(n_chars)) AS excerpt"
    sites = stretches.selectExpr("* EXCEPT (sites)", "inline(sites)")
    return sites.selectExpr("* EXCEPT (stretch, stretch_start, n_chars)", excerpt_expr)


def _align_with_sources(
    sources: pa.Table, sites: pa.Table, rules: PassageRules
) -> tuple:
    """Align excerpts with their source documents and return the matching passages."""
    if not len(sites):
        return ()
    source_ids, source_rows = np.unique(
        sources["source_id"].to_numpy(), return_index=True
    )
    sites = sites.sort_by("source_id")
    source_words = TokenizedTexts(sources["text"].take(source_rows))
    words = TokenizedTexts(sites["excerpt"])
    site_to_source = source_ids.searchsorted(sites["source_id"].to_numpy())
    candidates = find_repeat_candidates(words, source_words, site_to_source, rules)
    matches = []
    for group in np.split(candidates, run_bounds(site_to_source[candidates])[1:])[:-1]:
        source = Source(source_words.of_text(site_to_source[group[0]]), rules)
        for site in group.tolist():
            matches += [
                (site, *passage[:4], passage.identity)
                for passage in source.passages(words.of_text(site))
            ]
    if not matches:
        return ()
    site, start, end, source_start, source_end, identity = map(np.array, zip(*matches))
    doc_ids, char_offset, first_word = (
        sites[name].to_numpy()[site]
        for name in ("doc_id", "excerpt_start", "first_word")
    )
    word_offset = words.bounds[site]
    source_offset = source_words.bounds[site_to_source[site]]
    span = (
        char_offset + position
        for position in words.span(word_offset + start, word_offset + end)
    )
    source_fields = source_ids[site_to_source[site]], *source_words.span(
        source_offset + source_start, source_offset + source_end
    )
    return doc_ids, *span, *source_fields, end - start, identity, first_word + start


def _match_earliest_holders(
    rows: DataFrame, sites: DataFrame, rules: PassageRules, text_bytes: int
) -> DataFrame:
    sites = sites.drop("seeded")
    sizes = checkpoint_and_release(
        sites.groupBy("source_id").agg(
            *to_aliased_columns(bytes="sum(octet_length(excerpt))")
        )
    )
    shuffle_bytes = text_bytes + (sizes.selectExpr("sum(bytes)").first()[0] or 0)
    n_passes = _pass_count(shuffle_bytes, text_bytes)
    n_buckets = max(
        shuffle_bytes // n_passes // _ALIGNMENT_BATCH_BYTES + 1,
        4 * get_core_count(rows.sparkSession),
    )
    bucket_expr = f"pmod(xxhash64(source_id, part), {n_buckets}) AS bucket"

    def run_pass(pass_index: int) -> DataFrame:
        pass_filter = f"pmod(xxhash64(source_id), {n_passes}) = {pass_index}"
        partition_counts = sizes.filter(pass_filter).selectExpr(
            "source_id", f"ceil(bytes / {EXCERPT_BYTES_PER_GROUP}) AS parts"
        )
        sources = Lookup(partition_counts, stored=True)
        source_texts = (
            rows.toDF("source_id", "text")
            .filter(pass_filter)
            .join(sources.hinted(), "source_id")
            .selectExpr("*", "explode(sequence(0, parts - 1)) AS part")
        )
        excerpts = sources.join(sites.filter(pass_filter), ["source_id"], "doc_id")
        salted_dfs = source_texts, excerpts.selectExpr(
            "*", "pmod(xxhash64(doc_id), parts) AS part"
        )
        bucketed_dfs = [
            df.selectExpr("* EXCEPT (parts, part)", bucket_expr) for df in salted_dfs
        ]
        return map_groups(
            bucketed_dfs,
            ["bucket"],
            partial(_align_with_sources, rules=rules),
            _PASSAGE_SCHEMA,
        )

    return run_in_passes(n_passes, run_pass)


def _pass_count(shuffle_bytes: int, text_bytes: int) -> int:
    return (
        shuffle_bytes // max(int(_TEXT_SHARE_PER_PASS * text_bytes), MIN_PASS_BYTES) + 1
    )


def _assign_tiles(sites: DataFrame) -> tuple[DataFrame, int]:
    """Partition sites into size-bounded tiles so any two with the same source share one. Also return total bytes."""
    sizes = checkpoint_and_release(
        sites.groupBy("source_id").agg(
            *to_aliased_columns(bytes="sum(octet_length(excerpt))")
        )
    )
    sizes = sizes.selectExpr("*", f"ceil(bytes / {EXCERPT_BYTES_PER_BLOCK}) AS blocks")
    excerpt_bytes, tiled_bytes = (
        size or 0
        for size in sizes.selectExpr("sum(bytes)", "sum(bytes * blocks)").first()
    )
    n_buckets = max(
        excerpt_bytes // EXCERPT_BYTES_PER_BLOCK + 1, get_core_count(sites.sparkSession)
    )
    block_counts = Lookup(
        sizes.filter(f"bytes > {EXCERPT_BYTES_PER_BLOCK // 4}").drop("bytes"),
        stored=True,
    )
    tile_expr = f"""if(blocks IS NULL, pmod(xxhash64(source_id), {n_buckets}),
        xxhash64(source_id, least(block, other), greatest(block, other))) AS tile"""
    tiles = (
        block_counts.join(sites, ["source_id"], "doc_id", "left")
        .selectExpr(
            "*",
            "pmod(xxhash64(doc_id), blocks) AS block",
            "explode_outer(sequence(0, blocks - 1)) AS other",
        )
        .selectExpr(*_SITE_KEY, "excerpt", "seeded", tile_expr)
    )
    return tiles, tiled_bytes


def _find_uncovered_sites(tiles: DataFrame, known: Lookup) -> DataFrame:
    """Return sites with a seed span that no single passage covers, dropping excerpts and adding nearby passages."""
    overlap_expr = "filter(known, span -> span.end > seeded[0].start AND span.start < element_at(seeded, -1).end) AS known"
    joined = tiles.drop("excerpt").join(known.hinted(), "doc_id", "left")
    return joined.filter(_HAS_UNCOVERED_SEEDS).selectExpr(
        "* EXCEPT (known)", overlap_expr
    )


def _span_word_mask(
    spans: pa.ChunkedArray,
    first_words: np.ndarray,
    numbers: np.ndarray,
    bounds: np.ndarray,
) -> np.ndarray:
    """Return a mask of the words in ``spans``, given each excerpt's index (``numbers``) and document word offset."""
    spans = spans.combine_chunks()
    row_indices = spans.value_parent_indices().to_numpy()
    starts = bounds[numbers[row_indices]]
    ends = bounds[numbers[row_indices] + 1]
    endpoints = (
        np.clip(starts + endpoint.to_numpy() - first_words[row_indices], starts, ends)
        for endpoint in spans.flatten().flatten()
    )
    return coverage_mask(bounds[-1], *endpoints)


def _site_keys(sites: pa.Table) -> list[tuple]:
    return list(zip(*(sites[column].to_numpy().tolist() for column in _SITE_KEY)))


def _find_later_holders(
    tile: pa.Table, open_sites: pa.Table, rules: PassageRules
) -> tuple:
    """Return (document, earlier document) id pairs that share a passage covering previously unmatched seeds."""
    if not len(open_sites):
        return ()
    tile = tile.sort_by([(column, "ascending") for column in _SITE_KEY])
    words = TokenizedTexts(tile["excerpt"])
    doc_ids = tile["doc_id"].to_numpy().tolist()
    index_by_key = {key: index for index, key in enumerate(_site_keys(tile))}
    locations = open_sites["first_word"].to_numpy(), np.array(
        [index_by_key[key] for key in _site_keys(open_sites)]
    )
    is_seeded, is_covered = (
        _span_word_mask(open_sites[column], *locations, words.bounds)
        for column in ("seeded", "known")
    )
    all_uncovered = is_seeded & ~is_covered
    excerpts = Excerpts(words.hashes, words.bounds, tile["source_id"].to_numpy(), rules)
    pairs = set()
    for index in np.intersect1d(excerpts.hopeful, locations[1]).tolist():
        excerpt_words = excerpts.words(index)
        uncovered = all_uncovered[words.bounds[index] : words.bounds[index + 1]]
        for candidate in (
            excerpts.relatives(index, uncovered) if uncovered.any() else ()
        ):
            if doc_ids[candidate] < doc_ids[index]:
                for passage in Source(excerpts.words(candidate), rules).passages(
                    excerpt_words, uncovered
                ):
                    if uncovered[passage.start : passage.end].any():
                        uncovered[passage.start : passage.end] = False
                        pairs.add((doc_ids[index], doc_ids[candidate]))
    return tuple(zip(*pairs))


def _align_pairs(pairs: pa.RecordBatch, rules: PassageRules) -> tuple:
    words = TokenizedTexts(pairs["text"])
    source_words = TokenizedTexts(pairs["source_text"])
    passages = []
    for row, (doc_id, source_id) in enumerate(
        zip(pairs["doc_id"].to_pylist(), pairs["source_id"].to_pylist())
    ):
        (start, end), (source_start, source_end) = (
            words.bounds[row : row + 2],
            source_words.bounds[row : row + 2],
        )
        source = Source(source_words.hashes[source_start:source_end], rules)
        for passage in source.passages(words.hashes[start:end]):
            span = words.span(start + passage.start, start + passage.end)
            source_fields = source_id, *source_words.span(
                source_start + passage.source_start, source_start + passage.source_end
            )
            passages.append(
                (
                    doc_id,
                    *span,
                    *source_fields,
                    passage.end - passage.start,
                    passage.identity,
                    passage.start,
                )
            )
    return tuple(zip(*passages))


def _match_later_holders(
    rows: DataFrame,
    stretches: DataFrame,
    known_passages: DataFrame,
    rules: PassageRules,
    sizes: _SizeStats,
) -> DataFrame:
    """Return additional passages that are not contained in a known passage or in each other."""
    span_aggs = to_aliased_columns(
        known="collect_list(struct(first_word AS start, first_word + n_words AS end))"
    )
    known_spans = Lookup(known_passages.groupBy("doc_id").agg(*span_aggs))
    uncovered_expr = (
        f"transform(sites.seeded, seeded -> {_HAS_UNCOVERED_SEEDS}) AS is_open"
    )
    flagged_segments = stretches.join(
        known_spans.hinted(), "doc_id", "left"
    ).selectExpr("* EXCEPT (known)", uncovered_expr)
    tiles, tiled_bytes = _assign_tiles(
        _screened(flagged_segments, RelativeScreen, rules, sizes)
    )
    n_passes = _pass_count(tiled_bytes, sizes.texts)

    def run_pass(pass_index: int) -> DataFrame:
        pass_tiles = tiles.filter(f"pmod(tile, {n_passes}) = {pass_index}")
        input_dfs = [
            pass_tiles.drop("seeded"),
            _find_uncovered_sites(pass_tiles, known_spans),
        ]
        return map_groups(
            input_dfs,
            ["tile"],
            partial(_find_later_holders, rules=rules),
            "doc_id BIGINT, source_id BIGINT",
        )

    pairs = Lookup(
        checkpoint_and_release(run_in_passes(n_passes, run_pass).distinct()),
        stored=True,
    )
    sources = rows.toDF("source_id", "source_text").join(
        pairs.hinted(), "source_id", "left_semi"
    )
    sources = Lookup(checkpoint_and_release(sources), stored=True)
    text_pairs = sources.join(
        rows.join(pairs.hinted(), "doc_id"), ["source_id"], "doc_id"
    )
    new_passages = map_batches(
        text_pairs, partial(_align_pairs, rules=rules), _PASSAGE_SCHEMA
    )
    max_end_expr = """max(end) OVER (PARTITION BY doc_id ORDER BY start, end DESC, is_later, source_doc_id, source_start
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS furthest"""
    return (
        known_passages.selectExpr("*", "false AS is_later")
        .union(new_passages.selectExpr("*", "true"))
        .selectExpr("*", max_end_expr)
        .filter("is_later AND (furthest IS NULL OR furthest < end)")
        .select(*known_passages.columns)
    )


def find_repeated_passages(
    docs: DataFrame, rules: PassageRules = PassageRules()
) -> DataFrame:
    """Return one row per passage duplicated from a document with a smaller id, so ties cannot occur.

    Output columns are ``doc_id, start, end, source_doc_id, source_start, source_end`` (character offsets),
    ``n_words`` and ``identity``. Matching ignores case and punctuation, and passages may overlap. Null, empty
    and short texts produce no passages. ``deduplicate_by_id`` runs first, so a duplicate row cannot match itself.
    Texts are never truncated, other columns are ignored, and empty input produces empty output.
    """
    rows = texts(deduplicate_by_id(docs))
    text_bytes = total_bytes(rows, "text")
    exchange = DenseKeyExchange(
        rows,
        text_bytes,
        _pass_count(int(_SEED_BYTES_PER_TEXT_BYTE * text_bytes), text_bytes),
    )
    answers = exchange.ask(partial(_extract_seeds, rules=rules))
    segments = exchange.use(
        answers, partial(_build_sites, rules=rules), _UNSCREENED_SCHEMA
    )
    totals = segments.selectExpr(
        "sum(octet_length(stretch))", "sum(runs_in_excerpts)"
    ).first()
    sizes = _SizeStats(text_bytes, *(total or 0 for total in totals))
    passages = _match_earliest_holders(
        rows, _screened(segments, SourceScreen, rules, sizes), rules, text_bytes
    )
    return passages.union(
        _match_later_holders(rows, segments, passages, rules, sizes)
    ).drop("first_word")


def remove_repeated_passages(
    docs: DataFrame, rules: PassageRules = PassageRules()
) -> DataFrame:
    """Remove duplicate passages and return each document's ``doc_id``, cleaned ``text`` and merged removed ``spans``."""
    docs = deduplicate_by_id(docs)
    return remove_ranges(
        texts(docs), "text", find_repeated_passages(docs, rules)
    ).selectExpr("doc_id", "kept AS text", "spans")
