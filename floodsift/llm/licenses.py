"""Detect license texts and notices in documents.

The templates' word trigrams are winnowed (Schleimer, Wilkerson and Aiken, SIGMOD 2003) into an inverted
index, which is probed with every trigram of a text. Hits on nearby diagonals of the same template form a
candidate, which is scored by a banded alignment around those diagonals. Documents are never shuffled.
"""

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from floodsift.errors import require_columns
from floodsift.llm.alignment import banded_alignment
from floodsift.llm.arrays import KeyIndex, ngram_hashes, run_bounds, winnow
from floodsift.llm.blocks import search_in_blocks
from floodsift.llm.documents import texts
from floodsift.llm.license_templates import common_templates
from floodsift.llm.words import TokenizedTexts

GRAM_WORDS = 3
WINNOW_WINDOW = 4
BAND_WORDS = 8

_MAX_DRIFT_WORDS = 32
_MATCH_SCHEMA = "doc_id BIGINT, license STRING, kind STRING, coverage DOUBLE, start BIGINT, end BIGINT"


class _TemplateIndex:
    """Inverted index of the fingerprints in a block of templates."""

    def __init__(self, templates: pa.Table):
        templates = templates.sort_by(
            [(name, "ascending") for name in templates.column_names]
        )
        words = TokenizedTexts(templates["text"])
        self._templates = templates.drop_columns("text").to_pylist()
        self._hashes = words.hashes
        self._bounds = words.bounds
        ngrams = ngram_hashes(words.hashes, GRAM_WORDS)
        positions = [words.bounds[:0]]
        for start, end in zip(words.bounds[:-1], words.bounds[1:] - GRAM_WORDS + 1):
            if end > start:
                positions.append(
                    start
                    + np.unique(
                        winnow(ngrams[start:end], min(WINNOW_WINDOW, end - start))
                    )
                )
        positions = np.concatenate(positions)
        self._index = KeyIndex(ngrams[positions])
        self._owners = words.text_of(positions)
        self._offsets = positions - words.bounds[self._owners]
        # A candidate needs a quarter of the fingerprints expected to survive random edits at the minimum coverage.
        expected_hit_rate = templates["min_coverage"].to_numpy() ** GRAM_WORDS
        self._needed_hits = (
            np.bincount(self._owners, minlength=len(templates)) * expected_hit_rate / 4
        )

    def _candidates(self, words: TokenizedTexts) -> Iterator[tuple[int, int, int, int]]:
        """Return ``(text index, template index, min diagonal, max diagonal)`` for each cluster with enough hits."""
        positions, fingerprint_ids = self._index.hits(
            ngram_hashes(words.hashes, GRAM_WORDS)
        )
        columns = (
            words.text_of(positions),
            self._owners[fingerprint_ids],
            positions - self._offsets[fingerprint_ids],
        )
        text_idx, template_idx, diagonals = (
            column[np.lexsort(columns[::-1])] for column in columns
        )
        max_drift = np.minimum(
            np.diff(self._bounds)[template_idx] // 2, _MAX_DRIFT_WORDS
        )
        bounds = run_bounds(
            text_idx, template_idx, np.cumsum(np.diff(diagonals, prepend=0) > max_drift)
        )
        has_enough_hits = (
            np.diff(bounds) >= self._needed_hits[template_idx[bounds[:-1]]]
        )
        first = bounds[:-1][has_enough_hits]
        last = bounds[1:][has_enough_hits] - 1
        return zip(
            *(
                column.tolist()
                for column in (
                    text_idx[first],
                    template_idx[first],
                    diagonals[first],
                    diagonals[last],
                )
            )
        )

    def _alignments(self, words: TokenizedTexts) -> dict[int, list[tuple]]:
        """Map each text to ``(-score, -coverage, template, start word, end word)`` of matches meeting ``min_coverage``."""
        alignments = defaultdict(list)
        for text_idx, template_idx, min_diag, max_diag in self._candidates(words):
            pattern = self._hashes[
                self._bounds[template_idx] : self._bounds[template_idx + 1]
            ].tolist()
            min_diag = min_diag - BAND_WORDS
            max_diag = max_diag + BAND_WORDS
            start = max(min_diag, int(words.bounds[text_idx]))
            end = min(max_diag + len(pattern), words.bounds[text_idx + 1])
            best = banded_alignment(
                pattern,
                words.hashes[start:end].tolist(),
                min_diag - start,
                max_diag - start,
            )
            if (
                best.matches / max(len(pattern), best.end - best.start)
                >= self._templates[template_idx]["min_coverage"]
                > 0
            ):
                coverage = best.matches / len(pattern)
                alignments[text_idx].append(
                    (
                        -best.score,
                        -coverage,
                        template_idx,
                        start + best.start,
                        start + best.end,
                    )
                )
        return alignments

    def search(self, batch: pa.RecordBatch) -> tuple:
        """Return the best non-overlapping matches as a tuple of columns."""
        words = TokenizedTexts(batch["text"])
        doc_ids = batch["doc_id"].to_pylist()
        matches = []
        is_matched = np.zeros(len(words.hashes), bool)
        for text_idx, alignments in self._alignments(words).items():
            for _, negated_coverage, template_idx, start, end in sorted(alignments):
                if not is_matched[start:end].any():
                    is_matched[start:end] = True
                    labels = (
                        self._templates[template_idx]["license"],
                        self._templates[template_idx]["kind"],
                    )
                    matches.append(
                        (
                            doc_ids[text_idx],
                            *labels,
                            -negated_coverage,
                            *words.span(start, end),
                        )
                    )
        return tuple(zip(*matches))


def scan_licenses(docs: DataFrame, templates: DataFrame | None = None) -> DataFrame:
    """Return one row per license match: ``doc_id, license, kind, coverage, start, end`` (character offsets).

    ``templates`` has columns ``license, kind, min_coverage, text`` and defaults to the built-in templates.
    ``coverage`` is the fraction of template words that match, ignoring case and punctuation; the matching
    fraction of the span's words must also reach ``min_coverage``. Overlapping matches are resolved by alignment
    score, then coverage, then license name. Null and empty texts produce no matches, and input rows are not
    deduplicated. Templates with a null field or fewer than three words never match.
    Texts are never truncated, extra columns are ignored, and empty input produces empty output.
    """
    templates = common_templates(docs.sparkSession) if templates is None else templates
    require_columns(
        templates, ("license", "kind", "min_coverage", "text"), "template columns"
    )
    valid_templates = (
        templates.selectExpr("license", "kind", "double(min_coverage)", "text")
        .dropna()
        .distinct()
    )
    return search_in_blocks(texts(docs), valid_templates, _TemplateIndex, _MATCH_SCHEMA)
