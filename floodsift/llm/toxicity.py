"""Toxicity detection with multiple-instance learning: train a sentence-level scorer from document-level labels.

A sentence's features are its words and their stems. A stem is a word with a short suffix removed, so inflected
forms share a stem, while a much longer word with the same prefix does not. Spark counts the features over a
bounded sample of labelled texts and selects those most associated with the toxic class (the model's ``cues``).
Only occurrences of the selected features are collected for training, and their number bounds the model size.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, desc, expr, xxhash64

from floodsift.errors import require_columns
from floodsift.functions.sql import to_aliased_columns
from floodsift.llm import noisy_or
from floodsift.llm.arrays import (
    KeyIndex,
    lengths_to_bounds,
    flatten_list_array,
    mix64,
    find_list_indices,
    run_bounds,
    to_list_array,
)
from floodsift.llm.documents import (
    map_batches,
    require,
    checkpoint_and_release,
    texts,
    filter_by_text,
)
from floodsift.llm.words import TokenizedTexts, iter_batch_slices
from floodsift.operators.joins import Lookup, repartition_small_input
from floodsift.operators.sampling import DEFAULT_SEED, uniform_random_expr
from floodsift.shipping import ship_package
from floodsift.sources.storage import read_json_document, write_json_document

MAX_TRAINING_ROWS = 40_000
MAX_FEATURES = 4_000
MAX_FEATURE_OCCURRENCES = 20_000_000
THRESHOLD = 0.5

_SUFFIX_LENGTHS = (1, 2, 3, 4)
_MIN_LIFT = 3
_SENTENCE_FIELDS = ("start", "end", "score")
_SCORE_SCHEMA = (
    "score DOUBLE, sentences ARRAY<STRUCT<start: BIGINT, end: BIGINT, score: DOUBLE>>"
)


class _Sentences:
    """Sentence boundaries and hashed word and stem features for a batch of texts."""

    def __init__(self, text_batch: pa.Array):
        self.words = TokenizedTexts(text_batch, ending_chars=_SUFFIX_LENGTHS)
        self.bounds = self.words.sentence_bounds()
        self.texts = self.words.text_of(self.bounds[:-1])
        self.features = np.concatenate([self.words.hashes, self.words.stem_hashes])
        self.feature_words = np.concatenate(
            [np.arange(len(self.words.hashes)), self.words.stemmed]
        )

    def uses(self, vocabulary: KeyIndex) -> tuple[np.ndarray, np.ndarray]:
        """Return sorted (sentence, feature) index pairs, one per distinct word with that feature in the sentence."""
        match_idx, feature_idx = vocabulary.hits(self.features)
        word_idx = self.feature_words[match_idx]
        sentence_idx = find_list_indices(self.bounds, word_idx)
        word_hashes = self.words.hashes[word_idx]
        order = np.lexsort([word_hashes, feature_idx, sentence_idx])
        unique_idx = order[
            run_bounds(sentence_idx[order], feature_idx[order], word_hashes[order])[:-1]
        ]
        return sentence_idx[unique_idx], feature_idx[unique_idx]


@dataclass(frozen=True)
class ToxicityModel:
    """A noisy-OR model: feature hashes (``cues``), their weights, and the baseline hazard (``leak``)."""

    cues: tuple[int, ...]
    weights: tuple[float, ...]
    leak: float

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new JSON file."""
        write_json_document(spark, path, vars(self))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ToxicityModel":
        """Load a model written by :meth:`save`."""
        saved = read_json_document(spark, path)
        return cls(tuple(saved["cues"]), tuple(saved["weights"]), saved["leak"])

    def verdict(self, text: Column, sentence_threshold: float = THRESHOLD) -> Column:
        """Return a struct column with the text's ``score`` and toxic ``sentences``. The text must not be null."""
        ship_package(SparkSession.active())
        feature_hashes = np.array(self.cues, np.int64).view(np.uint64)
        weights = np.array(self.weights)
        leak = self.leak

        def score_batch(text_batch: pa.Array, vocabulary: KeyIndex) -> pa.StructArray:
            sentences = _Sentences(text_batch)
            sentence_idx, feature_idx = sentences.uses(vocabulary)
            hazards = noisy_or.hazard(
                np.bincount(sentence_idx, weights[feature_idx], len(sentences.texts))
            )
            scores = noisy_or.hazard_to_probability(
                leak + np.bincount(sentences.texts, hazards, len(text_batch))
            )
            toxic_idx = np.flatnonzero(
                noisy_or.hazard_to_probability(hazards) >= sentence_threshold
            )
            span = sentences.words.span(
                sentences.bounds[toxic_idx], sentences.bounds[toxic_idx + 1]
            )
            toxic_sentences = pa.StructArray.from_arrays(
                [*span, noisy_or.hazard_to_probability(hazards[toxic_idx])],
                _SENTENCE_FIELDS,
            )
            offsets = lengths_to_bounds(
                np.bincount(sentences.texts[toxic_idx], minlength=len(text_batch))
            )
            return pa.StructArray.from_arrays(
                [scores, to_list_array(offsets, toxic_sentences)],
                ["score", "sentences"],
            )

        @arrow_udf(_SCORE_SCHEMA)
        def toxicity(batch: pa.Array) -> pa.Array:
            vocabulary = KeyIndex(feature_hashes)
            return pa.concat_arrays(
                [
                    score_batch(batch[batch_slice], vocabulary)
                    for batch_slice in iter_batch_slices(batch)
                ]
            )

        return toxicity(text)


def _sample_training_docs(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    require_columns(labels, ("doc_id", "toxic"), "label columns")
    valid_labels = labels.selectExpr(
        "bigint(doc_id)", "int(toxic) != 0 AS toxic"
    ).dropna()
    doc_labels = checkpoint_and_release(
        valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    )
    # Pre-filter so the single task that merges the top-N results does not receive max_rows from every partition.
    random_expr = uniform_random_expr(["doc_id"], DEFAULT_SEED, "toxicity")
    sampled_labels = (
        doc_labels.filter(f"{random_expr} * {doc_labels.count()} < {2 * max_rows}")
        .orderBy(expr(random_expr))
        .limit(max_rows)
    )
    sample = checkpoint_and_release(
        repartition_small_input(texts(docs)).join(
            Lookup(sampled_labels).hinted(), "doc_id"
        )
    )
    deduplicated_ids = (
        sample.groupBy(xxhash64("text"), "toxic")
        .agg(F.min("doc_id").alias("doc_id"))
        .select("doc_id")
    )
    return sample.join(Lookup(deduplicated_ids).hinted(), "doc_id")


def _select_toxic_features(
    sample: DataFrame, toxic_count: int, clean_count: int, max_features: int
) -> pa.Table:
    """Return the top features overrepresented in toxic texts, ranked by toxic document count times log lift."""

    def count_features(batch: pa.RecordBatch) -> tuple:
        sentences = _Sentences(batch["text"])
        text_idx = sentences.words.text_of(sentences.feature_words)
        text_feature_keys = sentences.features + mix64(text_idx.view(np.uint64))
        order = np.argsort(text_feature_keys)
        unique_idx = order[run_bounds(text_feature_keys[order])[:-1]]
        features, feature_idx = np.unique(
            sentences.features[unique_idx], return_inverse=True
        )
        is_toxic = batch["toxic"].to_numpy(zero_copy_only=False)[text_idx[unique_idx]]
        return (
            features.view(np.int64),
            np.bincount(feature_idx, is_toxic).astype(np.int64),
            np.bincount(feature_idx),
        )

    counts = map_batches(
        sample, count_features, "feature BIGINT, toxic BIGINT, total BIGINT"
    )
    return (
        counts.groupBy("feature")
        .agg(*to_aliased_columns(toxic="sum(toxic)", total="sum(total)"))
        .filter(
            f"toxic > 1 AND toxic * {clean_count} >= {_MIN_LIFT} * (total - toxic) * {toxic_count}"
        )
        .selectExpr(
            "feature",
            f"toxic * ln(toxic / total * {toxic_count + clean_count} / {toxic_count}) AS surprise",
        )
        .orderBy(desc("surprise"), "feature")
        .limit(max_features)
        .toArrow()
    )


def _build_feature_bags(sample: DataFrame, feature_hashes: np.ndarray) -> noisy_or.Bags:
    def extract_occurrences(batch: pa.RecordBatch) -> tuple:
        sentences = _Sentences(batch["text"])
        sentence_idx, feature_idx = sentences.uses(KeyIndex(feature_hashes))
        offsets = lengths_to_bounds(
            np.bincount(sentences.texts[sentence_idx], minlength=len(batch))
        )
        return (
            batch["doc_id"],
            batch["toxic"],
            to_list_array(offsets, sentence_idx),
            to_list_array(offsets, feature_idx),
        )

    occurrences = checkpoint_and_release(
        map_batches(
            sample,
            extract_occurrences,
            "doc_id BIGINT, toxic BOOLEAN, sentences ARRAY<INT>, cues ARRAY<INT>",
        )
    )
    count = occurrences.selectExpr("sum(size(cues))").first()[0]
    require(
        count <= MAX_FEATURE_OCCURRENCES,
        f"The sample uses its cues {count:,} times; lower max_training_rows or max_cues.",
    )
    table = occurrences.toArrow().sort_by("doc_id")
    (doc_idx, sentence_idx), (_, feature_idx) = flatten_list_array(
        table["sentences"]
    ), flatten_list_array(table["cues"])
    bounds = run_bounds(doc_idx, sentence_idx)
    return noisy_or.Bags(
        table["toxic"].to_numpy(),
        doc_idx[bounds[:-1]],
        find_list_indices(bounds, np.arange(len(feature_idx))),
        feature_idx,
    )


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_training_rows: int = MAX_TRAINING_ROWS,
    max_cues: int = MAX_FEATURES,
    penalty: float = 1.0,
) -> ToxicityModel:
    """Train on a hash-based sample of at most ``max_training_rows`` ids from ``labels`` (``doc_id, toxic``).

    Null labels and ids are ignored, conflicting labels for an id resolve to toxic, and duplicate texts count once.
    If the sample does not contain both classes, the returned model classifies every text as clean.
    """
    sample = _sample_training_docs(docs, labels, max_training_rows)
    toxic_count, clean_count = sample.selectExpr(
        "count_if(toxic)", "count_if(NOT toxic)"
    ).first()
    if not toxic_count or not clean_count:
        return ToxicityModel((), (), 0.0)
    selected_features = _select_toxic_features(
        sample, toxic_count, clean_count, max_cues
    )
    feature_hashes = selected_features["feature"].to_numpy()
    feature_scores = selected_features["surprise"].to_numpy()
    weights, leak = noisy_or.fit(
        _build_feature_bags(sample, feature_hashes.view(np.uint64)),
        np.log1p(feature_scores),
        penalty,
    )
    return ToxicityModel(
        tuple(feature_hashes[weights > 0].tolist()),
        tuple(weights[weights > 0].tolist()),
        leak,
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, sentence_threshold: float = THRESHOLD
) -> DataFrame:
    """Return ``doc_id``, ``score`` (0 to 1) and ``sentences`` for every row, including duplicates and null ids.

    ``sentences`` lists the ``start`` and ``end`` character offsets and ``score`` of each sentence at or above the
    threshold. Null or empty texts have no sentences and get the model's minimum score. Identical texts score the
    same. Texts are never truncated, other columns are ignored, and empty input produces empty output.
    """
    scored = texts(docs).select(
        "doc_id", model.verdict(col("text"), sentence_threshold).alias("verdict")
    )
    return scored.select("doc_id", "verdict.*")


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below the threshold, preserving all columns."""
    return filter_by_text(docs, lambda text: model.verdict(text)["score"] < threshold)
