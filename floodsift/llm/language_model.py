"""Score documents by their marginal probability under a subword unigram model.

Pieces never cross word boundaries, so a document's lattice is the concatenation of its word lattices, and
each distinct word in the corpus is scored once. The most frequent words are broadcast, up to a size limit.
The remaining words are joined to their documents, so the join has no hot keys.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit, octet_length

from floodsift.functions.sql import literal, to_aliased_columns
from floodsift.llm.arrays import lengths_to_bounds, to_list_array
from floodsift.llm.documents import (
    map_batches,
    deduplicate_by_id,
    checkpoint_and_release,
    texts,
)
from floodsift.llm.lattice import END_PIECE, Lattice, Vocabulary
from floodsift.operators.joins import repartition_small_input

EM_STEPS = 2
FREQUENT_WORD_BYTES = 24 << 20

_SPLIT_BYTES = 12 << 20
_LATTICE_BYTES = 256 << 10


def _split_words(
    text_array: pa.StringArray,
) -> tuple[np.ndarray, np.ndarray, pa.StringArray]:
    """Return the row index and dictionary index of each word occurrence, plus the dictionary of distinct words."""
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(text_array))
    encoded = word_lists.flatten().dictionary_encode()
    word_ids = encoded.indices.to_numpy()
    is_word = (pc.binary_length(encoded.dictionary).to_numpy() > 0)[word_ids]
    return (
        word_lists.value_parent_indices().to_numpy()[is_word],
        word_ids[is_word],
        encoded.dictionary,
    )


def _count_words(docs: DataFrame) -> DataFrame:
    """Return each distinct word (``text``) with its total count (``uses``) and training count (``in_training``)."""

    def count_batch(batch: pa.RecordBatch) -> tuple:
        row_ids, word_ids, dictionary = _split_words(batch["text"])
        is_training = ~batch["held_out"].to_numpy(zero_copy_only=False)[row_ids]
        return dictionary, *(
            np.bincount(ids, minlength=len(dictionary))
            for ids in (word_ids, word_ids[is_training])
        )

    counts = map_batches(
        docs, count_batch, "text STRING, uses BIGINT, in_training BIGINT", _SPLIT_BYTES
    ).filter("uses > 0")
    return checkpoint_and_release(
        counts.groupBy("text").agg(
            *to_aliased_columns(uses="sum(uses)", in_training="sum(in_training)")
        )
    )


def _run_em_step(
    scores: np.ndarray, words: DataFrame, vocabulary_bc: Broadcast, num_train_docs: int
) -> np.ndarray:
    """Run one expectation-maximisation step. The original scores act as a prior averaging one pseudocount per piece."""

    def compute_expected_counts(batch: pa.RecordBatch) -> tuple:
        counts = Lattice(batch["text"], vocabulary_bc.value).expected_counts(
            scores, batch["in_training"].to_numpy()
        )
        return np.flatnonzero(counts), counts[counts > 0]

    partial_counts = map_batches(
        words.filter("in_training > 0"),
        compute_expected_counts,
        "piece INT, uses DOUBLE",
        _LATTICE_BYTES,
    )
    totals = (
        partial_counts.groupBy("piece")
        .agg(*to_aliased_columns(uses="sum(uses)"))
        .toArrow()
    )
    counts = np.exp(vocabulary_bc.value.scores) * len(scores)
    counts[totals["piece"].to_numpy()] += totals["uses"].to_numpy()
    counts[END_PIECE] += num_train_docs
    return np.log(counts / counts.sum())


def _score_words(
    words: DataFrame, vocabulary_bc: Broadcast, scores: np.ndarray
) -> DataFrame:
    def score_batch(batch: pa.RecordBatch) -> tuple:
        return *batch.columns, Lattice(
            batch["text"], vocabulary_bc.value
        ).log_likelihoods(scores)

    return checkpoint_and_release(
        map_batches(
            words,
            score_batch,
            f"{words.schema.toDDL()}, likelihood DOUBLE",
            _LATTICE_BYTES,
        )
    )


def _is_frequent(words: DataFrame) -> Column:
    """Build a filter for the most frequent words that fit the broadcast limit, collecting only a small histogram."""
    frequency_bucket = expr("floor(8 * log2(uses))")
    bucket_sizes = (
        words.groupBy(frequency_bucket).agg(F.sum(octet_length("text") + 20)).collect()
    )
    remaining_bytes = FREQUENT_WORD_BYTES
    for bucket, size in sorted(bucket_sizes, reverse=True):
        remaining_bytes -= size
        if remaining_bytes < 0:
            return frequency_bucket > bucket
    return lit(True)


def _aggregate_by_document(docs: DataFrame, words: DataFrame) -> DataFrame:
    """Return each document's ``n_words`` and the sums of ``known``, ``log_counts`` and ``likelihood`` over its words."""
    is_frequent = _is_frequent(words)
    sc = docs.sparkSession.sparkContext
    frequent_bc = sc.broadcast(
        words.filter(is_frequent).drop("uses").toArrow().combine_chunks()
    )

    def aggregate_frequent_words(batch: pa.RecordBatch) -> tuple:
        row_ids, word_ids, dictionary = _split_words(batch["text"])
        entries = frequent_bc.value.drop_columns("text").take(
            pc.index_in(dictionary, frequent_bc.value["text"])
        )
        counts, likelihoods = (
            entries[name].fill_null(0).to_numpy()
            for name in ("in_training", "likelihood")
        )
        word_stats = counts > 0, np.log10(counts + 1), likelihoods
        sums = [
            np.bincount(row_ids, values[word_ids], len(batch)) for values in word_stats
        ]
        is_rare = entries["in_training"].is_null().to_numpy()[word_ids]
        rare_words = to_list_array(
            lengths_to_bounds(np.bincount(row_ids[is_rare], minlength=len(batch))),
            dictionary.take(word_ids[is_rare]),
        )
        return (
            batch["doc_id"],
            batch["held_out"],
            np.bincount(row_ids, minlength=len(batch)),
            *sums,
            rare_words,
        )

    schema = """doc_id BIGINT, held_out BOOLEAN, n_words BIGINT, known BIGINT, log_counts DOUBLE, likelihood DOUBLE,
        rare ARRAY<STRING>"""
    partial_sums = checkpoint_and_release(
        map_batches(docs, aggregate_frequent_words, schema, _SPLIT_BYTES)
    )
    rare_word_stats = (
        partial_sums.selectExpr("doc_id", "held_out", "explode(rare) AS text")
        .join(words.filter(~is_frequent), "text")
        .selectExpr(
            "doc_id",
            "held_out",
            "0",
            "int(in_training > 0)",
            "log10(in_training + 1)",
            "likelihood",
        )
    )
    agg_exprs = (
        F.sum(name).alias(name)
        for name in ("n_words", "known", "log_counts", "likelihood")
    )
    return (
        partial_sums.drop("rare")
        .union(rare_word_stats)
        .groupBy("doc_id", "held_out")
        .agg(*agg_exprs)
    )


def score_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    held_out: Column | None = None,
    em_steps: int = EM_STEPS,
) -> DataFrame:
    """Return one row per document: ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score``.

    Text is split on ASCII whitespace, ASCII-lowercased and terminated with an end-of-text token; a null or
    empty text has only that token. ``score`` is the log10 probability of the tokens, marginalized over all
    subword segmentations. Piece scores are first fitted with ``em_steps`` EM iterations on the documents not
    matching ``held_out``, a predicate on ``doc_id``; with 0 steps they are used as given. ``base_score`` is the
    log10 probability under a word unigram baseline with add-one smoothing, fitted on the same ``train_tokens``.
    ``n_known`` counts the document's tokens seen in training. Identical texts get the same score, up to
    rounding. Input is deduplicated with ``deduplicate_by_id``.
    Texts are never truncated, extra columns are ignored, and empty input produces empty output.
    """
    is_held_out = lit(False) if held_out is None else coalesce(held_out, lit(False))
    doc_texts = repartition_small_input(texts(deduplicate_by_id(docs))).withColumn(
        "held_out", is_held_out
    )
    words = repartition_small_input(_count_words(doc_texts))
    num_train_docs = doc_texts.filter("NOT held_out").count()
    num_train_words, num_distinct_words = words.selectExpr(
        "coalesce(sum(in_training), 0)", "count_if(in_training > 0)"
    ).first()

    vocabulary_bc = docs.sparkSession.sparkContext.broadcast(vocabulary)
    scores = vocabulary.scores
    for _ in range(em_steps):
        scores = _run_em_step(scores, words, vocabulary_bc, num_train_docs)

    num_train_tokens = num_train_words + num_train_docs
    eos_is_known = int(num_train_docs > 0)
    log_total = math.log10(num_train_tokens + num_distinct_words + eos_is_known + 1)
    return _aggregate_by_document(
        doc_texts, _score_words(words, vocabulary_bc, scores)
    ).select(
        "doc_id",
        "held_out",
        *to_aliased_columns(
            n_tokens="n_words + 1",
            n_known=f"known + {eos_is_known}",
            train_tokens=f"{num_train_tokens}L",
            base_score=f"log_counts + {literal(math.log10(num_train_docs + 1))} - (n_words + 1) * {literal(log_total)}",
            score=f"(likelihood + {literal(float(scores[END_PIECE]))}) / ln(10)",
        ),
    )
