"""Jobs that run each corpus operator on a data directory containing ``documents``, ``labels`` and ``benchmark``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, expr, sha2

from floodsift.llm.decontamination import MAX_EDIT_SHARE, find_benchmark_items
from floodsift.llm.exact_dedup import find_exact_duplicates
from floodsift.llm.jaccard_join import SHINGLE_WORDS, THRESHOLD, JaccardJoin
from floodsift.llm.language_model import score_documents
from floodsift.llm.lattice import Vocabulary
from floodsift.llm.licenses import scan_licenses
from floodsift.llm.packing import SEQUENCE_LENGTH, pack_documents
from floodsift.llm.substring_dedup import find_repeated_passages
from floodsift.llm.suffix_dedup import WINDOW_BYTES, remove_repeated_bytes
from floodsift.llm.token_counts import count_tokens
from floodsift.llm.toxicity import (
    MAX_TRAINING_ROWS,
    score_toxicity,
    train_toxicity_model,
)
from floodsift.operators.joins import repartition_small_input
from floodsift.sources.tables import table_path

TOKENIZER = "byte_bpe_50k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a Parquet table from the data directory without enforcing a schema."""
    return spark.read.parquet(table_path(data_dir, table))


def in_fold(folds: int, fold: int) -> Column:
    """Return whether ``doc_id`` hashes to the given fold. Uses CRC32 so other tools can reproduce the split."""
    return crc32(col("doc_id").cast("string")) % folds == fold


def toxicity_scores(
    spark: SparkSession, data_dir: str, max_training_rows: int = MAX_TRAINING_ROWS
) -> DataFrame:
    """Score each document for toxicity and locate its toxic sentences, holding out one fifth of the labels."""
    docs = read(spark, data_dir, "documents")
    held_out = in_fold(5, 0)
    model = train_toxicity_model(
        docs, read(spark, data_dir, "labels").filter(~held_out), max_training_rows
    )
    return score_toxicity(repartition_small_input(docs), model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        expr("int(score >= 0.5) AS predicted"),
        "sentences",
    )


def near_duplicate_classes(
    spark: SparkSession,
    data_dir: str,
    threshold: float = THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """Return each document's near-duplicate class and its number of similar documents."""
    return JaccardJoin(
        read(spark, data_dir, "documents"), threshold, shingle_words
    ).classes_with_link_counts()


def benchmark_leaks(
    spark: SparkSession, data_dir: str, max_edit_share: float = MAX_EDIT_SHARE
) -> DataFrame:
    """Find benchmark items that appear in documents, verbatim or with minor edits."""
    docs = repartition_small_input(read(spark, data_dir, "documents"))
    return find_benchmark_items(
        docs, read(spark, data_dir, "benchmark"), max_edit_share
    )


def packing_layout(
    spark: SparkSession,
    data_dir: str,
    tokenizer: str = TOKENIZER,
    sequence_length: int = SEQUENCE_LENGTH,
) -> DataFrame:
    """Return the position of each document chunk in the packed sequences, with a checksum of its tokens."""
    return pack_documents(
        read(spark, data_dir, "documents"), tokenizer, sequence_length, with_ids=False
    )


def exact_duplicate_groups(
    spark: SparkSession, data_dir: str, keep: str = "largest"
) -> DataFrame:
    """Group exact duplicates, ignoring ASCII case, and identify the document to keep in each group."""
    digests = {"text_sha256": lambda content: sha2(content, 256)}
    return find_exact_duplicates(
        read(spark, data_dir, "documents"),
        keep,
        ignore_ascii_case=True,
        digests=digests,
    )


def fuzzy_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find passages of at least 50 words duplicated from an earlier document, exactly or with edits."""
    return find_repeated_passages(read(spark, data_dir, "documents"))


def language_model_scores(
    spark: SparkSession, data_dir: str, vocabulary: str = PIECE_VOCABULARY
) -> DataFrame:
    """Score each document with a subword language model, holding out one seventh of them from training."""
    return score_documents(
        read(spark, data_dir, "documents"),
        Vocabulary.from_file(vocabulary),
        in_fold(7, 2),
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer: str = TOKENIZER, limit: int = 512
) -> DataFrame:
    """Count bytes and tokens per document and flag documents with more than ``limit`` tokens."""
    counts = count_tokens(read(spark, data_dir, "documents"), tokenizer)
    return counts.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (col("n_tokens") > limit).alias("over_limit"),
        "n_chunks",
    )


def repeated_byte_report(
    spark: SparkSession, data_dir: str, window_bytes: int = WINDOW_BYTES
) -> DataFrame:
    """Report how many bytes of each document duplicate earlier documents, with a checksum of the remaining bytes."""
    return remove_repeated_bytes(
        read(spark, data_dir, "documents"), window_bytes
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def license_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the license texts and notices in the documents, with their spans and coverage."""
    return scan_licenses(repartition_small_input(read(spark, data_dir, "documents")))
