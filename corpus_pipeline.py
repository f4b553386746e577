"""Pipeline that filters, deduplicates, decontaminates and packs raw documents into training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory containing ``labels``
and ``benchmark``. Every stage except the last returns the retained rows unchanged, preserving all columns
regardless of their names. Text is never truncated, null text is treated as empty, and empty input yields
empty output. The first stage evaluates each row independently. The others drop rows with a null id and
deduplicate by id, with a warning; among duplicate documents, the one with the smallest id is kept.
"""

from pyspark.sql import DataFrame, SparkSession

from floodsift.llm.decontamination import drop_contaminated
from floodsift.llm.exact_dedup import drop_exact_duplicates
from floodsift.llm.jaccard_join import drop_near_duplicates
from floodsift.llm.jobs import TOKENIZER, read
from floodsift.llm.packing import pack_documents
from floodsift.llm.toxicity import drop_toxic, train_toxicity_model
from floodsift.sources.storage import exists, resolve_output_folder, write_atomically


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity model on the labelled documents and drop the documents it scores as toxic."""
    return drop_toxic(docs, train_toxicity_model(docs, read(spark, sf_dir, "labels")))


def remove_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents by text, ignoring ASCII case and keeping the smallest id."""
    return drop_exact_duplicates(docs, ignore_ascii_case=True)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of near duplicates."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop the documents that contain a benchmark item."""
    return drop_contaminated(docs, read(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack their chunks, with token ids, into sequences."""
    return pack_documents(docs, TOKENIZER)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_duplicates),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, checkpointing each result as Parquet for the next stage.

    Rerunning with the same ``output`` resumes an interrupted run after its last completed stage.
    """
    output_dir = resolve_output_folder(spark, output, "corpus")
    docs = read(spark, sf_dir, "documents")
    for stage_number, (name, stage) in enumerate(STAGES, 1):
        path = f"{output_dir}/{stage_number}-{name}"
        if not exists(spark, path):
            write_atomically(spark, path, stage(spark, docs, sf_dir).write.parquet)
        docs = spark.read.parquet(path)
    return docs
