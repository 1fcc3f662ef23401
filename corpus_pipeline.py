"""From raw documents to token ids: the stages of a training corpus, in order.

Each stage takes what the one before it kept, as (spark, docs, data_dir), and all but the last
return the columns of ``documents``. ``run`` writes every stage to the shared checkpoint folder and
reads it again, so a lost executor never costs more than the stage at hand.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tidewatch.llm import bpe, decontamination, exact_dedup, jaccard_join, toxicity
from tidewatch.plans.session import ensure_checkpoint_dir


def _only(docs: DataFrame, ids: DataFrame) -> DataFrame:
    return docs.join(ids.select("doc_id"), "doc_id", "left_semi").select(docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the toxicity model, learned from the labelled ones, finds toxic."""
    model = toxicity.train(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return _only(docs, toxicity.score_toxicity(docs, model).where("score < 0.5"))


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first of equal documents."""
    return _only(docs, exact_dedup.duplicate_groups(docs).where("kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document of each group of similar ones."""
    return _only(docs, jaccard_join.similar_groups(docs).where("doc_id = component_id"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    found = decontamination.benchmark_passages(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return _only(docs, found.where("n_hit = 0"))


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of each document and the text that they decode to: doc_id, ids (little-endian unsigned
    32-bit), n_tokens and text."""
    decoded = bpe.encode_and_decode(docs, bpe.read_vocabulary())
    return decoded.selectExpr("doc_id", "ids", "cast(octet_length(ids) div 4 as bigint) as n_tokens", "text")


STAGES = [
    ("toxicity", drop_toxic),
    ("exact copies", drop_copies),
    ("near copies", drop_near_copies),
    ("benchmark passages", drop_contaminated),
    ("tokens", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return what the last one wrote."""
    folder = f"{ensure_checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
