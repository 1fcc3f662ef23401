"""Exact duplicates: texts that are equal once runs of blanks count as one space.

An index of the distinct texts is kept as files in the shared checkpoint folder. Each text has a
slot, the 64-bit hash of its bytes. Texts are grouped by slot and then by their bytes, so texts
that merely collide stay apart as a chain of entries in one slot. Copies are combined before the
shuffle, so a text that a large share of all rows repeats costs one row per task.

The index is laid out like an extendible hash table: a directory maps the leading bits of a slot
to a bucket, and a bucket that holds more than ``capacity`` entries is split by one more bit until
it fits. Buckets are thus ranges of slots, each written and read by its own task.

Everything runs as DataFrame expressions.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch.plans.session import ensure_checkpoint_dir

DIRECTORY_BITS = 12
BUCKET_ENTRIES = 100_000

# Longer runs of blanks and single blanks other than a space; a plain space needs no rewriting.
_BLANKS = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"


def normalised(documents: DataFrame) -> DataFrame:
    """doc_id, the text with every run of blanks as one space (null: empty), and its slot."""
    text = F.regexp_replace(F.coalesce(F.col("text"), F.lit("")), _BLANKS, " ")
    return documents.select("doc_id", text.alias("text")).withColumn("slot", F.xxhash64("text"))


def bucket_directory(entries: DataFrame, capacity: int = BUCKET_ENTRIES, bits: int = DIRECTORY_BITS) -> DataFrame:
    """Map every ``bits``-bit slot prefix to its bucket: the shortest shared prefix (depth, head)
    with at most ``capacity`` entries. It never has more than 2**bits rows."""
    prefixes = entries.groupBy(F.shiftrightunsigned("slot", 64 - bits).alias("prefix")).count()
    levels = prefixes.select("*", F.explode(F.sequence(F.lit(0), F.lit(bits))).alias("depth"))
    levels = levels.withColumn("head", F.expr(f"shiftright(prefix, {bits} - depth)"))
    sizes = levels.groupBy("depth", "head").agg(F.sum("count").alias("size"))
    fitting = levels.join(sizes, ["depth", "head"]).where((F.col("size") <= capacity) | (F.col("depth") == bits))
    return fitting.groupBy("prefix").agg(F.min(F.struct("depth", "head")).alias("bucket")).select("prefix", "bucket.*")


def write_index(documents: DataFrame, capacity: int = BUCKET_ENTRIES, bits: int = DIRECTORY_BITS) -> DataFrame:
    """Write the index of distinct texts and return it: depth, head, slot, text_sha256, keep_id
    (smallest doc_id) and group_size."""
    spark = documents.sparkSession
    folder = f"{ensure_checkpoint_dir(spark)}/text-index-{uuid.uuid4().hex}"
    entries = (
        normalised(documents).groupBy("slot", "text")
        .agg(F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        .select("slot", F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size")
    )
    entries.write.parquet(f"{folder}/entries")
    entries = spark.read.parquet(f"{folder}/entries")
    directory = bucket_directory(entries, capacity, bits)
    (
        entries.withColumn("prefix", F.shiftrightunsigned("slot", 64 - bits))
        .join(F.broadcast(directory), "prefix").drop("prefix")
        .repartition("depth", "head").sortWithinPartitions("depth", "head", "slot")
        .write.parquet(f"{folder}/buckets")
    )
    return spark.read.parquet(f"{folder}/buckets")


def duplicate_groups(documents: DataFrame) -> DataFrame:
    """Each document with the copy that stays.

    ``documents`` needs columns doc_id (unique integers) and text; others are ignored. Returns
    doc_id, keep_id (smallest doc_id with an equal text), group_size, kept and text_sha256. Null
    and empty texts are equal to each other; a text of blanks only equals a single space.
    """
    index = write_index(documents).select("slot", "text_sha256", "keep_id", "group_size")
    digests = normalised(documents).select("doc_id", "slot", F.sha2("text", 256).alias("text_sha256"))
    return digests.join(index, ["slot", "text_sha256"]).select(
        "doc_id", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"), "text_sha256"
    )


def exact_dedup(spark, data_dir: str) -> DataFrame:
    """Exact duplicate groups of ``documents``."""
    return duplicate_groups(spark.read.parquet(f"{data_dir}/documents.parquet"))
