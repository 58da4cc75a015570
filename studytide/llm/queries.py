"""Queries that take ``(spark, data_dir)`` and run the text operators over full tables with production settings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from studytide.llm.decontamination import find_leaks
from studytide.llm.frames import materialize
from studytide.llm.licenses import scan_licenses
from studytide.llm.packing import pack_chunks, tokenize_into_chunks
from studytide.llm.quality import evaluate_quality
from studytide.llm.sharding import SlotMap, to_records, assign_shards, plan_shards
from studytide.llm.simhash import find_near_duplicate_groups
from studytide.llm.substrings import find_duplicate_spans
from studytide.session import create_scratch_folder

N_SHARDS = 24


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def load_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the benchmark items. The table has no answer column, so the full text is used as the question."""
    return read_table(spark, data_dir, "benchmark").select(
        "item_id", F.col("text").alias("question")
    )


def build_packing_manifest(docs: DataFrame) -> DataFrame:
    """Pack ``docs`` into 2048-token sequences and return each chunk's position, replacing token ids with a checksum."""
    return pack_chunks(
        tokenize_into_chunks(docs).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    )


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and span counts for duplicate 200-byte substrings, and a hash of the retained bytes."""
    return find_duplicate_spans(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def pattern_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sequence id and offset of every document chunk."""
    return build_packing_manifest(read_table(spark, data_dir, "documents"))


def slot_sharding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a position in one of 24 shards balanced by byte size, using a persisted slot map."""
    checksum = F.crc32(F.coalesce("record.text", F.lit("")).cast("binary")).alias(
        "text_crc32"
    )
    records = to_records(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    records = materialize(
        records.withColumn("record", F.struct("record.doc_id", checksum))
    )
    folder = create_scratch_folder(spark)
    plan_shards(records, N_SHARDS).save(spark, folder)
    slot_map = SlotMap.load(spark, folder)
    return assign_shards(records, slot_map).select(
        "record.doc_id",
        "size",
        "record.text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        F.col("position").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
        F.lit(slot_map.version).alias("map_version"),
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's size and repetition metrics, and whether it passes the quality rules."""
    evaluated = evaluate_quality(read_table(spark, data_dir, "documents"))
    base_columns = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    ]
    return evaluated.select(
        *base_columns, "n_repeat_spans", "covered_fraction", "longest_repeat"
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the known licences that match each document's full text or one of its paragraphs or lines."""
    return scan_licenses(read_table(spark, data_dir, "documents"))


def simhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal fingerprint and the minimum id in its near-duplicate group."""
    groups = find_near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, matched benchmark items, and highest score and overlap."""
    matches = find_leaks(
        read_table(spark, data_dir, "documents"), load_benchmark_items(spark, data_dir)
    )
    return matches.select(
        "doc_id",
        "contaminated",
        F.size("leaks").cast("bigint").alias("n_items"),
        F.col("leaks.item_id").alias("item_ids"),
        F.coalesce(F.array_max("leaks.score"), F.lit(0.0)).alias("best_score"),
        F.coalesce(F.array_max("leaks.question_overlap"), F.lit(0.0)).alias(
            "best_overlap"
        ),
    )
