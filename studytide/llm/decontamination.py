"""Benchmark decontamination: find test items in training documents by BM25 retrieval.

Spark builds an inverted index of the test items and broadcasts it in shards of bounded size. Every
passage of every document is queried against each shard. The search runs map-side, so the corpus
is never shuffled.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from studytide.llm.batches import apply_text_kernel
from studytide.llm.frames import materialize
from studytide.llm.kernels.arrays import iter_chunks
from studytide.llm.kernels.leaks import LeakFinder, LeakRules, term_lists

MAX_SHARD_TERMS = 1_000_000
_LEAKS_SCHEMA = "array<struct<item_id: bigint, score: double, question_overlap: double, answer_overlap: double>>"


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    rules: LeakRules = LeakRules(),
    max_shard_terms: int = MAX_SHARD_TERMS,
) -> DataFrame:
    """Return ``doc_id``, a ``contaminated`` flag and ``leaks`` sorted by item id for each row of ``docs``.

    ``items`` has an integer ``item_id``, a ``question`` and an optional ``answer``. Each leak contains
    the item's id, its best relative BM25 ``score``, and its ``question_overlap`` and ``answer_overlap``;
    see ``LeakRules``. Case, punctuation and whitespace are ignored.

    Null and empty documents are clean, and long ones are not truncated. A question or answer with no
    terms has a null overlap and is not required to match; an item with no terms never matches. Identical
    items are deduplicated. Ids are passed through, including nulls and duplicates. If ``items`` is
    empty, every document is clean.
    """
    annotated = _with_leaks(
        docs.select("doc_id", "text"), items, rules, max_shard_terms
    )
    contaminated = F.size("leaks") > 0
    return annotated.select(
        "doc.doc_id",
        contaminated.alias("contaminated"),
        F.array_sort("leaks").alias("leaks"),
    )


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    rules: LeakRules = LeakRules(),
    max_shard_terms: int = MAX_SHARD_TERMS,
) -> DataFrame:
    """Drop the documents that ``find_leaks`` flags as contaminated and return the rest unchanged."""
    return (
        _with_leaks(docs, items, rules, max_shard_terms)
        .filter(F.size("leaks") == 0)
        .select("doc.*")
    )


def index_items(items: DataFrame, rules: LeakRules = LeakRules()) -> DataFrame:
    """Tokenise each item's ``question`` and ``answer`` and build its ``postings`` (``part``, ``term``, ``impact``).

    Each item is split into equal-length parts, with one index entry per part. A term's impact is its
    BM25 weight in the entry divided by the entry's total weight.
    """
    answer = F.col("answer") if "answer" in items.columns else F.lit(None)
    texts = items.select(
        F.col("item_id").cast("bigint"),
        "question",
        answer.cast("string").alias("answer"),
    )
    token_cols = [_tokenize(column).alias(column) for column in ("question", "answer")]
    item_hash = F.sha2(F.to_json(F.struct("*")), 256).alias("item")
    parsed = materialize(texts.distinct().select(item_hash, "item_id", *token_cols))

    terms = F.concat("question", "answer")
    occurrences = parsed.select(
        "item", F.size(terms).alias("n"), F.posexplode(terms).alias("place", "term")
    )
    part = F.floor(
        F.col("place") * F.ceil(F.col("n") / rules.entry_terms) / F.col("n")
    ).alias("part")
    term_freqs = materialize(
        occurrences.groupBy("item", part, "term").agg(F.count("*").alias("tf"))
    )
    n_entries, n_terms = term_freqs.agg(
        F.count_distinct("item", "part"), F.sum("tf")
    ).first()
    idf = F.log1p((n_entries - F.count("*") + 0.5) / (F.count("*") + 0.5))
    weighted = term_freqs.join(
        materialize(term_freqs.groupBy("term").agg(idf.alias("idf"))), "term"
    )

    relative_length = F.sum("tf") * n_entries / (n_terms or 1)
    entries = weighted.groupBy("item", "part").agg(
        F.array_sort(F.collect_list(F.struct("term", "tf", "idf"))).alias("terms"),
        (rules.k1 * (1 - rules.b + rules.b * relative_length)).alias("saturation"),
    )

    def bm25_weight(term: Column) -> Column:
        return term.idf * term.tf * (rules.k1 + 1) / (term.tf + F.col("saturation"))

    def to_posting(term: Column) -> Column:
        return F.struct(
            "part",
            term.term.alias("term"),
            (bm25_weight(term) / F.col("whole")).alias("impact"),
        )

    entries = entries.withColumn(
        "whole",
        F.aggregate("terms", F.lit(0.0), lambda acc, term: acc + bm25_weight(term)),
    )
    postings = entries.groupBy("item").agg(
        F.flatten(F.collect_list(F.transform("terms", to_posting))).alias("postings")
    )
    return parsed.join(postings, "item")


def _with_leaks(
    docs: DataFrame, items: DataFrame, rules: LeakRules, max_shard_terms: int
) -> DataFrame:
    annotated = docs.select(
        F.struct("*").alias("doc"), F.array().cast(_LEAKS_SCHEMA).alias("leaks")
    )
    for shard_idx, shard in enumerate(
        _iter_shards(materialize(index_items(items, rules)), max_shard_terms)
    ):
        # Materialise each pass before starting the next so a task holds only one shard in memory at a time.
        annotated = materialize(annotated) if shard_idx else annotated
        annotated = annotated.withColumn("found", _search_shard(shard, rules))
        annotated = annotated.select("doc", F.concat("leaks", "found").alias("leaks"))
    return annotated


def _iter_shards(index: DataFrame, max_terms: int) -> Iterator[DataFrame]:
    """Hash-partition the index, adding shards until each holds at most ``max_terms`` terms or a single item."""
    term_count = F.size("question") + F.size("answer")
    n_shards = 1
    while True:
        shard_key = F.pmod(F.xxhash64("item"), F.lit(n_shards))
        shard_stats = (
            index.groupBy(shard_key).agg(F.sum(term_count), F.count("*")).collect()
        )
        largest_size = max(
            (n_terms for _, n_terms, n_items in shard_stats if n_items > 1), default=0
        )
        if largest_size <= max_terms:
            return (
                index.filter(shard_key == shard_id).drop("item")
                for shard_id, _, _ in sorted(shard_stats)
            )
        n_shards = n_shards * largest_size // max_terms + 1


def _search_shard(shard: DataFrame, rules: LeakRules) -> Column:
    broadcast_shard = shard.sparkSession.sparkContext.broadcast(
        shard.toArrow().combine_chunks()
    )

    def search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        finder = LeakFinder(broadcast_shard.value, rules)
        for texts in batches:
            yield pa.concat_arrays(
                [finder.find(texts[chunk]) for chunk in iter_chunks(texts)]
            )

    return F.arrow_udf(search, _LEAKS_SCHEMA).asNondeterministic()(
        F.make_valid_utf8("doc.text")
    )


def _tokenize(column: str) -> Column:
    return apply_text_kernel(term_lists, "array<string>", F.make_valid_utf8(column))
