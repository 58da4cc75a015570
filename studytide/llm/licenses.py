"""Detect licenses by hashing canonicalized text, following the SPDX matching guidelines.

A text must match a known license variant in full. Each document is looked up as a whole, by paragraph
and by line, since embedded notices appear as their own paragraph or line. A multi-paragraph variant
also matches within a document when all of its paragraph digests appear consecutively and in order.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from studytide.llm.license_texts import CATEGORIES, iter_license_texts
from studytide.operators.joins import Lookup
from studytide.session import create_small_df

# Equivalent spellings of words and stems, applied after punctuation is replaced with spaces.
EQUIVALENT_SPELLINGS = {
    "acknowledgement": "acknowledgment",
    "authoris": "authoriz",
    "copyright owner": "copyright holder",
    "favour": "favor",
    "https": "http",
    "judgement": "judgment",
    "licenc": "licens",
    "non commercial": "noncommercial",
    "non infring": "noninfring",
    "organis": "organiz",
    "programme": "program",
    "recognis": "recogniz",
    "share alike": "sharealike",
    "sub licens": "sublicens",
    "whilst": "while",
}
_LINE_PREFIX = r"[ \t#*/;>!<-]*+"
_COPYRIGHT = rf"(?:copyright:? *+(?:\(c\)|©|\d{{4}}|[\[<]y)|©|\(c\) *+\d{{4}}).*+(?:\n{_LINE_PREFIX}all rights reserved)?"
_LIST_MARKER = r"\(?[0-9a-z][.)][ \t]"
_BLANK_LINES = "\n\n+"


def canonicalize_text(text: Column) -> Column:
    """Normalize case and spelling and strip punctuation, copyright lines and list markers, keeping line breaks."""
    text = F.regexp_replace(
        F.lower(F.coalesce(text, F.lit(""))),
        rf"(?md)^{_LINE_PREFIX}(?:{_COPYRIGHT}|{_LIST_MARKER})",
        "",
    )
    text = F.trim(
        F.regexp_replace(
            F.replace(text, F.lit("&"), F.lit(" and ")), r"[^\p{L}\p{N}\n]+", " "
        )
    )
    wrapped_spellings = {
        variant.replace(" ", "\n"): standard
        for variant, standard in EQUIVALENT_SPELLINGS.items()
    }
    for variant, standard in {
        " \n": "\n",
        "\n ": "\n",
        **EQUIVALENT_SPELLINGS,
        **wrapped_spellings,
    }.items():
        text = F.replace(text, F.lit(variant), F.lit(standard))
    return text


def build_license_catalogue(spark: SparkSession) -> DataFrame:
    """Build the default catalogue with the ``license_id``, ``category`` and ``text`` of every known variant."""
    return create_small_df(
        spark,
        list(iter_license_texts()),
        "license_id string, category string, text string",
    )


def scan_licenses(
    docs_df: DataFrame, catalogue_df: DataFrame | None = None
) -> DataFrame:
    """Return each document's ``doc_id``, canonical ``digest``, sorted ``licenses`` and most restrictive ``category``.

    ``is_license_text`` is true if the entire document matches a known variant. ``catalogue_df`` defaults to
    ``build_license_catalogue``; custom categories rank as most restrictive. Unmatched, null and empty texts
    get the category ``unknown``. Long texts are not truncated. Rows are deduplicated by id and text,
    including rows with null ids, and extra columns are ignored. Empty input produces empty output.
    """
    catalogue_df = (
        build_license_catalogue(docs_df.sparkSession)
        if catalogue_df is None
        else catalogue_df
    )
    license_lookup = Lookup(_license_part_digests(catalogue_df), ["digest"])

    texts_df = docs_df.select(
        "doc_id",
        F.xxhash64("text").alias("text_hash"),
        canonicalize_text(F.col("text")).alias("text"),
    )
    separator = F.array(F.lit(""))
    units = F.concat(
        F.array("text"),
        separator,
        F.split("text", _BLANK_LINES),
        separator,
        F.split("text", "\n"),
    )
    digests_df = texts_df.select(
        "doc_id",
        "text_hash",
        F.posexplode(F.transform(units, _digest)).alias("unit", "digest"),
    )

    is_full_doc = F.col("unit") == 0
    is_match = F.col("license_id").isNotNull()
    is_single_part = F.col("n_parts") == 1
    start = (
        F.when(is_single_part, 0)
        .otherwise(F.col("unit") - F.col("part"))
        .alias("start")
    )
    hit = F.struct("license_id", "category", "wording", start, "n_parts", "part")
    by_document = (
        license_lookup.join(digests_df, "left")
        .filter(is_full_doc | is_match)
        .groupBy("doc_id", "text_hash")
    )
    doc_hits_df = by_document.agg(
        F.max(F.when(is_full_doc, F.col("digest"))).alias("digest"),
        F.array_sort(F.collect_set(F.when(is_match, hit))).alias("hits"),
        F.max(is_full_doc & is_match & is_single_part).alias("is_license_text"),
    )
    return doc_hits_df.withColumn(
        "found", F.filter("hits", _starts_full_license_match)
    ).select(
        "doc_id",
        "digest",
        F.array_distinct("found.license_id").alias("licenses"),
        F.coalesce(
            F.array_max(F.transform("found", _restrictiveness_key)).category,
            F.lit("unknown"),
        ).alias("category"),
        "is_license_text",
    )


def _license_part_digests(catalogue_df: DataFrame) -> DataFrame:
    """Return a ``digest`` for each numbered ``part`` of every ``wording``, both as full text and split by paragraph."""
    text = F.btrim(canonicalize_text(F.col("text")), F.lit("\n"))
    texts_df = catalogue_df.select("license_id", "category", text.alias("text"))
    splits = F.array_distinct(F.array(F.array("text"), F.split("text", _BLANK_LINES)))
    variants_df = texts_df.filter(F.col("text") != "").withColumn(
        "parts", F.explode(splits)
    )
    return variants_df.select(
        "license_id",
        "category",
        F.xxhash64("parts").alias("wording"),
        F.size("parts").alias("n_parts"),
        F.posexplode(F.transform("parts", _digest)).alias("part", "digest"),
    ).distinct()


def _starts_full_license_match(hit: Column, index: Column) -> Column:
    """Check whether ``hit`` starts a complete match.

    Hits are sorted and distinct, so all parts are present if the last one is at its expected index.
    """
    last_part = hit.n_parts - 1
    return (hit.part == 0) & F.get("hits", index + last_part).eqNullSafe(
        hit.withField("part", last_part)
    )


def _restrictiveness_key(hit: Column) -> Column:
    rank = F.array_position(F.lit(CATEGORIES), hit.category)
    return F.struct(
        F.when(rank > 0, rank).otherwise(len(CATEGORIES) + 1),
        hit.category.alias("category"),
    )


def _digest(canonical: Column) -> Column:
    return F.sha2(F.array_join(F.array_remove(F.split(canonical, "\n"), ""), " "), 256)
