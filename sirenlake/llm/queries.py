"""Predefined queries that run each corpus operator with default settings on a directory of tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_sort,
    asc_nulls_last,
    coalesce,
    col,
    crc32,
    get,
    length,
    lit,
    lower,
    regexp_extract,
    size,
    to_json,
    transform,
)

from sirenlake.llm import (
    exact_dedup,
    jaccard_join,
    language_id,
    licenses,
    packing,
    quality_classifier,
    site_quality,
    stupid_backoff,
)
from sirenlake.llm.mixing import MixConfig
from sirenlake.llm.quality_rules import QualityRules
from sirenlake.llm.tables import load
from sirenlake.operators.ordering import number_rows

END_OF_DOCUMENT = 2

# Weights are assigned round-robin to the sources, sorted by name.
SOURCE_WEIGHTS = (3, 1, 2)
MIX_VOLUME = 1.5

# Exact matches of these phrases are reported separately from other matches.
BASE_PHRASES = ("mit license", "apache license", "general public license")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return each piece's placement and checksum."""
    return packing.pack(
        checksummed_pieces(load(spark, data_dir, "documents")).drop("ids")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics, perplexity and quality filter result."""
    return QualityRules().report(load(spark, data_dir, "documents"))


def similarity_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and number of matches with similarity >= 0.8."""
    return jaccard_join.find_similarity_clusters(load(spark, data_dir, "documents"))


def site_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each document's probability of high quality from its text and the rest of its site.

    A document's URL is the lexicographically first one in ``pages`` that ends in its id. If none
    matches, the host falls back to its source and the path to its language.
    """
    docs = load(spark, data_dir, "documents")
    classifier = quality_classifier.train(docs, load(spark, data_dir, "labels"))
    url_doc_id = regexp_extract(
        "url", r"^[^?#]*/(\d+)(?:\.html|/)?(?:[?#]|$)", 1
    ).try_cast("long")
    pages = load(spark, data_dir, "pages").groupBy(url_doc_id.alias("doc_id"))
    host, path = site_quality.parse_site(col("url"))
    docs_with_site = (
        classifier.with_evidence(docs, "doc_id", "source", "lang")
        .join(pages.agg(F.min("url").alias("url")), "doc_id", "left")
        .withColumns({"host": coalesce(host, "source"), "path": coalesce(path, "lang")})
    )
    return site_quality.pool_evidence(docs_with_site)


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size of each document's exact-duplicate group and which document is retained."""
    marked = exact_dedup.mark_duplicates(load(spark, data_dir, "documents"))
    return marked.withColumn("text_sha256", lower(F.hex("digest"))).drop("digest")


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the 25% ``held_out`` split from training."""
    docs = load(spark, data_dir, "documents")
    held_out = (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
    predictions = language_id.train(docs.filter(~held_out)).identify(docs)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), *predictions.columns[1:]
    )


def backoff_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a leave-one-out word trigram model."""
    return stupid_backoff.score_leave_one_out(load(spark, data_dir, "documents"))


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the licences mentioned in each document. ``score`` is the best match's edit similarity
    (1 - edits / phrase length), or 0 if there is no match."""

    def format_labels(matches: Column) -> Column:
        return array_join(array_sort(array_distinct(matches["label"])), ",")

    matches = col("matches")
    base_matches = F.filter(
        matches, lambda m: (m["edits"] == 0) & m["phrase"].isin(*BASE_PHRASES)
    )
    similarities = transform(matches, lambda m: 1 - m["edits"] / length(m["phrase"]))
    return licenses.find_notices(load(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        size(base_matches).cast("long").alias("n_base"),
        array_min(base_matches["word"]).alias("first_word"),
        array_max(base_matches["word"]).alias("last_word"),
        format_labels(base_matches).alias("base_labels"),
        format_labels(matches).alias("labels"),
        coalesce(array_max(similarities), lit(0.0)).alias("score"),
        to_json(matches).alias("matches"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to a mix 1.5 times the corpus size."""
    docs = load(spark, data_dir, "documents")
    sampled_words = (col("size") * col("copies")).alias("taken")
    return (
        build_default_mix(docs)
        .plan(docs)
        .select(
            "doc_id",
            "size",
            "source_size",
            "target",
            sampled_words,
            "source",
            "rate",
            "copies",
        )
    )


def build_default_mix(docs: DataFrame) -> MixConfig:
    """Build a mix that assigns ``SOURCE_WEIGHTS`` round-robin to the sorted sources, nulls last."""
    sources = number_rows(
        docs.select("source").distinct(), "place", [asc_nulls_last("source")]
    )
    weight_idx = ((col("place") - 1) % len(SOURCE_WEIGHTS)).cast("int")
    weight = get(lit(list(SOURCE_WEIGHTS)), weight_idx)
    return MixConfig(sources.select("source", weight.alias("weight")), MIX_VOLUME)


def checksummed_pieces(docs: DataFrame) -> DataFrame:
    """Tokenize and split documents, adding a CRC-32 checksum of each piece's token ids."""
    pieces = packing.tokenize_and_split(docs, END_OF_DOCUMENT)
    return pieces.select(
        *pieces.drop("ids").columns, crc32("ids").alias("ids_crc32"), "ids"
    )
