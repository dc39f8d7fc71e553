"""Queries that run the corpus operators with production settings on a folder of tables.

The folder contains ``documents`` (doc_id, text, source), ``labels`` (doc_id, quality, toxic) and
``pages`` (page_id, url, html). Each query returns one row per document or page.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spanpanel.llm.bpe import BytePairCodec, TextDecoder, read_ranks
from spanpanel.llm.expressions import text_or_empty, word_count
from spanpanel.llm.html_extraction import extract_main_text, fit_block_model
from spanpanel.llm.jaccard_join import JaccardJoin
from spanpanel.llm.licenses import scan_licenses
from spanpanel.llm.line_dedup import delete_repeated_runs
from spanpanel.llm.mixing import mix_sources
from spanpanel.llm.quality import RULE_NAMES, evaluate_quality
from spanpanel.llm.sharding import assign_shards, with_shard_metrics
from spanpanel.llm.toxicity import ToxicityModel, fit_toxicity
from spanpanel.sources.checkpoints import checkpoint
from spanpanel.sources.tables import ensure_min_parallelism, read_table

SHARDS = 24
SOURCE_WEIGHTS = (5, 2, 1)
MIX_BUDGET_SHARE = 1.5
MIX_MAX_REPEATS = 2


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return each text with duplicate runs of lines removed, and the deleted line numbers."""
    docs = delete_repeated_runs(_read_documents(spark, folder))
    return docs.select("doc_id", "text", "deleted_lines")


def token_round_trip(
    spark: SparkSession, folder: str, ranks: str | None = None
) -> DataFrame:
    """Return each text's token count and SHA-256 digests of its token IDs and decoded text.

    Token IDs are hashed as little-endian 32-bit integers. The decoded digest equals that of the
    original text, so the two digests can validate a tokenized corpus without transferring it.
    """
    codec = BytePairCodec(spark, read_ranks(ranks))
    tokens = codec.tokens

    @F.arrow_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def compute_digests(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decoder = TextDecoder(tokens.value)
        for batch in batches:
            fields = {
                "n_tokens": batch.value_lengths().cast(pa.int64()),
                "ids_sha256": _sha256(
                    ids.values.to_numpy().astype("<u4").tobytes() for ids in batch
                ),
                "decoded_sha256": _sha256(decoder.decode(batch).to_pylist()),
            }
            yield pa.StructArray.from_arrays(fields.values(), list(fields))

    audit = compute_digests(codec.encode("text")).alias("audit")
    return (
        _read_documents(spark, folder)
        .select("doc_id", audit)
        .select("doc_id", "audit.*")
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's ``toxic`` flag and the probabilities from the classifier chain."""
    scored = toxicity_model(spark, folder).score(_read_documents(spark, folder))
    is_toxic = F.col("is_toxic").alias("toxic")
    return scored.select("doc_id", is_toxic, "toxic_probability", "spam_probability")


def shard_assignments(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's shard and slot, with a checksum for verifying the written shards.

    ``law`` names the metric the shards are balanced on. Changing the shard count requires
    repacking, so ``grown_shard`` (the shard a document would move to) is always null.
    """
    checksum = F.crc32(text_or_empty("text")).alias("text_crc32")
    doc_metrics = with_shard_metrics(_read_documents(spark, folder))
    doc_metrics = checkpoint(
        doc_metrics.select("doc_id", "size", "n_tokens", "text_group", checksum)
    )
    return assign_shards(doc_metrics, SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "n_tokens",
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the words each document contributes to the mix (``taken``), including repeats."""
    doc_sizes = _read_documents(spark, folder).select(
        "doc_id", "source", word_count("text").alias("size")
    )
    sampled_words = (F.col("size") * F.col("repeats")).alias("taken")
    mixed = training_mix(checkpoint(doc_sizes))
    return mixed.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "repeats"
    )


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main content of each web page as plain text."""
    pages = ensure_min_parallelism(read_table(spark, folder, "pages"), "page_id")
    n_chars = F.length("text").cast("long").alias("n_chars")
    extracted = extract_main_text(pages, fit_block_model(pages))
    return extracted.select("page_id", "url", "text", n_chars)


def declared_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Return the licenses that each document declares."""
    return scan_licenses(_read_documents(spark, folder)).select(
        "doc_id", "licenses", "containments"
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's ``kept`` flag, quality metrics and line removal statistics."""
    metric_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    removal_cols = (*(f"n_{rule}_lines" for rule in RULE_NAMES), "lost_share")
    evaluated = evaluate_quality(_read_documents(spark, folder))
    return evaluated.select(
        "doc_id", *metric_cols, "base_failed", "kept", *removal_cols
    )


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Return the connected component of near duplicates that each document belongs to."""
    components = JaccardJoin().components(_read_documents(spark, folder))
    return components.select("doc_id", "n_shingles", "component_id")


def toxicity_model(spark: SparkSession, folder: str) -> ToxicityModel:
    """Fit a classifier chain on the folder's labels: ``spam`` (quality of 0), then ``toxic``."""
    labels = read_table(spark, folder, "labels").withColumn(
        "spam", F.col("quality") == 0
    )
    return fit_toxicity(_read_documents(spark, folder), labels, ["spam", "toxic"])


def training_mix(
    doc_sizes: DataFrame, identity: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Mix sources with ``SOURCE_WEIGHTS`` assigned round-robin in name order, nulls last."""
    source_index = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weight = F.lit(list(SOURCE_WEIGHTS))[source_index % len(SOURCE_WEIGHTS)]
    weights = doc_sizes.select("source").distinct().withColumn("weight", weight)
    return mix_sources(
        doc_sizes, weights, MIX_BUDGET_SHARE, MIX_MAX_REPEATS, identity=identity
    )


def _read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return ensure_min_parallelism(read_table(spark, folder, "documents"), "doc_id")


def _sha256(values: Iterable[bytes]) -> pa.Array:
    return pa.array(
        [hashlib.sha256(value).hexdigest() for value in values], pa.string()
    )
