"""Detect license notices with MinHash LSH over text windows, verified by shingle containment.

Texts and templates are lowercased and split into alphanumeric tokens, and stop words are removed.
A shingle is two consecutive words, and a window is four shingles. Windows have a stride of two in
texts and one in templates. If four consecutive words of a notice are intact (or all of a three-word
notice), some pair of windows therefore has a Jaccard similarity of at least 0.5. The band count is
the minimum at which such a pair collides with the requested probability.

Each template's collisions are grouped into blocks of the template's length, and the span of text
around each block is verified once. A notice therefore needs only a few verifications per template,
regardless of its length. Everything runs in the JVM. Texts are never shuffled: only span bounds and
shingles that appear in a template are.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spanpanel.functions.names import ColumnOrName
from spanpanel.llm.expressions import shingle_hashes, text_or_empty
from spanpanel.llm.frames import join_lookup, document_key
from spanpanel.llm.license_notices import Notice, common_notices
from spanpanel.sources.checkpoints import checkpoint, checkpoint_scope

# Words too common to form distinctive shingles.
STOP_WORDS = (
    "a",
    "an",
    "and",
    "are",
    "as",
    "at",
    "be",
    "for",
    "in",
    "is",
    "it",
    "of",
    "on",
)
STOP_WORDS += ("or", "that", "the", "this", "to", "with")

SHINGLE_WORDS = 2
WINDOW_SHINGLES = 4
WINDOW_STRIDE = 2
ROWS_PER_BAND = 2
MIN_WINDOW_SIMILARITY = 0.5

_TOKEN = r"[\p{L}\p{N}]+"


def min_lsh_bands(collision_probability: float) -> int:
    """Return the fewest bands that reach ``collision_probability`` at ``MIN_WINDOW_SIMILARITY``."""
    band_miss_probability = 1 - MIN_WINDOW_SIMILARITY**ROWS_PER_BAND
    return math.ceil(
        math.log(1 - collision_probability) / math.log(band_miss_probability)
    )


def scan_licenses(
    docs: DataFrame,
    notices: Sequence[Notice] | None = None,
    min_containment: float = 0.85,
    collision_probability: float = 0.9999,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Add the sorted ``licenses`` detected anywhere in each text, and their ``containments``.

    Containment is the fraction of a template's shingles found in a single span of the text. When
    licenses from the same family match overlapping spans, those with an exact template match are
    reported. Otherwise the one with the highest score (matched minus missing shingles) is reported,
    including ties. Null and empty texts have no licenses. IDs may be null or duplicated, and
    identical texts get the same result.

    Only the templates are broadcast, with at most one index entry per word and band. Each template
    needs at least three words, excluding stop words, and may be a full license text.
    """
    if not 0 < collision_probability < 1:
        raise ValueError("collision_probability must lie between 0 and 1.")
    num_bands = min_lsh_bands(collision_probability)
    key = document_key(doc_id, text)
    with checkpoint_scope(docs.sparkSession) as keep:
        templates = _build_templates(docs.sparkSession, notices or common_notices())
        texts = docs.select(key.alias("key"), _shingles(text))
        verified = _verify(
            _candidate_spans(texts, templates, num_bands), texts, templates
        )
        above_threshold = checkpoint(
            verified.where(F.col("containment") >= min_containment)
        )
        matches = keep(
            _resolve_overlapping_matches(above_threshold)
            .groupBy("key", "family", "license")
            .agg(F.max("containment").alias("containment"))
            .groupBy("key")
            .agg(
                F.sort_array(F.collect_list(F.struct("license", "containment"))).alias(
                    "matches"
                )
            )
        )

    def build_output_columns(lookup_row: Column) -> dict[str, Column]:
        return {
            "licenses": F.coalesce(lookup_row["matches"]["license"], F.array()),
            "containments": F.coalesce(lookup_row["matches"]["containment"], F.array()),
        }

    return join_lookup(docs, key, matches, build_output_columns)


def _candidate_spans(
    texts: DataFrame, templates: DataFrame, num_bands: int
) -> DataFrame:
    """Return the ``first`` and ``last`` shingle positions of spans a colliding template may match."""
    start = F.col("start")
    template_length = F.col("reach")
    index = _band_keys(templates.withColumn("reach", F.size("shingles")), 1, num_bands)
    return (
        _band_keys(texts, WINDOW_STRIDE, num_bands)
        .join(
            F.broadcast(index.select("band_key", "template", "reach").distinct()),
            "band_key",
        )
        .groupBy("key", "template", F.floor(start / template_length).alias("block"))
        .agg(
            F.min(start - template_length).alias("first"),
            F.max(start + template_length + WINDOW_SHINGLES - 1).alias("last"),
        )
    )


def _verify(candidates: DataFrame, texts: DataFrame, templates: DataFrame) -> DataFrame:
    """Compute each candidate span's ``containment`` and the ``rank`` used to resolve overlaps.

    Each ``tile`` is as wide as the longest span and also includes the next tile's shingles, so a
    span only joins to the tile it starts in, regardless of text length.
    """
    tile_width = (
        3 * templates.agg(F.max(F.size("shingles"))).first()[0] + WINDOW_SHINGLES
    )
    template_shingles = templates.select(F.explode("shingles").alias("shingle"))
    tile = F.floor(F.col("at") / tile_width)
    # Use an outer explode, or Spark would shingle each text again to check for an empty array.
    tiles = (
        texts.select("key", F.posexplode_outer("shingles").alias("at", "shingle"))
        .join(F.broadcast(template_shingles), "shingle", "left_semi")
        .withColumn("tile", F.explode(F.array(tile - 1, tile)))
        .groupBy("key", "tile")
        .agg(F.sort_array(F.collect_set(F.struct("at", "shingle"))).alias("hits"))
    )
    first, last = F.col("first"), F.col("last")
    span_shingles = F.filter("hits", lambda hit: hit["at"].between(first, last))[
        "shingle"
    ]
    n_matched = F.col("found")
    n_expected = F.col("wanted")
    is_exact = (n_matched == n_expected) & _shingles_to_string(
        F.col("stretch")
    ).contains(_shingles_to_string(F.col("shingles")))
    rank = F.struct(
        is_exact.alias("intact"), (n_matched - (n_expected - n_matched)).alias("lead")
    )
    return (
        candidates.withColumn("tile", F.floor(first / tile_width))
        .join(tiles.hint("merge"), ["key", "tile"])
        .join(F.broadcast(templates), "template")
        .withColumn("stretch", span_shingles)
        .withColumn("found", F.size(F.array_intersect("shingles", "stretch")))
        .withColumns({"containment": n_matched / n_expected, "rank": rank})
        .select(
            "key", "family", "license", "tile", "first", "last", "containment", "rank"
        )
    )


def _resolve_overlapping_matches(matches: DataFrame) -> DataFrame:
    """Drop inexact matches outranked by an overlapping match for another license in the family."""
    neighbor_tile = F.explode(F.sequence(F.col("tile") - 1, F.col("tile") + 1))
    competing_matches = (
        matches.withColumn("tile", neighbor_tile).alias("rival").hint("merge")
    )
    is_outranked = F.expr(
        "own.key = rival.key AND own.family = rival.family AND own.tile = rival.tile "
        "AND own.license != rival.license AND own.first <= rival.last AND rival.first <= own.last "
        "AND NOT own.rank.intact AND own.rank < rival.rank"
    )
    return matches.alias("own").join(competing_matches, is_outranked, "left_anti")


def _shingles_to_string(shingles: Column) -> Column:
    return F.concat_ws(" ", F.lit(""), shingles.cast("array<string>"), F.lit(""))


def _shingles(text: ColumnOrName) -> Column:
    words = F.regexp_extract_all(F.lower(text_or_empty(text)), F.lit(_TOKEN), 0)
    content_words = F.filter(words, lambda word: ~word.isin(*STOP_WORDS))
    return shingle_hashes(content_words, SHINGLE_WORDS).alias("shingles")


def _build_templates(spark: SparkSession, notices: Sequence[Notice]) -> DataFrame:
    """Return each notice's ``template`` ID, ``shingles`` and distinct shingle count (``wanted``)."""
    values_by_field = zip(Notice._fields, zip(*notices))
    fields = (F.lit(list(values)).alias(name) for name, values in values_by_field)
    indexed = spark.range(1).select(
        F.posexplode(F.arrays_zip(*fields)).alias("template", "notice")
    )
    templates = checkpoint(
        indexed.select("template", "notice.*", _shingles(F.col("notice.text")))
    )
    templates = templates.withColumn("wanted", F.size(F.array_distinct("shingles")))
    if too_short := templates.where("wanted < 2").first():
        raise ValueError(
            f"The notice {too_short.text!r} has fewer than three telling words."
        )
    return templates


def _band_keys(rows: DataFrame, stride: int, num_bands: int) -> DataFrame:
    """Return one row per window and LSH band, with the window's ``start`` and the ``band_key``.

    Spark's code generation runs the explodes as nested loops without copying the row. If the last
    window extends past the end of the text, it is padded with its first shingle.
    """
    last_start = F.greatest(F.size("shingles") - WINDOW_SHINGLES + stride - 1, F.lit(0))
    shingle_cols = {
        f"member_{offset}": F.coalesce(
            F.get("shingles", F.col("start") + offset), F.get("shingles", "start")
        )
        for offset in range(WINDOW_SHINGLES)
    }
    seed_cols = {
        f"seed_{row}": F.xxhash64("band", F.lit(row)) for row in range(ROWS_PER_BAND)
    }
    min_hashes = [
        F.least(
            *(
                F.xxhash64(F.col(shingle).bitwiseXOR(F.col(seed)))
                for shingle in shingle_cols
            )
        )
        for seed in seed_cols
    ]
    return (
        rows.withColumn(
            "start", F.explode(F.sequence(F.lit(0), last_start, F.lit(stride)))
        )
        .withColumns(shingle_cols)
        .withColumn("band", F.explode(F.sequence(F.lit(1), F.lit(num_bands))))
        .withColumns(seed_cols)
        .withColumn("band_key", F.xxhash64(*min_hashes))
    )
