"""Exact Jaccard similarity self-join over the word shingles of a corpus.

1. Deduplicate identical texts and count shingle frequencies (``shingle_counts``). Prune texts with
   too many unique shingles to match, and compute signatures for the rest (``prefix_signatures``).
2. Select one text per signature as its *pivot*. A pivot's *candidate group* contains all texts of
   the signatures that selected it, so any two similar texts share at least one group.
3. Split each group into blocks of bounded size and verify each block (``jaccard_tiles``). This
   fully resolves small groups and connects large near-duplicate clusters through their pivot.
4. In multi-block groups, verify the texts outside the largest component against all other texts,
   block by block. Pairs that are already connected cannot change the result.

This finds connected components without materializing all pairs. Only texts that fall just below the
threshold with many others need more than a few comparisons, and that work is spread across tasks.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from spanpanel.functions.names import ColumnOrName, column
from spanpanel.llm.expressions import WORD, text_or_empty
from spanpanel.llm.frames import join_lookup, unique_column_name
from spanpanel.llm.jaccard_tiles import (
    LINK_SCHEMA,
    MERGE_SCHEMA,
    merge_tile_components,
    find_similar_pairs,
)
from spanpanel.llm.prefix_signatures import SignatureScheme
from spanpanel.llm.shingle_counts import (
    MESSAGE_SCHEMA,
    ShingleFrequencies,
    count_chunk,
    shingle_sets,
    total_bucket,
)
from spanpanel.operators.graphs import component_labels
from spanpanel.operators.joins import lookup_join
from spanpanel.session import shuffle_partitions
from spanpanel.sources.checkpoints import checkpoint, checkpoint_scope

_PROFILE_SCHEMA = pa.schema(
    {
        "digest": pa.binary(),
        "size": pa.int64(),
        "typicality": pa.float64(),
        "shared": pa.list_(pa.int64()),
        "signatures": pa.list_(pa.int64()),
        "reaches": pa.list_(pa.int64()),
    }
)
# Fixed cost per row, measured in shingles. It caps the row count of a block of short texts.
_ROW_OVERHEAD_SHINGLES = 256


@dataclass(frozen=True)
class JaccardJoin:
    """Match documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    ASCII letters are lowercased. A text shorter than ``shingle_words`` forms a single shingle. Null
    texts and texts without words have no shingles and never match. The threshold is inclusive.
    Shingles are compared by their 64-bit hashes.

    The remaining settings do not affect results: ``class_limits`` sets the maximum frequencies for
    indexing shingles singly, in pairs and so on, ``chunk_bytes`` the amount of text per counting
    chunk, and ``block_shingles`` the number of shingles per verification block.
    """

    threshold: float = 0.75
    shingle_words: int = 5
    class_limits: tuple[int, ...] = (64, 16_384)
    chunk_bytes: int = 4 << 20
    block_shingles: int = 1 << 18

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or self.shingle_words < 1:
            raise ValueError(
                "The threshold must be in (0, 1], and a shingle needs a word."
            )

    def components(
        self, docs: DataFrame, doc_id: str = "doc_id", text: str = "text"
    ) -> DataFrame:
        """Add ``n_shingles`` and ``component_id``, the smallest id in the connected component.

        All rows are returned, and unmatched rows use their own id. Rows with the same id but
        different texts are separate documents. Rows with a null id are matched as usual, but
        ``component_id`` is null only if the component has no non-null id.
        """

        def build_output_columns(match: Column) -> dict[str, Column]:
            min_id = F.when(match["size"] > 0, match["first"]["id"])
            return {
                "n_shingles": match["size"],
                "component_id": min_id.otherwise(column(doc_id)),
            }

        return join_lookup(
            docs,
            _text_digest(text),
            self._classes(docs, doc_id, text),
            build_output_columns,
        )

    def deduplicate(
        self, docs: DataFrame, doc_id: str = "doc_id", text: str = "text"
    ) -> DataFrame:
        """Keep the first document per component, ordered by id (nulls last) and then by text hash.

        Documents without words are deduplicated only on identical id and text.
        """
        key_col = unique_column_name(docs, "key")
        is_first_col = unique_column_name(docs, "first")
        canonical = self._classes(docs, doc_id, text).where("key = first.digest")
        canonical = canonical.select(
            F.col("first").alias(key_col), F.lit(True).alias(is_first_col)
        )
        # Include the id in the join key to avoid partition skew from heavily duplicated texts.
        return (
            docs.withColumn(key_col, _document_key(column(doc_id), _text_digest(text)))
            .join(canonical.hint("shuffle_hash"), key_col, "left")
            .where(F.col(is_first_col) | ~text_or_empty(text).rlike(WORD))
            .dropDuplicates([key_col])
            .drop(key_col, is_first_col)
        )

    def links(
        self, docs: DataFrame, doc_id: str = "doc_id", text: str = "text"
    ) -> DataFrame:
        """Return all similar pairs of distinct texts as ``doc_id``, ``other_id``, ``similarity``.

        Each text is identified by the smallest id among its exact duplicates, and the smaller id
        comes first. The output has one row per pair, so prefer ``components`` for large
        near-duplicate clusters.
        """
        threshold = self._scheme.threshold
        n_blocks = F.col("blocks")
        with checkpoint_scope(docs.sparkSession) as retain:
            nodes, profiles = self._distinct_texts(docs, doc_id, text)
            tiles = _assign_tiles(
                self._members(profiles), _hash_block_id(n_blocks), n_blocks
            )
            by_tile = _group_by_tile(tiles, profiles)
            tile_pairs = by_tile.applyInArrow(
                lambda tile: find_similar_pairs(tile, threshold), LINK_SCHEMA
            )
            doc_keys = checkpoint(
                nodes.select("node", _document_key(F.col("id"), F.col("digest")))
            )
            pairs = checkpoint(tile_pairs.distinct())
            for side in ("one", "other"):
                pairs = lookup_join(pairs, doc_keys.toDF(side, f"{side}_name"), [side])
            return retain(
                pairs.select(
                    F.least("one_name", "other_name")["id"].alias("doc_id"),
                    F.greatest("one_name", "other_name")["id"].alias("other_id"),
                    "similarity",
                )
            )

    @property
    def _scheme(self) -> SignatureScheme:
        return SignatureScheme(
            Fraction(self.threshold).limit_denominator(), self.class_limits
        )

    def _classes(self, docs: DataFrame, doc_id: str, text: str) -> DataFrame:
        """Map each text digest (``key``) to its ``size`` and canonical document (``first``)."""
        with checkpoint_scope(docs.sparkSession) as retain:
            nodes, profiles = self._distinct_texts(docs, doc_id, text)
            nodes = nodes.withColumnRenamed("node", "label")
            for label_map in self._merges(profiles):
                nodes = _relabel(nodes, label_map)
            nodes = checkpoint(nodes)
            canonical_key = F.min(_document_key(F.col("id"), F.col("digest"))).alias(
                "first"
            )
            joined = lookup_join(
                nodes, nodes.groupBy("label").agg(canonical_key), ["label"]
            )
            return retain(joined.select(F.col("digest").alias("key"), "size", "first"))

    def _distinct_texts(
        self, docs: DataFrame, doc_id: str, text: str
    ) -> tuple[DataFrame, DataFrame]:
        """Return distinct texts (``digest``, ``size``, ``node``, ``id``) and candidate profiles."""
        texts = docs.select(
            column(doc_id).alias("id"), text_or_empty(text).alias("text")
        )
        texts = texts.withColumn("digest", _text_digest("text"))
        text_counts = checkpoint(
            texts.select("id", "digest", F.octet_length("text").alias("bytes"))
            .groupBy("digest", "bytes")
            .agg(F.min("id").alias("id"), F.count("*").alias("copies"))
        )
        profiles = self._profiles(texts.drop("id"), text_counts)
        nodes = profiles.join(text_counts, "digest").select(
            "digest", "size", "node", "id"
        )
        return nodes, profiles.where(F.isnotnull("typicality"))

    def _profiles(self, texts: DataFrame, text_counts: DataFrame) -> DataFrame:
        """Profile each distinct text and assign it a ``node`` id. The texts are shuffled once."""
        total_bytes = text_counts.agg(F.sum("bytes")).first()[0] or 0
        n_chunks = max(
            math.ceil(total_bytes / self.chunk_bytes),
            shuffle_partitions(texts.sparkSession),
        )
        # Deduplicate hot keys before the shuffle so that they do not skew chunk sizes.
        duplicate_bytes = (F.col("copies") - 1) * (
            F.col("bytes") + _ROW_OVERHEAD_SHINGLES
        )
        hot_keys = checkpoint(
            text_counts.where(duplicate_bytes > self.chunk_bytes / 8)
            .select("digest")
            .distinct()
        )
        deduped_hot_texts = lookup_join(
            texts, hot_keys, ["digest"], "left_semi"
        ).distinct()
        chunks = (
            lookup_join(texts, hot_keys, ["digest"], "left_anti")
            .unionByName(deduped_hot_texts)
            .withColumn("chunk", F.pmod(F.xxhash64("digest"), F.lit(n_chunks)))
            .groupBy("chunk")
        )
        scheme = self._scheme
        shingle_words = self.shingle_words
        shingle_totals = (
            chunks.applyInArrow(
                lambda chunk: count_chunk(chunk, shingle_words, n_chunks),
                MESSAGE_SCHEMA,
            )
            .groupBy("bucket")
            .applyInArrow(total_bucket, MESSAGE_SCHEMA)
        )
        profiles = chunks.cogroup(shingle_totals.groupBy("chunk")).applyInArrow(
            lambda chunk, totals: _profile_chunk(
                chunk, ShingleFrequencies(totals, n_chunks), scheme, shingle_words
            ),
            from_arrow_schema(_PROFILE_SCHEMA),
        )
        return checkpoint(profiles.withColumn("node", F.monotonically_increasing_id()))

    def _members(self, profiles: DataFrame) -> DataFrame:
        """Return candidate group members with a ``label`` and the group's number of ``blocks``."""
        members = checkpoint(_candidate_groups(profiles)).withColumn(
            "label", F.col("node")
        )
        n_blocks = F.ceil(_estimated_load() / self.block_shingles).alias("blocks")
        return lookup_join(
            members,
            checkpoint(members.groupBy("pivot").agg(n_blocks)),
            ["pivot"],
            "inner",
        )

    def _merges(self, profiles: DataFrame) -> list[DataFrame]:
        """Return label mappings that, applied in order, give each component a single label."""
        members = self._members(profiles)
        n_blocks = F.col("blocks")
        is_pivot = F.col("node") == F.col("pivot")
        block_ids = F.when(is_pivot, _block_ids(n_blocks)).otherwise(
            F.array(_hash_block_id(n_blocks))
        )
        diagonal_cols = {"row": F.col("own"), "column": F.col("own")}
        diagonal_tiles = members.withColumn("own", F.explode(block_ids)).withColumns(
            diagonal_cols
        )
        label_maps = [self._verify(diagonal_tiles, profiles)]
        large_groups = members.where(n_blocks > 1)
        if not large_groups.isEmpty():
            cross_block_tiles = self._tiles_across(
                _relabel(large_groups, label_maps[0])
            )
            if not cross_block_tiles.isEmpty():
                label_maps.append(self._verify(cross_block_tiles, profiles))
        return label_maps

    def _tiles_across(self, members: DataFrame) -> DataFrame:
        """Pair each block outside a group's largest component with every block in that group."""
        members = checkpoint(members.drop("blocks"))
        component_loads = members.groupBy("pivot", "label").agg(
            _estimated_load().alias("load")
        )
        largest = F.max(F.struct("load", "label"))
        block_counts = component_loads.groupBy("pivot").agg(
            largest["label"].alias("main"),
            F.ceil((F.sum("load") - largest["load"]) / self.block_shingles).alias(
                "outer"
            ),
            F.ceil(largest["load"] / self.block_shingles).alias("inner"),
        )
        n_outer = F.col("outer")
        n_inner = F.col("inner")
        in_main = F.col("label") == F.col("main")
        block_id = F.when(in_main, n_outer + _hash_block_id(n_inner)).otherwise(
            _hash_block_id(n_outer)
        )
        n_paired_blocks = F.when(in_main, n_outer).otherwise(n_outer + n_inner)
        unresolved = lookup_join(
            members, block_counts.where(n_outer > 0), ["pivot"], "inner"
        )
        return checkpoint(
            _assign_tiles(unresolved, block_id, n_paired_blocks).drop(
                "main", "outer", "inner"
            )
        )

    def _verify(self, tiles: DataFrame, profiles: DataFrame) -> DataFrame:
        """Verify the candidate pairs in each tile and return the resulting component labels."""
        threshold = self._scheme.threshold
        by_tile = _group_by_tile(tiles, profiles)
        edges = by_tile.applyInArrow(
            lambda tile: merge_tile_components(tile, threshold), MERGE_SCHEMA
        )
        return component_labels(edges)


def _assign_tiles(
    members: DataFrame, block_id: Column, n_paired_blocks: Column
) -> DataFrame:
    """Replicate members to the tiles pairing their block with each id below ``n_paired_blocks``."""
    return (
        members.withColumn("own", block_id)
        .withColumn("other", F.explode(_block_ids(n_paired_blocks)))
        .withColumns(
            {"row": F.least("own", "other"), "column": F.greatest("own", "other")}
        )
        .drop("other")
    )


def _group_by_tile(tiles: DataFrame, profiles: DataFrame) -> GroupedData:
    """Group the shingle sets by tile. Each tile compares block ``row`` with block ``column``."""
    role_cols = {
        "probe": F.col("own") == F.col("row"),
        "answer": F.col("own") == F.col("column"),
    }
    tile_rows = tiles.withColumns(role_cols).join(
        profiles.select("node", "shared"), "node"
    )
    return tile_rows.groupBy("pivot", "row", "column")


def _estimated_load() -> Column:
    return F.sum(F.col("size") + _ROW_OVERHEAD_SHINGLES)


def _text_digest(text: ColumnOrName) -> Column:
    return F.unhex(F.substring(F.sha2(text_or_empty(text), 256), 1, 32))


def _document_key(doc_id: Column, digest: Column) -> Column:
    return F.struct(
        doc_id.isNull().alias("lacks_id"), doc_id.alias("id"), digest.alias("digest")
    )


def _block_ids(n_blocks: Column) -> Column:
    return F.sequence(F.lit(0), n_blocks - 1)


def _hash_block_id(n_blocks: Column) -> Column:
    return F.pmod(F.xxhash64("node", "pivot"), n_blocks)


def _relabel(df: DataFrame, label_map: DataFrame) -> DataFrame:
    joined = lookup_join(df, label_map.toDF("label", "merged"), ["label"])
    return joined.withColumn("label", F.coalesce("merged", "label")).drop("merged")


def _candidate_groups(profiles: DataFrame) -> DataFrame:
    """Return each ``pivot`` with the ``node``, ``size`` and ``reach`` of its candidate texts.

    All signatures use the same ranking (highest ``typicality`` first), so the many signatures of a
    near-duplicate cluster map to few pivots. A length filter drops a text from a signature if all
    texts with that signature are too large to match it, or it is too large to match any of them.
    """
    rank = F.col("typicality") + F.xxhash64("node") / 2.0**80
    entries = F.arrays_zip(
        F.col("signatures").alias("signature"), F.col("reaches").alias("reach")
    )
    postings = profiles.select("node", "size", rank.alias("rank"), F.inline(entries))
    pivots = (
        postings.groupBy("signature")
        .agg(
            F.max_by("node", "rank").alias("pivot"),
            F.min("size").alias("smallest"),
            F.max("reach").alias("farthest"),
            F.count("*").alias("texts"),
        )
        .where("texts > 1 AND smallest <= farthest")
        .drop("texts")
    )
    return (
        lookup_join(postings.drop("rank"), pivots, ["signature"], "inner")
        .where("reach >= smallest AND size <= farthest")
        .groupBy("pivot", "node", "size")
        .agg(F.max("reach").alias("reach"))
    )


def _profile_chunk(
    chunk: pa.Table,
    frequency_lookup: ShingleFrequencies,
    scheme: SignatureScheme,
    shingle_words: int,
) -> pa.Table:
    """Compute each distinct text's shingle count, plus a full profile if it could have a match."""
    profiles = {}
    for digest, shingles in zip(
        chunk["digest"].to_pylist(), shingle_sets(chunk["text"], shingle_words)
    ):
        if digest in profiles:
            continue
        profiles[digest] = profile = {"digest": digest, "size": len(shingles)}
        frequencies = frequency_lookup.of(shingles)
        shared = np.flatnonzero(frequencies > 1)
        if scheme.may_link(len(shingles), len(shared)):
            signatures = scheme.signatures(
                len(shingles), shingles[shared], frequencies[shared]
            )
            profile.update(
                typicality=np.log(frequencies).mean(),
                shared=shingles[shared].view(np.int64),
                signatures=np.fromiter(signatures.keys(), np.int64),
                reaches=np.fromiter(signatures.values(), np.int64),
            )
    return pa.Table.from_pylist(list(profiles.values()), _PROFILE_SCHEMA)
