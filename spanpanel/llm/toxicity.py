"""Multi-label toxicity scoring of documents with a classifier chain."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spanpanel.functions.names import column, to_ddl
from spanpanel.llm.batches import text_slices
from spanpanel.llm.classifier_chain import (
    CategoryModel,
    fit_chain,
    predict_chain,
    text_features,
)
from spanpanel.llm.expressions import text_or_empty
from spanpanel.llm.frames import with_struct_fields
from spanpanel.llm.logistic import SparseRows
from spanpanel.sources.checkpoints import checkpoint, checkpoint_scope


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted classifier chain with one model for each of the ``categories``."""

    categories: tuple[str, ...]
    links: tuple[CategoryModel, ...]

    def score(
        self, docs: DataFrame, threshold: float = 0.5, text: str = "text"
    ) -> DataFrame:
        """Add ``<category>_probability`` and an ``is_<category>`` flag, true above ``threshold``.

        Each text is scored in full and independently, without a shuffle, so identical texts get
        identical scores. A null or empty text is scored like a text with no informative words.
        """
        models = self.links
        probability_cols = [f"{category}_probability" for category in self.categories]

        @F.arrow_udf(to_ddl(dict.fromkeys(probability_cols, "double")))
        def score_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            weights = [model.dense_weights() for model in models]
            for texts in text_slices(batches):
                probabilities = predict_chain(models, weights, text_features(texts))
                yield pa.StructArray.from_arrays(probabilities, probability_cols)

        flags = {
            f"is_{category}": column(name) > threshold
            for category, name in zip(self.categories, probability_cols)
        }
        return with_struct_fields(docs, score_texts(column(text))).withColumns(flags)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    max_examples: int = 8_000,
    num_folds: int = 4,
    seed: int = 0,
    doc_id: str = "doc_id",
    text: str = "text",
) -> ToxicityModel:
    """Fit a classifier chain that predicts ``categories`` in the given order.

    ``labels`` has the document id and a 0/1 or boolean column per category. Training uses the full
    text of at most ``max_examples`` labelled documents, sampled by a seeded hash of their ids.
    Their features are held in driver memory, at about 7 kB per 500-word text.

    A null label excludes the document from that category only, and labels with null or unknown ids
    are ignored. For duplicate ids, a positive label takes precedence and the last text in sort
    order is used. Identical texts share a fold. A category with no positive examples flags nothing.
    """
    if not categories or num_folds < 2:
        raise ValueError("A chain needs a category and at least two folds.")
    feature_batches, label_rows, fold_ids = [], [], []
    with checkpoint_scope(docs.sparkSession):
        examples = _sample_examples(
            docs, labels, categories, max_examples, seed, doc_id, text
        )
        examples = examples.withColumn(
            "fold", F.pmod(F.xxhash64("text"), F.lit(num_folds))
        )
        for batch in _iter_batches(examples):
            feature_batches += (
                _downcast_features(text_features(texts))
                for texts in text_slices([batch["text"]])
            )
            label_rows += batch["labels"].to_pylist()
            fold_ids += batch["fold"].to_pylist()
    targets = np.array(label_rows, dtype=float).reshape(-1, len(categories))
    return ToxicityModel(
        tuple(categories),
        tuple(fit_chain(feature_batches, targets, np.array(fold_ids))),
    )


def _sample_examples(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    max_examples: int,
    seed: int,
    doc_id: str,
    text: str,
) -> DataFrame:
    """Sample ``text`` and ``labels`` for up to ``max_examples`` ids, shuffling only their texts."""
    texts = docs.select(column(doc_id).alias("id"), text_or_empty(text).alias("text"))
    merged_labels = F.array(
        *(F.max(column(name).cast("boolean").cast("int")) for name in categories)
    )
    sampled = checkpoint(
        labels.groupBy(column(doc_id).alias("id"))
        .agg(merged_labels.alias("labels"))
        .where(F.exists("labels", lambda label: label.isNotNull()))
        .join(texts.select("id").distinct(), "id")
        .orderBy(F.xxhash64(F.lit(seed), "id"), "id")
        .limit(max_examples)
    )
    examples = texts.join(F.broadcast(sampled), "id").groupBy("id", "labels")
    return examples.agg(F.max("text").alias("text")).drop("id")


def _iter_batches(
    examples: DataFrame, batch_size: int = 256
) -> Iterator[pa.RecordBatch]:
    """Yield record batches, fetching one partition at a time to avoid loading all texts at once."""
    rows = examples.toLocalIterator()
    while batch := [row.asDict() for _, row in zip(range(batch_size), rows)]:
        yield pa.RecordBatch.from_pylist(batch)


def _downcast_features(features: SparseRows) -> SparseRows:
    rows, columns, values, shape = features
    rows = rows.astype(np.min_scalar_type(shape[0]))
    return SparseRows(rows, columns.astype(np.int32), values.astype(np.float16), shape)
