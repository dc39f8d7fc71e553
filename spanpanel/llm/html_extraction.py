"""Extract the main text of web pages by labelling their blocks with a minimum cut.

A classifier scores each block's log odds of being content, which sets the capacity of its edge to
the source or sink. Pairwise edges connect blocks that are adjacent or close in the element tree.
The minimum cut then keeps a short heading among paragraphs, and drops a long teaser among links.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spanpanel.functions.names import column, to_ddl
from spanpanel.llm.batches import text_slices
from spanpanel.llm.html_layout import FEATURE_NAMES, Cue, Layout
from spanpanel.llm.logistic import SparseRows, fit_logistic
from spanpanel.llm.min_cut import min_cut_labels

# Scale log odds to integer capacities (hundredths) so that flow arithmetic is exact.
_CAPACITY_SCALE = 100
# Total sample weight per class relative to the prior, regardless of the number of examples.
_EVIDENCE = 5.0
_EXAMPLES_PER_PAGE = 40


@dataclass(frozen=True)
class BlockModel:
    """Log-odds weights for ``FEATURE_NAMES``, markup cues, and cutting a full-strength edge."""

    weights: tuple[float, ...] = (-3.5, 0.5, -4.0, 0.4, 0.6, 4.0)
    content_cue: float = 1.5
    boilerplate_cue: float = -20.0
    smoothness: float = 1.5

    def main_text(self, html: str) -> str:
        """Return the content blocks of one page, separated by blank lines."""
        page = Layout(html)
        cue_bias = np.array([self.boilerplate_cue, 0.0, self.content_cue])
        log_odds = (
            page.features @ self.weights
            + cue_bias[page.cues.astype(int) - Cue.BOILERPLATE]
        )
        edge_scale = self.smoothness * _CAPACITY_SCALE
        edges = {
            pair: round(weight * edge_scale)
            for pair, weight in page.closeness().items()
        }
        labels = min_cut_labels(
            np.rint(log_odds * _CAPACITY_SCALE).astype(int).tolist(), edges
        )
        return "\n\n".join(
            block.text for block, is_main in zip(page.blocks, labels) if is_main
        )


def extract_main_text(
    pages: DataFrame, model: BlockModel = BlockModel(), html: str = "html"
) -> DataFrame:
    """Add a ``text`` column with each page's main content, without truncation or a shuffle.

    Character references are decoded, and whitespace within a block, including line breaks, is
    collapsed to one space. Blocks are trimmed and joined in document order by two line feeds.
    Scripts, styles and hidden elements are always excluded. Malformed HTML is parsed on a
    best-effort basis. Null, empty and boilerplate-only pages produce an empty string. The output is
    deterministic, and a block is dropped when both labels have the same cost.
    """

    @F.arrow_udf("string")
    def extract(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for html_slice in text_slices(batches):
            yield pa.array(map(model.main_text, html_slice.to_pylist()), pa.string())

    return pages.withColumn("text", extract(column(html)))


def fit_block_model(
    pages: DataFrame,
    max_pages: int = 1000,
    prior: BlockModel = BlockModel(),
    html: str = "html",
) -> BlockModel:
    """Fit the block classifier to a crawl using weak supervision instead of manual labels.

    Markup cues label blocks as content or boilerplate. The model is trained on the other features,
    so it generalizes to pages without cues. Training uses up to 40 blocks from each of about
    ``max_pages`` hash-sampled pages, capped at ``40 * max_pages`` examples. Returns ``prior`` if
    either class is missing from the sample.
    """
    is_sampled = (
        F.pmod(F.xxhash64(column(html)), F.lit(max(pages.count(), 1))) < max_pages
    )
    column_names = ["label", *FEATURE_NAMES]
    examples = (
        pages.where(is_sampled)
        .select(column(html))
        .distinct()
        .mapInArrow(
            _weakly_labelled_blocks, to_ddl(dict.fromkeys(column_names, "double"))
        )
        .orderBy(F.xxhash64(*column_names))
        .limit(max_pages * _EXAMPLES_PER_PAGE)
        .toArrow()
    )
    labels, *features = (examples[name].to_numpy() for name in column_names)
    class_counts = np.bincount(labels.astype(int), minlength=2)
    if not class_counts.all():
        return prior
    sample_weights = (_EVIDENCE / class_counts)[labels.astype(int)]
    matrix = SparseRows.of(np.column_stack(features))
    weights = fit_logistic(matrix, labels, sample_weights, np.array(prior.weights))
    return replace(prior, weights=tuple(weights.round(3).tolist()))


def _weakly_labelled_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for html_slice in text_slices(batch.column(0) for batch in batches):
        rows = [np.zeros((0, 1 + len(FEATURE_NAMES)))]
        for page in map(Layout, html_slice.to_pylist()):
            block_rows = np.column_stack([page.cues == Cue.CONTENT, page.features])
            labelled_rows = block_rows[page.cues != Cue.NONE]
            rows.append(labelled_rows[:: 1 + len(labelled_rows) // _EXAMPLES_PER_PAGE])
        yield pa.RecordBatch.from_arrays(
            list(np.concatenate(rows).T), ["label", *FEATURE_NAMES]
        )
