"""Corpus preprocessing pipeline: filter, deduplicate, mix and tokenize raw documents.

Each stage takes a SparkSession, the previous stage's output and the input table directory.
All stages except the last preserve the input columns, including extra columns with any name.
Every stage accepts an empty DataFrame.
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spanpanel.llm.bpe import BytePairCodec, read_ranks
from spanpanel.llm.expressions import strip, word_count
from spanpanel.llm.frames import with_struct_fields
from spanpanel.llm.jaccard_join import JaccardJoin
from spanpanel.llm.line_dedup import delete_repeated_runs
from spanpanel.llm.mixing import repeat_rows
from spanpanel.llm.queries import toxicity_model, training_mix
from spanpanel.session import session_builder
from spanpanel.sources.checkpoints import checkpoint, delete_checkpoints
from spanpanel.sources.tables import ensure_min_parallelism, read_table, write_table

_USED_COLUMNS = ("doc_id", "text", "source", "n_chars")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labels in ``sf_dir``.

    Only the text is scored, so duplicate rows get the same prediction. Null text is treated as
    empty. If the labels contain no toxic examples, nothing is dropped.
    """
    scored_df = toxicity_model(spark, sf_dir).score(_alias_unused_columns(docs))
    return _restore_original_columns(docs, scored_df.where(~F.col("is_toxic")))


def delete_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove previously seen line sequences and drop documents that become empty as a result.

    ``n_chars`` is recomputed when the text changes. Documents that were already null or empty are
    kept, and rows with the same id and text get the same edits.
    """
    is_changed = F.size("deleted_lines") > 0
    n_chars = F.when(is_changed, F.length("text")).otherwise(F.col("n_chars"))
    cleaned_df = delete_repeated_runs(_alias_unused_columns(docs)).withColumn(
        "n_chars", n_chars
    )
    return _restore_original_columns(
        docs, cleaned_df.where(~is_changed | (strip(F.col("text")) != ""))
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster, null ids last.

    Documents without words are deduplicated only when both id and text match exactly.
    """
    return JaccardJoin().deduplicate(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to the training mix weights, returning each zero, one or two times.

    The null source is ordered last when assigning weights. Documents without words are never
    sampled, and duplicate rows count as separate documents.
    """
    sized_df = _alias_unused_columns(docs).withColumn("size", word_count("text"))
    return _restore_original_columns(
        docs, repeat_rows(training_mix(sized_df, identity=("doc_id", "text")))
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids`` and ``n_tokens``. Null or empty text has no tokens.

    ``round_trips`` indicates whether decoding the ids reproduces the original bytes exactly.
    Existing columns with any of these three names are overwritten.
    """
    return with_struct_fields(
        docs, BytePairCodec(spark, read_ranks()).round_trip("text")
    ).drop("text")


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", delete_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("source_mixing", mix_to_weights),
    ("byte_pair_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``.

    Each stage's output is written as Parquet to the shared checkpoint directory and read back for
    the next stage. The previous checkpoint is then deleted.
    """
    docs = read_table(spark, sf_dir, "documents")
    previous_checkpoints = []
    for _, stage in STAGES:
        docs = checkpoint(stage(spark, ensure_min_parallelism(docs, "doc_id"), sf_dir))
        delete_checkpoints(*previous_checkpoints)
        previous_checkpoints = [docs]
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = ArgumentParser(description=__doc__)
    parser.add_argument("tables", help="folder that holds documents and labels")
    parser.add_argument("out", help="folder for the table encoded_documents")
    args = parser.parse_args()
    spark = session_builder("corpus-pipeline").getOrCreate()
    write_table(run(spark, args.tables), args.out, "encoded_documents")


def _alias_unused_columns(docs: DataFrame) -> DataFrame:
    """Give pass-through columns positional aliases so that no stage overwrites them."""
    indexed_cols = enumerate(docs.columns)
    return docs.toDF(
        *(name if name in _USED_COLUMNS else f"_extra_{i}" for i, name in indexed_cols)
    )


def _restore_original_columns(docs: DataFrame, result_df: DataFrame) -> DataFrame:
    """Drop the columns appended to ``result_df`` and restore the column names of ``docs``."""
    return result_df.select(*result_df.columns[: len(docs.columns)]).toDF(*docs.columns)


if __name__ == "__main__":
    main()
