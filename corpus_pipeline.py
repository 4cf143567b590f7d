"""Five-stage pipeline that turns raw documents into a training mix.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the input table directory, and processes the full output
of the previous stage. Every stage preserves its input columns, and the last one adds `epoch`. Extra columns pass
through regardless of their names, and empty input produces empty output.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelvane.llm.boilerplate import remove_boilerplate
from modelvane.llm.decontamination import drop_contaminated
from modelvane.llm.frames import pack_columns, unpack_columns
from modelvane.llm.jobs import MAX_EPOCHS, MIX_BUDGET, SOURCE_WEIGHTS
from modelvane.llm.languages import filter_known_languages, fit_language_profiles
from modelvane.llm.mixing import Mix, round_robin_weights
from modelvane.llm.near_duplicates import drop_near_duplicates
from modelvane.session import ScratchTable, build_session
from modelvane.sources.tables import read_table


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit language profiles on the labelled documents and drop documents that match no profile.

    Documents whose text is null or has no letters are always dropped; if there are no labels, nothing else is.
    Unlabelled documents are classified by their text like any other. Duplicate rows are preserved.
    """
    return filter_known_languages(docs, fit_language_profiles(docs))


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that appear in too many documents from the same source, and recompute `n_chars`.

    No rows are dropped, even if the text is null or becomes empty. Rows with a null source are treated as one source.
    """
    cleaned_df = remove_boilerplate(
        pack_columns(docs, source=F.col("source"), text=F.col("text"))
    )
    return unpack_columns(
        cleaned_df, text=F.col("text"), n_chars=F.length("text").cast("long")
    )


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each group of exact or near duplicates, including identical rows.

    Null and empty texts count as duplicates of each other. Null ids sort last.
    """
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item, or contain a shorter item in full.

    Each row is checked independently, so null texts, empty texts and uncontaminated duplicates are preserved.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its share of the word budget; `epoch` numbers a document's copies.

    Null and empty texts are excluded. Rows with a null source are treated as one source, and duplicate rows are
    sampled together.
    """
    return Mix(round_robin_weights(docs, SOURCE_WEIGHTS), MIX_BUDGET, MAX_EPOCHS).apply(
        docs
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", strip_boilerplate),
    ("near_dedup", keep_one_of_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("source_mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table.

    Each stage's output is checkpointed as Parquet in the session's shared directory, so losing an executor only
    recomputes the current stage. Each checkpoint is deleted once the next one has been written.
    """
    docs = read_table(spark, sf_dir, "documents")
    previous_checkpoint = None
    for _, stage in STAGES:
        checkpoint = ScratchTable(stage(spark, docs, sf_dir))
        if previous_checkpoint:
            previous_checkpoint.remove()
        docs = checkpoint.rows
        previous_checkpoint = checkpoint
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a training mix."
    )
    parser.add_argument(
        "data_dir", help="the folder of documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the mix")
    options = parser.parse_args()
    run(build_session(), options.data_dir).write.parquet(options.output)
