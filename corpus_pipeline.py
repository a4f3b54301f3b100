"""From raw documents to packed training sequences, in five stages.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA_DIR OUTPUT_DIR

Each stage consumes the previous stage's full output. Results are written to Parquet and read back,
so losing an executor only recomputes part of one stage. All stages but the last return the columns
of ``documents`` and pass through any extra columns. They drop rows with a null ``doc_id`` and treat
rows with the same ``doc_id`` as one document. Empty input produces empty output.

The last stage returns the packing plan, which assigns each token to a sequence. The command line
also writes the token sequences themselves.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalytics.llm.corpus import read_documents
from catalytics.llm.frames import releasing_shuffles, create_session_temp_dir
from catalytics.llm.quality import drop_low_quality
from catalytics.llm.queries import (
    plan_training_mix,
    plan_training_packing,
    build_training_sequences,
)
from catalytics.llm.simhash import drop_near_duplicates
from catalytics.llm.suffix_dedup import deduplicate_substrings
from catalytics.session import build_session
from catalytics.sources import files


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, short, repetitive, or outliers for their language and source."""
    return drop_low_quality(docs)


def simhash_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each cluster of near duplicates."""
    return drop_near_duplicates(docs)


def suffix_array_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove 100-byte substrings that occur earlier in the corpus and drop documents left empty."""
    return _recompute_char_counts(deduplicate_substrings(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target size. Repeated documents keep their id."""
    return _recompute_char_counts(plan_training_mix(docs).documents())


def best_fit_packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the tokens of every row, including repeated rows, into sequences of allowed lengths."""
    return plan_training_packing(docs)


STAGES = [
    ("quality_rules", quality_rules),
    ("simhash_dedup", simhash_dedup),
    ("suffix_array_dedup", suffix_array_dedup),
    ("mix_sources", mix_sources),
    ("best_fit_packing", best_fit_packing),
]


def run(spark: SparkSession, sf_dir: str, folder: str | None = None) -> DataFrame:
    """Run all stages on a data folder's ``documents`` table and return the last stage's output.

    Each output is saved under its stage's name in ``folder``, and rerunning with the same folder
    resumes after the last completed stage. Without a folder, outputs go to a temporary directory
    that lasts until Spark stops.
    """
    folder = folder or create_session_temp_dir(spark, "pipeline")
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = spark.read.parquet(
            _find_completed_attempt(spark, files.join(folder, name))
            or _write_new_attempt(stage(spark, docs, sf_dir), files.join(folder, name))
        )
    return docs


def write_sequences(spark: SparkSession, sf_dir: str, folder: str) -> str:
    """Complete the run in ``folder``, write the token id sequences, and return their path."""
    packing_plan = run(spark, sf_dir, folder)
    mixed_docs = spark.read.parquet(
        _find_completed_attempt(spark, files.join(folder, "mix_sources"))
    )
    output_dir = files.join(folder, "sequences")
    return _find_completed_attempt(spark, output_dir) or _write_new_attempt(
        build_training_sequences(mixed_docs, packing_plan), output_dir
    )


def _recompute_char_counts(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("long"))


def _find_completed_attempt(spark: SparkSession, folder: str) -> str | None:
    attempts = (
        files.join(folder, name)
        for name in files.list_children(spark, folder, "attempt-*")
    )
    return next(
        (path for path in attempts if files.list_children(spark, path, "_SUCCESS")),
        None,
    )


def _write_new_attempt(df: DataFrame, folder: str) -> str:
    """Write to a new attempt directory. Output of interrupted runs is never read or deleted."""
    spark = df.sparkSession
    path = files.join(
        folder, f"attempt-{len(files.list_children(spark, folder, 'attempt-*'))}"
    )
    with releasing_shuffles(spark):
        df.write.parquet(path)
    return path


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument("output_dir", help="where each stage's result is kept")
    arguments = parser.parse_args()
    print(write_sequences(build_session(), arguments.data_dir, arguments.output_dir))
