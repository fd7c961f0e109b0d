"""Build training batches from raw documents: filter, deduplicate, redact, mix and pack.

    spark-submit corpus_pipeline.py DATA_DIR WORK_DIR

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory
described in ``topicferry.llm.runs``. Each stage's output is written to Parquet and read back by the
next, so losing an executor recomputes at most part of one stage. All stages except the last
preserve their input columns. Every stage accepts an empty DataFrame.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicferry import paths
from topicferry.llm import runs
from topicferry.llm.pii import redact_pii
from topicferry.llm.quality import select_by_quality
from topicferry.llm.simhash import drop_near_duplicates
from topicferry.sinks.tables import replace_table


def keep_well_formed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents classified as low quality, including those with null or blank text.

    The classifier is trained on the labelled documents in ``sf_dir``. Rows are not deduplicated.
    """
    return select_by_quality(
        docs, runs.train_quality_model(spark, sf_dir), runs.WELL_FORMED
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the smallest id per group.

    Null, empty and blank texts are treated as duplicates of each other.
    """
    return drop_near_duplicates(
        docs, shingle_words=runs.SHINGLE_WORDS, max_distance=runs.MAX_BIT_DISTANCE
    )


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders. All rows are kept, and text without PII is unchanged."""
    redacted_df = redact_pii(
        docs.select(F.struct("*").alias("row")), text_col="row.text"
    )
    redacted_row = F.col("row").withField("text", F.coalesce("redacted", "row.text"))
    return _refresh_char_count(
        redacted_df.select(redacted_row.alias("row")).select("row.*")
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample the sources to match their target weights.

    A document appears once per epoch that samples it, with its original id and the words sampled
    in that epoch. Documents with no words are never sampled, and duplicate rows count once.
    """
    return _refresh_char_count(runs.build_standard_mix(docs).documents())


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each chunk of every row to a batch. Text with no words gets a row but no batch."""
    return runs.pack_words(docs)


STAGES = [
    ("quality", keep_well_formed),
    ("simhash_dedup", keep_one_per_group),
    ("pii", redact),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents and return the batch assignments.

    Each stage's output is saved in ``work_dir`` as a ``VersionedTable`` named after the stage. The
    ``mixing`` table holds the texts that the batch assignments refer to. If ``work_dir`` is
    omitted, the tables are written to a scratch directory that lasts for the session.
    """
    work_dir = work_dir or paths.create_scratch_dir(spark, "corpus")
    docs = runs.read_corpus(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = replace_table(stage(spark, docs, sf_dir), f"{work_dir}/{name}")
    return docs


def _refresh_char_count(docs: DataFrame) -> DataFrame:
    """Recompute ``n_chars``, if present, keeping the existing value where ``text`` is null."""
    if "n_chars" not in docs.columns:
        return docs
    length = F.length("text").cast(docs.schema["n_chars"].dataType)
    return docs.withColumn("n_chars", F.coalesce(length, "n_chars"))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("work_dir", help="folder for the result of each stage")
    arguments = parser.parse_args()
    run(SparkSession.builder.getOrCreate(), arguments.data_dir, arguments.work_dir)
