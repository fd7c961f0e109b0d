"""Preconfigured jobs for the corpus operators, each a function of ``(spark, data_dir)``.

The data directory contains ``documents`` (doc_id, text, source and any other columns), ``labels``
(doc_id and the 0/1 flags quality and toxic) and ``embeddings`` (vec_id, embedding).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from topicferry.llm import licenses, mixing, pii, quality, toxicity
from topicferry.llm.frames import word_count
from topicferry.llm.neighbours import find_nearest_neighbours
from topicferry.llm.packing import pack_batches
from topicferry.llm.simhash import near_duplicate_groups
from topicferry.llm.token_counts import count_tokens
from topicferry.llm.training import held_out
from topicferry.sources.tables import table_path

CONTEXT_LENGTH = 1024
SHINGLE_WORDS, MAX_BIT_DISTANCE = 3, 2

# Ordinal grades derived from the quality and toxic labels.
JUNK, WELL_FORMED, WELL_FORMED_AND_CIVIL = 0, 1, 2


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context length."""
    counts_df = count_tokens(
        read_corpus(spark, data_dir, "documents"), "byte_bpe_50k.json"
    )
    return counts_df.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_LENGTH).alias("over_limit"),
    )


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's license notices. Base notices are exact matches of the core notices."""
    core_phrases = [notice.phrase for notice in licenses.CORE_NOTICES]
    base = F.filter(
        "notices", lambda notice: (notice.edits == 0) & notice.phrase.isin(core_phrases)
    )
    scanned_df = licenses.scan_licenses(read_corpus(spark, data_dir, "documents"))
    return scanned_df.withColumn("base", base).select(
        "doc_id",
        "n_words",
        F.size("base").cast("long").alias("n_base"),
        F.array_min("base.word").alias("first_word"),
        F.array_max("base.word").alias("last_word"),
        F.array_join(F.sort_array(F.array_distinct("base.label")), ",").alias(
            "base_labels"
        ),
        F.array_join("license_labels", ",").alias("labels"),
        F.col("license_score").alias("score"),
        _format_struct_array(F.col("notices"), "label", "start", "end", "edits").alias(
            "spans"
        ),
    )


def pii_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's PII spans, with counts and a digest for the four core kinds."""
    core_kinds = [recognizer.kind for recognizer in pii.CORE_RECOGNIZERS]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("pii", lambda span: span.kind.isin(*kinds))

    return pii.find_pii(read_corpus(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in core_kinds
        ),
        F.sha2(
            _format_struct_array(filter_spans(*core_kinds), "kind", "start", "end"), 256
        ).alias("base_sha256"),
        _format_struct_array(F.col("pii"), "kind", "start", "end").alias("spans"),
        F.coalesce(F.array_max("pii.score"), F.lit(0.0)).alias("score"),
    )


def training_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the batch and slot assigned to each sequence of every document."""
    return pack_words(read_corpus(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the 20% holdout labels."""
    docs = read_corpus(spark, data_dir, "documents")
    model = toxicity.fit_toxicity(docs, _read_training_labels(spark, data_dir))
    scored_df = toxicity.score_toxicity(docs, model)
    return scored_df.select(
        *_prediction_columns("toxicity"),
        F.array_join("toxic_terms", ",").alias("terms"),
    )


def mix_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the standard mix uses from each document."""
    return build_standard_mix(read_corpus(spark, data_dir, "documents")).usage()


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the 20 nearest neighbours of each id divisible by 20."""
    vectors = read_corpus(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        vectors, vectors.filter(F.col("vec_id") % 20 == 0), k=20
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    groups_df = near_duplicate_groups(
        read_corpus(spark, data_dir, "documents"),
        shingle_words=SHINGLE_WORDS,
        max_distance=MAX_BIT_DISTANCE,
    )
    fingerprint = F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint")
    return groups_df.select("doc_id", fingerprint, "component_id")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being well-formed and its expected grade."""
    docs = read_corpus(spark, data_dir, "documents")
    scored_df = quality.score_quality(
        docs, train_quality_model(spark, data_dir), WELL_FORMED
    )
    return scored_df.select(*_prediction_columns("tail_probability"), "expected_grade")


def read_corpus(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read all columns of a corpus table from Parquet."""
    return spark.read.parquet(table_path(data_dir, table))


def train_quality_model(spark: SparkSession, data_dir: str) -> quality.QualityModel:
    """Train a three-grade quality model, excluding the 20% holdout labels."""
    well_formed = F.when(F.col("toxic") > 0, WELL_FORMED).otherwise(
        WELL_FORMED_AND_CIVIL
    )
    grade = F.when(F.col("quality") > 0, well_formed).when(F.col("quality") <= 0, JUNK)
    ratings = _read_training_labels(spark, data_dir).select(
        "doc_id", grade.alias("grade")
    )
    return quality.fit_quality_model(read_corpus(spark, data_dir, "documents"), ratings)


def build_standard_mix(docs: DataFrame) -> mixing.Mix:
    """Build a mix 1.5 times the corpus size, with cyclic source weights 5, 2, 1 and up to 2 epochs."""
    weight = mixing.cyclic_weights([5, 2, 1])
    return mixing.mix_sources(docs, weight, total_share=1.5, max_epochs=2)


def pack_words(docs: DataFrame) -> DataFrame:
    """Pack documents into batches, counting each word as a token to match the mix."""
    return pack_batches(docs, word_count("text"))


def _read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus(spark, data_dir, "labels").filter(~held_out())


def _prediction_columns(score_col: str) -> list[Column]:
    score = F.col(score_col)
    predicted = (score >= 0.5).cast("int").alias("predicted")
    return [
        F.col("doc_id"),
        held_out().alias("held_out"),
        score.alias("score"),
        predicted,
    ]


def _format_struct_array(structs: Column, *fields: str) -> Column:
    entries = F.transform(
        structs, lambda entry: F.concat_ws(":", *(entry[f] for f in fields))
    )
    return F.array_join(entries, ",")
