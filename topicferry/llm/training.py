"""Selection of labelled training examples for classifiers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicferry.llm.tasks import whole_text
from topicferry.paths import checkpointed

_BYTES_PER_TASK = 4 * 2**20


def held_out(id_col: str = "doc_id", folds: int = 5) -> Column:
    """Return whether a row is in the held-out evaluation fold, based only on its id."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % folds == 0


def deduplicate_labels_by_text(
    docs: DataFrame, labels: DataFrame, label_col: str, id_col: str, text_col: str
) -> DataFrame:
    """Return one label per distinct text, so that duplicates carry no extra weight.

    Each text gets the smallest id and the most frequent label among its labelled duplicates, with
    ties going to the highest label. Null labels and duplicate ids are handled as in
    ``sample_labelled_texts``.
    """
    labels_by_id = (
        labels.groupBy(F.col(id_col).alias("id"))
        .agg(F.max(F.col(label_col).cast("int")).alias("label"))
        .filter(F.col("label").isNotNull())
    )
    texts = docs.select(F.col(id_col).alias("id"), whole_text(text_col).alias("text"))
    by_digest = _join_text_digests(texts, labels_by_id).groupBy("digest")
    mode_label = -F.mode(-F.col("label"), deterministic=True)
    deduplicated = by_digest.agg(F.min("id").alias("id"), mode_label.alias("label"))
    return checkpointed(deduplicated.select("id", "label").toDF(id_col, label_col))


def sample_labelled_texts(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    max_examples: int,
    id_col: str,
    text_col: str,
) -> DataFrame:
    """Deterministically sample up to ``max_examples`` rows of ``id``, ``label`` and full ``text``.

    Null labels and labels with no matching document are dropped. A duplicate id yields one example,
    with its maximum label and maximum text. Sampled texts are shuffled only if a sampled id is
    duplicated; unsampled texts are never shuffled.
    """
    texts = docs.select(F.col(id_col).alias("id"), text_col)
    int_labels = labels.select(
        F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")
    )
    sampled_ids = checkpointed(
        int_labels.unionByName(
            texts.select("id", F.lit(1).alias("copies")), allowMissingColumns=True
        )
        .groupBy("id")
        .agg(F.max("label").alias("label"), F.sum("copies").alias("copies"))
        .dropna()
        .orderBy(F.xxhash64(F.col("id").cast(int_labels.schema["id"].dataType)), "id")
        .limit(max_examples)
    )
    text = whole_text(text_col).alias("text")
    examples = texts.join(F.broadcast(sampled_ids), "id").select("id", "label", text)
    if not sampled_ids.filter(F.col("copies") > 1).isEmpty():
        return checkpointed(
            examples.groupBy("id", "label").agg(F.max("text").alias("text"))
        )
    # Each scan task writes a small file, so coalesce to a partition count based on the sample size.
    examples = checkpointed(examples)
    total_bytes = examples.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return examples.coalesce(total_bytes // _BYTES_PER_TASK + 1)


def _join_text_digests(texts: DataFrame, labels: DataFrame) -> DataFrame:
    """Return each labelled ``id`` with its ``label`` and the ``digest`` of its maximum text.

    Texts are hashed map-side, so the join shuffles only digests. Digests do not preserve sort
    order, so any ids with conflicting texts are joined back to the texts to find the maximum.
    """
    digest = F.unhex(F.sha2("text", 256)).alias("digest")
    max_label = F.max("label").alias("label")
    max_text = F.max("text").alias("text")
    unique_digest = F.when(F.min("digest") == F.max("digest"), F.max("digest")).alias(
        "digest"
    )
    hashed = texts.select("id", digest).join(labels, "id")
    by_id = checkpointed(hashed.groupBy("id").agg(max_label, unique_digest))
    conflicts = by_id.filter(F.col("digest").isNull()).drop("digest")
    if conflicts.isEmpty():
        return by_id
    # Checkpointing gives Spark accurate size statistics, so it broadcasts only a small set of ids.
    resolved = (
        texts.join(checkpointed(conflicts), "id").groupBy("id").agg(max_label, max_text)
    )
    unambiguous = by_id.filter(F.col("digest").isNotNull())
    return unambiguous.unionByName(resolved.select("id", "label", digest))
