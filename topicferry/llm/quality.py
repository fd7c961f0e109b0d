"""A quality classifier trained on graded ratings.

Texts are converted to hashed features: words, word and character shapes, and the distances between
repeated words and lines. Ordinal regression fits ordered thresholds and one weight vector shared
by all grades. These give a text's expected grade and its probability of reaching a given grade,
which is used to filter documents.
"""

import re
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicferry.llm.ordinal import Examples, fit_cumulative_logit, sigmoid
from topicferry.llm.tasks import with_text_fields
from topicferry.llm.training import sample_labelled_texts

_FEATURE_BITS = 15
_N_FEATURES = 2**_FEATURE_BITS
_MAX_GRADES = 101
_EXAMPLES_PER_BLOCK = 1024
_HASH_MULTIPLIER = np.uint32(2_654_435_761)


def _build_byte_shape_table() -> bytes:
    """Build a table mapping letters to a or A, digits to 0, and non-ASCII UTF-8 lead bytes to a."""
    shapes = bytes(range(256))
    for pattern, shape in (
        (rb"[a-z\xC0-\xFF]", b"a"),
        (rb"[A-Z]", b"A"),
        (rb"[0-9]", b"0"),
    ):
        shapes = re.sub(pattern, shape, shapes)
    return shapes


_BYTE_SHAPE_TABLE = _build_byte_shape_table()
_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))


@dataclass(frozen=True)
class QualityModel:
    """A fitted ordinal model: ascending grades, the thresholds between them, and shared weights."""

    grades: np.ndarray
    thresholds: np.ndarray
    weights: np.ndarray

    def chances_from(self, text: str) -> np.ndarray:
        """Return, for each grade, the probability that the text has that grade or higher."""
        features, values = text_features(text)
        score = self.weights[features] @ values if len(features) else -np.inf
        return np.concatenate([[1.0], sigmoid(score - self.thresholds)])


def fit_quality_model(
    docs: DataFrame,
    ratings: DataFrame,
    *,
    grade_col: str = "grade",
    max_examples: int = 12_000,
    penalty: float = 0.1,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> QualityModel:
    """Fit a model on the full text of up to ``max_examples`` rated documents.

    Grades are integers, and only their order affects the fit. Blank texts are ignored; see
    ``sample_labelled_texts`` for null and duplicate ratings. If the examples have only one grade,
    the model always predicts it. With no examples, the expected grade is null and every document
    is selected.
    """
    examples_df = sample_labelled_texts(
        docs, ratings, grade_col, max_examples, id_col, text_col
    )
    schema = "features array<short>, values array<float>"
    features_df = with_text_fields(examples_df, schema, text_features, "text")
    table = features_df.filter(F.size("features") > 0).drop("text").toArrow()
    grades = np.unique(table["label"].to_numpy())
    if len(grades) > _MAX_GRADES:
        raise ValueError(
            f"The ratings have {len(grades)} grades; {_MAX_GRADES} are the most."
        )
    if len(grades) < 2:
        fallback_grades = grades.astype(float) if len(grades) else np.array([np.nan])
        return QualityModel(fallback_grades, np.empty(0), np.zeros(_N_FEATURES))

    blocks = _build_example_blocks(table, grades)
    weights, thresholds = fit_cumulative_logit(
        blocks, _N_FEATURES, len(grades), penalty
    )
    return QualityModel(grades.astype(float), thresholds, weights)


def score_quality(
    docs: DataFrame, model: QualityModel, min_grade: int, *, text_col: str = "text"
) -> DataFrame:
    """Add ``expected_grade`` and ``tail_probability``, the probability of ``min_grade`` or higher.

    Both depend only on the full text, so identical texts score the same. Null, empty and blank
    texts get the lowest grade with probability 1. Duplicate rows are kept, empty input produces
    empty output, and there is no shuffle.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    grade_steps = np.diff(model.grades, prepend=0.0)
    is_trained = not np.isnan(model.grades[0])
    tail_index = int(np.searchsorted(model.grades, min_grade))

    def score_text(text: str) -> tuple:
        probs = broadcast_model.value.chances_from(text)
        expected_grade = float(probs @ grade_steps) if is_trained else None
        return expected_grade, (
            float(probs[tail_index]) if tail_index < len(probs) else 0.0
        )

    schema = "expected_grade double, tail_probability double"
    return with_text_fields(docs, schema, score_text, text_col)


def select_by_quality(
    docs: DataFrame,
    model: QualityModel,
    min_grade: int,
    *,
    min_probability: float = 0.5,
    text_col: str = "text",
) -> DataFrame:
    """Return the rows, unchanged, where ``P(grade >= min_grade)`` is at least ``min_probability``."""
    nested_df = docs.select(F.struct("*").alias("row"))
    scored_df = score_quality(nested_df, model, min_grade, text_col=f"row.{text_col}")
    return scored_df.filter(F.col("tail_probability") >= min_probability).select(
        "row.*"
    )


def text_features(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return a text's sparse feature indices and values, both empty for a blank text.

    Each value is the square root of the feature's relative frequency within its feature group, so
    all groups have equal weight regardless of text length.
    """
    encoded = text.encode()
    word_hashes = _hash_tokens(encoded.lower().split())
    if not len(word_hashes):
        return np.empty(0, np.int16), np.empty(0, np.float32)
    shapes = b" %b " % encoded.translate(_BYTE_SHAPE_TABLE, _CONTINUATION_BYTES)
    shape_codes = np.frombuffer(shapes, np.uint8).astype(np.uint32)
    feature_groups = (
        word_hashes,
        _hash_tokens(shapes.split()),
        shape_codes[:-2] << 16 | shape_codes[1:-1] << 8 | shape_codes[2:],
        _repeat_distances(word_hashes),
        _repeat_distances(word_hashes[:-1] * _HASH_MULTIPLIER + word_hashes[1:]),
        _repeat_distances(_hash_tokens(encoded.splitlines())),
        np.array([len(word_hashes).bit_length()], np.uint32),
    )
    hashes, values = [], []
    for group_index, group in enumerate(feature_groups):
        unique_codes, counts = np.unique(group, return_counts=True)
        hashes.append(unique_codes + np.uint32(group_index << 24))
        values.append(np.sqrt(counts / max(len(group), 1)))
    indices = np.concatenate(hashes) * _HASH_MULTIPLIER >> 32 - _FEATURE_BITS
    features, inverse = np.unique(indices, return_inverse=True)
    return features.astype(np.int16), np.bincount(
        inverse, np.concatenate(values)
    ).astype(np.float32)


def _build_example_blocks(table: pa.Table, grades: np.ndarray) -> list[Examples]:
    """Split examples into blocks, sorted by id so that the sums and the model are deterministic."""
    ranks = np.searchsorted(grades, table["label"].to_numpy())
    features, values = (
        [row.values.to_numpy() for row in table[c]] for c in ("features", "values")
    )
    order = np.argsort(table["id"].to_numpy())
    return [
        Examples(
            ranks[rows],
            np.array([len(features[row]) for row in rows]),
            np.concatenate([features[row] for row in rows]),
            np.concatenate([values[row] for row in rows]),
        )
        for rows in np.array_split(order, len(order) // _EXAMPLES_PER_BLOCK + 1)
    ]


def _hash_tokens(tokens: list[bytes]) -> np.ndarray:
    return np.fromiter(map(crc32, tokens), np.uint32, len(tokens))


def _repeat_distances(hashes: np.ndarray) -> np.ndarray:
    """Return the bit length of each item's distance to its previous occurrence, or 0 if none."""
    sorted_keys = np.sort(
        hashes.astype(np.uint64) << 32 | np.arange(len(hashes), dtype=np.uint64)
    )
    distances = np.zeros(len(hashes), np.uint64)
    distances[1:] = np.where(
        sorted_keys[1:] >> 32 == sorted_keys[:-1] >> 32,
        sorted_keys[1:] - sorted_keys[:-1],
        0,
    )
    return np.frexp(distances)[1].astype(np.uint32)
