"""Toxicity scoring for texts that may contain obfuscated insults.

Texts are deobfuscated (see ``deobfuscation``) and then scored with a noisy-OR model over their
terms, which are words and word prefixes. Each term has an independent probability of making a text
toxic, so a few insults flag a text of any length and benign words never lower the score.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicferry.llm.deobfuscation import (
    CharNgramModel,
    fit_char_ngram_model,
    deobfuscate_texts,
    with_deobfuscated_fields,
)
from topicferry.llm.lbfgs import minimize
from topicferry.llm.tasks import sum_by_term, with_bulk_fields
from topicferry.llm.training import deduplicate_labels_by_text, sample_labelled_texts
from topicferry.paths import checkpointed

_STEM_LENGTHS = (4, 5, 6, 7)

# A candidate term's toxic rate must exceed the prior by this fraction of (1 - prior). Its
# log-likelihood ratio must be at least that of occurring in this many toxic texts and no others.
_LEAST_EXCESS, _LEAST_TEXTS = 0.3, 2.3

_RIDGE = 0.2
_FAINTEST = 1e-3

# Above this many (example, term) pairs, each optimizer step runs as a Spark job.
_PAIRS_IN_MEMORY = 4_000_000


@dataclass(frozen=True)
class ToxicityModel:
    """The language model, per-term probabilities and ``leak``, the score when no term matches."""

    spelling: CharNgramModel
    chances: dict[str, float]
    leak: float


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    label_col: str = "toxic",
    max_examples: int = 40_000,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> ToxicityModel:
    """Fit the language model on all documents and the terms on at most ``max_examples`` texts.

    A positive label means toxic. Duplicate texts count as one example; see
    ``deduplicate_labels_by_text``. All terms associated with toxic texts are fitted jointly, so
    words that only co-occur with insults shrink to zero probability. Without toxic examples, the
    model flags nothing as toxic.
    """
    language_model = fit_char_ngram_model(docs, text_col=text_col)
    labels = deduplicate_labels_by_text(docs, labels, label_col, id_col, text_col)
    examples = sample_labelled_texts(
        docs, labels, label_col, max_examples, id_col, text_col
    )
    label = (F.col("label") > 0).cast("int").alias("label")
    text = F.col("restored").alias("text")
    examples = checkpointed(
        deobfuscate_texts(examples, language_model).select("id", label, text)
    )

    candidate_terms = _select_candidate_terms(examples)

    def encode_terms(texts: pa.Array) -> list:
        return [_find_terms(texts, pa.array(candidate_terms, pa.string()))[1]]

    encoded = with_bulk_fields(examples, "terms array<int>", encode_terms, "text")
    gradient_and_loss = _build_objective(
        checkpointed(encoded.select("id", "label", "terms"))
    )
    probabilities, leak = _fit_noisy_or(gradient_and_loss, len(candidate_terms))
    return ToxicityModel(
        language_model, dict(zip(candidate_terms, probabilities.tolist())), leak
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, *, text_col: str = "text"
) -> DataFrame:
    """Add a ``toxicity`` score from 0 to 1 and the sorted ``toxic_terms`` that contribute to it.

    The score depends only on the full text, so identical texts score the same. Null and empty texts
    get the model's ``leak``. Duplicate rows are preserved, and empty input produces empty output.
    Terms with a probability of 0.001 or less count towards the score but are not listed.
    """
    terms = sorted(model.chances)
    probabilities = np.array([model.chances[term] for term in terms])
    vocabulary = pa.array(terms, pa.string())
    rates = -np.log1p(-probabilities)
    base_rate = -math.log1p(-model.leak)

    def score_batch(texts: pa.Array) -> list:
        _, found = _find_terms(texts, vocabulary)
        text_indices = pc.list_parent_indices(found).to_numpy()
        term_ids = found.flatten().to_numpy()
        total_rates = np.bincount(text_indices, rates[term_ids], len(texts)) + base_rate
        above_threshold = probabilities[term_ids] > _FAINTEST
        offsets = np.searchsorted(
            text_indices[above_threshold], np.arange(len(texts) + 1)
        )
        toxic_terms = pa.ListArray.from_arrays(
            offsets, vocabulary.take(term_ids[above_threshold])
        )
        return [pa.array(-np.expm1(-total_rates)), toxic_terms]

    fields_ddl = "toxicity double, toxic_terms array<string>"
    return with_deobfuscated_fields(
        docs, model.spelling, fields_ddl, score_batch, text_col
    )


def _select_candidate_terms(examples: DataFrame) -> list[str]:
    """Select terms strongly associated with toxic texts, using their log-likelihood ratio."""

    def count_terms(texts: pa.Array, labels: pa.Array) -> pa.Table:
        terms, found = _find_terms(texts)
        groups = {"texts": found, "toxic": found.filter(pc.equal(labels, 1))}
        doc_freqs = (
            np.bincount(ids.flatten(), minlength=len(terms)) for ids in groups.values()
        )
        return pa.table([terms, *doc_freqs], ["term", *groups])

    prior = examples.agg(
        F.expr("(coalesce(sum(label), 0) + 1) / (count(*) + 2)")
    ).first()[0]
    counts = sum_by_term(
        examples.select("text", "label"), count_terms, "texts", "toxic"
    )
    n_toxic = F.col("toxic")
    n_clean = F.col("texts") - F.col("toxic")
    rate = (n_toxic + prior) / (F.col("texts") + 1)
    llr = n_toxic * F.log(rate / prior) + n_clean * F.log((1 - rate) / (1 - prior))
    has_high_rate = rate >= prior + _LEAST_EXCESS * (1 - prior)
    candidates = counts.filter(has_high_rate & (llr >= -math.log(prior) * _LEAST_TEXTS))
    return sorted(candidates.select("term").toArrow()["term"].to_pylist())


def _build_objective(examples: DataFrame) -> Callable[[np.ndarray], np.ndarray]:
    """Return a function mapping rates to the gradient and loss over all examples.

    The examples are collected to the driver only if the training set is small.
    """
    if (examples.agg(F.sum(F.size("terms"))).first()[0] or 0) > _PAIRS_IN_MEMORY:
        return partial(_compute_gradient_and_loss_distributed, examples)
    table = examples.toArrow().sort_by("id")
    return partial(
        _compute_gradient_and_loss,
        table["label"].to_numpy(),
        table["terms"].combine_chunks(),
    )


def _compute_gradient_and_loss(
    labels: np.ndarray, found: pa.ListArray, rates: np.ndarray
) -> np.ndarray:
    """Return the negative log-likelihood's gradient per rate (leak last), followed by its value."""
    text_indices = pc.list_parent_indices(found).to_numpy()
    term_ids = found.flatten().to_numpy()
    total_rates = (
        np.bincount(text_indices, rates[term_ids], len(labels)) + rates[-1] + _FAINTEST
    )
    p_toxic = -np.expm1(-total_rates)
    text_grad = 1 - labels / p_toxic
    term_grad = np.bincount(term_ids, text_grad[text_indices], len(rates) - 1)
    return np.append(
        term_grad,
        [text_grad.sum(), np.where(labels, -np.log(p_toxic), total_rates).sum()],
    )


def _compute_gradient_and_loss_distributed(
    examples: DataFrame, rates: np.ndarray
) -> np.ndarray:
    broadcast_rates = examples.sparkSession.sparkContext.broadcast(rates)

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chunk_ids = batch["terms"].offsets.to_numpy()[1:] // _PAIRS_IN_MEMORY
            bounds = [0, *(np.flatnonzero(np.diff(chunk_ids)) + 1).tolist(), len(batch)]
            batch_sum = sum(
                _compute_gradient_and_loss(
                    chunk["label"].to_numpy(), chunk["terms"], broadcast_rates.value
                )
                for chunk in (
                    batch[start:end] for start, end in zip(bounds, bounds[1:])
                )
            )
            nonzero_indices = np.flatnonzero(batch_sum)
            yield pa.record_batch(
                [nonzero_indices, batch_sum[nonzero_indices]], ["place", "part"]
            )

    partial_sums = examples.select("label", "terms").mapInArrow(
        compute_partial_sums, "place long, part double"
    )
    totals = partial_sums.groupBy("place").agg(F.sum("part").alias("total")).toArrow()
    broadcast_rates.destroy()
    return np.bincount(
        totals["place"].to_numpy(), totals["total"].to_numpy(), len(rates) + 1
    )


def _fit_noisy_or(
    gradient_and_loss: Callable[[np.ndarray], np.ndarray], n_terms: int
) -> tuple:
    """Estimate the term probabilities and the leak by maximum likelihood.

    Each probability is ``1 - exp(-rate)``, so the rates of a text's terms are additive. Each rate
    is the square of an unconstrained parameter. Every non-toxic text adds its terms' full rates to
    the loss, which drives words that only co-occur with insults to 0, no matter how often a toxic
    text is duplicated. A ridge penalty spreads the remaining weight across co-occurring insults.
    """

    def objective(sqrt_rates: np.ndarray) -> tuple[float, np.ndarray]:
        rates = sqrt_rates**2
        gradient, (loss,) = np.split(gradient_and_loss(rates), [len(rates)])
        return loss + _RIDGE * rates @ rates, 2 * sqrt_rates * (
            gradient + 2 * _RIDGE * rates
        )

    rates = minimize(objective, np.full(n_terms + 1, 0.3)) ** 2
    return -np.expm1(-rates[:-1]), float(-np.expm1(-rates[-1] - _FAINTEST))


def _find_terms(
    texts: pa.Array, terms: pa.Array | None = None
) -> tuple[pa.Array, pa.ListArray]:
    """Return the vocabulary and the sorted, distinct term ids of each deobfuscated text.

    The vocabulary is ``terms`` if given, and otherwise all terms in the texts.
    """
    words = pc.ascii_split_whitespace(
        pc.replace_substring_regex(texts, r"[^\pL\pM ]+", " ")
    )
    encoded = words.flatten().dictionary_encode()
    forms = _expand_with_prefixes(encoded.dictionary)
    if terms is None:
        terms = pc.unique(forms).drop_null()

    text_indices = pc.list_parent_indices(words).to_numpy()
    word_ids = encoded.indices.to_numpy()
    term_id_by_form = pc.index_in(forms, terms).fill_null(-1).to_numpy()
    pairs = []
    for term_id_by_word in term_id_by_form.reshape(len(_STEM_LENGTHS) + 1, -1):
        term_ids = term_id_by_word[word_ids]
        pairs.append(text_indices[term_ids >= 0] << 32 | term_ids[term_ids >= 0])
    pairs = np.sort(np.concatenate(pairs))
    pairs = pairs[np.diff(pairs, prepend=-1) > 0]
    offsets = np.searchsorted(pairs, np.arange(len(texts) + 1) << 32)
    return terms, pa.ListArray.from_arrays(offsets, pairs.astype(np.int32))


def _expand_with_prefixes(words: pa.Array) -> pa.Array:
    """Return the words followed by their prefixes of each length, to match unseen inflections.

    Prefixes end in a hyphen and are null if the word is too short. Empty words also become null.
    """
    lengths = pc.utf8_length(words)
    forms = [pc.if_else(pc.greater(lengths, 0), words, None)]
    for length in _STEM_LENGTHS:
        prefixes = pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(words, 0, length), "-", ""
        )
        forms.append(pc.if_else(pc.greater_equal(lengths, length), prefixes, None))
    return pa.concat_arrays(forms)
