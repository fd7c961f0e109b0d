"""Restore words obfuscated with leetspeak, spacing or repeated letters.

Obfuscation is modeled as a noisy channel. Each character in an ambiguous span of text has a few
candidate replacements, each with a cost: a look-alike may map to a letter, and a separator or
repeated letter may be deleted. The Viterbi algorithm finds the path through this lattice with the
lowest combined cost under the channel and a character n-gram model fitted to the corpus. ``1d10t``,
``i d i o t`` and ``idiooot`` all become ``idiot`` if that word occurs in the corpus.

The model grows with the corpus, so only the frequent n-gram counts are broadcast. If rare n-grams
remain, the distinct ambiguous spans are joined to the counts their lattices need, and spans that
then decode differently are joined back to their texts as corrections. The result always matches
decoding with the full model.
"""

import math
import re
import unicodedata
import weakref
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import lru_cache
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicferry.llm.frames import get_shuffle_partitions, unique_column_name
from topicferry.llm.tasks import (
    iter_rows,
    sum_by_term,
    sum_by_key,
    whole_text,
    with_bulk_fields,
    with_text_fields,
)
from topicferry.paths import checkpointed

# Maps digits, symbols, and Cyrillic and Greek homoglyphs to the Latin letters they can represent.
LOOKALIKES = {
    **{
        "0": "o",
        "1": "il",
        "3": "e",
        "4": "a",
        "5": "s",
        "6": "g",
        "7": "t",
        "8": "b",
        "9": "g",
    },
    **{"@": "a", "$": "s", "!": "il", "|": "il", "+": "t", "(": "c", "€": "e"},
    **{
        "а": "a",
        "е": "e",
        "і": "i",
        "о": "o",
        "р": "p",
        "с": "c",
        "у": "y",
        "х": "x",
        "ѕ": "s",
    },
    **{"α": "a", "ι": "i", "ο": "o"},
}
SEPARATORS = " .-_*/~"
MASK, MASKED_LETTERS = "*", "aeiou"

# Channel costs: the negative natural log probability of each candidate.
_COST_LOOKALIKE = 2.5
_COST_SEPARATOR = 1.0
_COST_DOUBLED = 4.0
_COST_STRETCHED = 0.3
_COST_SIGN_AT_EDGE = 1.0
_COST_SIGN_IN_WORD = 6.0

_ORDER = 5
_EDGE = " "
_TRUST = 0.9
_UNSEEN_LETTER = 1e-3
_BEAM = 14.0
_LONGEST_WORD = 40
_LONGEST_LATTICE = 4096
_CACHE_SIZE = 2**18

_OPENING, _CLOSING = "\"'[{<«“‘¿¡#%&", "\"')]}>»”’.,;:?#%&*"
_ORNAMENTS = tuple(char * 3 for char in LOOKALIKES if not char.isalnum())
_SPELT_OUT = re.compile(r"\s(\S\s+\S(?:\s+\S)+[.,;:!?]*)(?!\S)")
_DOUBLED = re.compile(r"(.)\1")
_JOINER = "\u2060"
_INVISIBLE = "\u00ad\u200b\u200c\u200d\u2060\ufeff"

# Any character that is doubled or not a Latin letter is ambiguous. Arrow has no backreferences.
_LATIN = "".join(letter for letter in map(chr, range(0x250)) if letter.isalpha())
_DOUBTFUL = re.compile(rf"[^{_LATIN}]|(.)\1")
_DOUBTFUL_IN_BULK = "|".join([f"[^{_LATIN}]", *(letter * 2 for letter in _LATIN)])


@dataclass(frozen=True)
class CharNgramModel:
    """Character n-gram counts, with ``total`` as the sum of the unigram counts.

    ``rare`` (gram, count) holds the n-grams not in ``frequent``, or is None if there are none. It
    remains valid for the lifetime of the Spark application.
    """

    frequent: dict[str, int]
    total: int
    rare: DataFrame | None = None


def fit_char_ngram_model(
    docs: DataFrame, *, text_col: str = "text", cached_grams: int = 250_000
) -> CharNgramModel:
    """Fit a language model by counting character n-grams of length 1 to 5 in the corpus's words.

    There is no sampling or pruning. A word has up to 40 letters, and spaces mark its boundaries.
    ``cached_grams`` limits how many n-grams are broadcast and does not affect results. An empty
    corpus yields an empty model, which assigns every letter the same probability.
    """
    longest_grams = sum_by_term(
        docs.select(whole_text(text_col)), _count_longest_ngrams, "count"
    )
    grams = checkpointed(
        longest_grams.selectExpr("*", "explode(sequence(1, length(term))) as size")
        .groupBy(F.right("term", "size").alias("gram"))
        .agg(F.sum("count").alias("count"))
    )
    unigram_count = F.when(F.length("gram") == 1, F.col("count"))
    num_grams, total = grams.agg(F.count("*"), F.sum(unigram_count)).first()
    rare = None
    if num_grams > cached_grams:
        top_grams = grams.orderBy(F.desc("count"), F.length("gram"), "gram").limit(
            cached_grams
        )
        top_grams = checkpointed(top_grams)
        grams, rare = top_grams, checkpointed(
            grams.join(top_grams, "gram", "left_anti")
        )
    frequent = dict(zip(*grams.toArrow().to_pydict().values()))
    return CharNgramModel(frequent, total or 0, rare)


def deobfuscate_texts(
    docs: DataFrame, spelling: CharNgramModel, *, text_col: str = "text"
) -> DataFrame:
    """Add a ``restored`` column: the full deobfuscated text, lowercased with whitespace collapsed.

    Null and blank texts become empty strings. Duplicate rows are preserved.
    """
    return with_deobfuscated_fields(
        docs, spelling, "restored string", lambda texts: [texts], text_col
    )


def with_deobfuscated_fields(
    docs: DataFrame,
    spelling: CharNgramModel,
    fields: str,
    compute_fields: Callable[[pa.Array], Sequence],
    text_col: str,
) -> DataFrame:
    """Apply ``with_bulk_fields`` to the deobfuscated texts. Only rare n-grams require a join."""
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        replace(spelling, rare=None)
    )

    def process_batch(
        texts: pa.Array, corrections: pa.ListArray | None = None
    ) -> Sequence:
        columns = [] if corrections is None else corrections.flatten().flatten()
        pairs = zip(*(column.to_pylist() for column in columns))
        return compute_fields(
            _get_worker_restorer(broadcast_model).restore(texts, pairs)
        )

    if spelling.rare is None:
        return with_bulk_fields(docs, fields, process_batch, text_col)
    key_col = unique_column_name(docs, "digest")
    corrections_col = unique_column_name(docs, "corrections")
    texts = docs.select(whole_text(text_col).alias("text"))
    corrections_df = _compute_corrections(texts, broadcast_model, spelling.rare).toDF(
        key_col, corrections_col
    )
    digest = F.sha2(whole_text(text_col), 256)
    # Prefilter on compact hashes so only the few texts with corrections go through the full join.
    hashes = checkpointed(corrections_df.select(F.xxhash64(key_col).alias(key_col)))
    hash_matches = F.xxhash64(digest) == F.col(key_col)
    joined = docs.join(hashes, hash_matches, "left_semi").join(
        corrections_df, digest == F.col(key_col), "left"
    )
    joined = joined.unionByName(
        docs.join(hashes, hash_matches, "left_anti"), allowMissingColumns=True
    )
    return with_bulk_fields(
        joined, fields, process_batch, text_col, [corrections_col]
    ).drop(key_col, corrections_col)


def _compute_corrections(
    texts: DataFrame, broadcast_model: Broadcast, rare: DataFrame
) -> DataFrame:
    """Return corrections by text digest for spans that decode differently with the rare counts."""

    def find_ambiguous_spans(text_batch: pa.Array) -> list:
        return [_get_worker_restorer(broadcast_model).doubtful_pieces(text_batch)]

    def find_missing_grams(span: str) -> tuple:
        return (_get_worker_restorer(broadcast_model).lacking_grams(span),)

    def correct_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if changed := _get_worker_restorer(broadcast_model).corrections(
                iter_rows([batch])
            ):
                yield pa.record_batch(
                    [[*changed], [*changed.values()]], ["piece", "restored"]
                )

    spans_by_text = with_bulk_fields(
        texts, "pieces array<string>", find_ambiguous_spans, "text"
    )
    spans_by_text = spans_by_text.selectExpr(
        "sha2(text, 256) as digest", "array_distinct(pieces) as pieces"
    )
    spans_by_text = checkpointed(spans_by_text.filter(F.size("pieces") > 0))
    occurrences = spans_by_text.select("digest", F.explode("pieces").alias("piece"))
    distinct_spans = (
        occurrences.select("piece")
        .distinct()
        .repartition(get_shuffle_partitions(texts), "piece")
    )
    # Spans can be long, so carry a surrogate key on each n-gram row instead of the span itself.
    spans = checkpointed(
        distinct_spans.withColumn("number", F.monotonically_increasing_id())
    )
    # Force sort-merge joins: both sides grow with the corpus, and Spark estimates the exploded
    # n-grams to be as small as the spans they came from.
    counts = (
        with_text_fields(spans, "grams array<string>", find_missing_grams, "piece")
        .select("number", F.explode("grams").alias("gram"))
        .join(rare.hint("merge"), "gram")
        .groupBy("number")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("gram", "count"))).alias(
                "counts"
            )
        )
    )
    spans_with_counts = spans.join(counts.hint("merge"), "number").select(
        "piece", "counts"
    )
    corrected = checkpointed(
        spans_with_counts.mapInArrow(correct_spans, "piece string, restored string")
    )
    corrections = F.collect_set(F.struct("piece", "restored")).alias("corrections")
    return checkpointed(
        occurrences.join(corrected, "piece").groupBy("digest").agg(corrections)
    )


@lru_cache(maxsize=1)
def _get_worker_restorer(spelling: Broadcast) -> "Restorer":
    """Return one decoder per Python worker so that its caches are shared across tasks."""
    return Restorer(spelling.value)


class Restorer:
    """A Viterbi decoder backed by a language model's frequent n-gram counts."""

    def __init__(self, spelling: CharNgramModel):
        self._counts = spelling.frequent
        self._total = spelling.total
        # Avoid a reference cycle so the caches are freed as soon as the decoder is dropped.
        weak_self = weakref.proxy(self)
        self._surprise = lru_cache(_CACHE_SIZE)(
            lambda gram: -math.log(weak_self._probability(gram))
        )
        self._remembered = lru_cache(_CACHE_SIZE)(
            lambda span: weak_self._restore_piece(span)
        )

    def restore(
        self, texts: pa.Array, corrections: Iterable[tuple[str, str]] = ()
    ) -> pa.Array:
        """Return the most likely original texts, decoding only the distinct ambiguous segments."""
        corrections_by_span = dict(corrections)

        def decode(span: str) -> str:
            if span in corrections_by_span:
                return corrections_by_span[span]
            return (
                self._remembered if len(span) <= _LONGEST_WORD else self._restore_piece
            )(span)

        offsets, encoded, is_ambiguous = _encode_segments(texts)
        distinct_segments = encoded.dictionary
        segments = distinct_segments.filter(is_ambiguous).to_pylist()
        decoded = [
            "".join(map(decode, _split_segment(segment))) for segment in segments
        ]
        restored = pc.replace_with_mask(
            distinct_segments, is_ambiguous, pa.array(decoded, pa.string())
        )
        segments_by_text = pa.ListArray.from_arrays(
            offsets, restored.take(encoded.indices)
        )
        return pc.binary_join(segments_by_text, " ")

    def doubtful_pieces(self, texts: pa.Array) -> pa.ListArray:
        """Return the spans of each text that need decoding. Additional counts never add spans."""
        offsets, encoded, is_ambiguous = _encode_segments(texts)
        segments = encoded.dictionary.filter(is_ambiguous).to_pylist()
        spans = [
            [*filter(self._doubtful_core, _split_segment(segment))]
            for segment in segments
        ]
        flags = is_ambiguous.to_numpy(zero_copy_only=False)
        indices = pa.array(np.cumsum(flags) - 1, pa.int32(), mask=~flags).take(
            encoded.indices
        )
        spans_by_segment = pa.array(spans, pa.list_(pa.string())).take(indices)
        return pa.ListArray.from_arrays(
            spans_by_segment.offsets.take(offsets), spans_by_segment.values
        )

    def lacking_grams(self, span: str) -> list[str]:
        """Return the n-grams that decoding a span may look up but the local counts lack."""
        core = self._doubtful_core(span)
        longest_grams, states = {
            _EDGE,
            *(_extract_char_ngrams(core) if core.isalpha() else ()),
        }, {_EDGE}
        for candidates in (
            *build_lattice(core[_unambiguous_prefix_length(core) :]),
            [(_EDGE, 0.0)],
        ):
            next_states = set()
            for candidate, _ in candidates:
                if candidate.isalpha():
                    grams = [state + candidate for state in states]
                    longest_grams.update(grams)
                    next_states.update([gram[1 - _ORDER :] for gram in grams])
                elif candidate:
                    longest_grams.update([state + _EDGE for state in states])
                    next_states.add(_EDGE)
                else:
                    next_states |= states
            states = next_states
        missing_grams = set()
        for gram in longest_grams:
            # Every suffix of a frequent n-gram is also frequent.
            while gram and gram not in self._counts and gram not in missing_grams:
                missing_grams.add(gram)
                gram = gram[1:]
        return list(missing_grams)

    def corrections(
        self, spans: Iterable[tuple[str, list[tuple[str, int]]]]
    ) -> dict[str, str]:
        """Decode each span with its rare n-gram counts added and return the results that change."""
        counts, changed = dict(self._counts), {}
        full_restorer = Restorer(CharNgramModel(counts, self._total))
        for span, rare in spans:
            counts.update(rare)
            if (restored := full_restorer._restore_piece(span)) != self._restore_piece(
                span
            ):
                changed[span] = restored
            for gram, _ in rare:
                del counts[gram]
        return changed

    def _restore_piece(self, span: str) -> str:
        core = self._doubtful_core(span)
        span = span.replace(_JOINER, " ")
        if not core:
            return span
        prefix_length = _unambiguous_prefix_length(core)
        _, decoded = self.cheapest_path(build_lattice(core[prefix_length:]))
        return span.replace(core, core[:prefix_length] + decoded, 1)

    def _doubtful_core(self, span: str) -> str:
        """Return the substring to decode; empty for a plain word or a span with no letters."""
        core = span.replace(_JOINER, " ").lstrip(_OPENING).rstrip(_CLOSING)
        if core.endswith(_ORNAMENTS):
            core = core.rstrip(core[-1] + _CLOSING)
        return "" if self._is_plain(core) or not any(map(str.isalpha, core)) else core

    def cheapest_path(
        self, lattice: Iterator[list[tuple[str, float]]]
    ) -> tuple[float, str]:
        """Run Viterbi decoding and return the cost and text of the best path through the lattice.

        A state is the last four characters of the current word. Paths are stored as linked lists
        and beam-pruned, so run time is linear in the lattice length.
        """
        paths = {_EDGE: (0.0, None)}
        for candidates in lattice:
            beam_threshold = min(cost for cost, _ in paths.values()) + _BEAM
            next_paths = {}
            for state, (cost, path) in paths.items():
                for candidate, channel_cost in (
                    candidates if cost <= beam_threshold else ()
                ):
                    next_state, model_cost = self.step(state, candidate)
                    total_cost = cost + channel_cost + model_cost
                    if (
                        next_state not in next_paths
                        or total_cost < next_paths[next_state][0]
                    ):
                        next_paths[next_state] = total_cost, (candidate, path)
            paths = next_paths

        final_costs = {
            state: cost + self.step(state, _EDGE)[1]
            for state, (cost, _) in paths.items()
        }
        best_state = min(final_costs, key=final_costs.get)
        candidates, path = [], paths[best_state][1]
        while path:
            candidate, path = path
            candidates.append(candidate)
        return final_costs[best_state], "".join(reversed(candidates))

    def step(self, state: str, candidate: str) -> tuple[str, float]:
        """Return the next state and language model cost. A non-letter character ends the word."""
        if candidate.isalpha():
            return (state + candidate)[1 - _ORDER :], self._surprise(state + candidate)
        if not candidate or state == _EDGE:
            return state, 0.0
        return _EDGE, self._surprise(state + _EDGE)

    def _is_plain(self, word: str) -> bool:
        """Check that a word has only letters of one script, doubled only as seen in the corpus."""
        if not _DOUBTFUL.search(word):
            return True
        if not word.isalpha():
            return False
        if (
            not word.isascii()
            and min(word) <= "z"
            and not LOOKALIKES.keys().isdisjoint(word)
        ):
            return False
        if not _DOUBLED.search(word):
            return True
        return all(gram in self._counts for gram in _extract_char_ngrams(word))

    def _probability(self, gram: str) -> float:
        """Return P(last character | context), interpolated with lower-order n-grams."""
        lower_order_prob = (
            self._probability(gram[1:]) if len(gram) > 1 else _UNSEEN_LETTER
        )
        context_count = self._counts.get(gram[:-1], 0) if len(gram) > 1 else self._total
        weight = _TRUST / (context_count + 1)
        return (
            weight * self._counts.get(gram, 0)
            + (1 - weight * context_count) * lower_order_prob
        )


def build_lattice(core: str) -> Iterator[list[tuple[str, float]]]:
    """Yield each character's candidates and channel costs. An empty candidate is a deletion."""
    alnum_positions = [pos for pos, char in enumerate(core) if char.isalnum()]
    pos = 0
    for char, run in groupby(core):
        run_length = len(list(run))
        in_word = alnum_positions[0] <= pos <= alnum_positions[-1]
        symbol_cost = _COST_SIGN_IN_WORD if in_word else _COST_SIGN_AT_EDGE
        is_plain_char = char.isalpha() or char in " -'’"
        candidates = [(char, 0.0 if is_plain_char else symbol_cost)]
        candidates += [(letter, _COST_LOOKALIKE) for letter in LOOKALIKES.get(char, "")]
        if in_word and char == MASK:
            candidates += [(letter, _COST_LOOKALIKE) for letter in MASKED_LETTERS]
        if in_word and char in SEPARATORS:
            candidates.append(("", _COST_SEPARATOR))
        yield candidates
        can_collapse = char.isalnum() or in_word
        deletions = (
            [("", _COST_DOUBLED if run_length == 2 else _COST_STRETCHED)]
            if can_collapse
            else []
        )
        # Cap runs at the n-gram order, since the model cannot distinguish longer ones.
        yield from [candidates + deletions] * (
            min(run_length, _ORDER if can_collapse else run_length) - 1
        )
        pos += run_length


def _unambiguous_prefix_length(core: str) -> int:
    """Return the length of the prefix that decoding can skip.

    There is only one path up to the first ambiguous character, and only its final state matters.
    """
    return max(_DOUBTFUL.search(core).start() + 1 - _ORDER, 0)


def _extract_char_ngrams(word: str) -> list[str]:
    padded = f"{_EDGE}{word}{_EDGE}"
    return [
        padded[start : start + _ORDER]
        for start in range(max(len(padded) - _ORDER, 0) + 1)
    ]


def _split_segment(segment: str) -> list[str]:
    """Recursively halve a segment until every span fits the maximum lattice length."""
    if len(segment) <= _LONGEST_LATTICE:
        return [segment]
    middle = len(segment) // 2
    return _split_segment(segment[:middle]) + _split_segment(segment[middle:])


def _normalize_text(text: str) -> str:
    """Normalize styled and full-width letters (NFKC), drop invisible characters and lowercase."""
    if not text.isascii():
        text = unicodedata.normalize("NFKC", text)
        for char in _INVISIBLE:
            text = text.replace(char, "")
    return text.lower()


def _segments(texts: pa.Array) -> pa.ListArray:
    """Split texts into decoding segments: tokens, or runs of 3 or more spaced-out characters."""

    def join_spaced_chars(match: re.Match) -> str:
        return " " + _JOINER.join(match[1].split())

    normalized = [
        _SPELT_OUT.sub(join_spaced_chars, f" {_normalize_text(text)}").strip()
        for text in texts.to_pylist()
    ]
    return pc.utf8_split_whitespace(pa.array(normalized, pa.string()))


def _encode_segments(texts: pa.Array) -> tuple[pa.Array, pa.DictionaryArray, pa.Array]:
    """Return per-text offsets, dictionary-encoded segments and the dictionary's ambiguity mask."""
    segments = _segments(texts)
    encoded = segments.flatten().dictionary_encode()
    stripped = _strip_punctuation(encoded.dictionary)
    return (
        segments.offsets,
        encoded,
        pc.match_substring_regex(stripped, _DOUBTFUL_IN_BULK),
    )


def _strip_punctuation(tokens: pa.Array) -> pa.Array:
    return pc.utf8_rtrim(pc.utf8_ltrim(tokens, _OPENING), _CLOSING)


def _count_longest_ngrams(texts: pa.Array) -> pa.Table:
    """Count the longest n-gram ending at each word position. Shorter ones are derived later."""
    normalized = pa.array(map(_normalize_text, texts.to_pylist()), pa.string())
    tokens, counts = pc.value_counts(
        pc.utf8_split_whitespace(normalized).flatten()
    ).flatten()
    words = pc.utf8_trim(tokens, f"{_OPENING}{_CLOSING}(!")
    is_word = pc.and_(
        pc.utf8_is_alpha(words), pc.less_equal(pc.utf8_length(words), _LONGEST_WORD)
    )
    padded = pc.binary_join_element_wise(_EDGE, words, _EDGE, "")
    remaining = sum_by_key(pa.table({"term": padded, "count": counts}).filter(is_word))
    grams = []
    for end in range(2, _LONGEST_WORD + 3):
        remaining = remaining.filter(
            pc.greater_equal(pc.utf8_length(remaining["term"]), end)
        )
        current_grams = pc.utf8_slice_codeunits(
            remaining["term"], max(end - _ORDER, 0), end
        )
        grams.append(sum_by_key(remaining.set_column(0, "term", current_grams)))
    return pa.concat_tables(grams)
