"""Tests for toxicity scoring. The insults and their obfuscated forms are synthetic test data."""

import random
import re
from collections import Counter
from dataclasses import replace
from itertools import product

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpus import (
    assert_only_adds_columns,
    collect_by_id,
    documents,
    make_edge_case_documents,
    generate_prose,
    fetch_sql_rows,
    with_conflicting_columns,
)
from tests.samples import table
from topicferry.llm import runs, toxicity
from topicferry.llm.deobfuscation import (
    Restorer,
    build_lattice,
    fit_char_ngram_model,
    deobfuscate_texts,
)
from topicferry.llm.toxicity import fit_toxicity, score_toxicity
from topicferry.llm.training import (
    held_out,
    deduplicate_labels_by_text,
    sample_labelled_texts,
)

INSULTS = ["idiot", "stupid", "loser", "worthless", "moron"]
LABELS_SCHEMA = "doc_id bigint, toxic int"
OBFUSCATION_CASES = {
    "1d10t": "idiot",
    "I D I O T!": "idiot!",
    "s.t.u.p.i.d": "stupid",
    "$tuuuupid,": "stupid,",
    "worthle$$": "worthless",
    "wooorthlessss": "worthless",
    "l 0 s 3 r": "loser",
    "l  o  s\te\nr": "loser",
    "1oser": "loser",
    "(m*ron)": "(moron)",
    "iddiot": "idiot",
    "mo\u200bron": "moron",
    "ｌｏｓｅｒ": "loser",
    "mоrоn": "moron",
    "a l o s e r": "a loser",
}


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(5)
    insults = [" ".join(rng.sample(INSULTS, 2)) * (n % 5 == 0) for n in range(400)]
    docs = documents(
        spark,
        [f"{generate_prose(rng)} {insult} {generate_prose(rng)}" for insult in insults],
    )
    return fit_toxicity(
        docs, table(spark, [(n, int(n % 5 == 0)) for n in range(400)], LABELS_SCHEMA)
    )


def test_char_ngram_model_counts_all_ngrams_in_words(spark):
    texts = ["Abba, abba! (ab)", "é b4d", None, "abcdefg"]
    padded_words = [f" {word} " for word in ("abba", "abba", "ab", "é", "abcdefg")]
    expected = Counter(
        word[start:end]
        for word in padded_words
        for end in range(2, len(word) + 1)
        for start in range(max(end - 5, 0), end)
    )
    assert (
        fit_char_ngram_model(documents(spark, texts).repartition(3)).frequent
        == expected
    )
    ngram_model = fit_char_ngram_model(documents(spark, texts), cached_grams=3)
    assert ngram_model.frequent == {"a": 6, "b": 6, " ": 5}
    assert (
        Counter(ngram_model.frequent) + Counter(dict(ngram_model.rare.collect()))
        == expected
    )


@pytest.mark.parametrize("cached_grams", [3, 300])
def test_deobfuscation_is_independent_of_ngram_broadcast_size(spark, cached_grams):
    corpus = documents(
        spark,
        [generate_prose(random.Random(2), 200), " ".join(INSULTS), "kaakkuri tyhmä"],
    )
    texts = [
        "kaakkuri",
        "k44kkur1",
        "7yhhhmä",
        *OBFUSCATION_CASES,
        "1d10t-" * 900,
        "",
        None,
        "k44kkur1",
    ]
    docs = documents(spark, texts)
    ngram_model = fit_char_ngram_model(corpus, cached_grams=cached_grams)

    restored = collect_by_id(
        deobfuscate_texts(docs.withColumn("digest", F.lit(1)), ngram_model), "restored"
    )
    assert restored[:3] == ["kaakkuri", "kaakkuri", "tyhmä"]
    assert restored == collect_by_id(
        deobfuscate_texts(docs, fit_char_ngram_model(corpus)), "restored"
    )


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.text("idotlser10$ .*-!") | st.text(), min_size=1), st.integers(0, 600)
)
def test_corrections_compensate_for_uncached_ngram_counts(model, texts, cache_size):
    counts, texts = model.spelling.frequent, pa.array(texts)
    ranked = sorted(counts.items(), key=lambda entry: (-entry[1], len(entry[0])))
    restorer = Restorer(replace(model.spelling, frequent=dict(ranked[:cache_size])))
    corrections = restorer.corrections(
        (
            token,
            [
                (ngram, counts[ngram])
                for ngram in restorer.lacking_grams(token)
                if ngram in counts
            ],
        )
        for token in restorer.doubtful_pieces(texts).flatten().to_pylist()
    )
    assert restorer.restore(texts, corrections.items()) == Restorer(
        model.spelling
    ).restore(texts)


@pytest.mark.parametrize(
    "core", ["1d10t", "m o r 0 n", "gooood", "l!tt1e", "r*v*r", "x9q.z"]
)
def test_viterbi_finds_minimum_cost_path(model, core):
    restorer = Restorer(model.spelling)

    def compute_path_cost(path):
        state, total = " ", 0.0
        for candidate, channel_cost in (*path, (" ", 0.0)):
            state, model_cost = restorer.step(state, candidate)
            total += channel_cost + model_cost
        return total

    min_cost = min(map(compute_path_cost, product(*build_lattice(core))))
    assert restorer.cheapest_path(build_lattice(core))[0] == pytest.approx(min_cost)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text("a1$ .*!о\n\u200b") | st.text(), min_size=1, max_size=4))
def test_deobfuscation_is_independent_of_other_texts_in_batch(model, texts):
    restorer = Restorer(model.spelling)
    unbatched = [restorer.restore(pa.array([text]))[0] for text in texts]
    assert list(restorer.restore(pa.array(texts))) == unbatched


def test_restores_obfuscated_text_and_preserves_clean_text(spark, model):
    clean_text = "good coffee, (little) street! it's 2024: 3.14 + 7 % 2 green-river"
    texts = [f"The {obfuscated}\nwalks" for obfuscated in OBFUSCATION_CASES] + [
        clean_text,
        None,
    ]
    assert collect_by_id(
        deobfuscate_texts(documents(spark, texts), model.spelling), "restored"
    ) == [
        *(f"the {plain} walks" for plain in OBFUSCATION_CASES.values()),
        clean_text,
        "",
    ]


def test_lattice_size_is_bounded_for_repeated_characters(model):
    elongated_word = "idi" + "o" * 4000 + "t"
    assert len(list(build_lattice(elongated_word))) == 9
    restored = Restorer(model.spelling).restore(pa.array([elongated_word, "12" * 9000]))
    assert restored.to_pylist() == ["idiot", "12" * 9000]


def test_insult_score_is_independent_of_obfuscation_and_text_length(spark, model):
    clean = generate_prose(random.Random(1), 3000)
    texts = [
        "stupid loser",
        "5tup1d l o s e r",
        f"{clean} stuuupid l0ser",
        clean,
        "z" * 2_000_000,
    ]
    scores = collect_by_id(score_toxicity(documents(spark, texts), model), "toxicity")
    assert scores[0] == scores[1] == scores[2] > 0.9
    assert max(scores[3:]) < 0.05


def test_duplicated_toxic_text_does_not_bias_its_neutral_terms(spark):
    rng = random.Random(9)
    texts = [f"{generate_prose(rng)} idiot" for _ in range(20)] + [
        "zebra quartz idiot"
    ] * 300
    texts += [generate_prose(rng) for _ in range(600)] + [
        "zebra crossing",
        "quartz clock",
    ]
    labels = table(spark, [(n, int(n < 320)) for n in range(len(texts))], LABELS_SCHEMA)
    term_probs = fit_toxicity(documents(spark, texts), labels).chances
    assert {term[:4] for term, prob in term_probs.items() if prob > 0.02} == {"idio"}


def make_labelled_documents(spark, toxic, clean):
    labels = [(n, int(n < len(toxic))) for n in range(len(toxic) + len(clean))]
    return documents(spark, toxic + clean), table(spark, labels, LABELS_SCHEMA)


def test_exact_and_near_duplicates_of_long_toxic_text_do_not_evict_insults(spark):
    rng = random.Random(3)
    syllables = map("".join, product("bdfgkmnprst", "aeiou"))
    long_text = " ".join(
        rng.sample([*map("".join, product(syllables, repeat=3))], 9000)
    )
    toxic = [long_text] * 20 + [
        f"{long_text} {generate_prose(rng, 1)}" for _ in range(20)
    ]
    toxic += [f"{generate_prose(rng)} {insult}" for insult in INSULTS * 10]
    fitted_model = fit_toxicity(
        *make_labelled_documents(
            spark, toxic, [generate_prose(rng) for _ in range(400)]
        )
    )

    texts = [
        generate_prose(rng),
        long_text,
        *(f"{generate_prose(rng)} {insult}" for insult in INSULTS),
    ]
    clean_score, *toxic_scores = collect_by_id(
        score_toxicity(documents(spark, texts), fitted_model), "toxicity"
    )
    assert clean_score < 0.05 and min(toxic_scores) > 0.8
    assert set(long_text.split()) < fitted_model.chances.keys()


def test_duplicate_texts_are_sampled_once_with_majority_label(spark):
    rng = random.Random(4)
    mislabelled = [f"{generate_prose(rng)} walrus" for _ in range(5)]
    toxic = (
        [f"{generate_prose(rng)} idiot" for _ in range(10)]
        + ["zebra quartz"] * 2000
        + mislabelled
    )
    clean = [generate_prose(rng) for _ in range(80)] + mislabelled * 2
    term_probs = fit_toxicity(
        *make_labelled_documents(spark, toxic, clean), max_examples=100
    ).chances
    assert (
        term_probs.keys().isdisjoint({"zebra", "quartz", "walrus"})
        and "idiot" in term_probs
    )


def test_distributed_training_matches_in_memory_training(spark, monkeypatch):
    rng = random.Random(6)
    toxic = [f"{generate_prose(rng)} {insult}" for insult in INSULTS * 6]
    examples = make_labelled_documents(
        spark, toxic, [generate_prose(rng) for _ in range(100)] + ["no loser"]
    )
    in_memory = fit_toxicity(*examples)
    monkeypatch.setattr(toxicity, "_PAIRS_IN_MEMORY", 10)
    distributed = fit_toxicity(*examples)
    assert (
        distributed.chances == pytest.approx(in_memory.chances, abs=1e-6)
        and distributed.chances
    )
    assert distributed.leak == pytest.approx(in_memory.leak, abs=1e-6)


def test_handles_edge_case_rows_and_empty_input(spark, model):
    docs = make_edge_case_documents(spark)
    rows = assert_only_adds_columns(
        score_toxicity(docs, model), "toxicity", "toxic_terms"
    )
    assert [row.toxicity for row in rows] == pytest.approx([model.leak] * len(rows))

    labels = [(0, 1), (1, None), (3, 0), (4, 0), (4, 1), (7, 0), (None, 1), (99, 1)]
    labels = with_conflicting_columns(table(spark, labels, LABELS_SCHEMA))
    assert 0 < fit_toxicity(docs, labels).leak < 0.5
    empty_model = fit_toxicity(docs.limit(0), labels)
    assert (
        collect_by_id(
            score_toxicity(documents(spark, ["1d10t"]), empty_model), "toxicity"
        )[0]
        < 0.05
    )
    assert score_toxicity(documents(spark, []), model).collect() == []


def collect_labels_per_text(spark, docs, labels):
    docs = table(spark, docs, "doc_id bigint, text string")
    labels = table(spark, labels, LABELS_SCHEMA)
    return sorted(
        deduplicate_labels_by_text(docs, labels, "toxic", "doc_id", "text").collect()
    )


def test_null_and_duplicate_rows_get_one_label_per_text(spark):
    docs = [
        (0, None),
        (1, ""),
        (2, "a"),
        (2, "a"),
        (2, "a"),
        (3, "a"),
        (4, "a"),
        (None, "a"),
    ]
    docs += [(5, "b"), (6, "c"), (7, "d")]
    labels = [
        (0, 0),
        (1, 1),
        (2, 1),
        (3, 0),
        (4, 0),
        (None, 1),
        (5, None),
        (6, 0),
        (6, 1),
        (9, 1),
    ]
    assert collect_labels_per_text(spark, docs, labels) == [(0, 1), (2, 0), (6, 1)]
    assert (
        collect_labels_per_text(spark, [], labels)
        == collect_labels_per_text(spark, docs, [])
        == []
    )


def test_id_with_conflicting_texts_is_deduplicated_by_max_text(spark):
    docs = [
        (n, text) for n in range(20) for text in (None, f"{n} a", f"{n} c", f"{n} b")
    ]
    docs += [(100 + n, f"{n} c") for n in range(20)] + [
        (200 + n, f"{n} a") for n in range(20)
    ]
    labels = [(n, int(100 <= n < 200)) for n in range(300)]
    expected = [(n, 1) for n in range(20)] + [(200 + n, 0) for n in range(20)]
    assert collect_labels_per_text(spark, docs, labels) == expected


def test_labelled_sample_is_bounded_and_deterministic(spark):
    docs = documents(spark, map(str, range(50)))
    labels = table(spark, [(n, n % 2) for n in range(500)] * 2, LABELS_SCHEMA)
    first, second = (
        sorted(
            sample_labelled_texts(df, labels, "toxic", 20, "doc_id", "text").collect()
        )
        for df in (docs, docs.union(docs).repartition(3))
    )
    assert first == second and len(first) == 20


@pytest.mark.parametrize("repeated", [[], [(2, "b"), (2, "a"), (2, None)]])
def test_labelled_sample_has_one_example_per_labelled_id(spark, repeated):
    docs = [(0, None), (1, ""), (2, "b"), (3, "c"), (4, "d"), (None, "e"), *repeated]
    labels = table(
        spark,
        [(0, 1), (1, 0), (2, 0), (2, 1), (3, None), (None, 1), (9, 1)],
        LABELS_SCHEMA,
    )
    docs = table(spark, docs, "doc_id bigint, text string")
    examples = sample_labelled_texts(docs, labels, "toxic", 3, "doc_id", "text")
    assert sorted(examples.collect()) == [(0, 1, ""), (1, 0, ""), (2, 1, "b")]
    assert (
        sample_labelled_texts(
            docs.limit(0), labels, "toxic", 3, "doc_id", "text"
        ).collect()
        == []
    )


@pytest.mark.parametrize("id_type", ["int", "bigint"])
def test_labelled_sample_selects_label_ids_with_lowest_hashes(spark, id_type):
    labels = table(spark, [(n, 1) for n in range(50)], f"doc_id {id_type}, toxic int")
    examples = sample_labelled_texts(
        documents(spark, ["a"] * 50), labels, "toxic", 9, "doc_id", "text"
    )
    expected_df = labels.orderBy(F.xxhash64("doc_id")).limit(9)
    assert {row.id for row in examples.collect()} == {
        row.doc_id for row in expected_df.collect()
    }


def test_toxicity_scores_are_accurate_on_holdout_without_label_leakage(
    spark, data_dir, tmp_path
):
    labels = runs.read_corpus(spark, data_dir, "labels")
    corrupted_label = F.when(held_out(), 1 - F.col("toxic")).otherwise(F.col("toxic"))
    labels.withColumn("toxic", corrupted_label).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    texts = runs.read_corpus(spark, data_dir, "documents").select("doc_id", "text")
    texts.write.parquet(f"{tmp_path}/documents.parquet")

    scores = {
        row.doc_id: row for row in runs.toxicity_scores(spark, str(tmp_path)).collect()
    }

    ground_truth = fetch_sql_rows(data_dir, "SELECT doc_id, toxic FROM labels")
    confusion_matrix = Counter(
        (toxic, scores[n].predicted) for n, toxic in ground_truth if scores[n].held_out
    )
    assert (
        confusion_matrix[0, 0] + confusion_matrix[1, 1]
    ) / confusion_matrix.total() >= 0.95
    assert confusion_matrix[1, 1] > confusion_matrix[1, 0] + confusion_matrix[0, 1]
    insult_pattern = re.compile("|".join(INSULTS))
    flagged = [
        scores[n].predicted
        for n, text in texts.collect()
        if insult_pattern.search(text)
    ]
    assert sum(flagged) >= 0.9 * len(flagged)
