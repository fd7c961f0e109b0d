import json
import os
import random
from functools import cache
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.llm.corpus import (
    assert_only_adds_columns,
    collect_by_id,
    documents,
    make_edge_case_documents,
    generate_prose,
    fetch_sql_rows,
)
from tests.samples import get_query_plan
from topicferry.llm import runs, token_counts
from topicferry.llm.encoders import load_encoder
from topicferry.llm.token_counts import count_tokens

TOKENIZER_FILES = ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"]
TEXT_FRAGMENTS = [
    "<|endoftext|>",
    "<|",
    " ",
    "  ",
    "\n",
    "\r\n",
    "\x1c",
    "\x85",
    "\xa0",
    "\u3000",
]
TEXT_FRAGMENTS += [
    "'s",
    "'S",
    "'ll",
    "'",
    "word",
    "É",
    "12",
    "²",
    "日本",
    "😀",
    "Ġ",
    "\u0301",
    "\xad",
]
TEXT_FRAGMENTS += ["!?", "x" * 70, "<s>", "<0x41>", "\u2581", " " * 37]


def get_tokenizer_path(name=TOKENIZER_FILES[0]):
    return Path(os.environ["TOKENIZER_DIR"], name)


@cache
def library_encoding(name):
    if name.endswith(".model"):
        return SentencePieceProcessor(model_file=str(get_tokenizer_path(name))).encode
    tokenizer = Tokenizer.from_file(str(get_tokenizer_path(name)))
    return lambda text: tokenizer.encode(text, add_special_tokens=False)


def reference_token_counts(texts, name=TOKENIZER_FILES[0]):
    return [len(library_encoding(name)(text or "")) for text in texts]


@cache
def encoder_of(name):
    return load_encoder(name, get_tokenizer_path(name).read_bytes())


@pytest.mark.parametrize("name", TOKENIZER_FILES)
@settings(max_examples=300, deadline=None)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=3)).map("".join))
def test_pre_token_lengths_sum_to_reference_count(name, text):
    encoder = encoder_of(name)
    pre_tokens, num_special_tokens = encoder.split(text)
    assert [
        sum(map(encoder.length, pre_tokens)) + num_special_tokens
    ] == reference_token_counts([text], name)


def test_pre_tokenization_matches_library_for_latin_and_newly_assigned_code_points():
    encoder = encoder_of(TOKENIZER_FILES[0])
    for code_point in [
        *range(0x250),
        *range(0x10900, 0x10E00),
        *range(0x323A0, 0x323C0),
    ]:
        text = "a{0}'s 1{0} !{0}\n\n{0} {0}".format(chr(code_point))
        assert encoder.split(text)[0] == encoder._cut_at_library_offsets(text), hex(
            code_point
        )


@pytest.mark.parametrize(
    "tiers", [{}, {"table_size": 3, "cache_size": 2}, {"sample_docs": 0}]
)
def test_token_counts_are_independent_of_cache_tiers(spark, tiers):
    rng = random.Random(1)
    texts = [
        generate_prose(rng) + "".join(rng.choices(TEXT_FRAGMENTS, k=12))
        for _ in range(40)
    ]
    counts_df = count_tokens(documents(spark, texts), **tiers)
    assert collect_by_id(counts_df, "n_tokens") == reference_token_counts(texts)
    assert "Exchange" not in get_query_plan(counts_df)


def test_encodes_only_cache_misses_and_caches_the_result():
    class SpyEncoder:
        seen = []

        def length(self, pre_token):
            self.seen.append(pre_token)
            return 2

    length_cache = token_counts._TokenLengthCache(
        {" the": 1}, SpyEncoder(), cache_size=8
    )
    assert [
        length_cache[pre_token] for pre_token in (" the", " rare", " rare", " the")
    ] == [1, 2, 2, 1]
    assert SpyEncoder.seen == [" rare"]


def test_handles_edge_case_rows_and_empty_input(spark):
    rows = assert_only_adds_columns(
        count_tokens(make_edge_case_documents(spark)), "n_tokens"
    )
    assert [row.n_tokens for row in rows] == reference_token_counts(
        row.text for row in rows
    )
    assert count_tokens(documents(spark, [])).collect() == []


def test_invalid_utf8_bytes_count_as_replacement_characters(spark):
    malformed_df = spark.sql("SELECT string(X'61FF62') AS text")
    assert [
        count_tokens(malformed_df).select("n_tokens").first()[0]
    ] == reference_token_counts(["a\ufffdb"])


def test_rejects_tokenizer_with_bpe_dropout(spark, tmp_path):
    config = json.loads(get_tokenizer_path().read_text(encoding="utf-8"))
    config["model"]["dropout"] = 0.1
    (tmp_path / "random.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="dropout"):
        count_tokens(
            documents(spark, ["a"]), "random.json", tokenizer_dir=str(tmp_path)
        )


def test_sentencepiece_counts_match_reference_on_corpus_and_edge_cases(spark, data_dir):
    texts = runs.read_corpus(spark, data_dir, "documents").select("text")
    rows = count_tokens(
        texts.union(make_edge_case_documents(spark).select("text")), TOKENIZER_FILES[2]
    ).collect()
    texts, counts = zip(*rows)
    assert list(counts) == reference_token_counts(texts, TOKENIZER_FILES[2])


def test_rejects_cross_word_tokens_and_unsupported_file_formats():
    # Encode an extra, synthetic vocabulary piece as a protobuf field.
    piece = "of\u2581the".encode()
    entry = bytes([0x0A, len(piece) + 2, 0x0A, len(piece)]) + piece
    with pytest.raises(ValueError, match="across words"):
        load_encoder(
            TOKENIZER_FILES[2],
            get_tokenizer_path(TOKENIZER_FILES[2]).read_bytes() + entry,
        )
    with pytest.raises(ValueError, match="neither"):
        load_encoder("ranks.tiktoken", b"")


def test_document_token_counts_match_reference_on_corpus(spark, data_dir):
    ids, texts = zip(
        *fetch_sql_rows(data_dir, "SELECT doc_id, text FROM documents ORDER BY doc_id")
    )
    assert sorted(runs.document_token_counts(spark, data_dir).collect()) == [
        (doc_id, len(text.encode()), count, count > 1024)
        for doc_id, text, count in zip(ids, texts, reference_token_counts(texts))
    ]
