"""Tokenizer adapters that split text into pre-tokens and count the tokens in each one."""

import json
import re
from functools import lru_cache
from typing import Protocol

import regex
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

# Pre-tokenization pattern used by byte-level BPE tokenizers.
_BYTE_LEVEL_SPLIT = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_NON_LATIN_PATTERN = re.compile(r"[^\x00-\u024F]")

# Byte-level BPE vocabularies map unprintable bytes, in order, to code points starting at U+0100.
_UNPRINTABLE_BYTES = [
    byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
]
_BYTE_TO_UNICODE = {
    byte: 0x100 + index for index, byte in enumerate(_UNPRINTABLE_BYTES)
}

# SentencePiece represents a space with this character. Each word includes its leading spaces.
_SPACE_MARKER = "▁"
_PIECE_SPLIT = re.compile(f"{_SPACE_MARKER}+[^{_SPACE_MARKER}]*|[^{_SPACE_MARKER}]+")

# A model is a protobuf message, so later fields override earlier ones. Appending these bytes
# disables the normalizer's character map, dummy prefix and whitespace collapsing.
_IDENTITY_NORMALIZER_SPEC = bytes.fromhex("1a06 1200 1800 2000")


class Encoder(Protocol):
    """A tokenizer whose token count for a text is the sum of the counts of its pre-tokens."""

    def split(self, text: str) -> tuple[list[str], int]:
        """Return the text's pre-tokens and the number of special tokens between them."""

    def length(self, pre_token: str) -> int:
        """Return the number of tokens in a pre-token."""


def load_encoder(file_name: str, content: bytes) -> Encoder:
    """Load an encoder from a tokenizer file, rejecting tokenizers whose counts would be inexact."""
    if file_name.endswith(".json"):
        return HuggingFaceEncoder(content.decode())
    if file_name.endswith(".model"):
        return SentencePieceEncoder(content)
    raise ValueError(
        f"{file_name} is neither a .json tokenizer nor a SentencePiece .model."
    )


class HuggingFaceEncoder:
    """Encoder backed by ``tokenizers``. A special token string in the text counts as one token."""

    def __init__(self, tokenizer_json: str):
        _validate_tokenizer_config(json.loads(tokenizer_json))
        self._tokenizer = tokenizer = Tokenizer.from_str(tokenizer_json)
        added_tokens = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        longest_first = sorted(added_tokens, key=len, reverse=True)
        self._specials = re.compile("|".join(map(re.escape, longest_first)) or "(?!)")
        pre_tokenizer = tokenizer.pre_tokenizer
        self._plain_byte_level = (
            tokenizer.normalizer is None
            and getattr(pre_tokenizer, "use_regex", False)
            and not pre_tokenizer.add_prefix_space
        )
        self._cuts_alike = lru_cache(maxsize=2**16)(self._probe)

    def split(self, text: str) -> tuple[list[str], int]:
        pre_tokenize = (
            self._cut_byte_level if self._plain_byte_level else self._cut_by_library
        )
        first, *rest = self._specials.split(text)
        pre_tokens = pre_tokenize(first)
        for part in rest:
            pre_tokens += pre_tokenize(part)
        return pre_tokens, len(rest)

    def length(self, pre_token: str) -> int:
        if self._plain_byte_level:
            pre_token = pre_token.encode().decode("latin-1").translate(_BYTE_TO_UNICODE)
        return len(self._tokenizer.model.tokenize(pre_token))

    def _cut_byte_level(self, text: str) -> list[str]:
        """Split with the faster regex, unless its Unicode version classifies a character differently."""
        if all(map(self._cuts_alike, set(_NON_LATIN_PATTERN.findall(text)))):
            return _BYTE_LEVEL_SPLIT.findall(text, concurrent=False)
        return self._cut_at_library_offsets(text)

    def _probe(self, character: str) -> bool:
        probe = f"a{character}1{character}!{character}"
        return _BYTE_LEVEL_SPLIT.findall(probe) == self._cut_at_library_offsets(probe)

    def _cut_at_library_offsets(self, text: str) -> list[str]:
        pieces = self._tokenizer.pre_tokenizer.pre_tokenize_str(text)
        return [text[start:end] for _, (start, end) in pieces]

    def _cut_by_library(self, text: str) -> list[str]:
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        if normalizer is not None:
            text = normalizer.normalize_str(text)
        if not text:
            return []
        return (
            [text]
            if pre_tokenizer is None
            else [piece for piece, _ in pre_tokenizer.pre_tokenize_str(text)]
        )


class SentencePieceEncoder:
    """Encoder backed by a SentencePiece model. Special token strings are treated as plain text.

    SentencePiece encodes the whole text at once. If no vocabulary piece crosses a word boundary,
    no token does either, so the normalized words can be used as pre-tokens.
    """

    def __init__(self, model: bytes):
        self._normalizer = SentencePieceProcessor(model_proto=model)
        self._model = SentencePieceProcessor(
            model_proto=model + _IDENTITY_NORMALIZER_SPEC
        )
        pieces = [*map(self._model.id_to_piece, range(len(self._model)))]
        if _SPACE_MARKER not in pieces or not all(map(_PIECE_SPLIT.fullmatch, pieces)):
            raise ValueError("The model's tokens can reach across words.")

    def split(self, text: str) -> tuple[list[str], int]:
        return _PIECE_SPLIT.findall(self._normalizer.normalize(text)), 0

    def length(self, pre_token: str) -> int:
        return len(self._model.encode(pre_token))


def _validate_tokenizer_config(config: dict) -> None:
    if config["model"].get("dropout"):
        raise ValueError("A tokenizer with dropout has no fixed token counts.")
    if "Metaspace" in json.dumps(config["pre_tokenizer"]):
        raise ValueError(
            "Metaspace pre-tokenizers are not supported; give the .model file."
        )
    for token in config["added_tokens"]:
        if any(
            token[flag] for flag in ("single_word", "lstrip", "rstrip", "normalized")
        ):
            raise ValueError(
                f"The added token {token['content']!r} depends on its surroundings."
            )
