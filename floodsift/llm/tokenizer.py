"""Pretrained tokenizers, read once on the driver and loaded once per Python worker."""

import json
import os
from functools import lru_cache
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers
from pyspark.sql import SparkSession

from floodsift.llm.arrays import lengths_to_bounds, run_bounds, to_list_array
from floodsift.llm.documents import require
from floodsift.llm.words import iter_batch_slices

MAX_TOKENIZER_BYTES = 64 << 20
WORD_MARK = "▁"

_MEMORY_BYTES = 12 << 20
_BYTES_PER_CALL = 64 << 10

# Byte lookup tables: possible final bytes of a UTF-8 whitespace character, and ASCII whitespace.
_MAY_END_SPACE = np.isin(
    np.arange(256),
    [chr(code).encode()[-1] for code in range(0x3001) if chr(code).isspace()],
)
_IS_SPACE = np.isin(np.arange(256), list(b" \t\n\r"))


class Boundaries(NamedTuple):
    """Positions in an encoded text that no token merge crosses and where tokenization restarts."""

    n_tokens: int
    offsets: np.ndarray
    tokens_before: np.ndarray
    next_ids: np.ndarray


def _build_token_boundaries(
    ids: list[int], offsets: list[tuple[int, int]], token_indices: np.ndarray
) -> Boundaries:
    starts = np.array([offsets[index][0] for index in token_indices.tolist()], np.int64)
    return Boundaries(
        len(ids), starts, token_indices, np.array(ids, np.int64)[token_indices]
    )


class JsonEncoder:
    """Encoder for a ``tokenizers`` JSON file, with padding, truncation and BOS/EOS tokens disabled."""

    def __init__(self, content: bytes):
        self._tokenizer = tokenizers.Tokenizer.from_buffer(content)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        self.reach = 8 + max((len(token.content) for token in added_tokens), default=0)

    def ids(self, texts: pa.StringArray) -> pa.ListArray:
        """Return the token ids for each text."""
        encoded = (
            self._tokenizer.encode(text, add_special_tokens=False).ids
            for text in texts.to_pylist()
        )
        return pa.array(encoded, pa.list_(pa.int32()))

    def boundaries(self, text: str) -> Boundaries:
        """Return the boundaries between pre-tokens, which the model encodes independently."""
        encoding = self._tokenizer.encode(text, add_special_tokens=False)
        return _build_token_boundaries(
            encoding.ids,
            encoding.offsets,
            run_bounds(np.array(encoding.word_ids))[1:-1],
        )


class ByteLevelEncoder(JsonEncoder):
    """Byte-level encoder that caches the token ids of distinct words.

    The split pattern has no lookbehind and never attaches whitespace to the preceding text. A text can therefore
    be split wherever whitespace follows a non-whitespace character, and the parts encoded independently.
    """

    def __init__(self, content: bytes):
        super().__init__(content)
        self._known = pa.array([], pa.string())
        self._known_ids = pa.array([], pa.list_(pa.int32()))

    @staticmethod
    def suits(content: bytes) -> bool:
        """Return whether the config describes a byte-level tokenizer that is safe to apply word by word."""
        config = json.loads(content)
        pre_tokenizer = config["pre_tokenizer"] or {}
        has_simple_added_tokens = all(
            len(token["content"].split()) == 1
            and token["content"] == token["content"].strip()
            and not (token["lstrip"] or token["rstrip"])
            for token in config["added_tokens"]
        )
        has_standard_split = pre_tokenizer.get(
            "use_regex", True
        ) and not pre_tokenizer.get("add_prefix_space")
        return (
            pre_tokenizer.get("type") == "ByteLevel"
            and has_standard_split
            and has_simple_added_tokens
            and not config["normalizer"]
        )

    def _encode_words(self, words: pa.StringArray) -> pa.ListArray:
        encoded_batches = [self._known_ids[:0]]
        for batch_slice in iter_batch_slices(words, _BYTES_PER_CALL):
            batch = words[batch_slice].to_pylist()
            encoding = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            lengths = np.bincount(
                np.array(encoding.word_ids, np.int64), minlength=len(batch)
            )
            encoded_batches.append(
                to_list_array(
                    lengths_to_bounds(lengths), np.array(encoding.ids, np.int32)
                )
            )
        return pa.concat_arrays(encoded_batches)

    def _word_ids(self, words: pa.StringArray) -> pa.ListArray:
        dict_encoded = words.dictionary_encode()
        distinct_words = dict_encoded.dictionary
        cache_indices = np.full(len(distinct_words), -1)
        match_indices = pc.index_in(self._known, distinct_words)
        cache_indices[match_indices.drop_null().to_numpy()] = pc.indices_nonzero(
            match_indices.is_valid()
        ).to_numpy()
        is_cache_miss = cache_indices < 0
        new_words = distinct_words.filter(is_cache_miss)
        cache_indices[is_cache_miss] = len(self._known) + np.arange(len(new_words))
        all_ids = pa.concat_arrays([self._known_ids, self._encode_words(new_words)])
        if self._known.nbytes + self._known_ids.nbytes < _MEMORY_BYTES:
            self._known, self._known_ids = (
                pa.concat_arrays([self._known, new_words]),
                all_ids,
            )
        return all_ids.take(cache_indices[dict_encoded.indices.to_numpy()])

    def ids(self, texts: pa.StringArray) -> pa.ListArray:
        """Return the token ids for each text."""
        content = b"".join(texts.cast(pa.binary()).to_pylist())
        data = np.frombuffer(content, np.uint8)
        text_bounds = lengths_to_bounds(pc.binary_length(texts).to_numpy())
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = _IS_SPACE[data[1:]] & ~_MAY_END_SPACE[data[:-1]]
        is_boundary[text_bounds] = True
        word_bounds = np.flatnonzero(is_boundary).astype(np.int32)
        word_ids = self._word_ids(
            pa.StringArray.from_buffers(
                len(word_bounds) - 1, pa.py_buffer(word_bounds), pa.py_buffer(content)
            )
        )
        return to_list_array(
            word_ids.offsets.to_numpy()[np.searchsorted(word_bounds, text_bounds)],
            word_ids.values,
        )


class SentencePieceEncoder:
    """Encoder for a ``sentencepiece`` model."""

    reach = 8

    def __init__(self, content: bytes):
        self._model = sentencepiece.SentencePieceProcessor(model_proto=content)
        pieces = self._model.id_to_piece(list(range(len(self._model))))
        self._starts_word = np.array([piece.startswith(WORD_MARK) for piece in pieces])
        self._ends_in_space = np.array([piece.endswith(WORD_MARK) for piece in pieces])
        self._spans_words = any(
            WORD_MARK in piece.lstrip(WORD_MARK) for piece in pieces
        )

    def ids(self, texts: pa.StringArray) -> pa.ListArray:
        """Return the token ids for each text."""
        return pa.array(
            self._model.encode(texts.to_pylist(), num_threads=1), pa.list_(pa.int32())
        )

    def boundaries(self, text: str) -> Boundaries:
        """Return the positions where whitespace follows non-whitespace, provided no vocabulary piece spans words."""
        encoding = self._model.encode(text, out_type="offset_mapping")
        ids = np.array(encoding["ids"], np.int64)
        is_boundary = (
            self._starts_word[ids[1:]]
            & ~self._ends_in_space[ids[:-1]]
            & (not self._spans_words)
        )
        return _build_token_boundaries(
            encoding["ids"], encoding["offsets"], np.flatnonzero(is_boundary) + 1
        )


@lru_cache(maxsize=1)
def _load_encoder(
    is_piece_model: bool, content: bytes
) -> JsonEncoder | SentencePieceEncoder:
    if is_piece_model:
        return SentencePieceEncoder(content)
    return (
        ByteLevelEncoder(content)
        if ByteLevelEncoder.suits(content)
        else JsonEncoder(content)
    )


def read_tokenizer_file(path: str) -> bytes:
    """Validate and read a tokenizer file, resolving relative paths against ``TOKENIZER_DIR``."""
    file = Path(os.environ.get("TOKENIZER_DIR", ""), path)
    require(
        file.suffix in (".json", ".model"),
        "A tokenizer must be a .json or a .model file.",
    )
    require(
        file.is_file(),
        f"There is no tokenizer at {file}; give its path or set TOKENIZER_DIR.",
    )
    require(
        file.stat().st_size <= MAX_TOKENIZER_BYTES,
        f"{file} has more than {MAX_TOKENIZER_BYTES:,} bytes.",
    )
    return file.read_bytes()


class BroadcastTokenizer:
    """A tokenizer file distributed as a broadcast variable, so executors do not need a local copy."""

    def __init__(self, spark: SparkSession, path: str):
        self._content = spark.sparkContext.broadcast(read_tokenizer_file(path))
        self._is_piece_model = path.endswith(".model")

    def open(self) -> JsonEncoder | SentencePieceEncoder:
        """Return this process's cached encoder. Splitting a text only affects tokens within ``reach`` characters."""
        return _load_encoder(self._is_piece_model, self._content.value)
