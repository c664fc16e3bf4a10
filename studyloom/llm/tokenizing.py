"""Batch tokenization using a tokenizer file from the ``tokenizers`` library."""

from __future__ import annotations

import json
import os
from itertools import groupby
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from studyloom.llm.batches import split_bytes, flatten_bytes

ID_TYPE = np.dtype("<u4")

_CACHED_WORDS = 500_000
_MAX_CACHED_LENGTH = 32
_WORDS_PER_CALL = 1000


def get_tokenizer_path(
    name: str = "byte_bpe_50k.json", folder: str | None = None
) -> str:
    """Return the path of a tokenizer in ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return str(Path(folder or os.environ["TOKENIZER_DIR"]) / name)


class Encoder:
    """Encodes texts on executors, exactly as the tokenizer does without special tokens, truncation or padding.

    A byte-level BPE tokenizer never merges the end of a word with the whitespace or punctuation after it. For these
    tokenizers, texts are split at those boundaries, each distinct word is encoded once, and every worker caches the
    results, which is several times faster. Other tokenizers receive whole texts. The tokenizer file is broadcast, so
    executors need no local copy.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        definition = Path(path).read_text(encoding="utf-8")
        self._by_word = _is_plain_byte_level_bpe(json.loads(definition))
        # Workers reuse broadcast values across tasks, so this one also holds the loaded tokenizer and its cache.
        self._shared = spark.sparkContext.broadcast({"definition": definition})

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with ``end_id`` after each text, and the offsets delimiting the texts."""
        if self._by_word:
            data, text_offsets = flatten_bytes(texts)
            word_offsets = _word_bounds(data, text_offsets)
            words = split_bytes(data, word_offsets).dictionary_encode()
            id_bytes, offsets = flatten_bytes(
                self._encode_words(words.dictionary.to_numpy(False).tolist()).take(
                    words.indices
                )
            )
            offsets = offsets[np.searchsorted(word_offsets, text_offsets)]
        else:
            encodings = self._state()["tokenizer"].encode_batch_fast(
                texts.to_pylist(), add_special_tokens=False
            )
            id_bytes, offsets = flatten_bytes(
                pa.array(
                    [
                        np.array(encoding.ids, ID_TYPE).tobytes()
                        for encoding in encodings
                    ]
                )
            )
        offsets = offsets // ID_TYPE.itemsize
        return np.insert(
            id_bytes.view(ID_TYPE), offsets[1:], end_id
        ), offsets + np.arange(len(offsets))

    def _encode_words(self, words: list[bytes]) -> pa.Array:
        """Return each word's token ids as bytes, using the cache where possible."""
        cache = self._state()["cache"]
        encoded = list(map(cache.get, words))
        miss_indices = [i for i, ids in enumerate(encoded) if ids is None]
        for start in range(0, len(miss_indices), _WORDS_PER_CALL):
            batch_indices = miss_indices[start : start + _WORDS_PER_CALL]
            for i, ids in zip(
                batch_indices, self._encode_unknown([words[i] for i in batch_indices])
            ):
                encoded[i] = ids
                if len(words[i]) <= _MAX_CACHED_LENGTH:
                    cache[words[i]] = ids
        if len(cache) > _CACHED_WORDS:
            # Frequent words tend to be cached early, so evict the newest entries.
            for _ in range(len(cache) - _CACHED_WORDS * 3 // 4):
                cache.popitem()
        return pa.array(encoded, pa.large_binary())

    def _encode_unknown(self, words: list[bytes]) -> list[bytes]:
        """Encode uncached words in one tokenizer call, which is faster on a few long strings than many short ones."""
        state, strings = self._state(), []
        for can_concat, group in groupby(
            map(bytes.decode, words),
            lambda word: word[0] == " " and not word[-1].isspace(),
        ):
            strings += ["".join(group)] if can_concat else group
        (encoding,) = state["tokenizer"].encode_batch_fast(
            [strings], is_pretokenized=True, add_special_tokens=False
        )
        ids = np.array(encoding.ids, ID_TYPE)
        # Tokens cover their word byte for byte, so cumulative token lengths give each word's end offset in the ids.
        end_offsets = np.searchsorted(
            np.cumsum(state["widths"][ids]),
            np.cumsum(list(map(len, words))),
            side="right",
        )
        return split_bytes(ids, np.append(0, end_offsets)).to_numpy(False).tolist()

    def _state(self) -> dict:
        state = self._shared.value
        if "tokenizer" not in state:
            # Spark already runs one task per core.
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            tokenizer = Tokenizer.from_str(state["definition"])
            tokenizer.no_truncation()
            tokenizer.no_padding()
            vocabulary = tokenizer.get_vocab()
            token_lengths = np.zeros(max(vocabulary.values()) + 1, np.int64)
            token_lengths[list(vocabulary.values())] = list(map(len, vocabulary))
            state.update(tokenizer=tokenizer, widths=token_lengths, cache={})
        return state


def _is_plain_byte_level_bpe(definition: dict) -> bool:
    """Check for a plain byte-level BPE tokenizer, whose token ids are unaffected by splitting at word ends."""
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    model = definition["model"]
    added_tokens = definition.get("added_tokens") or []
    return (
        (pre_tokenizer.get("type"), model.get("type")) == ("ByteLevel", "BPE")
        and pre_tokenizer.get("use_regex", True)
        and not (definition.get("normalizer") or pre_tokenizer.get("add_prefix_space"))
        and not any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and not any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in added_tokens
        )
        and all(
            "." < character <= "~"
            for token in added_tokens
            for character in token["content"]
        )
    )


def _word_bounds(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets to split at: text boundaries, each space or line feed after a character known not to be
    whitespace, and each comma or period after a lowercase ASCII letter."""
    is_non_whitespace = (data > 0x20) & (data < 0x7F)
    is_non_whitespace[1:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    is_non_whitespace[2:] |= (data[:-2] == 0xE0) | (
        (data[:-2] >= 0xE4) & (data[:-2] <= 0xEF)
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_non_whitespace[:-1] & (
        (data[1:] == 0x20) | (data[1:] == 0x0A)
    )
    is_boundary[1:-1] |= (
        (data[:-1] >= ord("a"))
        & (data[:-1] <= ord("z"))
        & ((data[1:] == ord(",")) | (data[1:] == ord(".")))
    )
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)
