"""Encode texts as token ids on executors, using a tokenizer file from the ``tokenizers`` library."""

import json
import os
from collections.abc import Callable
from functools import reduce
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from oddsmith.llm.corpus import SLICE_BYTES, to_list_array

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
ENCODE_BYTES = 4 * SLICE_BYTES

_WORDS_PER_CALL = 256
_MAX_CACHE_BYTES = 16 * 1024**2
_PUNCTUATION = b".,;:!?"


def resolve_tokenizer_path(path: str | None, default_name: str) -> Path:
    """Return ``path`` if given, else ``default_name`` in the directory set by the ``TOKENIZER_DIR`` environment variable."""
    return Path(path) if path else Path(os.environ["TOKENIZER_DIR"], default_name)


def broadcast_tokenizer(spark: SparkSession, path: str | None = None) -> Broadcast:
    """Broadcast a tokenizer file (a few MB) from the driver to the executors."""
    definition = resolve_tokenizer_path(path, DEFAULT_TOKENIZER).read_text(
        encoding="utf-8"
    )
    return spark.sparkContext.broadcast(
        {
            "definition": definition,
            "token_bytes": token_byte_lengths(json.loads(definition)),
        }
    )


class WordCache:
    """Converts texts to integer lists word by word, calling ``compute`` only on cache misses.

    A word includes its leading whitespace. The words seen first tend to be the most frequent, so they are never evicted.
    Any ASCII character in ``punctuation`` also ends a word if it follows a letter, so the word hits whatever comes next.
    """

    def __init__(
        self, compute: Callable[[pa.Array], pa.ListArray], punctuation: bytes = b""
    ) -> None:
        self._compute, self._marks = compute, punctuation
        self._words = pa.array([], pa.large_string())
        self._lists = pa.array([], pa.list_(pa.int32()))

    def convert(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated values of all texts and each text's end offset. The texts must not be null."""
        data, text_offsets = _to_buffers(texts.cast(pa.large_string()))
        is_boundary = _word_boundary_mask(data)
        is_boundary[text_offsets] = is_boundary[
            _punctuation_offsets(data, self._marks)
        ] = True
        word_offsets = np.flatnonzero(is_boundary)
        word_values = self._look_up(_from_buffers(data, word_offsets))
        return (
            word_values.values.to_numpy(),
            word_values.offsets.to_numpy()[word_offsets.searchsorted(text_offsets[1:])],
        )

    def _look_up(self, words: pa.Array) -> pa.ListArray:
        encoded = words.dictionary_encode()
        hits = pc.index_in(self._words, encoded.dictionary)
        cache_idx = np.full(len(encoded.dictionary), -1)
        cache_idx[hits.drop_null().to_numpy()] = pc.indices_nonzero(
            hits.is_valid()
        ).to_numpy()
        misses = encoded.dictionary.filter(cache_idx < 0)
        cache_idx[cache_idx < 0] = len(self._words) + np.arange(len(misses))
        value_lists = pa.concat_arrays([self._lists, self._compute(misses)])
        if self._words.nbytes < _MAX_CACHE_BYTES:
            self._words, self._lists = (
                pa.concat_arrays([self._words, misses]),
                value_lists,
            )
        return value_lists.take(cache_idx).take(encoded.indices)


class Encoder:
    """Produces exactly the library's token ids, without adding special tokens, but caches them per distinct word.

    Caching applies to plain byte-level tokenizers, where no token spans a word and the whitespace or punctuation
    after it; ``token_bytes`` is their :func:`token_byte_lengths`. Any other tokenizer encodes whole texts.
    With ``spell_special_tokens``, special-token strings in the input are encoded as ordinary text.
    """

    def __init__(
        self,
        definition: str,
        token_bytes: np.ndarray | None,
        spell_special_tokens: bool = False,
    ) -> None:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.encode_special_tokens = spell_special_tokens
        self._token_bytes = token_bytes
        added_token_chars = "".join(
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        self._cache = WordCache(
            self.encode_words, _PUNCTUATION.translate(None, added_token_chars.encode())
        )

    @classmethod
    def on_worker(cls, broadcast: Broadcast) -> "Encoder":
        """Return this process's encoder, cached in the broadcast value, which a worker keeps between tasks."""
        if "encoder" not in broadcast.value:
            broadcast.value["encoder"] = cls(**broadcast.value)
        return broadcast.value["encoder"]

    def encode(self, texts: pa.Array, end_id: int) -> pa.ListArray:
        """Return the token ids of each text, followed by ``end_id``. The texts must not be null."""
        if self._token_bytes is None:
            id_lists = pa.array(map(self._ids, texts.to_pylist()), pa.list_(pa.int32()))
            ids = id_lists.values.to_numpy()
            ends = id_lists.offsets.to_numpy()[1:]
        else:
            ids, ends = self._cache.convert(texts)
        return to_list_array(np.insert(ids, ends, end_id), np.diff(ends, prepend=0) + 1)

    def encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode runs of words as one text where that is safe, then split the ids back into words by byte length."""
        data, offsets = _to_buffers(words)
        is_run_boundary = ~_word_boundary_mask(data)[offsets] | (
            np.arange(len(offsets)) % _WORDS_PER_CALL == 0
        )
        ids = np.fromiter(
            chain.from_iterable(
                map(
                    self._ids, _from_buffers(data, offsets[is_run_boundary]).to_pylist()
                )
            ),
            np.int32,
        )
        return to_list_array(
            ids,
            np.diff(
                np.cumsum(self._token_bytes[ids]).searchsorted(offsets, side="right")
            ),
        )

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids


def token_byte_lengths(definition: dict) -> np.ndarray | None:
    """Return the byte length of each token by id, or None if the tokenizer is not a plain byte-level one."""
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    model = definition["model"]
    added_tokens = definition["added_tokens"]
    is_plain = (
        pre_tokenizer.items()
        >= {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}.items()
        and model.get("type") == "BPE"
        and all(byte in model["vocab"] for byte in ByteLevel.alphabet())
        and not definition.get("normalizer")
        and not any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or token["content"].split() != [token["content"]]
            for token in added_tokens
        )
    )
    if not is_plain:
        return None
    lengths = {token_id: len(token) for token, token_id in model["vocab"].items()}
    lengths |= {token["id"]: len(token["content"].encode()) for token in added_tokens}
    return np.bincount(list(lengths), list(lengths.values())).astype(np.int64)


def _word_boundary_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of the offsets where a space or line feed follows a character known not to be whitespace.

    Those characters are visible ASCII and U+00C0 to U+07FF, whose UTF-8 lead byte is C3 to DF.
    """
    follows_non_space = np.zeros(len(data) + 1, bool)
    follows_non_space[1:] = (data > 0x20) & (data < 0x7F)
    follows_non_space[2:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    return follows_non_space & np.append((data == 0x20) | (data == 0x0A), False)


def _punctuation_offsets(data: np.ndarray, punctuation: bytes) -> np.ndarray:
    """Return the offsets where a ``punctuation`` character follows an ASCII letter."""
    if not punctuation:
        return np.empty(0, np.int64)
    prev_offsets = np.flatnonzero(
        reduce(np.logical_or, (data[1:] == mark for mark in punctuation))
    )
    lowercased = data[prev_offsets] | 0x20
    return prev_offsets[(lowercased >= ord("a")) & (lowercased <= ord("z"))] + 1


def _to_buffers(strings: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all strings and the offsets that delimit them."""
    _, offsets_buffer, data = strings.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(strings) + 1, 8 * strings.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def _from_buffers(data: np.ndarray, offsets: np.ndarray) -> pa.LargeStringArray:
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )
