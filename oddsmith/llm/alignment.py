"""Align the output of two tokenizers on the same texts, to transfer labels, logits or embeddings between them.

Tokenizer A is a byte-level tokenizer from the ``tokenizers`` library and B is a SentencePiece model. Both encode
the text with a leading space. Each yields a token-by-byte incidence matrix, and the product ``A @ B.T`` links
overlapping tokens. Connected tokens form groups, which end exactly where an A and a B token boundary coincide.

No token crosses the start of a word, so the matrices are block-diagonal with one block per word. Each block is
multiplied only on the first occurrence of its word and then cached.

An aligned text is stored as packed 32-bit codes, ordered by group with A tokens first. A code is ``token_id << 2``,
with the ``OF_B`` flag set for B tokens and the ``LAST`` flag set for each tokenizer's last token in the group.
"""

import json
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf
from sentencepiece import SentencePieceProcessor

from oddsmith.functions.vectors import pack_rows, unpack
from oddsmith.llm.corpus import (
    to_list_array,
    slice_bounds,
    slice_text_batches,
    select_texts,
)
from oddsmith.llm.sparse import Csr
from oddsmith.llm.tokens import (
    DEFAULT_TOKENIZER,
    ENCODE_BYTES,
    Encoder,
    WordCache,
    token_byte_lengths,
    resolve_tokenizer_path,
)

DEFAULT_SENTENCEPIECE_MODEL = "piece_bpe_32k.model"
LAST, OF_B = 1, 2
GROUP_END_MASK = OF_B | LAST

_CODE_SLICE_BYTES = 2 * 1024**2
_ALIGNED_SCHEMA = "doc_id long, n_a long, n_b long, n_groups long, codes binary"
_SPACE_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"
_NO_BYTES = -1

# A byte-level vocabulary maps these bytes to the same code point, and the rest to code points from U+0100 upwards.
_VISIBLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))


@dataclass(frozen=True)
class TokenizerPair:
    """Two serialised tokenizers, with the byte sequence of each token id."""

    a_definition: str
    a_spellings: pa.Array
    b_model: bytes
    b_spellings: pa.Array

    @classmethod
    def read(
        cls, a_path: str | None = None, b_path: str | None = None
    ) -> "TokenizerPair":
        """Load the tokenizer files on the driver. Rejects tokenizers that normalise text or merge across words."""
        definition = resolve_tokenizer_path(a_path, DEFAULT_TOKENIZER).read_text(
            encoding="utf-8"
        )
        model = resolve_tokenizer_path(b_path, DEFAULT_SENTENCEPIECE_MODEL).read_bytes()
        return cls(
            definition,
            _bpe_vocab_bytes(json.loads(definition)),
            model,
            _sentencepiece_vocab_bytes(model),
        )


def align_tokens(docs: DataFrame, tokenizers: TokenizerPair) -> DataFrame:
    """Return each row's ``doc_id``, token counts ``n_a`` and ``n_b``, ``n_groups`` and packed ``codes``. No shuffle.

    Special-token strings are treated as plain text. A text yields no tokens if it is null or empty, or if either
    tokenizer fails to round-trip it byte for byte, as happens with U+2581. Long texts are not truncated. Null ids
    and duplicate rows are preserved, other columns are ignored, and empty input gives an empty result.
    """
    broadcast = docs.sparkSession.sparkContext.broadcast(
        {"tokenizers": vars(tokenizers)}
    )

    def align_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches, ENCODE_BYTES):
            codes, lengths = _Aligner.on_worker(broadcast).align(batch["text"])
            n_b = segment_sums((codes & OF_B) > 0, lengths)
            n_groups = segment_sums((codes & GROUP_END_MASK) == GROUP_END_MASK, lengths)
            counts = {"n_a": lengths - n_b, "n_b": n_b, "n_groups": n_groups}
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    **counts,
                    "codes": pack_rows(codes, lengths),
                }
            )

    return (
        select_texts(docs)
        .drop("text_hash")
        .mapInArrow(align_partition, _ALIGNED_SCHEMA)
    )


def token_groups(codes: Column | str = "codes") -> Column:
    """Decode an aligned text into an array of groups, each holding its ``a`` and ``b`` token ids."""

    @arrow_udf("array<struct<a: array<int>, b: array<int>>>")
    def decode_groups(packed: pa.Array) -> pa.Array:
        values, lengths = unpack_codes(packed)
        id_lists = [
            to_list_array(side >> 2, np.diff(np.flatnonzero(side & LAST), prepend=-1))
            for side in _split_by_tokenizer(values)
        ]
        n_groups = segment_sums((values & GROUP_END_MASK) == GROUP_END_MASK, lengths)
        return to_list_array(pa.StructArray.from_arrays(id_lists, ["a", "b"]), n_groups)

    return decode_groups(codes)


def overlap_links(tokenizers: TokenizerPair, codes: Column | str = "codes") -> Column:
    """Return an aligned text's overlapping token pairs: 0-based positions ``a`` and ``b``, and shared ``n_bytes``."""
    a_sizes = _byte_lengths(tokenizers.a_spellings)
    b_sizes = _byte_lengths(tokenizers.b_spellings)

    def compute_slice_links(packed: pa.Array) -> pa.Array:
        values, lengths = unpack_codes(packed)
        (a, b), n_b = _split_by_tokenizer(values), segment_sums(
            (values & OF_B) > 0, lengths
        )
        overlaps = _overlap_matrix(a_sizes[a >> 2], b_sizes[b >> 2])
        a_starts = np.append(0, np.cumsum(lengths - n_b))
        b_starts = np.cumsum(n_b) - n_b
        n_links = np.diff(overlaps.starts[a_starts])
        positions = overlaps.rows() - np.repeat(
            a_starts[:-1], n_links
        ), overlaps.columns - np.repeat(b_starts, n_links)
        fields = [field.astype(np.int32) for field in (*positions, overlaps.values)]
        return to_list_array(
            pa.StructArray.from_arrays(fields, ["a", "b", "n_bytes"]), n_links
        )

    @arrow_udf("array<struct<a: int, b: int, n_bytes: int>>")
    def compute_links(packed: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [compute_slice_links(packed[rows]) for rows in code_slices(packed)]
        )

    return compute_links(codes)


def code_slices(packed: pa.Array) -> Iterator[slice]:
    """Split aligned texts into consecutive row slices small enough to process in one batch."""
    return (
        slice(*bounds)
        for bounds in slice_bounds(_byte_lengths(packed), _CODE_SLICE_BYTES)
    )


def unpack_codes(packed: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated codes of the aligned texts and the number of codes per text."""
    return unpack(packed, np.int32), _byte_lengths(packed) // 4


def segment_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum ``values`` over consecutive segments with the given ``lengths``."""
    sums = np.zeros(len(lengths), np.int64)
    sums[lengths > 0] = np.add.reduceat(
        values, (np.cumsum(lengths) - lengths)[lengths > 0], dtype=np.int64
    )
    return sums


class _Aligner:
    def __init__(self, tokenizers: TokenizerPair) -> None:
        self._spellings = tokenizers.a_spellings, tokenizers.b_spellings
        self._a_sizes, self._b_sizes = map(_byte_lengths, self._spellings)
        self._a = Encoder(
            tokenizers.a_definition, self._a_sizes, spell_special_tokens=True
        )
        self._b = SentencePieceProcessor(model_proto=tokenizers.b_model)
        self._cache = WordCache(self._align_words)

    @classmethod
    def on_worker(cls, broadcast: Broadcast) -> "_Aligner":
        """Get or create this process's aligner. It is cached in the broadcast value, which persists across tasks."""
        if "aligner" not in broadcast.value:
            broadcast.value["aligner"] = cls(
                TokenizerPair(**broadcast.value["tokenizers"])
            )
        return broadcast.value["aligner"]

    def align(self, batch: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Align a batch of texts, returning their concatenated codes and the number of codes per text."""
        codes, ends = self._cache.convert(
            pc.if_else(
                _byte_lengths(batch) > 0, pc.utf8_replace_slice(batch, 0, 0, " "), batch
            )
        )
        lengths = np.diff(ends.astype(np.int64), prepend=0)
        is_lossless = np.ones(len(batch), bool)
        is_lossless[
            ends.searchsorted(np.flatnonzero(codes == _NO_BYTES), side="right")
        ] = False
        return (
            codes if is_lossless.all() else codes[np.repeat(is_lossless, lengths)]
        ), lengths * is_lossless

    def _align_words(self, words: pa.Array) -> pa.ListArray:
        encoded, is_lossless = (
            self._a.encode_words(words),
            self._pieces(words),
        ), np.ones(len(words), bool)
        for ids, vocab_bytes in zip(encoded, self._spellings):
            decoded = pc.binary_join(
                to_list_array(
                    vocab_bytes.take(ids.flatten()), ids.value_lengths().to_numpy()
                ),
                b"",
            )
            is_lossless &= np.asarray(pc.equal(decoded, words.cast(pa.large_binary())))
        a, b = (ids.filter(is_lossless) for ids in encoded)
        codes = self._codes(a.flatten().to_numpy(), b.flatten().to_numpy())
        lengths = a.value_lengths().to_numpy() + b.value_lengths().to_numpy()
        code_lists = to_list_array(
            np.append(codes, np.int32(_NO_BYTES)), np.append(lengths, 1)
        )
        return code_lists.take(
            np.where(is_lossless, np.cumsum(is_lossless) - 1, len(lengths))
        )

    def _pieces(self, words: pa.Array) -> pa.ListArray:
        """Encode each word with tokenizer B. A leading newline separates the word from the space the model prepends."""
        ids = self._b.encode(
            pc.utf8_replace_slice(words, 0, 0, "\n").to_pylist(), num_threads=1
        )
        return pc.list_slice(
            pa.array(ids, pa.list_(pa.int32())), len(self._b.encode("\n"))
        )

    def _codes(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Interleave two tokenisations of the same bytes. Adjacent A tokens overlapping one B token share a group."""
        overlaps = _overlap_matrix(self._a_sizes[a], self._b_sizes[b])
        first_b = overlaps.columns[overlaps.starts[:-1]]
        last_b = overlaps.columns[overlaps.starts[1:] - 1]
        a_ends = np.flatnonzero(last_b < np.append(first_b, len(b))[1:])
        b_ends = last_b[a_ends]
        a_codes, b_codes = a << 2, b << 2 | OF_B
        a_codes[a_ends] |= LAST
        b_codes[b_ends] |= LAST
        return np.insert(
            a_codes, np.repeat(a_ends + 1, np.diff(b_ends, prepend=-1)), b_codes
        )


def _overlap_matrix(a_sizes: np.ndarray, b_sizes: np.ndarray) -> Csr:
    """Return a sparse matrix of the number of bytes each A token shares with each B token."""
    return Csr.of_runs(a_sizes) @ Csr.of_runs(b_sizes).transposed()


def _split_by_tokenizer(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    is_b = (codes & OF_B) > 0
    return codes[~is_b], codes[is_b]


def _byte_lengths(strings: pa.Array) -> np.ndarray:
    return pc.binary_length(strings).to_numpy().astype(np.int64)


def _bpe_vocab_bytes(definition: dict) -> pa.Array:
    sizes = token_byte_lengths(definition)
    if sizes is None:
        raise ValueError("tokenizer A must be a byte-level BPE without a normaliser")
    remapped_bytes = sorted(set(range(256)) - set(_VISIBLE_BYTES))
    byte_decoder = {0x100 + offset: byte for offset, byte in enumerate(remapped_bytes)}
    tokens = {
        token_id: token.translate(byte_decoder)
        for token, token_id in definition["model"]["vocab"].items()
    }
    return pa.array(
        [tokens.get(token_id, "").encode("latin-1") for token_id in range(len(sizes))],
        pa.binary(),
    )


def _sentencepiece_vocab_bytes(model: bytes) -> pa.Array:
    processor = SentencePieceProcessor(model_proto=model)
    vocab_bytes = [
        (
            bytes.fromhex(piece[3:5])
            if processor.is_byte(token_id)
            else piece.replace(_SPACE_MARKER, " ").encode()
        )
        for token_id, piece in enumerate(
            map(processor.id_to_piece, range(processor.vocab_size()))
        )
    ]
    test_text = " \N{LATIN SMALL LIGATURE FI}A  \t\n\N{NO-BREAK SPACE} "
    is_lossless = (
        b"".join(vocab_bytes[token_id] for token_id in processor.encode(test_text))
        == f" {test_text}".encode()
    )
    if not is_lossless or any(
        b" " in token.lstrip(b" ") or b"\n" in token and len(token) > 1
        for token in vocab_bytes
    ):
        raise ValueError(
            "tokenizer B must keep text as it is, fall back to bytes, and merge within words only"
        )
    return pa.array(vocab_bytes, pa.binary())
