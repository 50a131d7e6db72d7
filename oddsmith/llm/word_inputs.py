"""Word-level and character n-gram input features for the toxicity network.

Each word and each of its character n-grams maps to an embedding learned jointly with the network. Training also
computes *evidence*: how strongly a word or n-gram is associated with toxic documents in the labelled sample. Evidence
selects the features to embed and locates the spans that explain a document's label. Counts are never model inputs.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from oddsmith.llm.corpus import ragged_range
from oddsmith.llm.recurrent import Weights
from oddsmith.llm.words import HASH_MULTIPLIER, Words, top_bits

NGRAM_SIZES = (4, 5, 6)
EMBEDDING_DIM = 4
N_INPUTS = 2 * EMBEDDING_DIM

_EVIDENCE_BITS = 17
# Z-score: standard errors by which a feature's toxic rate must exceed the base rate to count as evidence.
_CONFIDENCE = 3.0


@dataclass(frozen=True)
class Vocabulary:
    """The distinct words in a batch of texts. ``grams`` has a row per n-gram size and ``lengths`` columns per word."""

    hashes: np.ndarray
    grams: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, words: Words) -> tuple["Vocabulary", np.ndarray]:
        """Build the vocabulary and return it with the vocabulary index of each token.

        N-grams include word boundaries. None starts in a word's last two letters, which carry too little signal.
        """
        encoded = pa.array(words.hashes).dictionary_encode()
        hashes = encoded.dictionary.to_numpy()
        word_ids = encoded.indices.to_numpy()
        token_idx = np.empty(len(hashes), np.int64)
        token_idx[word_ids] = np.arange(len(word_ids))
        lengths = words.ends[token_idx] - words.starts[token_idx] + 1
        positions = ragged_range(words.starts[token_idx] - 1, lengths)
        chars = np.append(words.codes[positions], np.zeros(NGRAM_SIZES[-1], np.uint32))
        chars[np.cumsum(lengths) - lengths] = ord(" ")
        remaining = np.repeat(words.ends[token_idx], lengths) - positions

        rolling_hash = np.ones(len(positions), np.uint64)
        ngrams = []
        for n in range(1, NGRAM_SIZES[-1] + 1):
            rolling_hash = (
                rolling_hash + chars[n - 1 : n - 1 + len(positions)] * (remaining >= n)
            ) * HASH_MULTIPLIER
            if n in NGRAM_SIZES:
                ngrams.append(rolling_hash)
        counts = np.maximum(lengths - 2, 1)
        valid_starts = ragged_range(np.cumsum(lengths) - lengths, counts)
        return (
            cls(
                hashes,
                np.stack([ngram_hashes[valid_starts] for ngram_hashes in ngrams]),
                counts,
            ),
            word_ids,
        )

    def feature_counts(self, word_counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted word and n-gram hashes that have a nonzero count, and the total count of each."""
        counts = np.concatenate(
            [word_counts, *[np.repeat(word_counts, self.lengths)] * len(NGRAM_SIZES)]
        )
        features, inverse = np.unique(
            np.append(self.hashes, self.grams)[counts > 0], return_inverse=True
        )
        return features, np.bincount(inverse, counts[counts > 0]).astype(np.float32)


@dataclass(frozen=True)
class Evidence:
    """Per-feature scores from 0 to 1 that measure how far a feature's toxic rate exceeds the base rate.

    The toxic rate is estimated by its Wilson lower bound, so rare features score low. The hash table has a fixed
    size; on a collision, the higher-scoring feature is kept.
    """

    features: np.ndarray
    strengths: np.ndarray

    @classmethod
    def weigh(
        cls,
        features: np.ndarray,
        n_toxic: np.ndarray,
        n_clean: np.ndarray,
        usual: float,
    ) -> "Evidence":
        """Build the table from each feature's counts in toxic and clean documents. ``usual`` is the base rate."""
        n = np.maximum(n_toxic + n_clean, 1)
        z_sq = _CONFIDENCE**2
        lower_bound = (
            n_toxic + z_sq / 2 - _CONFIDENCE * np.sqrt(n_toxic * n_clean / n + z_sq / 4)
        ) / (n + z_sq)
        strength = (lower_bound - usual) / (1 - usual)
        significant = np.flatnonzero(strength > 0)
        order = significant[np.argsort(-strength[significant], kind="stable")]
        slots, strongest = np.unique(
            top_bits(features[order], _EVIDENCE_BITS), return_index=True
        )
        table = cls(
            np.zeros(2**_EVIDENCE_BITS, np.uint64),
            np.zeros(2**_EVIDENCE_BITS, np.float32),
        )
        table.features[slots], table.strengths[slots] = (
            features[order[strongest]],
            strength[order[strongest]],
        )
        return table

    def of(self, features: np.ndarray) -> np.ndarray:
        """Look up the score of each feature hash. Unknown features score 0."""
        slots = top_bits(features, _EVIDENCE_BITS)
        return self.strengths.take(slots) * (self.features.take(slots) == features)

    def of_words(self, vocabulary: Vocabulary) -> np.ndarray:
        """Return each word's evidence: its own score plus the maximum and the mean of its n-gram scores."""
        ngram_scores = self.of(vocabulary.grams)
        offsets = np.cumsum(vocabulary.lengths) - vocabulary.lengths
        mean = np.add.reduceat(ngram_scores.mean(axis=0), offsets) / vocabulary.lengths
        return (
            self.of(vocabulary.hashes)
            + np.maximum.reduceat(ngram_scores.max(axis=0), offsets)
            + mean
        )


@dataclass(frozen=True)
class Lexicon:
    """Hash table from features to embedding rows. Out-of-vocabulary features map to row 0, which stays zero."""

    features: np.ndarray
    rows: np.ndarray

    @classmethod
    def of(cls, evidence: Evidence) -> "Lexicon":
        """Assign an embedding row to every feature with a positive evidence score."""
        is_used = evidence.strengths > 0
        return cls(evidence.features, (np.cumsum(is_used) * is_used).astype(np.int32))

    def rows_of(self, features: np.ndarray) -> np.ndarray:
        """Look up the embedding row of each feature hash."""
        slots = top_bits(features, _EVIDENCE_BITS)
        return self.rows.take(slots) * (self.features.take(slots) == features)

    def empty_embeddings(self) -> Weights:
        """Return a zero-initialised embedding table, so that features unseen in training add no noise."""
        return {
            "embeddings": np.zeros((self.rows.max() + 1, EMBEDDING_DIM), np.float32)
        }


@dataclass(frozen=True)
class WordInputs:
    """Per-word inputs: the word's embedding row, the rows of its ``lengths`` known n-grams, and their weight."""

    word_rows: np.ndarray
    gram_rows: np.ndarray
    lengths: np.ndarray
    gram_weights: np.ndarray

    @classmethod
    def of(cls, vocabulary: Vocabulary, lexicon: Lexicon) -> "WordInputs":
        """Look up embedding rows. N-grams are weighted by ``1 / sqrt(n)`` for a word with n n-grams, known or not."""
        rows = lexicon.rows_of(vocabulary.grams)
        lengths = np.add.reduceat(
            np.count_nonzero(rows, axis=0),
            np.cumsum(vocabulary.lengths) - vocabulary.lengths,
        )
        weights = (len(NGRAM_SIZES) * vocabulary.lengths).astype(np.float32) ** -0.5
        return cls(
            lexicon.rows_of(vocabulary.hashes), rows.T[rows.T > 0], lengths, weights
        )

    @classmethod
    def joined(cls, parts: Sequence["WordInputs"]) -> "WordInputs":
        """Concatenate ``parts`` in order."""
        return cls(
            *(
                np.concatenate(arrays)
                for arrays in zip(*(vars(part).values() for part in parts), strict=True)
            )
        )

    def take(self, indices: np.ndarray) -> "WordInputs":
        """Select the words at the given indices."""
        ngrams = ragged_range(
            (np.cumsum(self.lengths) - self.lengths)[indices], self.lengths[indices]
        )
        return WordInputs(
            self.word_rows[indices],
            self.gram_rows[ngrams],
            self.lengths[indices],
            self.gram_weights[indices],
        )

    def disguised(self, dropout_rate: float, rng: np.random.Generator) -> "WordInputs":
        """Apply feature dropout: randomly mask features as unknown to simulate unseen words and spellings."""
        masked_rows = (
            rows * (rng.random(len(rows)) >= dropout_rate)
            for rows in (self.word_rows, self.gram_rows)
        )
        return WordInputs(*masked_rows, self.lengths, self.gram_weights)

    def vectors(self, weights: Weights) -> np.ndarray:
        """Return an input vector per word, followed by a zero vector so that index -1 acts as padding."""
        table = weights["embeddings"]
        n_words = len(self.lengths)
        sums = _row_sums(
            np.repeat(np.arange(n_words), self.lengths),
            table.take(self.gram_rows, axis=0),
            n_words,
        )
        parts = [table.take(self.word_rows, axis=0), sums * self.gram_weights[:, None]]
        return np.pad(np.concatenate(parts, axis=1), ((0, 1), (0, 0)))

    def gradients(self, weights: Weights, d_vectors: np.ndarray) -> Weights:
        """Backpropagate the gradients of the word vectors to the embedding table."""
        d_words, d_sums = np.hsplit(d_vectors, 2)
        d_rows = np.vstack(
            [
                d_words,
                np.repeat(d_sums * self.gram_weights[:, None], self.lengths, axis=0),
            ]
        )
        d_table = _row_sums(
            np.append(self.word_rows, self.gram_rows),
            d_rows,
            len(weights["embeddings"]),
        )
        d_table[0] = 0
        return {"embeddings": d_table}


def _row_sums(rows: np.ndarray, values: np.ndarray, n_rows: int) -> np.ndarray:
    return np.stack(
        [np.bincount(rows, column, n_rows) for column in values.T],
        axis=1,
        dtype=np.float32,
    )
