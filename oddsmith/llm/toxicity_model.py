"""Toxicity classifier: a recurrent network scores sliding windows, and a logistic head aggregates them per text."""

import sys
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from oddsmith.llm import recurrent
from oddsmith.llm.corpus import ragged_range, slice_bounds
from oddsmith.llm.word_inputs import N_INPUTS, Evidence, Lexicon, Vocabulary, WordInputs
from oddsmith.llm.words import split_words

WINDOW_WORDS = 32
STRIDE_WORDS = 24
UNITS = 8
# Every window is scored, but the head pools only the top k so that a long clean text cannot accumulate a high score.
POOLED_WINDOWS = 4
# Cap on length normalisation: a toxic passage may weigh more in a short text, but is not diluted past this many windows.
DILUTING_WINDOWS = 16

_FOLDS = 5
_WINDOWS_AT_ONCE = 1024
_CODES_AT_ONCE = 2**21
_STEPS, _BATCH_PER_CLASS, _RATE = 300, 48, 0.03
_DISGUISED_SHARE, _GRAFTED_SHARE = 0.25, 0.75
_DECAY = 0.03
_EMBEDDING_DECAY = 0.1
_HEAD_DECAY = 0.05
# Pseudo-count that limits weight decay, which on tiny samples would zero the network before the embeddings leave zero.
_IMAGINED_TEXTS = 20


@dataclass(frozen=True)
class Windows:
    """Overlapping windows over a batch of texts, stored as rows of word ids padded with -1.

    A text's last window ends at its last word. A short or empty text has one padded window.
    """

    vocabulary: Vocabulary
    words: np.ndarray
    text: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Windows":
        """Build windows covering every word of one or more texts."""
        return next(cls.in_blocks(texts, sys.maxsize))

    @classmethod
    def in_blocks(cls, texts: pa.Array, block_size: int) -> Iterator["Windows"]:
        """Yield the windows in blocks of about ``block_size`` code points, each with its own vocabulary."""
        words = split_words(texts)
        last_start = np.maximum(np.diff(words.bounds) - WINDOW_WORDS, 0)
        window_counts = -(-last_start // STRIDE_WORDS) + 1
        text_ids = np.repeat(np.arange(len(texts)), window_counts)
        offsets = np.minimum(
            ragged_range(np.zeros_like(window_counts), window_counts) * STRIDE_WORDS,
            last_start[text_ids],
        )
        starts = words.bounds[text_ids] + offsets
        stops = np.minimum(starts + WINDOW_WORDS, words.bounds[text_ids + 1])
        code_strides = np.diff(
            np.append(words.starts, len(words.codes))[starts], append=len(words.codes)
        )
        for low, high in slice_bounds(code_strides, block_size):
            vocabulary, word_ids = Vocabulary.of(
                words.between(starts[low], stops[high - 1])
            )
            positions = starts[low:high, None] + np.arange(WINDOW_WORDS)
            positions = np.where(
                positions < stops[low:high, None], positions - starts[low], -1
            )
            yield cls(
                vocabulary,
                np.append(word_ids, -1).astype(np.int32)[positions],
                text_ids[low:high],
            )


@dataclass(frozen=True)
class ToxicityModel:
    """All parameters needed for inference; under 4 MB regardless of the training data."""

    lexicon: Lexicon
    weights: recurrent.Weights
    head: np.ndarray

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic, based on all of its windows."""
        scored_blocks = [
            (
                _window_logits(
                    self.weights,
                    WordInputs.of(block.vocabulary, self.lexicon),
                    block.words,
                ),
                block.text,
            )
            for block in Windows.in_blocks(texts, _CODES_AT_ONCE)
        ]
        logits, text_ids = map(np.concatenate, zip(*scored_blocks, strict=True))
        return recurrent.sigmoid(
            _pool_logits(logits, text_ids, np.bincount(text_ids)) @ self.head
        )

    def as_arrays(self) -> dict[str, np.ndarray]:
        """Serialise the model to named arrays, for broadcasting or saving with ``numpy.savez``."""
        return {**self.weights, **vars(self.lexicon), "head": self.head}

    @classmethod
    def from_arrays(cls, arrays: Mapping[str, np.ndarray]) -> "ToxicityModel":
        """Restore a model from the output of :meth:`as_arrays`."""
        weights = dict(arrays)
        lexicon = Lexicon(weights.pop("features"), weights.pop("rows"))
        head = weights.pop("head")
        return cls(lexicon, weights, head)


def train(
    texts: Sequence[str], labels: Sequence[int], toxic_share: float, seed: int = 0
) -> ToxicityModel:
    """Fit the model to a sample of texts. ``toxic_share`` is the toxic rate in the dataset it was sampled from.

    Labels apply to whole texts, so the network trains on each text's most salient windows. A text's own words
    would always look like evidence for its label (target leakage), so the sample is split into folds, and a word
    counts double if the out-of-fold evidence also flags it. The head is fitted on the scores of all windows.
    """
    rng = np.random.default_rng(seed)
    # Add one empty text per fold, labelled clean. This also guarantees that no fold is empty.
    texts, labels = [*texts, *[""] * _FOLDS], np.array([*labels, *[0] * _FOLDS])
    folds = [
        (Windows.of(pa.array(texts[fold::_FOLDS])), labels[fold::_FOLDS])
        for fold in range(_FOLDS)
    ]
    *out_of_fold, evidence = _evidence_tables(folds)
    lexicon = Lexicon.of(evidence)
    inputs = [WordInputs.of(windows.vocabulary, lexicon) for windows, _ in folds]

    input_parts = []
    saliences = []
    word_ids = []
    is_toxic = []
    n_words = 0
    for (windows, fold_labels), fold_inputs, oof_evidence in zip(
        folds, inputs, out_of_fold, strict=True
    ):
        salience = (
            np.append(
                oof_evidence.of_words(windows.vocabulary)
                + evidence.of_words(windows.vocabulary),
                0,
            )
            ** 2
        )
        window_salience = salience[windows.words].sum(axis=1)
        selected, _ = _top_windows(
            window_salience + 1e-12 * rng.random(len(window_salience)), windows.text
        )
        used_ids, remapped_ids = np.unique(
            np.append(-1, windows.words[selected]), return_inverse=True
        )
        input_parts.append(fold_inputs.take(used_ids[1:]))
        saliences.append(salience[used_ids[1:]])
        word_ids.append(
            np.where(remapped_ids[1:] > 0, remapped_ids[1:] - 1 + n_words, -1).reshape(
                -1, WINDOW_WORDS
            )
        )
        is_toxic.append(fold_labels[windows.text[selected]] == 1)
        n_words += len(used_ids) - 1
    weights = recurrent.init_weights(N_INPUTS, UNITS, rng) | lexicon.empty_embeddings()
    if labels.any():
        batches = _sample_batches(
            *map(np.concatenate, (word_ids, is_toxic, saliences)), rng
        )
        _fit_network(
            weights, WordInputs.joined(input_parts), batches, int(labels.sum()), rng
        )

    pooled = [
        _pool_logits(
            _window_logits(weights, fold_inputs, windows.words),
            windows.text,
            np.bincount(windows.text),
        )
        for (windows, _), fold_inputs in zip(folds, inputs, strict=True)
    ]
    head = _fit_head(
        np.vstack(pooled),
        np.concatenate([fold_labels for _, fold_labels in folds]),
        toxic_share,
    )
    return ToxicityModel(lexicon, weights, head)


def _window_logits(
    weights: recurrent.Weights, inputs: WordInputs, windows: np.ndarray
) -> np.ndarray:
    vectors = inputs.vectors(weights)
    blocks = (
        windows[start : start + _WINDOWS_AT_ONCE].T
        for start in range(0, len(windows), _WINDOWS_AT_ONCE)
    )
    return np.concatenate(
        [
            recurrent.forward(weights, vectors.take(block, axis=0), block < 0)
            for block in blocks
        ]
    )


def _top_windows(values: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of each text's top windows by descending value, and their zero-based ranks."""
    order = np.lexsort((-values, text))
    rank = np.arange(len(text)) - text.searchsorted(text)
    return order[rank < POOLED_WINDOWS], rank[rank < POOLED_WINDOWS]


def _pool_logits(
    logits: np.ndarray, text: np.ndarray, n_windows: np.ndarray
) -> np.ndarray:
    """Return the head's features per text: max logit, expected toxic windows (raw and length-normalised) and bias."""
    selected, rank = _top_windows(logits, text)
    expected_toxic = np.bincount(text[selected], recurrent.sigmoid(logits[selected]))
    density = expected_toxic / np.sqrt(np.minimum(n_windows, DILUTING_WINDOWS))
    return np.stack(
        [
            logits[selected[rank == 0]],
            expected_toxic,
            density,
            np.ones(len(expected_toxic)),
        ],
        axis=1,
    )


def _evidence_tables(folds: Sequence[tuple[Windows, np.ndarray]]) -> Iterator[Evidence]:
    """Yield the out-of-fold evidence for each fold, then the evidence from all folds. Words count once per text."""
    fold_counts = {}
    totals = np.zeros((len(folds) + 1, 2))
    for fold, (windows, labels) in enumerate(folds):
        vocab_size = len(windows.vocabulary.hashes)
        pairs = (windows.text[:, None] * vocab_size + windows.words)[windows.words >= 0]
        text_ids, word_ids = np.divmod(
            np.unique_counts(pairs).values, max(vocab_size, 1)
        )
        for label in (0, 1):
            freqs = np.bincount(
                word_ids[labels[text_ids] == label], minlength=vocab_size
            )
            fold_counts[fold, label], totals[fold, label] = (
                windows.vocabulary.feature_counts(freqs),
                freqs.sum(),
            )

    features = np.unique_counts(
        np.concatenate([fold_counts[fold, 1][0] for fold in range(len(folds))])
    ).values
    counts = np.zeros((len(folds) + 1, 2, len(features)), np.float32)
    for (fold, label), (fold_features, freqs) in fold_counts.items():
        positions = features.searchsorted(fold_features)
        is_known = np.append(features, np.uint64(0))[positions] == fold_features
        counts[fold, label, positions[is_known]] = freqs[is_known]
    for held_out, held_out_totals in zip(counts, totals, strict=True):
        (clean, toxic), (total_clean, total_toxic) = (
            counts.sum(axis=0) - held_out,
            totals.sum(axis=0) - held_out_totals,
        )
        yield Evidence.weigh(
            features,
            toxic,
            clean,
            usual=(total_toxic + 1) / (total_toxic + total_clean + 2),
        )


def _sample_batches(
    windows: np.ndarray,
    is_toxic: np.ndarray,
    salience: np.ndarray,
    chance: np.random.Generator,
) -> Iterator[np.ndarray]:
    """Yield balanced batches: clean windows, then toxic ones sampled in proportion to their words' ``salience``.

    Most toxic examples are synthetic: a clean window with one word replaced by a salient word from a toxic text.
    This augmentation makes the network learn the word itself rather than its incidental, harmless context.
    """
    clean = windows[~is_toxic]
    toxic = windows[is_toxic]
    cum_weights = np.cumsum(np.append(salience, 0)[toxic] + 1e-12)
    for _ in range(_STEPS):
        batch = chance.choice(clean, 2 * _BATCH_PER_CLASS)
        window, position = np.divmod(
            cum_weights.searchsorted(cum_weights[-1] * chance.random(_BATCH_PER_CLASS)),
            WINDOW_WORDS,
        )
        positives = batch[_BATCH_PER_CLASS:]
        positives[
            np.arange(len(positives)),
            chance.integers((positives >= 0).sum(axis=1).clip(1)),
        ] = toxic[window, position]
        use_original = chance.random(len(positives)) >= _GRAFTED_SHARE
        positives[use_original] = toxic[window[use_original]]
        yield batch.T


def _fit_network(
    weights: recurrent.Weights,
    inputs: WordInputs,
    batches: Iterator[np.ndarray],
    n_toxic: int,
    chance: np.random.Generator,
) -> None:
    """Minimise the log loss, updating ``weights`` in place. Weight decay is stronger with fewer toxic texts."""
    decay_scale = 1 / (n_toxic + _IMAGINED_TEXTS)
    decay = dict.fromkeys(weights, _DECAY * decay_scale) | {
        "embeddings": _EMBEDDING_DECAY * decay_scale
    }
    optimiser = recurrent.Adam(weights)
    targets = np.repeat(np.float32([0, 1]), _BATCH_PER_CLASS)
    for step, batch in enumerate(batches):
        is_word = batch >= 0
        batch_inputs = inputs.take(batch[is_word]).disguised(_DISGUISED_SHARE, chance)
        trace = []
        vectors = np.zeros((*batch.shape, N_INPUTS), np.float32)
        vectors[is_word] = batch_inputs.vectors(weights)[:-1]
        errors = (
            recurrent.sigmoid(recurrent.forward(weights, vectors, ~is_word, trace))
            - targets
        )
        gradients, d_vectors = recurrent.backward(weights, trace, errors / len(targets))
        gradients |= batch_inputs.gradients(weights, d_vectors[is_word])
        regularised = {
            name: gradient + decay[name] * weights[name]
            for name, gradient in gradients.items()
        }
        optimiser.step(regularised, _RATE * (1 - step / _STEPS))


def _fit_head(
    features: np.ndarray, labels: np.ndarray, toxic_share: float
) -> np.ndarray:
    """Fit a ridge logistic regression with damped Newton steps, reweighting the classes to their true priors."""
    class_priors = np.array([1 - toxic_share, toxic_share]).clip(1e-6)
    sample_weights = (
        class_priors * len(labels) / np.bincount(labels, minlength=2).clip(1)
    )[labels]
    head = np.zeros(features.shape[1])
    for _ in range(60):
        predicted = recurrent.sigmoid(features @ head)
        gradient = (
            features.T @ (sample_weights * (predicted - labels)) + _HEAD_DECAY * head
        )
        hessian = (
            features.T * (sample_weights * predicted * (1 - predicted))
        ) @ features
        head -= 0.5 * np.linalg.solve(
            hessian + _HEAD_DECAY * np.eye(len(head)), gradient
        )
    return head
