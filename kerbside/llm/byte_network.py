"""A small byte-level convolutional network for text classification.

Each text is split into overlapping chunks. Every filter is convolved over a chunk and max-pooled,
and the pooled activations feed a hidden layer. Mean and max pooling of that layer across chunks
give one probability. The mean captures how much of a text is bad, the maximum whether any of it is.

Besides the bytes in its window, a filter takes a bucketed *repeat length*: how long the chunk has
been repeating itself at that position. Without it, repetition would have to be learned per word.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from kerbside.llm.buffers import concat_ranges, to_bounds

CHUNK_BYTES = 128
CHUNK_STRIDE = 112
FILTER_BYTES = 6
FILTERS = 32
HIDDEN_UNITS = 32

_POSITIONS = CHUNK_BYTES - FILTER_BYTES + 1
_PADDING = 0xFF  # never occurs in UTF-8
_REPEAT_LENGTH_BUCKETS = np.array(
    [length.bit_length() for length in range(_POSITIONS)], np.uint8
)
_HASH_MULTIPLIER = np.uint32(0x9E3779B9)
_CHUNKS_PER_BATCH = 1024
_TRAIN_BATCH_SIZE = 32
_CROP_PROBABILITY = 0.25
_LEARNING_RATE = 0.01
_WEIGHT_DECAY = 0.05


class ByteNetwork(NamedTuple):
    """Network weights. ``filters[i, b]`` holds each filter's weight for byte ``b`` at offset ``i``.

    One extra table after the byte offsets holds the weights for each repeat-length bucket.
    """

    filters: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray


class Scorer:
    """Runs inference with the filters precomputed as byte-pair lookup tables."""

    def __init__(self, network: ByteNetwork):
        self._network = network
        even = network.filters[0:FILTER_BYTES:2]
        odd = network.filters[1:FILTER_BYTES:2]
        self._pair_filters = (even[:, :, None] + odd[:, None, :]).reshape(
            -1, 2**16, FILTERS
        )

    def probabilities(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each text."""
        starts, ends, chunk_counts = _cover(offsets)
        pooled = np.empty((len(starts), FILTERS), np.float32)
        for batch_start in range(0, len(starts), _CHUNKS_PER_BATCH):
            batch = slice(batch_start, batch_start + _CHUNKS_PER_BATCH)
            pooled[batch] = self._strongest(
                _read_chunks(data, starts[batch], ends[batch])
            )
        return _combine(self._network, pooled, chunk_counts)[-1]

    def _strongest(self, chunks: np.ndarray) -> np.ndarray:
        pairs = chunks[:-1].astype(np.intp) << 8 | chunks[1:]
        buckets = bucket_repeat_lengths(chunks)
        pooled = np.full((chunks.shape[1], FILTERS), -np.inf, np.float32)
        for position in range(_POSITIONS):
            activation = self._network.filters[FILTER_BYTES].take(
                buckets[position], axis=0
            )
            for step in range(FILTER_BYTES // 2):
                activation += self._pair_filters[step].take(
                    pairs[position + 2 * step], axis=0
                )
            np.maximum(pooled, activation, out=pooled)
        return pooled


def train(
    texts: Sequence[bytes], labels: Sequence[int], steps: int, seed: int
) -> ByteNetwork:
    """Train a network with Adam on the cross-entropy loss.

    Training is skipped unless both labels are present. The network then predicts the smoothed
    prior of label 1 for every text, which is 0.5 if there are no examples.
    """
    rng = np.random.default_rng(seed)
    labels = np.asarray(labels, float)
    network = ByteNetwork(
        filters=rng.normal(0, 0.1, (FILTER_BYTES + 1, 256, FILTERS)).astype(np.float32),
        hidden=rng.normal(0, FILTERS**-0.5, (FILTERS, HIDDEN_UNITS)),
        hidden_bias=np.full(HIDDEN_UNITS, 0.1),
        output=np.zeros(2 * HIDDEN_UNITS),
        output_bias=np.log([(labels.sum() + 1) / ((1 - labels).sum() + 1)]),
    )
    # Initialise repeat-length weights in proportion to the bucket, so nearby buckets learn together.
    network.filters[FILTER_BYTES] = np.outer(
        np.arange(256), rng.normal(0, 0.15, FILTERS)
    )
    if len(np.unique(labels)) < 2:
        return network

    first_moments = [np.zeros(weights.shape) for weights in network]
    second_moments = [np.zeros(weights.shape) for weights in network]
    for step in range(1, steps + 1):
        batch_indices = rng.integers(len(texts), size=_TRAIN_BATCH_SIZE)
        batch = [_random_crop(texts[index], rng) for index in batch_indices]
        learning_rate = _LEARNING_RATE * min(1, 2 * (steps + 1 - step) / steps)
        grads = compute_gradients(network, batch, labels[batch_indices])
        for weights, grad, m, v in zip(network, grads, first_moments, second_moments):
            m += 0.1 * (grad - m)
            v += 0.01 * (grad**2 - v)
            update = m / (1 - 0.9**step) / (np.sqrt(v / (1 - 0.99**step)) + 1e-6)
            weights -= learning_rate * (update + _WEIGHT_DECAY * weights)
    return network


def compute_gradients(
    network: ByteNetwork, texts: Sequence[bytes], labels: np.ndarray
) -> ByteNetwork:
    """Return the gradient of the mean cross-entropy loss with respect to each weight."""
    data = np.frombuffer(b"".join(texts), np.uint8)
    starts, ends, chunk_counts = _cover(to_bounds([len(text) for text in texts]))
    chunks = _read_chunks(data, starts, ends)
    inputs = [*_filter_inputs(chunks), bucket_repeat_lengths(chunks)]
    pooled, max_positions = _max_pool(network.filters, inputs)
    hidden, text_features, probabilities = _combine(network, pooled, chunk_counts)

    grad_logits = (probabilities - labels) / len(labels)
    text_indices = np.repeat(np.arange(len(texts)), chunk_counts)
    is_max = hidden == text_features[text_indices, HIDDEN_UNITS:]
    tie_counts = np.add.reduceat(is_max, to_bounds(chunk_counts)[:-1], dtype=float)
    mean_term = network.output[:HIDDEN_UNITS] / chunk_counts[text_indices, None]
    max_term = network.output[HIDDEN_UNITS:] * is_max / tie_counts[text_indices]
    grad_hidden = (
        grad_logits[text_indices, None] * (mean_term + max_term) * (hidden > 0)
    )
    grad_pooled = (grad_hidden @ network.hidden.T).ravel()

    grad_filters = np.empty(network.filters.shape)
    for grad_table, symbols in zip(grad_filters, inputs):
        symbols_at_max = symbols[max_positions, np.arange(len(starts))[:, None]].astype(
            np.intp
        )
        flat_indices = (symbols_at_max * FILTERS + np.arange(FILTERS)).ravel()
        grad_table[:] = np.bincount(flat_indices, grad_pooled, 256 * FILTERS).reshape(
            256, FILTERS
        )
    return ByteNetwork(
        filters=grad_filters,
        hidden=pooled.T @ grad_hidden,
        hidden_bias=grad_hidden.sum(axis=0),
        output=text_features.T @ grad_logits,
        output_bias=grad_logits.sum(keepdims=True),
    )


def bucket_repeat_lengths(chunks: np.ndarray) -> np.ndarray:
    """Return the repeat-length bucket for each position of each chunk (one chunk per column).

    A position is a repeat if its filter window has the same hash as an earlier one in the chunk.
    The bucket is the bit length of the number of consecutive repeats ending at that position.
    """
    hashes = np.zeros((_POSITIONS, chunks.shape[1]), np.uint32)
    for byte in _filter_inputs(chunks):
        hashes = (hashes + byte) * _HASH_MULTIPLIER
    positions = np.arange(_POSITIONS, dtype=np.uint8)[:, None]
    sorted_keys = np.sort(np.ascontiguousarray((hashes >> 8 << 8 | positions).T))
    columns, ranks = np.nonzero(np.diff(sorted_keys >> 8) == 0)
    is_new = np.ones(hashes.shape, bool)
    is_new[sorted_keys[columns, ranks + 1] & 0xFF, columns] = False
    is_new |= chunks[FILTER_BYTES - 1 :] == _PADDING
    return _REPEAT_LENGTH_BUCKETS[positions - np.maximum.accumulate(positions * is_new)]


def _filter_inputs(chunks: np.ndarray) -> list[np.ndarray]:
    """Return, for each filter offset, the input byte at every position of every chunk."""
    return [chunks[offset : offset + _POSITIONS] for offset in range(FILTER_BYTES)]


def _max_pool(
    filters: np.ndarray, inputs: Sequence[np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Return each filter's maximum activation per chunk and the position of that maximum."""
    activations = np.zeros((*inputs[0].shape, FILTERS), filters.dtype)
    for position, activation in enumerate(activations):
        for table, symbols in zip(filters, inputs):
            activation += table.take(symbols[position], axis=0)
    pooled = activations.max(axis=0)
    positions = np.arange(_POSITIONS, dtype=np.uint8)
    return pooled, (
        (activations == pooled).view(np.uint8) * positions[:, None, None]
    ).max(axis=0)


def _cover(offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return chunk starts, ends and counts per text. The last chunk aligns with the text's end."""
    max_shifts = np.maximum(np.diff(offsets) - CHUNK_BYTES, 0)
    counts = -(-max_shifts // CHUNK_STRIDE) + 1
    shifts = concat_ranges(np.zeros_like(counts), counts) * CHUNK_STRIDE
    starts = np.repeat(offsets[:-1], counts) + np.minimum(
        shifts, np.repeat(max_shifts, counts)
    )
    return (
        starts,
        np.minimum(starts + CHUNK_BYTES, np.repeat(offsets[1:], counts)),
        counts,
    )


def _read_chunks(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a byte matrix with one padded chunk per column."""
    indices = starts + np.arange(CHUNK_BYTES)[:, None]
    if not len(data):
        return np.full(indices.shape, _PADDING, np.uint8)
    return np.where(indices < ends, data.take(indices, mode="clip"), np.uint8(_PADDING))


def _combine(
    network: ByteNetwork, pooled: np.ndarray, chunk_counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the hidden activations per chunk, and the pooled features and probability per text."""
    hidden = np.maximum(pooled @ network.hidden + network.hidden_bias, 0)
    first_indices = to_bounds(chunk_counts)[:-1]
    mean = np.add.reduceat(hidden, first_indices) / chunk_counts[:, None]
    text_features = np.hstack([mean, np.maximum.reduceat(hidden, first_indices)])
    logits = text_features @ network.output + network.output_bias
    return hidden, text_features, (1 + np.tanh(logits / 2)) / 2


def _random_crop(text: bytes, rng: np.random.Generator) -> bytes:
    """Randomly crop some texts as augmentation, since short training examples are rare."""
    if rng.random() >= _CROP_PROBABILITY:
        return text
    length = int(2 ** rng.uniform(2, 10))
    start = rng.integers(max(len(text) - length, 0) + 1)
    return text[start : start + length]
