"""Viterbi decoding of word sequences with a fixed penalty for each label transition."""

import numpy as np

from quotelake.llm.arrays import lengths_to_offsets, expand_run_lengths

_CHUNK_WORDS = 64


def decode_segments(
    scores: np.ndarray, word_counts: np.ndarray, penalty: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start word index and label of each segment, in order. Ties avoid a transition.

    `scores` is an integer matrix with one row per word and one column per label. Its rows cover
    consecutive texts whose lengths are given by `word_counts`.
    """
    margins = _forward_pass(scores, word_counts, penalty)
    # Backtrack: a segment starts just after the last word where its label's margin is < -penalty.
    switch_points = np.append(-1, np.flatnonzero((margins < -penalty).T))
    offsets = lengths_to_offsets(word_counts)
    text_start = offsets[:-1][word_counts > 0]
    stop = offsets[1:][word_counts > 0]
    start_labels = np.full(len(scores), -1)
    while len(stop):
        label = margins[stop - 1].argmax(axis=1)
        label_offset = label * len(scores)
        last_switch = (
            switch_points[np.searchsorted(switch_points, label_offset + stop - 1) - 1]
            - label_offset
        )
        start = np.maximum(last_switch + 1, text_start)
        start_labels[start] = label
        text_start, stop = text_start[start > text_start], start[start > text_start]
    starts = np.flatnonzero(start_labels >= 0)
    return starts, start_labels[starts]


def _forward_pass(
    scores: np.ndarray, word_counts: np.ndarray, penalty: int
) -> np.ndarray:
    """Compute the best path score for each word and label, relative to that word's best label.

    The chunks of all texts are processed together from a zero initial state, and a chunk is
    recomputed whenever its predecessor's final state changes. The effect of the initial state
    decays quickly, so two passes usually reach the exact result, regardless of text length.
    """
    n_chunks = -(-word_counts // _CHUNK_WORDS)
    text_idx, word_pos = expand_run_lengths(word_counts)
    step = word_pos % _CHUNK_WORDS
    chunk_idx = lengths_to_offsets(n_chunks)[text_idx] + word_pos // _CHUNK_WORDS
    continuation_chunks = np.flatnonzero(expand_run_lengths(n_chunks)[1] > 0)
    emissions = np.zeros((_CHUNK_WORDS, scores.shape[1], n_chunks.sum()), np.int32)
    emissions[step, :, chunk_idx] = scores

    margins = np.empty_like(emissions)
    entry_states = np.zeros(emissions.shape[1:], np.int32)
    stale_chunks = np.arange(emissions.shape[2])
    while len(stale_chunks):
        state = entry_states.take(stale_chunks, axis=1)
        block = emissions.take(stale_chunks, axis=2)
        for word_scores in block:
            word_scores += np.maximum(state, -penalty)
            word_scores -= word_scores.max(axis=0)
            state = word_scores
        margins[:, :, stale_chunks] = block
        exit_states = np.maximum(margins[-1][:, continuation_chunks - 1], -penalty)
        stale_chunks = continuation_chunks[
            (exit_states != entry_states[:, continuation_chunks]).any(axis=0)
        ]
        entry_states[:, continuation_chunks] = exit_states
    return margins[step, :, chunk_idx]
