"""Batched Viterbi decoding with a constant penalty for each label transition."""

from __future__ import annotations

import numpy as np

from quotemill.session import ship_module_to_executors

ship_module_to_executors(__name__)

_LANE_STEPS = 256


def _forward_pass(scores: np.ndarray, offsets: np.ndarray, penalty: int) -> np.ndarray:
    """Compute the score gap between each label's best path and the overall best at each step, capped at `penalty`.

    The steps are split into lanes that run in parallel from a speculative initial state. A lane is recomputed
    until its initial state matches the previous lane's final state (Maleki, Musuvathi and Mytkowicz, 2014). The
    result is exact. The initial state's influence decays quickly, so two passes usually suffice regardless of
    sequence length.
    """
    n_steps, n_labels = scores.shape
    n_lanes = n_steps // _LANE_STEPS + 1
    emissions = np.pad(scores, ((0, n_lanes * _LANE_STEPS - n_steps), (0, 0))).reshape(
        n_lanes, _LANE_STEPS, n_labels
    )
    emissions = emissions.transpose(1, 2, 0)
    carry_mask = np.ones(n_lanes * _LANE_STEPS, scores.dtype)
    carry_mask[offsets] = 0
    carry_mask = carry_mask.reshape(n_lanes, _LANE_STEPS).T
    gaps = np.empty(emissions.shape, scores.dtype)
    initial_gaps = np.zeros((n_labels, n_lanes), scores.dtype)
    stale = np.arange(n_lanes)
    while len(stale):
        gap = initial_gaps[:, stale]
        buffer = emissions.take(stale, axis=2)
        lane_mask = carry_mask.take(stale, axis=1)
        for step in range(_LANE_STEPS):
            path_scores = buffer[step] - gap * lane_mask[step]
            gap = buffer[step] = np.minimum(
                path_scores.max(axis=0) - path_scores, penalty
            )
        gaps[:, :, stale] = buffer
        stale = 1 + np.flatnonzero(
            (gaps[-1, :, :-1] != initial_gaps[:, 1:]).any(axis=0)
        )
        initial_gaps[:, 1:] = gaps[-1, :, :-1]
    return gaps.transpose(1, 2, 0).reshape(n_labels, -1)


def decode_spans(scores: np.ndarray, offsets: np.ndarray, penalty: int) -> np.ndarray:
    """Find the labelling of each sequence that maximizes the total score minus `penalty` per label transition.

    `scores` holds an integer per step and label; `offsets` marks the sequence boundaries. Returns a (4, n_spans)
    array ordered by start step, whose rows are the sequence index, start step, exclusive end step and label.
    """
    gaps = _forward_pass(scores, offsets, penalty)
    n_steps = gaps.shape[1]
    switch_points = np.append(-1, np.flatnonzero(gaps == penalty))
    seq_idx = np.flatnonzero(offsets[:-1] < offsets[1:])
    end = offsets[seq_idx + 1]
    span_batches = [np.zeros((4, 0), np.int64)]
    while len(seq_idx):
        label = gaps[:, end - 1].argmin(axis=0)
        label_start = (
            switch_points[np.searchsorted(switch_points, label * n_steps + end - 1) - 1]
            + 1
            - label * n_steps
        )
        start = np.maximum(label_start, offsets[seq_idx])
        span_batches.append(np.stack([seq_idx, start, end, label]))
        active = start > offsets[seq_idx]
        seq_idx, end = seq_idx[active], start[active]
    spans = np.concatenate(span_batches, axis=1)
    return spans[:, np.argsort(spans[1])]
