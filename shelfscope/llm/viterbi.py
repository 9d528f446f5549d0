"""Batched Viterbi decoding of word sequences with a fixed penalty for each label switch."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

LANE_LENGTH = 128


class Spans(NamedTuple):
    """Ordered runs of words with the same label; ``ends`` are exclusive."""

    starts: np.ndarray
    ends: np.ndarray
    labels: np.ndarray


def decode_spans(scores: np.ndarray, offsets: np.ndarray, penalty: int) -> Spans:
    """Find the Viterbi path through integer ``scores[label, word]`` per text in ``offsets``."""
    num_words = scores.shape[1]
    non_empty = np.diff(offsets) > 0
    text_starts = offsets[:-1][non_empty]
    ends = offsets[1:][non_empty]
    switch_scores = np.full(num_words, -penalty, np.int32)
    switch_scores[text_starts] = 0
    relative_scores = _compute_relative_scores(scores, switch_scores)

    # A span starts where keeping the label scores no better than switching from the best label.
    is_span_start = np.roll(relative_scores, 1, axis=1) <= switch_scores
    backpointers = np.maximum.accumulate(
        is_span_start * np.arange(num_words, dtype=np.int32), axis=1
    )
    span_batches = [np.empty((3, 0), np.int64)]
    while len(ends):
        labels = relative_scores[:, ends - 1].argmax(axis=0)
        starts = backpointers[labels, ends - 1]
        span_batches.append(np.array([starts, ends, labels]))
        ends = starts[starts > text_starts]
        text_starts = text_starts[starts > text_starts]
    spans = np.hstack(span_batches)
    return Spans(*spans[:, np.argsort(spans[0])])


def _compute_relative_scores(
    scores: np.ndarray, switch_scores: np.ndarray
) -> np.ndarray:
    """Compute the best path score for each label and word, relative to that word's best label.

    The words are split into lanes that advance in lockstep, each from a guessed initial state. A
    lane is recomputed until its initial state equals the previous lane's final state. Paths
    converge quickly regardless of their initial state, so a few passes give the exact result even
    for a very long text (Maleki et al., 2014).
    """
    num_labels, num_words = scores.shape
    num_lanes = -(-num_words // LANE_LENGTH)
    padding = num_lanes * LANE_LENGTH - num_words
    emissions = (
        np.pad(scores, [(0, 0), (0, padding)])
        .reshape(num_labels, num_lanes, LANE_LENGTH)
        .transpose(2, 0, 1)
    )
    emissions = emissions.copy()
    switch_scores = (
        np.pad(switch_scores, (0, padding)).reshape(num_lanes, LANE_LENGTH).T.copy()
    )
    relative_scores = np.empty_like(emissions)
    initial_states = np.zeros((num_labels, num_lanes), emissions.dtype)
    stale_lanes = np.arange(num_lanes)
    while len(stale_lanes):
        state = initial_states[:, stale_lanes]
        lane_scores = emissions.take(stale_lanes, axis=2)
        lane_switch_scores = switch_scores.take(stale_lanes, axis=1)
        for step_scores, switch_score in zip(lane_scores, lane_switch_scores):
            step_scores += np.maximum(state, switch_score)
            step_scores -= step_scores.max(axis=0)
            state = step_scores
        relative_scores[:, :, stale_lanes] = lane_scores
        stale_lanes = (
            np.flatnonzero(
                (initial_states[:, 1:] != relative_scores[-1, :, :-1]).any(axis=0)
            )
            + 1
        )
        initial_states[:, 1:] = relative_scores[-1, :, :-1]
    return relative_scores.transpose(1, 2, 0).reshape(
        num_labels, num_lanes * LANE_LENGTH
    )[:, :num_words]
