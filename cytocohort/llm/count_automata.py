"""Counts of sequences as weighted acyclic automata.

A path from the start spells a prefix of a sequence, and its last arc carries
how many sequences begin with that prefix. States whose continuations and counts
are equal are kept once, as in a minimal automaton.
"""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np

from .word_hashes import mix


class Layer(NamedTuple):
    """The arcs of all states at one depth, state by state."""

    starts: np.ndarray
    labels: np.ndarray
    counts: np.ndarray
    targets: np.ndarray


def built(sequences: np.ndarray, counts: np.ndarray) -> list[Layer]:
    """The automaton of distinct sequences (rows of labels from 1 up, filled with 0), sorted."""
    depth = sequences.shape[1]
    changed = np.concatenate([np.zeros((1, depth), bool), sequences[1:] != sequences[:-1]])
    changed[0, 0] = True
    fresh = np.logical_or.accumulate(changed, axis=1)
    arcs, source = [], np.zeros(len(sequences), np.int64)
    for d in range(depth):
        heads = np.flatnonzero(fresh[:, d])
        totals = np.add.reduceat(counts, heads)
        real = sequences[heads, d] > 0
        heads = heads[real]
        arcs.append((source[heads], sequences[heads, d], totals[real]))
        here = np.zeros(len(sequences), np.int64)
        here[heads] = 1
        source = np.cumsum(here) - 1
    # from the last layer up: states with equal arcs get one number
    layers: list[Layer] = []
    targets, below = np.zeros(len(arcs[-1][0]), np.int64), np.zeros(len(arcs[-1][0]), np.uint64)
    for d in reversed(range(depth)):
        source, labels, totals = arcs[d]
        states = len(arcs[d - 1][0]) if d else 1
        name = mix(mix(labels.astype(np.uint64) + below) + totals.astype(np.uint64))
        names = np.zeros(states, np.uint64)
        np.add.at(names, source, name)
        kept, first, state = np.unique(names, return_index=True, return_inverse=True)
        chosen = np.zeros(states, bool)
        chosen[first] = True
        held = chosen[source]
        size = np.bincount(state[source[held]], minlength=len(kept))
        order = np.argsort(state[source[held]], kind="stable")
        starts = np.concatenate([[0], np.cumsum(size)])
        layers.append(Layer(*[x.astype(np.uint32) for x in (starts, labels[held][order], totals[held][order], targets[held][order])]))
        targets, below = state, names
    return layers[::-1]


def paths(automaton: list[Layer]) -> Iterable[tuple[np.ndarray, np.ndarray]]:
    """The prefixes of each length, from 1 up, with their counts."""
    spelled, states = np.zeros((1, 0), np.int64), np.zeros(1, np.int64)
    for layer in automaton:
        starts = layer.starts.astype(np.int64)
        size = starts[states + 1] - starts[states]
        arcs = np.repeat(starts[states] - np.cumsum(size) + size, size) + np.arange(size.sum())
        spelled = np.column_stack([np.repeat(spelled, size, axis=0), layer.labels[arcs].astype(np.int64)])
        states = layer.targets[arcs].astype(np.int64)
        yield spelled, layer.counts[arcs].astype(np.int64)


def summed(rows: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct rows in order, with the sum of their counts."""
    order = np.lexsort(rows.T[::-1])
    rows, counts = rows[order], counts[order]
    heads = np.flatnonzero(np.concatenate([[True], (rows[1:] != rows[:-1]).any(axis=1)])) if len(rows) else np.zeros(0, np.int64)
    return rows[heads], (np.add.reduceat(counts, heads) if len(heads) else counts)
