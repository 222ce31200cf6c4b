"""ProbMinHash sketches of weighted sets, many sets at a time.

Every element sends points to the sketch as a Poisson process whose rate is
its weight: the waiting times are exponential, and each point falls into a
random register, which keeps the element that reached it first.  Two sketches
agree in a register with the probability Jaccard similarity of the two sets.
An element stops as soon as its next point comes later than the slowest
register of its set, because no later point can win any more.
"""

from __future__ import annotations

import numpy as np

from pagegraph.llm.words import mix

STEP = np.uint64(0xD1B54A32D192ED03)
ROWS_AT_ONCE = 256  # their registers fit into a core's cache


def _fill(
    earliest: np.ndarray,
    winner: np.ndarray,
    elements: np.ndarray,
    rows: np.ndarray,
    weights: np.ndarray,
    block: int,
) -> None:
    """Let each element send ``block`` points at a time until none can win."""
    n_rows, registers = winner.shape
    best, won = earliest.reshape(-1), winner.reshape(-1)
    slowest = np.full(n_rows, np.inf)
    at = np.zeros(len(elements))
    sent = 0
    while len(elements):
        steps = np.arange(sent + 1, sent + block + 1).astype(np.uint64) * STEP
        state = mix(elements[:, None] + steps)
        waits = -np.log(((state >> np.uint64(12)) + 0.5) * 2.0**-52)
        arrivals = at[:, None] + np.cumsum(waits, axis=1) / weights[:, None]
        at = arrivals[:, -1]
        register = ((mix(state) >> np.uint64(32)) * np.uint64(registers)) >> np.uint64(32)
        early = arrivals < slowest[rows][:, None]
        cell = (rows[:, None] * registers + register.astype(np.int64))[early]
        arrivals = arrivals[early]
        np.minimum.at(best, cell, arrivals)
        first = best[cell] == arrivals
        won[cell[first]] = np.broadcast_to(elements[:, None], early.shape)[early][first]
        slowest = earliest.max(axis=1)
        live = at < slowest[rows]
        elements, rows, weights, at = elements[live], rows[live], weights[live], at[live]
        sent += block


def sketch(
    elements: np.ndarray, rows: np.ndarray, weights: np.ndarray, n_rows: int, registers: int
) -> np.ndarray:
    """The winning element of every register, one line for each row.

    ``elements`` holds distinct non-zero hashes within each row, and ``rows``
    is sorted.  A row without elements keeps zeros.
    """
    winner = np.zeros((n_rows, registers), np.uint64)
    for low in range(0, n_rows, ROWS_AT_ONCE):
        high = min(low + ROWS_AT_ONCE, n_rows)
        a, b = np.searchsorted(rows, [low, high])
        here = rows[a:b] - low
        earliest = np.full((high - low, registers), np.inf)
        few = np.bincount(here, minlength=high - low)[here] < registers // 2
        for part, block in ((few, 32), (~few, 1)):
            _fill(
                earliest, winner[low:high], elements[a:b][part], here[part],
                weights[a:b][part], block,
            )
    return winner
