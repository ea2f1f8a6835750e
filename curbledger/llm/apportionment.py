"""Proportional allocation of continuous amounts or integer seats, subject to per-party caps."""

import heapq

import numpy as np


def allocate_capped_shares(
    weights: np.ndarray, total: float, caps: np.ndarray
) -> np.ndarray:
    """Allocate ``total`` by weight, redistributing any excess until no share exceeds its cap."""
    is_capped = np.zeros(len(weights), dtype=bool)
    while True:
        uncapped_weight = weights[~is_capped].sum()
        remaining = total - caps[is_capped].sum()
        shares = np.where(
            is_capped,
            caps,
            remaining * weights / uncapped_weight if uncapped_weight else 0.0,
        )
        if (shares <= caps).all():
            return shares
        is_capped |= shares > caps


def apportion_sainte_lague(
    votes: np.ndarray, total_seats: int, caps: np.ndarray
) -> np.ndarray:
    """Allocate seats by highest quotient ``votes / (2 * seats + 1)``; ties go to the lowest index.

    Increasing ``total_seats`` never reduces a party's allocation. All but the last few seats are
    allocated in one step using a common divisor, so the runtime is independent of ``total_seats``.
    """
    if not votes.any():
        return np.zeros(len(votes), dtype=np.int64)
    initial_seats = np.floor(
        votes * (max(total_seats - len(votes), 0) / votes.sum()) + 0.5
    )
    seats = np.minimum(initial_seats, caps).astype(np.int64)
    quotient_heap = [
        (-votes[party] / (2 * seats[party] + 1), party)
        for party in np.flatnonzero(votes)
    ]
    heapq.heapify(quotient_heap)
    remaining = total_seats - int(seats.sum())
    while remaining and quotient_heap:
        party = heapq.heappop(quotient_heap)[1]
        if seats[party] < caps[party]:
            seats[party], remaining = seats[party] + 1, remaining - 1
            heapq.heappush(
                quotient_heap, (-votes[party] / (2 * seats[party] + 1), party)
            )
    return seats
