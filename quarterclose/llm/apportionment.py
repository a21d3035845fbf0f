"""Weighted apportionment of an amount among parties, subject to per-party caps."""

import heapq

import numpy as np


def allocate_capped_shares(
    amount: float, weights: np.ndarray, caps: np.ndarray
) -> np.ndarray:
    """Allocate shares in proportion to the weights, redistributing any excess over a cap to the other parties.

    Zero-weight parties get nothing. If the remaining caps sum to less than the amount, each party gets its cap.
    """
    parties = np.flatnonzero(weights > 0)
    parties = parties[np.argsort(caps[parties] / weights[parties])]
    # Allocation per unit of weight if the first 0, 1, 2, ... parties were capped. The correct rate is the maximum.
    rates = (amount - np.cumsum(caps[parties]) + caps[parties]) / np.cumsum(
        weights[parties][::-1]
    )[::-1]
    return np.minimum(caps, weights * rates.max(initial=0))


def allocate_sainte_lague(
    n_seats: int, weights: np.ndarray, caps: np.ndarray
) -> np.ndarray:
    """Allocate each seat to the party below its cap with the highest ``weight / (2 * seats + 1)`` (Sainte-Laguë).

    Ties go to the lower index. Increasing the total number of seats never reduces a party's allocation.
    """
    # Rounded shares are an intermediate state of the seat-by-seat allocation, so starting there skips most iterations.
    seats = np.floor(
        allocate_capped_shares(n_seats - 2 * len(weights), weights, caps) + 0.5
    ).astype(np.int64)

    def make_heap_entry(party: int) -> tuple[float, int]:
        return -weights[party] / (2 * seats[party] + 1), party

    heap = sorted(map(make_heap_entry, np.flatnonzero((weights > 0) & (seats < caps))))
    for _ in range(min(n_seats, caps[weights > 0].sum()) - seats.sum()):
        _, winner = heapq.heappop(heap)
        seats[winner] += 1
        if seats[winner] < caps[winner]:
            heapq.heappush(heap, make_heap_entry(winner))
    return seats
