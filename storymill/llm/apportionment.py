"""Budget allocation across sources: capped proportional targets and Sainte-Laguë apportionment of whole blocks."""

import heapq
from collections.abc import Sequence
from fractions import Fraction


def allocate_capped_budget(
    budget: float, weights: Sequence[float], caps: Sequence[int]
) -> list[Fraction]:
    """Allocate the budget by weight, capping each share and redistributing the excess to the other sources."""
    weights = [Fraction(weight) for weight in weights]
    targets = [Fraction(0)] * len(weights)
    remaining_budget = Fraction(budget)
    remaining_weight = sum(weights)
    active_sources = (source for source, weight in enumerate(weights) if weight)
    for source in sorted(
        active_sources, key=lambda source: caps[source] / weights[source]
    ):
        targets[source] = min(
            remaining_budget * weights[source] / remaining_weight,
            Fraction(caps[source]),
        )
        remaining_budget -= targets[source]
        remaining_weight -= weights[source]
    return targets


def apportion_sainte_lague(
    votes: Sequence[Fraction], seats: int, caps: Sequence[int]
) -> list[int]:
    """Allocate each seat to the party with the highest quotient ``votes / (2 * allocated + 1)``.

    Ties go to the lowest index, and no party exceeds its cap. Increasing ``seats`` never reduces an allocation.
    """
    # Rounding a slightly reduced proportional share allocates all quotients above a threshold in one step. That
    # leaves about one seat per party for the priority queue, regardless of the total number of seats.
    seats_per_vote = Fraction(max(seats - len(votes), 0)) / (sum(votes) or 1)
    allocated = [
        min(int(vote * seats_per_vote + Fraction(1, 2)), cap)
        for vote, cap in zip(votes, caps)
    ]

    def make_heap_entry(party: int) -> tuple[Fraction, int]:
        return -Fraction(votes[party]) / (2 * allocated[party] + 1), party

    heap = sorted(
        make_heap_entry(party)
        for party, vote in enumerate(votes)
        if vote and allocated[party] < caps[party]
    )
    remaining_seats = seats - sum(allocated)
    while heap and remaining_seats:
        _, party = heapq.heappop(heap)
        allocated[party] += 1
        remaining_seats -= 1
        if allocated[party] < caps[party]:
            heapq.heappush(heap, make_heap_entry(party))
    return allocated
