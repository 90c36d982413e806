"""Bin packing of a length histogram using the configuration linear program (LP).

A *configuration* is a multiset of lengths, called *slots*, that fits in one sequence. An item may
occupy a longer slot, so the LP minimizes the number of configurations such that, for every length,
there is a slot for each item at least that long. It is solved by multiplicative weights with an
extragradient step (mirror prox; Nemirovski, 2004). A knapsack table generates the highest-value
configurations at the current dual prices.

For any prices, the total item value divided by the maximum configuration value is a lower bound on
every packing. The solver starts from a greedy cover and stops only when a cover is within
`OPTIMALITY_GAP` of such a bound. Runtime depends on the capacity and the gap, not the item count.
"""

import bisect
import itertools
import math
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Mapping

import numpy as np

# Number of sequences per configuration; lengths are in descending order.
Plan = dict[tuple[int, ...], int]
# Fractional amounts of configurations that together provide a slot for every item.
Cover = dict[tuple[int, ...], float]

# Maximum relative gap between the LP solution and its proven lower bound.
OPTIMALITY_GAP = 0.001

# Each greedy pass covers up to this fraction of a length's demand, or this many items if larger.
_STEP, _LEAST_STEP = 0.5, 4
# Greedy prices decay by a total factor of exp(-_DECAY) as the demand is covered.
_DECAY = 0.01
# Initial prices are slightly superlinear, so long items are packed while short fillers remain.
_STEEPNESS = 1.02
# Configurations that reach this fraction of the best value are used in the same pass.
_NEAR_OPTIMAL_RATIO = 0.97
_TOLERANCE = 1e-4

# The n-th knapsack table is followed by n times this many weight updates.
_NUM_UPDATES = 10
# Number of length bands; each knapsack table yields the best configuration per band.
_NUM_BANDS = 256
# Floor on the weights, so that multiplicative updates can always increase them again.
_MIN_WEIGHT = 1e-12


def plan_packing(histogram: Mapping[int, int], capacity: int) -> Plan:
    """Return a plan that packs exactly the items in ``histogram``, a map of length to count.

    Rounding the fractional solution leaves less than one sequence of items per configuration,
    regardless of the counts, and these are packed by best fit. With small counts the rounding loss
    can outweigh the gain from the LP, so the initial greedy cover is also rounded and compared.
    """
    start = _build_greedy_cover(histogram, capacity)
    cover, _ = solve_relaxation(histogram, capacity, start)
    roundings = (
        _round_down(start),
        _round_down(cover),
        _round_balanced(cover, capacity),
    )
    plans = (
        _pack_best_fit_decreasing(*_assign_slots(plan, histogram), capacity)
        for plan in roundings
    )
    return min(plans, key=lambda plan: sum(plan.values()))


def solve_relaxation(
    histogram: Mapping[int, int], capacity: int, start: Cover | None = None
) -> tuple[Cover, float]:
    """Solve the LP to within `OPTIMALITY_GAP`; return the cover and a lower bound on all covers."""
    cover = _build_greedy_cover(histogram, capacity) if start is None else start
    if not cover:
        return {}, 0.0
    game = _PricingGame(histogram, capacity, cover)
    bound = 0.0
    for n_updates in itertools.count(_NUM_UPDATES, _NUM_UPDATES):
        prices = game.prices()
        knapsack = build_knapsack_table(prices)
        bound = max(bound, game.lower_bound(prices, knapsack))
        if sum(cover.values()) <= (1 + OPTIMALITY_GAP) * bound:
            return cover, bound
        game.admit_dearer(prices, knapsack)
        game.play(n_updates)
        cover = min(cover, game.cover(), key=lambda amounts: sum(amounts.values()))


class _PricingGame:
    """Multiplicative-weights solver over length weights (dual) and configuration shares (primal).

    A length's weight grows while items at least that long lack slots, and contributes to the price
    of all those items. A configuration's share grows while the total price of its slots exceeds 1,
    the cost of one sequence.
    """

    def __init__(self, histogram: Mapping[int, int], capacity: int, start: Cover):
        self.lengths, self.demand = np.array(sorted((+Counter(histogram)).items())).T
        self.sizes, self.copies = self.lengths / capacity, capacity // self.lengths
        self.capacity = capacity
        self.unit = sum(start.values())
        self.weights = np.diff(self.lengths, prepend=0) / self.lengths
        self.numbers, self.shares = {}, np.empty(0)
        self.owners = self.places = self.counts = np.empty(0, np.int64)
        # Single-length configurations come first; they are used to cover any slot shortfall.
        self._admit(
            (length,) * (capacity // length) for length in self.lengths.tolist()
        )
        self._admit(start)
        self.shares[[*map(self.numbers.get, start)]] += (
            np.array([*start.values()]) / self.unit
        )

    def prices(self) -> np.ndarray:
        """Return the dual price of each length up to the capacity, or -inf if no item has it."""
        prices = np.full(self.capacity + 1, -np.inf)
        prices[self.lengths] = np.cumsum(self.weights * self.sizes)
        return prices

    def lower_bound(self, prices: np.ndarray, knapsack: np.ndarray) -> float:
        """Return the total item value, with prices adjusted so no configuration's value exceeds 1.

        Dividing each price by the value of the best configuration containing its length makes the
        prices dual feasible. Clipping the rarest lengths' prices first often gives a tighter bound.
        """
        clipped = prices.copy()
        table = np.zeros(len(prices))
        for length in self.lengths[np.argsort(-self.demand, kind="stable")].tolist():
            residual_values = table[self.capacity - length :: -length]
            max_price = (
                (1 - residual_values) / np.arange(1, len(residual_values) + 1)
            ).min()
            clipped[length] = min(prices[length], max(max_price, 0))
            _add_knapsack_item(table, length, clipped[length])
        slack = self.capacity - self.lengths
        options = (
            (prices[self.lengths], knapsack[slack]),
            (clipped[self.lengths], table[slack]),
        )
        return max(
            float(self.demand @ (price / (price + residual)))
            for price, residual in options
        )

    def admit_dearer(self, prices: np.ndarray, knapsack: np.ndarray) -> None:
        """Add configurations with a higher value than all known ones, including the optimal one."""
        values = prices + knapsack[::-1]
        best_known = self._values(self.weights).max()
        bands = np.array_split(np.flatnonzero(values > best_known), _NUM_BANDS)
        seeds = (int(band[values[band].argmax()]) for band in bands if len(band))
        self._admit(
            tuple(sorted(_around(seed, prices, knapsack), reverse=True))
            for seed in seeds
        )

    def play(self, n_updates: int) -> None:
        """Run mirror prox updates, then set the weights and shares to the averaged iterates.

        Each update uses the gradient at a lookahead point. The step size is halved until it meets
        the convergence condition for the averages, which a small enough step always does.
        """
        point = np.concatenate((self.weights, self.shares))
        weighted_sum = np.zeros(len(point))
        step_sum = 0.0
        step_size = 1.0
        for _ in range(n_updates):
            gradient = self._slopes(point)
            step_size = min(1.05 * step_size, 1 / max(gradient.max(), OPTIMALITY_GAP))
            while True:
                lookahead = point * np.exp(step_size * gradient)
                delta = step_size * self._slopes(lookahead)
                if (
                    delta.max() <= 2
                    and (point * np.expm1(delta) - lookahead * delta).sum() <= 1e-15
                ):
                    break
                step_size /= 2
            weighted_sum += step_size * lookahead
            step_sum += step_size
            point = np.maximum(point * np.exp(delta), _MIN_WEIGHT)
        self.weights, self.shares = np.split(
            weighted_sum / step_sum, [len(self.lengths)]
        )

    def cover(self) -> Cover:
        """Convert the shares to a feasible cover, adding configurations for any unmet demand."""
        amounts = self.shares * self.unit
        shortfall = (
            np.maximum.accumulate(self._shortfalls(self.shares)[::-1].clip(0))
            * self.unit
        )
        amounts[: len(self.lengths)] += (
            np.diff(shortfall, prepend=0)[::-1] / self.copies
        )
        return dict(zip(self.numbers, amounts.tolist()))

    def _admit(self, configs: Iterable[tuple[int, ...]]) -> None:
        entries, n_known = [], len(self.numbers)
        for config in configs:
            if config not in self.numbers:
                config_id = self.numbers[config] = len(self.numbers)
                entries += (
                    (config_id, *length_count)
                    for length_count in Counter(config).items()
                )
        if n_added := len(self.numbers) - n_known:
            config_ids, lengths, counts = np.array(entries).T
            self.owners = np.append(self.owners, config_ids)
            self.places = np.append(self.places, np.searchsorted(self.lengths, lengths))
            self.counts = np.append(self.counts, counts.astype(float))
            self.shares = np.append(
                self.shares, np.full(n_added, OPTIMALITY_GAP / n_added)
            )

    def _slopes(self, point: np.ndarray) -> np.ndarray:
        weights = point[: len(self.lengths)]
        shares = point[len(self.lengths) :]
        return np.concatenate(
            (self.sizes * self._shortfalls(shares), self._values(weights) - 1)
        )

    def _values(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.owners, np.cumsum(weights * self.sizes)[self.places] * self.counts
        )

    def _shortfalls(self, shares: np.ndarray) -> np.ndarray:
        slots = np.bincount(self.places, shares[self.owners] * self.counts)
        return np.cumsum((self.demand / self.unit - slots)[::-1])[::-1]


def _build_greedy_cover(histogram: Mapping[int, int], capacity: int) -> Cover:
    """Build a cover from the fullest configurations first, which may exhaust short items early.

    One knapsack table gives the best configuration containing each length, so a pass uses all
    near-optimal configurations until their lengths reach the quota for that pass.
    """
    demand = np.zeros(capacity + 1)
    demand[list(histogram)] = list(histogram.values())
    uncovered = demand.copy()
    amounts = defaultdict(float)
    initial_prices = (np.arange(capacity + 1) / capacity) ** _STEEPNESS
    while len(lengths := np.flatnonzero(uncovered > _TOLERANCE)):
        prices = np.full(capacity + 1, -np.inf)
        coverage = 1 - uncovered[lengths] / demand[lengths]
        prices[lengths] = initial_prices[lengths] * np.exp(-_DECAY * coverage)
        quota = np.minimum(uncovered, np.maximum(_STEP * demand, _LEAST_STEP))
        for config in _iter_near_optimal_configurations(prices):
            slot_counts = Counter(config)
            amount = min(quota[length] / count for length, count in slot_counts.items())
            amounts[config] += amount
            for length, count in slot_counts.items():
                quota[length] -= amount * count
                uncovered[length] -= amount * count
                if quota[length] <= _TOLERANCE:
                    prices[length] = -np.inf
    return amounts


def build_knapsack_table(prices: np.ndarray) -> np.ndarray:
    """Return the optimal unbounded knapsack value for each capacity, given a price per length."""
    knapsack = np.zeros(len(prices))
    for length in np.flatnonzero(prices > 0).tolist():
        _add_knapsack_item(knapsack, length, prices[length])
    return knapsack


def _add_knapsack_item(knapsack: np.ndarray, length: int, price: float) -> None:
    """Update the knapsack table in place to allow any number of items of ``length``."""
    while length < len(knapsack) and price > knapsack[length]:
        np.maximum(knapsack[length:], knapsack[:-length] + price, out=knapsack[length:])
        length, price = 2 * length, 2 * price


def _iter_near_optimal_configurations(prices: np.ndarray) -> Iterator[tuple[int, ...]]:
    """Yield near-optimal configurations of the lengths that are still available.

    After each yield, the caller disables a length by setting its price to -inf. The stale table
    still guides the search, but a result is used only if it is as full as the table predicted.
    """
    capacity = len(prices) - 1
    knapsack = build_knapsack_table(prices)
    values = prices + knapsack[::-1]
    cutoff = _NEAR_OPTIMAL_RATIO * values.max()
    for seed in np.argsort(-values, kind="stable")[
        : np.count_nonzero(values >= cutoff)
    ].tolist():
        expected_fill = seed + np.searchsorted(
            knapsack, knapsack[capacity - seed] * (1 - 1e-12)
        )
        while prices[seed] > 0:
            config = _around(seed, prices, knapsack)
            if sum(config) < expected_fill or prices[config].sum() < cutoff:
                break
            yield tuple(sorted(config, reverse=True))


def _around(seed_length: int, prices: np.ndarray, knapsack: np.ndarray) -> list[int]:
    """Backtrack through the knapsack table to build a configuration containing ``seed_length``."""
    config = [seed_length]
    slack = len(prices) - 1 - seed_length
    while length := int((prices[: slack + 1] + knapsack[slack::-1]).argmax()):
        config.append(length)
        slack -= length
    return config


def _round_down(cover: Cover) -> Plan:
    return {config: int(amount + _TOLERANCE) for config, amount in cover.items()}


def _round_balanced(cover: Cover, capacity: int) -> Plan:
    """Round each amount up or down, whichever better offsets the accumulated slot count error."""
    plan, surplus = {}, np.zeros(capacity + 1)
    for config, amount in sorted(cover.items(), reverse=True):
        cum_slots = np.cumsum(
            np.bincount(config, minlength=capacity + 1)[::-1], dtype=float
        )
        ideal = round(amount - surplus @ cum_slots / (cum_slots @ cum_slots))
        plan[config] = min(max(ideal, math.floor(amount)), math.ceil(amount))
        surplus += (plan[config] - amount) * cum_slots
    return plan


def _assign_slots(plan: Plan, histogram: Mapping[int, int]) -> tuple[Plan, Counter]:
    """Fill each slot with the longest item that fits; return the new plan and unassigned items."""
    assigned = Counter()
    remaining = +Counter(histogram)
    available = sorted(remaining)
    for config, repeats in plan.items():
        while repeats:
            used = Counter()
            for slot in config:
                if index := bisect.bisect_right(available, slot):
                    length = available[index - 1]
                    used[length] += 1
                    if used[length] == remaining[length]:
                        del available[index - 1]
            if not used:
                break
            n_bins = min(
                repeats, *(remaining[length] // count for length, count in used.items())
            )
            assigned[tuple(used.elements())] += n_bins
            repeats -= n_bins
            for length, count in used.items():
                remaining[length] -= n_bins * count
                if n_bins > 1 and not remaining[length]:
                    available.remove(length)
    return assigned, +remaining


def _pack_best_fit_decreasing(
    plan: Plan, remaining: Mapping[int, int], capacity: int
) -> Plan:
    """Add the ``remaining`` items, longest first, each to the fullest sequence that fits it."""
    bins = sorted(
        (capacity - sum(lengths), lengths, count) for lengths, count in plan.items()
    )
    for length, n_pending in sorted(remaining.items(), reverse=True):
        while n_pending:
            index = bisect.bisect_left(bins, (length,))
            empty_bins = (capacity, (), n_pending)
            slack, contents, count = (
                bins.pop(index) if index < len(bins) else empty_bins
            )
            per_bin = min(slack // length, n_pending)
            n_bins = min(count, n_pending // per_bin)
            bisect.insort(
                bins, (slack - per_bin * length, contents + (length,) * per_bin, n_bins)
            )
            if contents and n_bins < count:
                bisect.insort(bins, (slack, contents, count - n_bins))
            n_pending -= n_bins * per_bin
    packed = Counter()
    for _, lengths, count in bins:
        packed[tuple(sorted(lengths, reverse=True))] += count
    return dict(packed)
