"""Deficit round-robin (Shreedhar and Varghese, 1996) over token queues, one round per window.

In each round the queues take turns. A queue adds its share of the window's remaining capacity to
its deficit, emits as many whole tokens as the deficit covers, and carries the remainder over to
the next window. Capacity unused by an empty queue is redistributed to the others by weight.

The deficits can be computed directly from the window index. A task can therefore resume the
schedule at any window with exactly the deficits of a sequential pass over the whole corpus.
"""

import math
from bisect import bisect_right
from collections.abc import Sequence
from fractions import Fraction
from typing import NamedTuple

import numpy as np

_WEIGHT_SCALE = 2**24
_ROUNDS_AT_ONCE = 4096


class TurnSchedule(NamedTuple):
    """The start of each of a queue's turns: queue position, window index and window offset."""

    positions: np.ndarray
    windows: np.ndarray
    offsets: np.ndarray


class DeficitRoundRobin:
    """Schedules queues of sizes ``tokens`` into windows of ``window`` tokens, by ``weights``.

    Queues with weight 0 are served only after all others are empty.
    """

    def __init__(self, tokens: Sequence[int], weights: Sequence[float], window: int):
        self.tokens, self.window = tokens, window
        self.windows = -(-sum(tokens) // window)
        total_weight = sum(weights) or 1
        int_weights = [
            math.ceil(weight / total_weight * _WEIGHT_SCALE) for weight in weights
        ]

        # Serve queues in the order they drain, so later turns can always use the spare capacity.
        def time_to_drain(queue: int) -> Fraction | float:
            return (
                Fraction(tokens[queue], int_weights[queue])
                if int_weights[queue]
                else math.inf
            )

        queue_order = sorted(range(len(tokens)), key=time_to_drain)
        self._shares = {}
        for turn, queue in enumerate(queue_order):
            remaining_weight = sum(int_weights[q] for q in queue_order[turn:])
            self._shares[queue] = (
                (int_weights[queue], remaining_weight) if remaining_weight else (1, 1)
            )

    def state(self, window: int) -> dict[int, tuple[int, int]]:
        """Return each queue's emitted token count and deficit at the start of ``window``."""
        capacity, state = window * self.window, {}
        for queue, (weight, remaining_weight) in self._shares.items():
            quota, deficit = divmod(capacity * weight, remaining_weight)
            state[queue] = min(quota, self.tokens[queue]), deficit
            capacity -= state[queue][0]
        return state

    def turns(self, queue: int, start: int, end: int) -> TurnSchedule:
        """Return the turns in which ``queue`` emits the tokens in ``[start, end)``."""

        def count_emitted_before(window: int) -> int:
            return self.state(window)[queue][0]

        batches, position = [], start
        while position < end:
            first_window = (
                bisect_right(range(self.windows), position, key=count_emitted_before)
                - 1
            )
            turns, position = self._serve(queue, first_window)
            batches.append(turns)
        turns = np.hstack(batches)
        return TurnSchedule(*turns[:, turns[0] < end])

    def _serve(self, target_queue: int, first_window: int) -> tuple[np.ndarray, int]:
        """Run a batch of rounds from ``first_window``; return a queue's turns and end position."""
        state = self.state(first_window)
        windows = np.arange(
            first_window, min(first_window + _ROUNDS_AT_ONCE, self.windows)
        )
        capacity = np.full(len(windows), self.window, np.int64)
        for queue, (weight, remaining_weight) in self._shares.items():
            emitted, deficit = state[queue]
            credit = deficit + np.cumsum(capacity * weight)
            turn_ends = np.minimum(
                emitted + credit // remaining_weight, self.tokens[queue]
            )
            turn_sizes = np.diff(turn_ends, prepend=emitted)
            if queue == target_queue:
                turns = np.stack(
                    [turn_ends - turn_sizes, windows, self.window - capacity]
                )
                return turns[:, turn_sizes > 0], int(turn_ends[-1])
            capacity -= turn_sizes
        raise KeyError(target_queue)
