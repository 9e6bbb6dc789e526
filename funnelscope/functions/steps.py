"""Funnel step definitions.

A step is a labelled predicate on one session. Steps are counted
independently: a visitor reaches a step when any of their sessions satisfies
it, whether or not they reached the earlier steps, so drop-off can be
negative and share of top can exceed 100.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Callable

from pyspark.sql import Column

from funnelscope.functions import measures


@dataclass(frozen=True)
class Step:
    order: int
    label: str
    predicate: Callable[[], Column]

    def flag(self) -> Column:
        return self.predicate()


def hit_step(order: int, label: str, code: str) -> Step:
    """A step reached by a hit carrying the given action code."""
    return Step(order, label, lambda: measures.has_action(code))


def purchase_step(order: int, label: str) -> Step:
    """A step reached by a session with at least one transaction."""
    return Step(order, label, measures.purchased)


# The default purchase funnel: labels and action codes as the reports show them.
CHECKOUT_STEPS = (
    hit_step(1, "Step 1 - Product View", "2"),
    hit_step(2, "Step 2 - Add to Cart", "3"),
    hit_step(3, "Step 3 - Checkout Started", "5"),
    purchase_step(4, "Step 4 - Purchase Complete"),
)

# Labels of the transitions between consecutive default steps.
CHECKOUT_LOSS_LABELS = (
    "Step 1 to 2 - Did Not Add to Cart",
    "Step 2 to 3 - Cart Abandoned",
    "Step 3 to 4 - Checkout Abandoned",
)

VIEW_CODE = "2"
CHECKOUT_CODE = "5"
