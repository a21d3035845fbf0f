"""Measures defined as weighted sums of inputs and other measures."""

from collections import Counter
from collections.abc import Mapping
from contextlib import suppress
from dataclasses import dataclass
from graphlib import CycleError, TopologicalSorter

Weights = Mapping[str, int]
Formulas = Mapping[str, Weights]


@dataclass(frozen=True)
class Measure:
    """A formula with every nested measure expanded into its underlying inputs."""

    depth: int
    weights: Weights


def parse_formula(add: str, subtract: str = "") -> Weights:
    """Parse two space-separated operand lists into signed weights."""
    weights = Counter(add.split())
    weights.subtract(subtract.split())
    return dict(weights)


def flatten(formulas: Formulas) -> dict[str, Measure]:
    """Expand each measure into input weights, so that Spark can compute nested measures in one aggregation.

    Any operand that is not a measure is treated as an input. Measures that are part of a dependency cycle,
    or depend on one, are omitted.
    """
    sorter = TopologicalSorter(
        {name: formulas.keys() & operands for name, operands in formulas.items()}
    )
    with suppress(CycleError):
        sorter.prepare()
    measures: dict[str, Measure] = {}
    while ready := sorter.get_ready():
        for name in ready:
            weights: Counter[str] = Counter()
            depth = 0
            for operand, factor in formulas[name].items():
                resolved = measures.get(operand, Measure(0, {operand: 1}))
                weights.update(
                    {
                        source: factor * weight
                        for source, weight in resolved.weights.items()
                    }
                )
                depth = max(depth, resolved.depth)
            measures[name] = Measure(depth + 1, dict(weights))
        sorter.done(*ready)
    return measures
