"""Binning of numeric values into labelled bands."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column

from musterroll.functions.columns import case_when


@dataclass(frozen=True)
class Bands:
    """Labelled bins with an exclusive lower edge and an inclusive upper edge. The last bin has no upper bound."""

    edges: Sequence[float]
    labels: Sequence[str]

    def __post_init__(self) -> None:
        if not self.edges or len(self.edges) != len(self.labels):
            raise ValueError("Give one lower edge for each label")
        if any(lower >= upper for lower, upper in pairwise(self.edges)):
            raise ValueError("Edges must rise")

    def number_of(self, value: Column) -> Column:
        """Return the 1-based band number, or null if the value is null or at or below the first edge."""
        return self._pick(value, range(1, len(self.edges) + 1))

    def label_of(self, value: Column) -> Column:
        return self._pick(value, self.labels)

    def _pick(self, value: Column, results: Sequence[object]) -> Column:
        cases = [
            (value > edge, result)
            for edge, result in zip(self.edges, results, strict=True)
        ]
        return case_when(reversed(cases))
