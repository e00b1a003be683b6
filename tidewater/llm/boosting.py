"""Gradient-boosted decision trees for a few numeric features and any number of examples.

Features are cut into few bins. All that growing a tree takes is sums over the examples in each bin, so
they may come from one array or from tasks that each hold a part of the examples.
"""

from __future__ import annotations

from collections.abc import Generator, Iterator, Mapping
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

#: Sums count in steps of this size, so they are exact and don't depend on the order of the examples.
STEP = 2.0**-20


@dataclass
class BoostedTrees:
    """Binary classifier: full trees of ``depth`` fitted to the log loss.

    While the trees grow, their limits are numbers of bins.
    """

    depth: int = 3
    rounds: int = 40
    rate: float = 0.3
    bins: int = 32
    prior: float = 0.0
    trees: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = field(default_factory=list)

    def fit(self, x: np.ndarray, y: np.ndarray) -> BoostedTrees:
        cuts = [np.unique(np.quantile(column, np.linspace(0, 1, self.bins + 1)[1:-1])) for column in x.T]
        binned, ones = into_bins(x, cuts), np.ones(len(y))
        growing = self.grow(len(y), y.sum())
        level = next(growing, None)
        while level is not None:
            level = advance(growing, self.sums(binned, ones, y, level))
        return self.unbinned(cuts)

    def grow(self, n: float, true: float) -> Generator[int, np.ndarray, None]:
        """Grow all trees: yields the level to split next and is sent its :meth:`sums` over all examples."""
        share = (true + 1) / (n + 2)
        self.prior = float(np.log(share / (1 - share)))
        if not 0 < true < n:
            return
        for _ in range(self.rounds):
            tree = np.zeros(1 << self.depth, int), np.full(1 << self.depth, np.inf), np.zeros(1 << self.depth)
            self.trees.append(tree)
            for level in range(self.depth):
                upto = np.cumsum((yield level), 3)  # slope and weight, by node, feature and bin
                for i, (g, h) in enumerate(zip(*upto, strict=True)):
                    gain = g**2 / (h + 1) + (g[:, -1:] - g) ** 2 / (h[:, -1:] - h + 1) - g[:, -1:] ** 2 / (h[:, -1:] + 1)
                    j, cut = np.unravel_index(gain.argmax(), gain.shape)
                    if gain[j, cut] > 1e-9:
                        tree[0][(1 << level) + i], tree[1][(1 << level) + i] = j, cut
                    else:
                        j, cut = 0, self.bins - 1
                    if level == self.depth - 1:
                        tree[2][2 * i] = self.rate * g[j, cut] / (h[j, cut] + 1)
                        tree[2][2 * i + 1] = self.rate * (g[j, -1] - g[j, cut]) / (h[j, -1] - h[j, cut] + 1)

    def sums(self, binned: np.ndarray, n: np.ndarray, true: np.ndarray, level: int) -> np.ndarray:
        """Slope and weight of the loss by node of the newest tree's ``level``, feature and bin.

        Each row stands for ``n`` examples, of which ``true`` are of class 1.
        """
        p = self.predict(binned)
        node = self._walk(binned, self.trees[-1], level) - (1 << level)
        values = [np.rint(x / STEP) for x in (true - n * p, n * p * (1 - p))]
        size = self.bins << level
        cells = [[np.bincount(node * self.bins + column, x, size) for column in binned.T] for x in values]
        return np.array(cells).reshape(2, -1, 1 << level, self.bins).swapaxes(1, 2) * STEP

    def unbinned(self, cuts: list[np.ndarray]) -> BoostedTrees:
        """The same trees with limits in the features' own measure."""
        trees = [(f, np.array([cuts[j][int(x)] if x < len(cuts[j]) else np.inf for j, x in zip(f, limits, strict=True)]), v) for f, limits, v in self.trees]
        return BoostedTrees(self.depth, self.rounds, self.rate, self.bins, self.prior, trees)

    def _walk(self, x: np.ndarray, tree: tuple[np.ndarray, np.ndarray, np.ndarray], levels: int) -> np.ndarray:
        features, limits, _ = tree
        node = np.ones(len(x), int)
        for _ in range(levels):
            node = 2 * node + (x[np.arange(len(x)), features[node]] > limits[node])
        return node

    def predict(self, x: np.ndarray) -> np.ndarray:
        """The probability of class 1 for each row."""
        total = np.full(len(x), self.prior)
        for tree in self.trees:
            total += tree[2][self._walk(x, tree, self.depth) - (1 << self.depth)]
        return 1 / (1 + np.exp(-total))


def advance(growing: Generator[int, np.ndarray, None], sums: np.ndarray) -> int | None:
    """Hand over the sums asked for; the level to split next, or None when all trees are grown."""
    try:
        return growing.send(sums)
    except StopIteration:
        return None


def into_bins(x: np.ndarray, cuts: list[np.ndarray]) -> np.ndarray:
    return np.stack([np.searchsorted(cut, column, "left") for cut, column in zip(cuts, x.T, strict=True)], 1).astype(np.uint8)


def by_kind(batch: pa.RecordBatch) -> Iterator[tuple[str, np.ndarray, np.ndarray, np.ndarray]]:
    """Each kind's examples in a batch of ``kind, bins, n, true``: its bins, ``n`` and ``true``."""
    kinds = batch.column(0).to_numpy(zero_copy_only=False)
    binned = np.frombuffer(b"".join(batch.column(1).to_pylist()), np.uint8).reshape(batch.num_rows, -1)
    n, true = (batch.column(i).to_numpy().astype(float) for i in (2, 3))
    for kind in set(kinds):
        own = kinds == kind
        yield kind, binned[own], n[own], true[own]


def fit_kinds(examples: DataFrame, totals: Mapping[str, tuple[int, int]], features: int) -> dict[str, BoostedTrees]:
    """Trees for each kind of example, grown side by side on all of them, with bins as limits.

    ``examples`` has ``kind, bins, n, true``: the bins of the features, a byte each, how many examples are alike
    in them and how many of those are of class 1. ``totals`` has the sums of ``n`` and ``true`` by kind. Tasks add
    up their own examples, so only sums of a fixed size leave them.
    """
    models = {kind: BoostedTrees() for kind in totals}
    growing = {kind: models[kind].grow(*totals[kind]) for kind in totals}
    levels = {kind: next(steps, None) for kind, steps in growing.items()}
    while levels := {kind: level for kind, level in levels.items() if level is not None}:

        def run(batches: Iterator[pa.RecordBatch], levels: dict[str, int] = levels) -> Iterator[pa.RecordBatch]:
            sums: dict[str, np.ndarray] = {}
            for batch in batches:
                for kind, *own in by_kind(batch):
                    if kind in levels:
                        sums[kind] = sums.get(kind, 0) + models[kind].sums(*own, levels[kind])
            if sums:
                yield pa.RecordBatch.from_arrays([pa.array(list(sums)), pa.array([x.tobytes() for x in sums.values()])], ["kind", "sums"])

        parts = examples.select("kind", "bins", "n", "true").mapInArrow(run, "kind string, sums binary").collect()
        for kind, level in levels.items():
            total = sum(np.frombuffer(x["sums"]) for x in parts if x["kind"] == kind)
            levels[kind] = advance(growing[kind], total.reshape(2, 1 << level, features, -1))
    return models
