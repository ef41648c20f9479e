"""Tree learners that work from sums over binned features: boosting, extra trees and AdaBoost.

Every feature value becomes one of 64 bins, so a split is a 64-bit mask that says which bins go
left. A learner never needs all rows at once, only sums over them: ``partial`` gives those of some
rows, ``advance`` takes the sums over all rows and decides what to do next, until it is ``done``.
:mod:`litmine.operators.ensembles` runs them over tables.
"""

from __future__ import annotations

import math
from copy import copy
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BINS = 64
MISSING = BINS - 1
JUDGED_TOGETHER = 256  # nodes; judging takes many times the memory of their sums
REMEMBERED_LEAVES = 10_000_000
ROUTED_TOGETHER = 16_384  # rows; their arrays fit into a processor's cache
_ONE = np.uint64(1)
_JUDGED = np.dtype([("gain", float), ("best", np.int64), ("mask", np.uint64), ("left", float, 3), ("right", float, 3)])
_TIMES = np.cumsum([math.exp(-1) / math.factorial(n) for n in range(12)])  # of a Poisson distribution with mean 1


@dataclass
class Binning:
    """How feature values become bins: a bin for each category code, and upper edges of numbers.

    Only the 63 most frequent categories of a feature have bins of their own."""
    codes: list[str]
    numbers: list[str]
    levels: dict[str, np.ndarray]
    edges: dict[str, np.ndarray]

    @classmethod
    def learn(cls, rows: DataFrame, codes: list[str], numbers: list[str], sizes: list[int]) -> Binning:
        levels = {}
        for code, size in zip(codes, sizes):
            levels[code] = np.minimum(np.arange(size + 1), MISSING).astype(np.uint8)
            if size >= BINS:
                common = rows.groupBy(code).count().orderBy(F.desc("count"), code).limit(MISSING).toPandas()[code]
                levels[code][:] = MISSING
                levels[code][common.to_numpy()] = np.arange(len(common))
        shares = F.array(*(F.lit(i / (BINS - 3)) for i in range(BINS - 2)))
        found = rows.agg(*(F.percentile_approx(F.col(n).cast("double"), shares, 10_000).alias(n) for n in numbers)).first()
        return cls(codes, numbers, levels, {n: np.unique(np.array(found[n] or [], float)) for n in numbers})

    @property
    def nominal(self) -> np.ndarray:
        return np.arange(len(self.codes) + len(self.numbers)) < len(self.codes)

    @property
    def tops(self) -> np.ndarray:
        """The highest bin that each feature uses."""
        return np.array([*(int(self.levels[c].max()) for c in self.codes), *(len(self.edges[n]) for n in self.numbers)])

    def number_bins(self, name: str, values: np.ndarray) -> np.ndarray:
        return np.where(np.isnan(values), MISSING, np.searchsorted(self.edges[name], values)).astype(np.uint8)

    def apply(self, column) -> np.ndarray:
        """The bins of some rows, one line for each; ``column`` gives the values of a feature."""
        parts = [self.levels[c][np.clip(column(c).astype(np.int64), 0, len(self.levels[c]) - 1)] for c in self.codes]
        return np.stack([*parts, *(self.number_bins(n, column(n)) for n in self.numbers)], axis=1)


@dataclass
class Rows:
    """Training rows of one learner, with what it last remembered about them."""
    bins: np.ndarray
    label: np.ndarray
    weight: np.ndarray
    keys: np.ndarray
    memory: dict = field(default_factory=dict)


@dataclass
class Tree:
    """Nodes as parallel lists; a node without children has feature -1."""
    feature: list[int] = field(default_factory=lambda: [-1])
    mask: list[int] = field(default_factory=lambda: [0])
    child: list[int] = field(default_factory=lambda: [0])  # the left one; the right one follows it
    value: list[float] = field(default_factory=lambda: [0.0])

    def split(self, node: int, feature: int, mask: int, left: float, right: float) -> int:
        self.feature[node], self.mask[node], self.child[node] = feature, mask, len(self.value)
        for value in (left, right):
            self.feature.append(-1)
            self.mask.append(0)
            self.child.append(0)
            self.value.append(value)
        return self.child[node]

    def close(self) -> None:
        """Keeps the nodes of a finished tree as arrays, which take a fraction of the memory of lists."""
        self.feature, self.mask = np.array(self.feature, np.int16), np.array(self.mask, np.uint64)
        self.child, self.value = np.array(self.child, np.int32), np.array(self.value, float)

    def leaves(self, bins: np.ndarray, start: np.ndarray | None = None) -> np.ndarray:
        """The node that each row ends in; ``start`` is where it ended when the tree was smaller."""
        feature, mask, child = np.array(self.feature, np.int64), np.array(self.mask, np.uint64), np.array(self.child, np.int64)
        inner, levels = feature >= 0, 0
        at = np.zeros(1, np.int64) if start is None else np.flatnonzero(np.bincount(start))
        while len(at := at[inner[at]]):
            at, levels = np.concatenate((child[at], child[at] + 1)), levels + 1
        # For each node and bin the node that follows, times BINS; rows stay in a leaf.
        left = (mask[:, None] >> np.arange(BINS, dtype=np.uint64) & _ONE).astype(np.int64)
        following = np.where(inner[:, None], child[:, None] + 1 - left, np.arange(len(inner))[:, None]).ravel() * BINS
        feature[~inner] = 0
        leaves = np.zeros(len(bins), np.int32) if start is None else start.copy()
        for first in range(0, len(bins) if levels else 0, ROUTED_TOGETHER):
            some = np.ascontiguousarray(bins[first:first + ROUTED_TOGETHER])
            line, values = np.arange(len(some)) * some.shape[1], some.ravel()
            node = leaves[first:first + ROUTED_TOGETHER] * np.int64(BINS)
            for _ in range(levels):
                asked = line + feature.take(node >> 6, mode="clip")  # all places exist; clipping is the fastest mode
                node = following.take(node + values.take(asked, mode="clip"), mode="clip")
            leaves[first:first + ROUTED_TOGETHER] = node >> 6
        return leaves

    def predict(self, bins: np.ndarray) -> np.ndarray:
        return np.array(self.value)[self.leaves(bins)]


def _best_splits(sums: np.ndarray, nominal: np.ndarray, penalty: float, least_rows: float, least_weight: float):
    """The best split of each node from ``sums`` (node, feature, bin, [gradient, curvature, rows]).

    Categories are ordered by their mean gradient, which makes the best of all subsets a
    prefix. Returns gains, features, masks, and the sums of the left side and of the node.
    """
    nodes, features, bins, _ = sums.shape
    mean = np.where(sums[..., 2] > 0, sums[..., 0] / np.maximum(sums[..., 1], 1e-12), np.inf)
    rank = np.where(nominal[..., None], mean, np.arange(bins)[None, None, :])
    order = np.argsort(rank, axis=2, kind="stable")
    left = np.cumsum(np.take_along_axis(sums, order[..., None], axis=2), axis=2)
    total = left[:, :1, -1:, :]
    right = total - left

    def worth(side: np.ndarray) -> np.ndarray:
        return side[..., 0] ** 2 / np.maximum(side[..., 1] + penalty, 1e-12)

    gain = worth(left) + worth(right) - worth(total)
    fits = ((np.minimum(left[..., 2], right[..., 2]) >= least_rows)
            & (np.minimum(left[..., 1], right[..., 1]) >= least_weight))
    gain = np.where(fits, gain, -np.inf).reshape(nodes, -1)
    best = gain.argmax(axis=1)
    feature, cut = np.divmod(best, bins)
    at = np.arange(nodes)
    goes_left = np.arange(bins)[None, :] <= cut[:, None]
    mask = (goes_left.astype(np.uint64) << order[at, feature].astype(np.uint64)).sum(axis=1, dtype=np.uint64)
    return gain[at, best], feature, mask, left[at, feature, cut], total[:, 0, 0]


def _histogram(rows: Rows, slot: np.ndarray, slots: int, channels: list[np.ndarray]) -> np.ndarray:
    """Sums of ``channels`` by slot, feature and bin; rows with slot -1 are left out."""
    used = np.flatnonzero(slot >= 0)
    first, channels = slot[used] * BINS, [c[used] for c in channels]
    sums = np.empty((slots, rows.bins.shape[1], BINS, len(channels)))
    for feature, bins in enumerate(np.ascontiguousarray(rows.bins[used].T)):
        cell = first + bins
        for i, channel in enumerate(channels):
            sums[:, feature, :, i] = np.bincount(cell, channel, slots * BINS).reshape(slots, BINS)
    return sums


@dataclass
class Boosting:
    """Gradient boosting with the logistic loss, or a lone decision tree if ``trees`` is 1.

    ``second_order`` weighs splits by the loss's second derivatives instead of by rows.
    ``leaves`` bounds a tree's leaves, which are then split in the order of their gains.
    ``shrinkage`` pulls every node of a lone tree towards its parent, the smaller the parent the more.
    """
    nominal: np.ndarray
    trees: int = 100
    depth: int = 4
    rate: float = 0.1
    second_order: bool = False
    penalty: float = 0.0
    leaves: int = 1 << 30
    least_rows: int = 1
    least_weight: float = 0.0
    shrinkage: float = 0.0

    def __post_init__(self):
        self.grown: list[Tree] = []
        self.start: float | None = None
        self.importances = np.zeros(len(self.nominal))

    @property
    def done(self) -> bool:
        return len(self.grown) == self.trees

    def _margin(self, rows: Rows) -> np.ndarray:
        known, margin = rows.memory.get("margin", (0, np.full(len(rows.label), self.start)))
        for tree in self.grown[known:]:
            margin = margin + tree.predict(rows.bins)
        rows.memory["margin"] = len(self.grown), margin
        return margin

    def partial(self, rows: Rows) -> np.ndarray:
        if self.start is None:
            return np.array([(rows.weight * rows.label).sum(), rows.weight.sum()])
        if self.trees == 1:
            gradient, curvature = rows.weight * (rows.label - self.start), rows.weight
        else:
            chance = 1 / (1 + np.exp(-self._margin(rows)))
            gradient, curvature = rows.weight * (rows.label - chance), rows.weight * chance * (1 - chance)
        slot = np.full(len(self.tree.value), -1)
        slot[self.open] = np.arange(len(self.open))
        channels = [gradient, curvature, np.ones(len(gradient))] + ([] if self.second_order else [rows.weight])
        number, start = rows.memory.get("leaves", (None, None))
        leaves = self.tree.leaves(rows.bins, start if number == len(self.grown) else None)
        rows.memory["leaves"] = len(self.grown), leaves
        return _histogram(rows, slot[leaves], len(self.open), channels)

    def advance(self, sums: np.ndarray) -> None:
        if self.start is None:
            share = min(max(sums[0] / max(sums[1], 1e-12), 1e-6), 1 - 1e-6)
            self.start = share if self.trees == 1 else math.log(share / (1 - share))
            self._plant()
            return
        judged = sums if self.second_order else sums[..., [0, 3, 2]]
        gains, features, masks, _, _ = _best_splits(judged, self.nominal[None], self.penalty, self.least_rows, self.least_weight)
        following = []
        for i, node in enumerate(self.open):
            if gains[i] <= 1e-9:
                continue
            left = masks[i] >> np.arange(BINS, dtype=np.uint64) & _ONE == 1
            whole = sums[i, features[i]]
            values = [self._leaf(side) for side in (whole[left], whole[~left])]
            if self.trees == 1:
                strength = 1 + self.shrinkage / max(whole[:, 1].sum(), 1e-12)
                values = [self.tree.value[node] + (v - self._leaf(whole)) / strength for v in values]
            child = self.tree.split(node, int(features[i]), int(masks[i]), *values)
            self.gain[node] = gains[i]
            following += [child, child + 1]
        self.level += 1
        self.open = following
        if not following or self.level == self.depth:
            self._prune()
            for node, gain in self.gain.items():
                self.importances[self.tree.feature[node]] += gain
            self.grown.append(self.tree)
            self._plant()

    def _plant(self) -> None:
        self.tree, self.open, self.level, self.gain = Tree(), [0], 0, {}

    def _leaf(self, sums: np.ndarray) -> float:
        gradient, curvature = sums[:, 0].sum(), sums[:, 1].sum()
        return float(self.rate * gradient / max(curvature + self.penalty, 1e-12))

    def _prune(self) -> None:
        """Keeps the splits that always splitting the leaf with the greatest gain would have made."""
        leaves, ready, kept = 1, [0] if 0 in self.gain else [], set()
        while ready and leaves < self.leaves:
            node = max(ready, key=lambda n: (self.gain[n], -n))
            ready.remove(node)
            kept.add(node)
            leaves += 1
            ready += [c for c in (self.tree.child[node], self.tree.child[node] + 1) if c in self.gain]
        for node in [n for n in self.gain if n not in kept]:
            self.tree.feature[node] = -1
            del self.gain[node]

    def predict(self, bins: np.ndarray) -> np.ndarray:
        margin = self.start + sum((tree.predict(bins) for tree in self.grown), np.zeros(len(bins)))
        return np.clip(margin, 0, 1) if self.trees == 1 else 1 / (1 + np.exp(-margin))


@dataclass
class ExtraTrees:
    """Trees grown on all rows, each node choosing between a few splits drawn at random.

    A number is cut anywhere between the bounds that the splits above leave; of a category, a
    random half of the levels goes left. ``together`` trees grow side by side, a level at each pass.
    Rows weigh by their label alone (``weights`` of no and yes), so tasks can send counts, which are small.
    """
    nominal: np.ndarray
    tops: np.ndarray
    trees: int = 200
    depth: int = 12
    least_rows: int = 5
    seed: int = 42
    together: int = 200
    cells = 2
    weights = (1.0, 1.0)
    counting = False

    def __post_init__(self):
        self.random = np.random.default_rng(self.seed)
        self.draws = max(1, round(math.sqrt(len(self.nominal))))
        self.grown: list[Tree] = []
        self.importances = np.zeros(len(self.nominal))
        self._plant()

    @property
    def done(self) -> bool:
        return not self.open

    def asking(self) -> ExtraTrees:
        """A copy that counts rows, without the finished trees, which ``partial`` does not look at."""
        growing, asking = {t for t, _ in self.open}, copy(self)
        asking.counting = True
        asking.grown = [tree if t in growing else None for t, tree in enumerate(self.grown)]
        return asking

    def _plant(self) -> None:
        first = len(self.grown)
        self.grown += [Tree() for _ in range(min(self.together, self.trees - first))]
        self.open, self.level = [(t, 0) for t in range(first, len(self.grown))], 0
        whole = np.stack((np.zeros(len(self.tops), np.int64), self.tops), axis=1)
        self.bounds = np.tile(whole, (len(self.open), 1, 1))
        self._draw()

    def _draw(self) -> None:
        self.drawn = self.random.random((len(self.open), len(self.nominal))).argsort(axis=1)[:, :self.draws]
        lower, upper = (np.take_along_axis(self.bounds[..., k], self.drawn, axis=1) for k in (0, 1))
        self.cut = lower + (self.random.random(lower.shape) * np.maximum(upper - lower, 1)).astype(np.int64)
        halves = self.random.integers(0, 2**64, lower.shape, dtype=np.uint64)
        self.masks = np.where(self.nominal[self.drawn], halves, (_ONE << (self.cut + 1).astype(np.uint64)) - _ONE)

    def _times(self, tree: int, rows: Rows) -> np.ndarray:
        """How often each row counts."""
        return np.ones(len(rows.label), np.uint8)

    def _cell(self, nodes: slice, draw: int, at: np.ndarray, bins: np.ndarray) -> np.ndarray:
        """Which of the ``cells`` sums of a drawn feature each row belongs to."""
        return (self.masks[nodes, draw][at] >> bins.astype(np.uint64) & _ONE).astype(np.int64)

    def partial(self, rows: Rows) -> np.ndarray:
        """Sums by open node, drawn feature and side or bin, of [weighted yes, weight, rows] or, if counting, [no, yes]."""
        first = np.searchsorted([t for t, _ in self.open], np.arange(len(self.grown) + 1))
        growing = np.flatnonzero(np.diff(first))
        known, sums = rows.memory.pop("trees", {}), []
        if len(growing) * len(rows.label) <= REMEMBERED_LEAVES:
            rows.memory["trees"] = {}
        bins = np.ascontiguousarray(rows.bins).ravel()
        for t in growing:
            nodes = slice(first[t], first[t + 1])
            slot = np.full(len(self.grown[t].value), -1)
            slot[[node for _, node in self.open[nodes]]] = np.arange(first[t + 1] - first[t])
            start, times = known.pop(t, (None, None))
            leaves = self.grown[t].leaves(rows.bins, start)
            times = self._times(t, rows) if times is None else times
            if "trees" in rows.memory:
                rows.memory["trees"][t] = leaves, times
            at = slot.take(leaves, mode="clip")
            used = np.flatnonzero((at >= 0) & (times > 0))
            at, times, label, weight = (part.take(used, mode="clip") for part in (at, times.astype(float), rows.label, rows.weight))
            line, weight = used * rows.bins.shape[1], times * weight
            channels = (times * (1 - label), times * label) if self.counting else (weight * label, weight, times)
            found = np.empty((first[t + 1] - first[t], self.draws, self.cells, len(channels)), int if self.counting else float)
            for draw in range(self.draws):
                cell = self._cell(nodes, draw, at, bins.take(line + self.drawn[nodes, draw].take(at, mode="clip"), mode="clip"))
                cell = at * self.cells + cell
                for i, channel in enumerate(channels):
                    found[:, draw, :, i] = np.bincount(cell, channel, len(found) * self.cells).reshape(len(found), -1)
            sums.append(found)
        return np.concatenate(sums)

    def judge(self, sums: np.ndarray, first: int = 0) -> np.ndarray:
        """The best split of each open node from ``first`` on. This is all that ``advance`` needs of the sums."""
        if self.counting:
            no, yes = (sums[..., label] * self.weights[label] for label in (0, 1))
            sums = np.stack((yes, no + yes, sums.sum(axis=-1)), axis=-1)
        judged = np.empty(len(sums), _JUDGED)
        for name, found in zip(_JUDGED.names, self._judge(sums, first)):
            judged[name] = found
        return judged

    def _judge(self, sums: np.ndarray, first: int) -> tuple[np.ndarray, ...]:
        """Of each node the best gain, which drawn feature gives it, its mask, and both sides' sums."""
        right, left = sums[:, :, 0], sums[:, :, 1]

        def worth(side: np.ndarray) -> np.ndarray:
            return side[..., 0] ** 2 / np.maximum(side[..., 1], 1e-12)

        gain = worth(left) + worth(right) - worth(left + right)
        gain = np.where(np.minimum(left[..., 2], right[..., 2]) >= self.least_rows, gain, -np.inf)
        best, at = gain.argmax(axis=1), np.arange(len(gain))
        return gain[at, best], best, self.masks[first + at, best], left[at, best], right[at, best]

    def advance(self, sums: np.ndarray) -> None:
        judged = sums if sums.dtype == _JUDGED else self.judge(sums)
        gain, best, masks, left, right = (judged[name] for name in _JUDGED.names)
        total = left + right
        self.level += 1
        following, bounds = [], []
        for i, (t, node) in enumerate(self.open):
            tree = self.grown[t]
            if node == 0:
                tree.value[0] = total[i, 0] / max(total[i, 1], 1e-12)
            if not 1e-9 < tree.value[node] < 1 - 1e-9 or total[i, 2] < 2 * self.least_rows:
                continue  # pure or small
            if gain[i] == -np.inf:  # no luck: draw again in the next pass
                following.append((t, node))
                bounds.append(self.bounds[i])
                continue
            feature = int(self.drawn[i, best[i]])
            self.importances[feature] += gain[i]
            child = tree.split(node, feature, int(masks[i]), *(side[i, 0] / side[i, 1] for side in (left, right)))
            following += [(t, child), (t, child + 1)]
            for side in (0, 1):
                narrowed = self.bounds[i].copy()
                if not self.nominal[feature]:
                    narrowed[feature, 1 - side] = self.cut[i, best[i]] + side
                bounds.append(narrowed)
        self.open, self.bounds = following, np.array(bounds)
        if self.open and self.level < self.depth:
            self._draw()
        else:
            self.open = []
            if len(self.grown) < self.trees:
                self._plant()

    def predict(self, bins: np.ndarray) -> np.ndarray:
        return sum((tree.predict(bins) for tree in self.grown), np.zeros(len(bins))) / self.trees


@dataclass
class RandomForest(ExtraTrees):
    """Trees grown on rows drawn with replacement; each node takes the best split of a few drawn features."""
    together: int = 8
    cells = BINS

    def _times(self, tree: int, rows: Rows) -> np.ndarray:
        """How often each row is drawn: on average once, decided by its key alone."""
        mixed = (rows.keys.astype(np.uint64) + np.uint64(self.seed * 1_000_003 + tree)) * np.uint64(0x9E3779B97F4A7C15)
        mixed = (mixed ^ (mixed >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
        mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
        share, times = (mixed >> np.uint64(11)) / 2.0**53, np.zeros(len(mixed), np.uint8)
        for bound in _TIMES:
            times += share >= bound
        return times

    def _cell(self, nodes: slice, draw: int, at: np.ndarray, bins: np.ndarray) -> np.ndarray:
        return bins

    def _judge(self, sums: np.ndarray, first: int) -> tuple[np.ndarray, ...]:
        nominal = self.nominal[self.drawn[first:first + len(sums)]]
        parts = [_best_splits(sums[i:i + JUDGED_TOGETHER], nominal[i:i + JUDGED_TOGETHER], 0.0, self.least_rows, 0.0)
                 for i in range(0, len(sums), JUDGED_TOGETHER)]
        gain, best, masks, left, total = (np.concatenate(part) for part in zip(*parts))
        return gain, best, masks, left, total - left


@dataclass
class AdaBoost:
    """Discrete AdaBoost of trees with one split; each pass adds one."""
    nominal: np.ndarray
    rounds: int = 100

    def __post_init__(self):
        self.grown: list[Tree] = []
        self.done = False
        self.importances = np.zeros(len(self.nominal))

    def _votes(self, rows: Rows) -> np.ndarray:
        known, votes = rows.memory.get("margin", (0, np.zeros(len(rows.label))))
        for tree in self.grown[known:]:
            votes = votes + tree.predict(rows.bins)
        rows.memory["margin"] = len(self.grown), votes
        return votes

    def partial(self, rows: Rows) -> np.ndarray:
        weight = rows.weight * np.exp((1 - 2 * rows.label) * self._votes(rows))
        return _histogram(rows, np.zeros(len(weight), np.int64), 1, [weight * rows.label, weight, np.ones(len(weight))])

    def advance(self, sums: np.ndarray) -> None:
        gain, feature, mask, left, total = (a[0] for a in _best_splits(sums, self.nominal[None], 0.0, 1, 0.0))
        sides = [left, total - left]
        whole = max(total[1], 1e-300)
        error = sum(min(side[0], side[1] - side[0]) for side in sides) / whole
        if gain == -np.inf or error >= 0.5 - 1e-12:
            self.done = True
            return
        vote = 0.5 * math.log((1 - max(error, 1e-10)) / max(error, 1e-10))
        tree = Tree()
        tree.split(0, int(feature), int(mask), *(vote if 2 * side[0] > side[1] else -vote for side in sides))
        self.grown.append(tree)
        self.importances[feature] += vote * gain / whole
        self.done = len(self.grown) == self.rounds or error <= 1e-10

    def predict(self, bins: np.ndarray) -> np.ndarray:
        strength = sum(abs(tree.value[1]) for tree in self.grown) or 1.0
        return (1 + sum((tree.predict(bins) for tree in self.grown), np.zeros(len(bins))) / strength) / 2
