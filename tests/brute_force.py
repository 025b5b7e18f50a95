"""Pure Python reference implementations of the jobs' computations, for small inputs."""

from collections import Counter, defaultdict
from collections.abc import Callable, Iterable
from fractions import Fraction

LabelCounts = dict[object, Counter]


def count_labels_by_feature(rows: Iterable[tuple]) -> LabelCounts:
    """Aggregate ``(feature, label, count)`` rows into label counts per feature value."""
    counts = defaultdict(Counter)
    for feature, label, n in rows:
        if n:
            counts[feature][label] += n
    return dict(counts)


def merge_label_counts(counts: Iterable[Counter]) -> Counter:
    merged = Counter()
    for label_counts in counts:
        merged.update(label_counts)
    return merged


def majority_label(label_counts: Counter):
    """Return the most frequent label, breaking ties by the lowest label."""
    return min(
        label_counts, key=lambda label: (-label_counts[label], label), default=None
    )


def count_max_correct(counts: LabelCounts) -> int:
    return sum(max(label_counts.values()) for label_counts in counts.values())


def weighted_gini_impurity(label_counts: Counter) -> Fraction:
    """Return the Gini impurity weighted by row count."""
    n = label_counts.total()
    return n - Fraction(sum(count**2 for count in label_counts.values()), n or 1)


def gini_gain(parent: Counter, left: Counter) -> Fraction:
    return (
        weighted_gini_impurity(parent)
        - weighted_gini_impurity(left)
        - weighted_gini_impurity(parent - left)
    )


def count_tree_correct(
    counts: LabelCounts,
    get_splits: Callable[[LabelCounts], Iterable[set]],
    max_depth: int,
) -> int:
    """Count the rows that a greedy Gini decision tree classifies correctly.

    Each candidate split is the set of feature values that satisfy its condition.
    """
    label_counts = merge_label_counts(counts.values())
    if max_depth:
        gains = (
            (
                gini_gain(label_counts, merge_label_counts(counts[v] for v in split)),
                split,
            )
            for split in get_splits(counts)
        )
        best_gain, best_split = max(
            gains, key=lambda candidate: candidate[0], default=(0, None)
        )
        if best_gain > 0:
            children = (
                {v: counts[v] for v in values}
                for values in (best_split, counts.keys() - best_split)
            )
            return sum(
                count_tree_correct(child, get_splits, max_depth - 1)
                for child in children
            )
    return max(label_counts.values(), default=0)


def equality_tests(counts: LabelCounts) -> list[set]:
    return [{value} for value in sorted(counts)]


def shortest_distances(edges: Iterable[tuple]) -> dict[tuple, int]:
    """Compute all-pairs shortest distances between distinct nodes by breadth-first search."""
    successors = defaultdict(set)
    for source, target in edges:
        successors[source].add(target)
    distances = {}
    for start in list(successors):
        visited, frontier, distance = {start}, {start}, 0
        while frontier:
            distance += 1
            frontier = {
                target for node in frontier for target in successors[node]
            } - visited
            visited |= frontier
            distances.update({(start, node): distance for node in frontier})
    return distances
