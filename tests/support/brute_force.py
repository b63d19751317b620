"""Brute-force reference implementations of the iterative operators."""

from fractions import Fraction


def components(nodes, edges) -> set[frozenset]:
    component_by_node = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        merged = component_by_node[a] | component_by_node[b]
        component_by_node.update(dict.fromkeys(merged, merged))
    return set(component_by_node.values())


def reference_trim_outliers(
    values: list[int], max_stddevs: int = 3
) -> tuple[list[int], int]:
    """Iteratively trim outliers. Return the inliers and the number of passes that dropped any."""
    passes = 0
    while True:
        mean = Fraction(sum(values), len(values))
        variance = sum((value - mean) ** 2 for value in values) / len(values)
        inliers = [
            value
            for value in values
            if (value - mean) ** 2 <= max_stddevs**2 * variance
        ]
        if len(inliers) == len(values):
            return values, passes
        values, passes = inliers, passes + 1
