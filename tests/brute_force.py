"""Brute-force reference implementations of the library's distributed algorithms."""

from collections import Counter, defaultdict

import numpy as np


def components(edges):
    adjacency = defaultdict(set)
    for a, b in edges:
        adjacency[a].add(b)
        adjacency[b].add(a)
    connected_components = []
    while adjacency:
        members, frontier = set(), {next(iter(adjacency))}
        while frontier:
            members |= frontier
            frontier = (
                set().union(*(adjacency.pop(node) for node in frontier)) - members
            )
        connected_components.append(sorted(members))
    return sorted(connected_components)


def pagerank(edges, damping=0.85):
    nodes = sorted({node for edge in edges for node in edge[:2]})
    weights = np.zeros((len(nodes), len(nodes)))
    for source, target, weight in edges:
        weights[nodes.index(target), nodes.index(source)] += weight
    weights[:, weights.sum(axis=0) == 0] = 1
    coefficients = np.eye(len(nodes)) - damping * weights / weights.sum(axis=0)
    scores = np.linalg.solve(
        coefficients, np.full(len(nodes), (1 - damping) / len(nodes))
    )
    return dict(zip(nodes, scores.tolist()))


def nearest_neighbours(points, k):
    ids = [point[0] for point in points]
    lat, lon = np.radians([point[1:] for point in points]).T
    for index, point_id in enumerate(ids):
        haversine = (
            np.sin((lat - lat[index]) / 2) ** 2
            + np.cos(lat) * np.cos(lat[index]) * np.sin((lon - lon[index]) / 2) ** 2
        )
        metres = np.rint(
            2 * 6_371_000 * np.arcsin(np.sqrt(haversine.clip(0, 1)))
        ).astype(int)
        neighbours = sorted(
            pair for pair in zip(metres.tolist(), ids) if pair[1] != point_id
        )
        for rank, (distance, neighbour_id) in enumerate(neighbours[:k], 1):
            yield point_id, rank, neighbour_id, distance


def fit_two_way_fixed_effects(rows):
    """Fit (unit, period, x, y) rows and return the observation count, unit count and slope."""
    units, periods, x, y = zip(*rows)
    dummies = np.array(
        [
            [value == level for value in column]
            for column in (units, periods)
            for level in set(column)
        ]
    ).T.astype(float)
    design = np.column_stack([x, dummies])
    is_identified = np.linalg.matrix_rank(design) > np.linalg.matrix_rank(dummies)
    slope = (
        float(np.linalg.lstsq(design, y, rcond=1e-11)[0][0]) if is_identified else None
    )
    return len(rows), len(set(units)), slope


def rake(rows, iterations):
    """Return raking weights for complete rows, given (group1, group2, group3, is_complete) rows."""
    complete_rows = [row[:3] for row in rows if row[3]]
    weights = [1.0] * len(complete_rows)
    for margin in list(range(3)) * iterations:
        targets, totals = Counter(row[margin] for row in rows), Counter()
        for row, weight in zip(complete_rows, weights):
            totals[row[margin]] += weight
        weights = [
            w * targets[r[margin]] / totals[r[margin]]
            for r, w in zip(complete_rows, weights)
        ]
    return list(zip(complete_rows, weights))
