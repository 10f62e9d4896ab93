"""Brute-force reference implementations of the distributed algorithms."""

from collections import defaultdict


def group_into_sets(pairs) -> dict:
    """Group ``(key, element)`` pairs into a set of elements per key."""
    sets = defaultdict(set)
    for key, element in pairs:
        sets[key].add(element)
    return dict(sets)


def bfs_distances(start, adjacency: dict) -> dict:
    """Return the shortest distance in hops to every reachable node, including ``start``."""
    distances, queue = {start: 0}, [start]
    for node in queue:
        for neighbour in adjacency.get(node, set()) - distances.keys():
            distances[neighbour] = distances[node] + 1
            queue.append(neighbour)
    return distances


def greedy_cover_picks(sets: dict) -> list[tuple]:
    """Run greedy set cover and return ``(name, gain, uncovered count)`` for each pick, in order."""
    uncovered, picks = set().union(*sets.values()), []
    while uncovered:
        name = min(sets, key=lambda name: (-len(sets[name] & uncovered), name))
        gain = len(sets[name] & uncovered)
        uncovered -= sets[name]
        picks.append((name, gain, len(uncovered)))
    return picks
