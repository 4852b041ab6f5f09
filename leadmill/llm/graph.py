"""A hierarchical navigable small-world graph over the vectors of one shard, in flat numpy arrays.

Nodes are ordered by their level, so the nodes of a level are a prefix of all nodes and its
links are one array of node numbers (-1 where there is none). Nodes are added in batches,
and a batch is searched for all at once.
"""

from __future__ import annotations

import numpy as np

LINKS = 24
BEAM = 96
# Searches run side by side for so many vectors.
TOGETHER = 256
# Best open nodes whose neighbours a search looks at in one step.
STEP = 4


def levelled(vectors: np.ndarray) -> np.ndarray:
    """Vectors of equal length whose closeness is the inner product with the originals.

    One more component fills every vector up to the longest one.
    """
    squares = (vectors.astype(np.float64) ** 2).sum(axis=1)
    return np.hstack([vectors, np.sqrt(np.maximum(0, squares.max(initial=0) - squares))[:, None]]).astype(np.float32)


def prefix_sizes(n: int) -> list[int]:
    """Number of nodes on each level, the base first; each has one of ``LINKS`` of the one below."""
    sizes = [n]
    while sizes[-1] > 4 * LINKS:
        sizes.append(sizes[-1] // LINKS)
    return sizes


def _search(points: np.ndarray, links: np.ndarray, queries: np.ndarray, entries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
    """Nodes and closeness of the best ``beam`` nodes found for each query, the closest first; -1 fills up."""
    n, rows = len(links), np.arange(len(queries))[:, None]
    seen = np.zeros((len(queries), n + 1), dtype=bool)
    seen[:, -1] = True  # where -1 points to
    nodes = np.full((len(queries), beam), -1)
    close = np.full((len(queries), beam), -np.inf, dtype=np.float32)
    opened = np.ones((len(queries), beam), dtype=bool)
    start = entries[:, :beam]
    seen[rows, start] = True
    nodes[:, :start.shape[1]] = start
    close[:, :start.shape[1]] = np.where(start < 0, -np.inf, np.einsum("qd,qkd->qk", queries, points[start]))
    opened[:, :start.shape[1]] = start < 0
    while True:
        order = np.argsort(np.where(opened, np.inf, -close), axis=1, kind="stable")[:, :STEP]
        fresh = np.where(opened[rows, order], -1, nodes[rows, order])
        if (fresh < 0).all():
            best = np.argsort(-close, axis=1, kind="stable")
            return nodes[rows, best], close[rows, best]
        opened[rows, order] = True
        around = np.where(fresh[:, :, None] < 0, -1, links[fresh]).reshape(len(queries), -1)
        around = np.sort(np.where(seen[rows, around], -1, around), axis=1)
        around[:, 1:][around[:, 1:] == around[:, :-1]] = -1
        seen[rows, around] = True
        score = np.where(around < 0, -np.inf, np.einsum("qd,qkd->qk", queries, points[around]))
        close, nodes = np.hstack([close, score.astype(np.float32)]), np.hstack([nodes, around])
        opened = np.hstack([opened, around < 0])
        keep = np.argpartition(-close, beam - 1, axis=1)[:, :beam]
        close, nodes, opened = close[rows, keep], nodes[rows, keep], opened[rows, keep]


def _spread(points: np.ndarray, owners: np.ndarray, found: np.ndarray) -> np.ndarray:
    """Up to ``LINKS`` neighbours for each owner: close ones that aren't closer to one already taken."""
    close = np.where(found < 0, -np.inf, np.einsum("qd,qkd->qk", points[owners], points[found]))
    order = np.argsort(-close, axis=1, kind="stable")
    rows = np.arange(len(owners))[:, None]
    found, close = found[rows, order], close[rows, order]
    between = np.matmul(points[found], points[found].transpose(0, 2, 1))
    taken = np.zeros(found.shape, dtype=bool)
    for k in range(found.shape[1]):
        nearest = np.where(taken, between[:, k], -np.inf).max(axis=1)
        taken[:, k] = (found[:, k] >= 0) & (nearest < close[:, k]) & (taken.sum(axis=1) < LINKS)
    # What is left fills up the free places, again the closest first.
    rank = np.where(found < 0, 2, 1 - taken.astype(int))
    chosen = np.argsort(rank, axis=1, kind="stable")[:, :LINKS]
    out = found[rows, chosen]
    return np.pad(out, ((0, 0), (0, LINKS - out.shape[1])), constant_values=-1)


def _add_back(points: np.ndarray, links: np.ndarray, low: int, high: int) -> None:
    """Link the neighbours of nodes ``low`` to ``high`` back to them, as far as they are close enough."""
    source = np.repeat(np.arange(low, high), LINKS)
    target = links[low:high].ravel()
    source, target = source[target >= 0], target[target >= 0]
    close = np.einsum("kd,kd->k", points[source], points[target])
    order = np.lexsort((-close, target))
    source, target = source[order], target[order]
    owners, first = np.unique(target, return_index=True)
    place = np.arange(len(target)) - np.repeat(first, np.diff(np.append(first, len(target))))
    fits = place < LINKS
    more = np.full((len(owners), LINKS), -1)
    more[np.searchsorted(owners, target[fits]), place[fits]] = source[fits]
    for i in range(0, len(owners), TOGETHER):
        own = owners[i:i + TOGETHER]
        both = np.sort(np.hstack([links[own], more[i:i + TOGETHER]]), axis=1)
        both[:, 1:][both[:, 1:] == both[:, :-1]] = -1
        links[own] = _spread(points, own, both)


def build(points: np.ndarray) -> list[np.ndarray]:
    """Links of each level, the base first, over vectors that ``levelled`` made."""
    sizes, levels = prefix_sizes(len(points)), []
    for size in reversed(sizes):
        links = np.full((size, LINKS), -1)
        done = min(size, 4 * LINKS)
        near = np.argsort(-(points[:done] @ points[:done].T), axis=1, kind="stable")
        near = np.where(near == np.arange(done)[:, None], -1, near)
        links[:done] = _spread(points, np.arange(done), near)
        while done < size:
            to = min(size, done + max(LINKS, done // 8))
            for low in range(done, to, TOGETHER):
                new = np.arange(low, min(to, low + TOGETHER))
                found, _ = _search(points, links[:done], points[new], _enter(points, levels, points[new], done), BEAM // 2)
                # Nodes of one batch see each other too.
                mates = np.argsort(-(points[new] @ points[done:to].T), axis=1, kind="stable")[:, :LINKS + 1] + done
                links[new] = _spread(points, new, np.hstack([found, np.where(mates == new[:, None], -1, mates)]))
            _add_back(points, links, done, to)
            done = to
        levels.insert(0, links)
    return levels


def _enter(points: np.ndarray, upper: list[np.ndarray], queries: np.ndarray, most: int) -> np.ndarray:
    """Where to enter a level: the best nodes of the levels above, from the top down."""
    entries = np.zeros((len(queries), 1), dtype=np.int64)
    for links in reversed(upper):
        entries = _search(points, links, queries, entries, 8)[0][:, :4]
    return np.where(entries < most, entries, -1)


def nearest(points: np.ndarray, levels: list[np.ndarray], queries: np.ndarray, beam: int = BEAM) -> np.ndarray:
    """Node numbers of about the closest ``beam`` points to each query, -1 where there are fewer."""
    queries = np.hstack([queries, np.zeros((len(queries), 1))]).astype(np.float32)
    found = [_search(points, levels[0], part, _enter(points, levels[1:], part, len(points)), beam)[0]
             for part in np.split(queries, range(TOGETHER, len(queries), TOGETHER))]
    return np.concatenate(found)
