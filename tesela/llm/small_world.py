"""A hierarchical navigable small-world graph over one shard of vectors, in NumPy.

Queries walk the graph in large batches.  Layers are nested: each holds the
first sixteenth of the layer below, so a walk starts among few vectors far
apart and ends among all.
"""

from __future__ import annotations

import numpy as np

DEGREE = 12        # links a vector makes when it is added; it takes as many from later ones
LAYER_SHARE = 16
BUILD_BEAM = 32
START_BEAM = 48
AUDITED = 512      # queries with links that are also compared exhaustively
SLACK = 1e-4       # single-precision similarities may be off by this much


def unit(vectors: np.ndarray) -> np.ndarray:
    exact = vectors.astype(np.float64)
    return exact / np.linalg.norm(exact, axis=1, keepdims=True)


class SmallWorld:
    """Built over unit vectors; ``layers[0]`` links all of them, later layers the first few."""

    def __init__(self, vectors: np.ndarray):
        self.exact, self.vectors = vectors, vectors.astype(np.float32)
        sizes = [len(vectors)]
        while sizes[-1] > 512:
            sizes.append(sizes[-1] // LAYER_SHARE)
        self.layers: list[np.ndarray] = []
        for size in reversed(sizes):
            self.layers.insert(0, np.full((size, 2 * DEGREE), -1, np.int32))
            done = 0
            while done < size:
                batch = np.arange(done, min(size, max(256, 2 * done), done + 2048))
                self._add(batch, done)
                done = batch[-1] + 1

    def _add(self, batch: np.ndarray, done: int) -> None:
        links, own = self.layers[0], self.vectors[batch]
        near = own @ own.T
        np.fill_diagonal(near, -np.inf)
        mates = np.argpartition(-near, min(DEGREE, len(batch) - 1), axis=1)[:, :DEGREE]
        ids, likeness = batch[mates], np.take_along_axis(near, mates, 1)
        if done:
            before, found = self.search(own, BUILD_BEAM, self.enter(own, below=done))
            ids, likeness = np.hstack([ids, before]), np.hstack([likeness, found])
        best = np.argsort(-likeness, axis=1)[:, :DEGREE]
        ids, likeness = np.take_along_axis(ids, best, 1), np.take_along_axis(likeness, best, 1)
        ids[~np.isfinite(likeness)] = -1
        links[batch, :ids.shape[1]] = ids
        # The other way: every vector keeps the closest of those that linked to it.
        to, at = ids.ravel(), np.repeat(batch, ids.shape[1])
        to, at = to[to >= 0], at[to >= 0]
        touched = np.unique(to)
        old = links[touched, DEGREE:]
        to = np.concatenate([to, np.repeat(touched, DEGREE)[old.ravel() >= 0]])
        at = np.concatenate([at, old.ravel()[old.ravel() >= 0]])
        score = np.einsum("ij,ij->i", self.vectors[to], self.vectors[at])
        order = np.lexsort((-score, to))
        to, at = to[order], at[order]
        rank = np.arange(len(to)) - np.searchsorted(to, to)
        links[touched, DEGREE:] = -1
        links[to[rank < DEGREE], DEGREE + rank[rank < DEGREE]] = at[rank < DEGREE]

    def enter(self, queries: np.ndarray, below: int | None = None) -> np.ndarray:
        """A close vector for each query, found from the top layer down; ``below`` bounds its number."""
        start = np.zeros((len(queries), 1), np.int64)
        for links in reversed(self.layers[1:]):
            if below is None or len(links) <= below:
                start = self.search(queries, 4, start, links)[0][:, :1]
        return start

    def search(self, queries: np.ndarray, beam: int, start: np.ndarray,
               links: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """The ``beam`` closest vectors that a walk from ``start`` meets, best first, and their similarity."""
        links = self.layers[0] if links is None else links
        step, size = max(1, beam // 8), max(1, 1_000_000 // (beam * 2 * DEGREE // 8 + len(links) // 4))
        found = [self._walk(queries[i:i + size], beam, start[i:i + size], links, step)
                 for i in range(0, len(queries), size)]
        return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])

    def _walk(self, queries: np.ndarray, beam: int, start: np.ndarray, links: np.ndarray,
              step: int) -> tuple[np.ndarray, np.ndarray]:
        n, rows = len(queries), np.arange(len(queries))[:, None]
        seen = np.zeros((n, len(links)), bool)
        seen[rows, start] = True
        ids = np.zeros((n, beam), np.int64)
        likeness = np.full((n, beam), -np.inf, np.float32)
        ids[:, :start.shape[1]] = start
        likeness[:, :start.shape[1]] = np.einsum("ij,ikj->ik", queries, self.vectors[start])
        fresh = np.isfinite(likeness)
        active = np.arange(n)
        while len(active):
            open_ = np.where(fresh[active], likeness[active], -np.inf)
            pick = np.argpartition(-open_, step - 1, axis=1)[:, :step]
            good = np.isfinite(np.take_along_axis(open_, pick, 1))
            fresh[active[:, None], pick] = False
            near = links[np.take_along_axis(ids[active], pick, 1)]
            near = np.where(good[:, :, None], near, -1).reshape(len(active), -1)
            near.sort(axis=1)
            new = near >= 0
            new[:, 1:] &= near[:, 1:] != near[:, :-1]
            i, j = np.nonzero(new)
            i, to = active[i], near[i, j]
            unseen = ~seen[i, to]
            i, to = i[unseen], to[unseen]
            seen[i, to] = True
            score = np.einsum("ij,ij->i", queries[i], self.vectors[to])
            # New vectors beside the old beam, one column for each of a query's.
            column = np.arange(len(i)) - np.searchsorted(i, i)
            width = int(column.max()) + 1 if len(i) else 0
            at = np.searchsorted(active, i)
            more_ids = np.zeros((len(active), beam + width), np.int64)
            more = np.full((len(active), beam + width), -np.inf, np.float32)
            more_fresh = np.zeros((len(active), beam + width), bool)
            more_ids[:, :beam], more[:, :beam], more_fresh[:, :beam] = ids[active], likeness[active], fresh[active]
            more_ids[at, beam + column], more[at, beam + column], more_fresh[at, beam + column] = to, score, True
            if width:
                keep = np.argpartition(-more, beam - 1, axis=1)[:, :beam]
                ids[active], likeness[active], fresh[active] = (
                    np.take_along_axis(x, keep, 1) for x in (more_ids, more, more_fresh))
            active = active[(fresh[active] & np.isfinite(likeness[active])).any(1)]
        order = np.argsort(-likeness, axis=1)
        return np.take_along_axis(ids, order, 1), np.take_along_axis(likeness, order, 1)

    def within(self, exact: np.ndarray, least: float, own: bool) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (query, vector) with a cosine of ``least`` or more in double precision.

        ``own`` says that the queries are the graph's own vectors; they start
        at themselves, and that pair is left out.  Queries drawn at random are
        compared with all vectors until AUDITED of them have links, not counting
        those with so many that their beams are widened anyway.  Where links are
        rare this covers every query.  The others are searched in the graph,
        unless it misses a single link of an audited query.
        """
        queries = exact.astype(np.float32)
        order = np.random.default_rng(0).permutation(len(queries))
        done, telling, true = 0, 0, [np.zeros((2, 0), np.int64)]
        while done < len(order) and telling < AUDITED:
            true.append(self._sure(exact, *self._compare(queries, order[done:done + 512], least), least, own))
            links = np.unique(true[-1][0], return_counts=True)[1]
            telling += int((links < START_BEAM).sum())
            done += 512
        audited, rest = np.hstack(true), order[done:]
        if not len(rest):
            return audited[0], audited[1]
        asked = np.concatenate([np.unique(audited[0]), rest])
        found = self._sure(exact, *self._walked(queries, asked, least, own), least, own)
        name = lambda pairs: pairs[0] * len(self.vectors) + pairs[1]
        if np.isin(name(audited), name(found)).all():
            found = found[:, np.isin(found[0], rest)]
        else:
            found = self._sure(exact, *self._compare(queries, rest, least), least, own)
        return tuple(np.hstack([audited, found]))

    def _walked(self, queries: np.ndarray, todo: np.ndarray, least: float, own: bool) -> tuple[np.ndarray, np.ndarray]:
        """Candidates that the graph gives for the queries ``todo``; a beam full of hits is widened."""
        start = np.arange(len(queries))[:, None] if own else self.enter(queries)
        found_i, found_j, width = [], [], START_BEAM
        while len(todo) and width < len(self.vectors):
            ids, likeness = self.search(queries[todo], width, start[todo])
            full = likeness[:, -1] >= least - SLACK
            i, k = np.nonzero((likeness >= least - SLACK) & ~full[:, None])
            found_i.append(todo[i])
            found_j.append(ids[i, k])
            todo, width = todo[full], width * 4
        i, j = self._compare(queries, todo, least)
        return np.concatenate([*found_i, i]), np.concatenate([*found_j, j])

    def _sure(self, exact: np.ndarray, i: np.ndarray, j: np.ndarray, least: float, own: bool) -> np.ndarray:
        """The candidates that hold in double precision, without a vector's pair with itself."""
        keep = i != j if own else np.ones(len(i), bool)
        i, j = i[keep], j[keep]
        sure = np.zeros(len(i), bool)
        for at in range(0, len(i), 100_000):
            part = slice(at, at + 100_000)
            sure[part] = np.einsum("ij,ij->i", exact[i[part]], self.exact[j[part]]) >= least
        return np.stack([i[sure], j[sure]])

    def _compare(self, queries: np.ndarray, rows: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
        found = [np.zeros((2, 0), np.int64)]
        for at in range(0, len(rows), 512):
            i, j = np.nonzero(queries[rows[at:at + 512]] @ self.vectors.T >= least - SLACK)
            found.append(np.stack([rows[at + i], j]))
        return tuple(np.hstack(found))
