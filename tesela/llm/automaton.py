"""Byte-context models compiled into an automaton that scores text in one pass.

A model predicts each byte of a text from the bytes before it.  Every context
that occurs often enough is a state; an arc leads to the state of the longest
known context after the next byte and carries the logarithm of its
probability.  A byte never seen in a context is reached over the failure arc
to the next shorter one, whose weight is the context's escape probability.
Failure arcs are resolved when the automaton is built, so that reading a text
takes one table look-up for each byte.

The state after a byte depends on the last ``order - 1`` bytes only.  A long
array of texts can therefore be cut into lanes that NumPy advances together.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

END = 0  # closes every text and fills the context before its first byte


def joined(texts: list[bytes], order: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Texts in one array, each followed by ``order`` END bytes; their starts and lengths."""
    pad = bytes(order)
    flat = np.frombuffer(pad + b"".join(t.replace(b"\0", b"\1") + pad for t in texts), np.uint8)
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    starts = order + np.concatenate([[0], np.cumsum(sizes + order)[:-1]]) if texts else sizes
    return flat, starts.astype(np.int64), sizes


def count_grams(texts: list[bytes], order: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct windows of ``order`` bytes (at most 7) and how often each occurs.

    A window ends at every byte of a text and at its END.  The predicted byte
    is the lowest byte of the key, the one before it the next, and so on.
    """
    flat, starts, sizes = joined(texts, order)
    keys = flat[order - 1:].astype(np.int64)
    for back in range(1, order):
        keys |= flat[order - 1 - back:len(flat) - back].astype(np.int64) << (8 * back)
    # The END bytes after the first one only fill the context of the next text.
    scored = np.zeros(len(flat) + 1, np.int8)
    np.add.at(scored, starts, 1)
    np.add.at(scored, starts + sizes + 1, -1)
    return np.unique(keys[np.cumsum(scored[:-1], dtype=np.int8)[order - 1:] > 0], return_counts=True)


@dataclass(frozen=True)
class Automaton:
    order: int
    symbols: np.ndarray  # uint8[256]: column of each byte
    width: int
    arcs: np.ndarray     # int32[states with own arcs * width]: the next state
    rows: np.ndarray     # int32[states]: offset of a state's first arc
    weights: np.ndarray  # float32[states * width, models]: natural logarithms

    def score(self, texts: list[bytes]) -> np.ndarray:
        """Log-probability of each text with its END under each model, as float64[texts, models]."""
        total = np.zeros((len(texts), self.weights.shape[1]))
        first, size = 0, 0
        for i, text in enumerate(texts):
            size += len(text)
            if size > 4_000_000 or i == len(texts) - 1:
                total[first:i + 1] = self._score(texts[first:i + 1])
                first, size = i + 1, 0
        return total

    def _score(self, texts: list[bytes]) -> np.ndarray:
        flat, starts, sizes = joined(texts, self.order)
        lanes = max(1, min(8192, len(flat) // 256))
        steps = -(-len(flat) // lanes)
        grid = np.zeros(lanes * steps, np.uint8)
        grid[:len(flat)] = flat
        grid = np.ascontiguousarray(self.symbols[grid].reshape(lanes, steps).T)
        # Each lane starts in the state that the end of the lane before it leads to.
        state = np.zeros(lanes, np.int32)
        for row in grid[-self.order:]:
            state = self.arcs[self.rows[state] + np.roll(row, 1)]
        state[0] = self._fresh()
        taken, at = np.empty((steps, lanes), np.int32), np.empty(lanes, np.int32)
        for row, out in zip(grid, taken):
            np.multiply(state, self.width, out=out)
            np.add(out, row, out=out)
            self.rows.take(state, out=at, mode="clip")
            np.add(at, row, out=at)
            self.arcs.take(at, out=state, mode="clip")
        size = len(flat)
        del flat, grid, row, out  # the arrays below are large
        taken = taken.T.reshape(-1)[:size]
        bounds = np.stack([starts, starts + sizes + 1], 1).reshape(-1)
        return np.stack([np.add.reduceat(self.weights[:, m].take(taken), bounds, dtype=np.float64)[::2]
                         for m in range(self.weights.shape[1])], 1)

    def _fresh(self) -> int:
        state = 0
        for _ in range(self.order):
            state = int(self.arcs[self.rows[state] + int(self.symbols[END])])
        return state


def by_length(keys: np.ndarray, counts: np.ndarray, order: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Counts [windows, models] summed over the last 1, 2, ... ``order`` bytes of the windows."""
    tables = []
    for length in range(order):
        grams, where = np.unique(keys & ((1 << 8 * (length + 1)) - 1), return_inverse=True)
        tables.append((grams, np.stack([np.bincount(where, n, len(grams)) for n in counts.T], 1)))
    return tables


def compile_models(tables: list[tuple[np.ndarray, np.ndarray]], least: float, interpolate: bool) -> Automaton:
    """Compile counted byte sequences into one automaton for several models.

    ``tables[k]`` holds the sorted keys of sequences of k + 1 bytes and their
    counts [sequences, models].  A context becomes a state if it occurs
    ``least`` times or more in all models together.  With ``interpolate`` a
    seen byte also gets its share of the shorter context's prediction
    (Witten-Bell smoothing, probabilities sum to one); without, a seen byte is
    coded in its context and any other after an escape (prediction by partial
    matching, escape method C without exclusion).
    """
    models = tables[0][1].shape[1]
    if not len(tables[0][0]):  # nothing was counted, so all bytes are alike
        tables = [(np.array([END]), np.zeros((1, models))), *tables[1:]]
    seen = np.unique(np.append(tables[0][0], END))
    unseen = 256 - len(seen)
    symbols = np.full(256, min(len(seen), 255), np.uint8)  # one column stands for every byte never seen
    symbols[seen] = np.arange(len(seen))
    width = len(seen) + (unseen > 0)
    # First the states, so that arcs and weights are made once, in their final size.
    order, known, levels, size = len(tables), np.zeros(1, np.int64), [], 0
    for length, (grams, n) in enumerate(tables):
        contexts, of = np.unique(grams >> 8, return_inverse=True)
        total = np.stack([np.bincount(of, n[:, m], len(contexts)) for m in range(models)], 1)
        kinds = np.stack([np.bincount(of, n[:, m] > 0, len(contexts)) for m in range(models)], 1)
        # The context without its oldest byte, and without its newest: states of the length before.
        suffix, before = contexts & ((1 << 8 * max(length - 1, 0)) - 1), contexts >> 8
        spot, parent = (np.minimum(np.searchsorted(known, x), len(known) - 1) for x in (suffix, before))
        kept = (total.sum(1) >= least) & (known[spot] == suffix) & (known[parent] == before) | (length == 0)
        if not kept.any():
            break
        known, own = contexts[kept], kept[of]
        at = (np.cumsum(kept, dtype=np.int32) - 1)[of[own]], symbols[grams[own] & 255]
        levels.append((at, n[own], total[kept], kinds[kept], spot[kept], parent[kept], symbols[known & 255]))
        size += len(known)
    del tables, grams, n, contexts, of, total, kinds, suffix, before, spot, parent, kept, own, at
    # No state is longer than the last ones, so their arcs are those of their suffixes.
    inner = size - len(known) if len(levels) > 1 else size
    arcs, rows = np.zeros((inner, width), np.int32), np.arange(size, dtype=np.int32)
    weights = np.empty((size, width, models), np.float32)
    lower = np.full((1, width, models), 1 / 256, np.float32)  # below the empty context all bytes are alike
    shorter = base = 0  # the first of the states one byte shorter, and of these
    for at, n, total, kinds, suffix, parent, newest in levels:
        seen_by = np.maximum(total + kinds, 1)
        escape = np.where(total > 0, kinds / seen_by, 1.0)
        table = weights[base:base + len(suffix)]
        np.take(lower, suffix, axis=0, out=table, mode="clip")
        table *= escape[:, None, :].astype(np.float32)
        share = (n / seen_by[at[0]]).astype(np.float32)
        table[at] = table[at] + share if interpolate else np.where(n > 0, share, table[at])
        if base:
            # The arc of the shorter context now leads here instead of to this state's suffix.
            arcs[shorter + parent, newest] = base + np.arange(len(table))
            if base < inner:
                np.take(arcs[shorter:base], suffix, axis=0, out=arcs[base:base + len(table)], mode="clip")
            else:
                rows[base:] = shorter + suffix
        shorter, base, lower = base, base + len(table), table
    np.log(weights, out=weights)
    return Automaton(order, symbols, width, arcs.reshape(-1), rows * np.int32(width), weights.reshape(-1, models))
