"""Hierarchical navigable small-world graphs over unit vectors, built and searched in batches with numpy."""

from __future__ import annotations

import pickle
from dataclasses import dataclass

import numpy as np

DEGREE = 12
LOWEST_DEGREE = 24
BUILD_BEAM = 48
FIRST = 128
BATCH = 512


def diverse(base: np.ndarray, found: np.ndarray, vectors: np.ndarray, degree: int) -> np.ndarray:
    """Up to ``degree`` neighbours per row, each nearer to the row than to the neighbours kept before it.

    ``found`` has candidate nodes (-1: none). Near copies of one another thus leave
    room for links to other regions, which keeps the graph connected.
    """
    sims = np.where(found >= 0, (vectors[found] @ base[:, :, None])[:, :, 0], -2.0)
    order = np.argsort(-sims, axis=1, kind="stable")
    found, sims = np.take_along_axis(found, order, 1), np.take_along_axis(sims, order, 1)
    near = vectors[found]
    between = near @ near.transpose(0, 2, 1)
    kept = np.zeros(found.shape, dtype=bool)
    for i in range(found.shape[1]):
        covered = (kept & (between[:, i] > sims[:, i, None])).any(axis=1)
        kept[:, i] = (found[:, i] >= 0) & ~covered & (kept.sum(axis=1) < degree)
    # Free places go to the nearest of those left out.
    rank = np.where(kept, 0, np.where(found >= 0, 1, 2))
    order = np.argsort(rank, axis=1, kind="stable")[:, :degree]
    return np.take_along_axis(found, order, 1)


@dataclass
class GraphIndex:
    """``layers[0]`` holds every vector; each higher layer a random part of the one below."""

    vectors: np.ndarray
    layers: list[np.ndarray]
    entry: int
    beam: int = 64

    @staticmethod
    def build(vectors: np.ndarray, seed: int = 5) -> GraphIndex:
        n = len(vectors)
        vectors = np.ascontiguousarray(vectors, dtype=np.float32)
        rng = np.random.default_rng(seed)
        levels = np.minimum(-np.log(rng.random(n)) / np.log(DEGREE), 6).astype(int)
        levels[0] = levels.max(initial=0)  # the first node enters every layer
        layers = [np.full((n, LOWEST_DEGREE if k == 0 else DEGREE), -1, dtype=np.int32) for k in range(levels[0] + 1)]
        index = GraphIndex(vectors, layers, 0)
        done = 0
        while done < n:
            batch = np.arange(done, min(n, done + (FIRST if done < 4 * FIRST else BATCH)))
            for k in range(len(layers)):
                new = batch[levels[batch] >= k]
                if not len(new):
                    break
                own = vectors[new] @ vectors[new].T
                np.fill_diagonal(own, -2)
                top = np.argsort(-own, axis=1)[:, : min(BUILD_BEAM // 2, max(len(new) - 1, 0))]
                found = [new[top]]
                if done:
                    found.append(index.search(vectors[new], BUILD_BEAM, lowest=k)[0])
                index._link(k, new, np.concatenate(found, axis=1))
            done = int(batch[-1]) + 1
        index._reach_all()
        return index

    def _reach_all(self) -> None:
        """Give every vector that no path from the entry leads to a link from its nearest neighbour that has one."""
        layer = self.layers[0]
        while True:
            met = np.zeros(len(layer) + 1, dtype=bool)
            met[[self.entry, -1]] = True
            front = np.array([self.entry])
            while len(front):
                near = np.unique(layer[front])
                front = near[~met[near]]
                met[front] = True
            lost = np.flatnonzero(~met[:-1])
            if not len(lost):
                break
            out = layer[lost]
            linked = np.where(met[out] & (out >= 0), 1, 0)
            first = linked.argmax(axis=1)  # neighbours stand from near to far
            ok = linked[np.arange(len(lost)), first] == 1
            if not ok.any():
                lost, parents = lost[:1], np.array([self.entry])
            else:
                lost, parents = lost[ok], out[np.arange(len(lost)), first][ok]
            order = np.argsort(parents, kind="stable")
            lost, parents = lost[order], parents[order]
            _, start, count = np.unique(parents, return_index=True, return_counts=True)
            place = np.arange(len(lost)) - np.repeat(start, count)
            more = np.full((len(layer), int(count.max())), -1, dtype=layer.dtype)
            more[parents, place] = lost
            layer = np.concatenate([layer, more], axis=1)
        full = np.argsort(layer < 0, axis=1, kind="stable")
        width = max(1, int((layer >= 0).sum(axis=1).max(initial=0)))
        self.layers[0] = np.take_along_axis(layer, full, 1)[:, :width]

    def _link(self, k: int, new: np.ndarray, found: np.ndarray) -> None:
        layer = self.layers[k]
        degree = layer.shape[1]
        chosen = diverse(self.vectors[new], found, self.vectors, degree)
        layer[new, : chosen.shape[1]] = chosen
        source, target = np.repeat(new, chosen.shape[1]), chosen.reshape(-1)
        source, target = source[target >= 0], target[target >= 0]
        order = np.argsort(target, kind="stable")
        source, target = source[order], target[order]
        nodes, first, counts = np.unique(target, return_index=True, return_counts=True)
        for lo in range(0, len(nodes), BATCH):
            part, c = nodes[lo : lo + BATCH], counts[lo : lo + BATCH]
            most = min(int(c.max()), 2 * LOWEST_DEGREE)
            at = np.arange(most)[None, :]
            back = np.where(at < c[:, None], source[np.minimum(first[lo : lo + BATCH, None] + at, len(source) - 1)], -1)
            old = layer[part]
            back[(back[:, :, None] == old[:, None, :]).any(axis=2)] = -1
            kept = diverse(self.vectors[part], np.concatenate([old, back], axis=1), self.vectors, degree)
            layer[part] = kept

    def search(self, queries: np.ndarray, beam: int, lowest: int = 0) -> tuple[np.ndarray, np.ndarray]:
        """Nodes (-1: none) and similarities of the ``beam`` nearest vectors that the search meets."""
        rows = np.arange(len(queries))
        at = np.full(len(queries), self.entry)
        best = queries @ self.vectors[self.entry]
        for k in range(len(self.layers) - 1, lowest, -1):
            while True:
                near = self.layers[k][at]
                sims = np.where(near >= 0, (self.vectors[near] @ queries[:, :, None])[:, :, 0], -2.0)
                top = sims.argmax(axis=1)
                better = sims[rows, top] > best
                if not better.any():
                    break
                at = np.where(better, near[rows, top], at)
                best = np.where(better, sims[rows, top], best)
        layer, step = self.layers[lowest], 4
        nodes = np.full((len(queries), beam), -1, dtype=np.int64)
        sims = np.full((len(queries), beam), -2.0, dtype=np.float32)
        nodes[:, 0], sims[:, 0] = at, best
        waiting = nodes >= 0
        met = np.zeros((len(queries), len(self.vectors) + 1), dtype=bool)
        met[rows, at] = True
        met[:, -1] = True  # stands for no node
        active = rows
        while len(active):
            value = np.where(waiting[active], sims[active], -3.0)
            pick = np.argpartition(-value, min(step, beam - 1), axis=1)[:, :step]
            real = np.take_along_axis(value, pick, 1) > -3
            near = np.where(real[:, :, None], layer[np.take_along_axis(nodes[active], pick, 1)], -1).reshape(len(active), -1)
            still = waiting[active]
            np.put_along_axis(still, pick, False, 1)
            near = np.sort(near, axis=1)
            near[:, 1:][near[:, 1:] == near[:, :-1]] = -1
            fresh = ~met[active[:, None], near]
            met[active[:, None], near] = True
            q, c = np.nonzero(fresh)
            value = np.full(near.shape, -2.0, dtype=np.float32)
            value[q, c] = np.einsum("nd,nd->n", queries[active[q]], self.vectors[near[q, c]])
            all_nodes = np.concatenate([nodes[active], np.where(fresh, near, -1)], axis=1)
            all_sims = np.concatenate([sims[active], value], axis=1)
            all_wait = np.concatenate([still, fresh], axis=1)
            top = np.argpartition(-all_sims, beam - 1, axis=1)[:, :beam]
            nodes[active] = np.take_along_axis(all_nodes, top, 1)
            sims[active] = np.take_along_axis(all_sims, top, 1)
            waiting[active] = left = np.take_along_axis(all_wait, top, 1) & (nodes[active] >= 0)
            active = active[left.any(axis=1)]
        return nodes, sims

    def within(self, queries: np.ndarray, least: float, beam: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (query, node) of similarity ``least`` or more; the beam widens where all it holds is near enough."""
        n, pending = len(self.vectors), np.arange(len(queries))
        beam = min(beam or self.beam, n)
        out: list[tuple[np.ndarray, np.ndarray]] = []
        while len(pending):
            nodes, sims = self.search(queries[pending], beam)
            full = (sims.min(axis=1) >= least) & (beam < n)
            q, c = np.nonzero((sims >= least) & ~full[:, None] & (nodes >= 0))
            out.append((pending[q], nodes[q, c]))
            pending, beam = pending[full], min(2 * beam, n)
        return np.concatenate([x for x, _ in out]), np.concatenate([x for _, x in out])

    def audit(self, least: float, recall: float, sample: int = 256) -> None:
        """Widen the beam until a sample of stored vectors finds its neighbours as an exhaustive search does."""
        rows = np.random.default_rng(11).permutation(len(self.vectors))[:sample]
        want = (self.vectors[rows] @ self.vectors.T >= least).sum()
        while self.beam < len(self.vectors):
            if len(self.within(self.vectors[rows], least)[0]) >= recall * want:
                return
            self.beam *= 2

    def dump(self) -> bytes:
        """The graph without its vectors; of the higher layers, only the nodes that have links there."""
        linked = [np.flatnonzero((layer >= 0).any(axis=1)) for layer in self.layers[1:]]
        higher = [(nodes, layer[nodes]) for nodes, layer in zip(linked, self.layers[1:], strict=True)]
        return pickle.dumps((self.layers[0], higher, self.entry, self.beam), protocol=5)

    @staticmethod
    def load(data: bytes, vectors: np.ndarray) -> GraphIndex:
        """The graph that was built over ``vectors``."""
        lowest, higher, entry, beam = pickle.loads(data)
        layers = [lowest]
        for nodes, links in higher:
            layers.append(np.full((len(lowest), links.shape[1]), -1, dtype=lowest.dtype))
            layers[-1][nodes] = links
        return GraphIndex(np.ascontiguousarray(vectors, dtype=np.float32), layers, entry, beam)
