"""Sample lattice paths without replacement using A* search with Gumbel perturbation.

Adding Gumbel noise to the log probability of every path and taking the top k samples them without replacement.
The noise is drawn top-down: a prefix's priority is the maximum perturbed value among its completions, which is an
exact heuristic (Maddison, Tarlow and Minka, 2014; Kool, van Hoof and Welling, 2019). Each iteration pops a prefix,
follows its best completion (an ordinary random walk) and pushes the edges not taken onto the agenda, with noise
truncated at the popped priority. The search is vectorised across all texts in a block.
"""

from typing import NamedTuple

import numpy as np

from pricelever.llm.arrays import (
    GOLDEN_RATIO_64,
    mix64,
    sizes_to_offsets,
    owners,
    concat_ranges,
    run_offsets,
)
from pricelever.llm.lattice import Lattice

# Log probabilities are summed in fixed point so that a text's result does not depend on other texts in the block.
TICKS_PER_NAT = 2.0**32
# Gumbel noise generated from 52 random bits lies between -3.7 and 36.8.
NOISE_SPAN = 41.0
NO_EDGE = -1

# A prefix follows an earlier `sample` of its `text` up to `position`, then branches off along `edge`.
PREFIX_DTYPE = np.dtype(
    [
        ("text", "i8"),
        ("sample", "i8"),
        ("position", "i8"),
        ("edge", "i8"),
        ("priority", "f8"),
    ]
)


class Sample(NamedTuple):
    """One sampled segmentation per text. `texts` omits those whose segmentations are exhausted."""

    texts: np.ndarray
    pieces: np.ndarray
    piece_offsets: np.ndarray
    log_probability: np.ndarray
    priority: np.ndarray


def _uniform_noise(counters: np.ndarray) -> np.ndarray:
    return (
        (mix64(counters.view(np.uint64) * GOLDEN_RATIO_64) >> 12).view(np.int64) + 0.5
    ) * 2.0**-52


def _gumbel_noise(counters: np.ndarray) -> np.ndarray:
    return -np.log(-np.log(_uniform_noise(counters)))


def derive_seeds(seeds: np.ndarray, stream_id: np.ndarray | int) -> np.ndarray:
    """Derive child seeds that are independent of `seeds` and of those for any other `stream_id`."""
    return mix64((seeds + stream_id).view(np.uint64) + GOLDEN_RATIO_64).view(np.int64)


class GumbelSearch:
    """Search state for a block of texts. `offsets` holds their byte offsets, and `seeds` one 64-bit seed per text.

    To resume a search from a prefix, pass the prefix's best priority minus its log probability as `priority`.
    """

    def __init__(
        self,
        lattice: Lattice,
        offsets: np.ndarray,
        seeds: np.ndarray,
        samples: int,
        priority: float | None = None,
    ):
        self.lattice = lattice
        self.offsets = offsets
        self.seeds = seeds
        self.samples = samples
        self.unit_texts = owners(np.searchsorted(lattice.unit_starts, offsets))
        self.ticks = np.rint(lattice.log_chance * TICKS_PER_NAT).astype(np.int64)
        self.has_rivals = (np.diff(lattice.edge_offsets) > 1).take(lattice.source)
        self.chance = np.exp(lattice.log_chance)
        # Each node's last edge absorbs any probability mass lost to rounding.
        self.chance[lattice.edge_offsets[lattice.n_ends + 1 :] - 1] = np.inf
        # The outgoing edge at each byte position, per sample.
        self.paths = np.full((samples, offsets[-1]), NO_EDGE, np.int32)
        self.agenda = np.zeros(len(seeds), PREFIX_DTYPE)
        self.agenda["text"] = np.arange(len(seeds))
        self.agenda["priority"] = (
            _gumbel_noise(derive_seeds(seeds, -1)) if priority is None else priority
        )

    def run(self) -> tuple[list[Sample], np.ndarray]:
        """Return the samples in draw order and each text's highest remaining priority (-inf if none remains)."""
        results = []
        for sample_idx in range(self.samples):
            popped = self._pop()
            prefix_ends = self._complete(popped, sample_idx)
            steps = np.flatnonzero(self.paths[sample_idx] != NO_EDGE)
            edges = self.paths[sample_idx].take(steps).astype(np.int64)
            cum_ticks = sizes_to_offsets(self.ticks.take(edges))
            bounds = np.append(
                np.searchsorted(steps, self.offsets[popped["text"]]), len(steps)
            )
            log_probability = np.diff(cum_ticks[bounds]) / TICKS_PER_NAT
            pieces = self.lattice.piece.take(edges)
            results.append(
                Sample(
                    popped["text"].copy(),
                    pieces,
                    bounds,
                    log_probability,
                    popped["priority"],
                )
            )

            is_fork = self.has_rivals.take(edges)
            is_fork[
                concat_ranges(
                    bounds[:-1], np.searchsorted(steps, prefix_ends) - bounds[:-1]
                )
            ] = False
            forks, path_idx = self._within_reach(
                np.flatnonzero(is_fork), edges, bounds, cum_ticks
            )
            prefix_log_prob = (
                cum_ticks[forks] - cum_ticks[bounds[path_idx]]
            ) / TICKS_PER_NAT
            candidates = self._rivals(
                popped["text"][path_idx],
                sample_idx,
                steps[forks],
                edges[forks],
                prefix_log_prob,
            )
            max_priority = popped["priority"][
                np.searchsorted(popped["text"], candidates["text"])
            ]
            candidates["priority"] = -np.logaddexp(
                -max_priority, -candidates["priority"]
            )
            self.agenda = np.concatenate([self.agenda, candidates])

        threshold = np.full(len(self.seeds), -np.inf)
        next_best = self._pop()
        threshold[next_best["text"]] = next_best["priority"]
        return results, threshold

    def _pop(self) -> np.ndarray:
        """Pop each text's highest-priority prefix and prune prefixes ranked too low to ever be popped."""
        order = np.lexsort((-self.agenda["priority"], self.agenda["text"]))
        rank = concat_ranges(0, np.diff(run_offsets(self.agenda["text"][order])))
        best = self.agenda[order[rank == 0]]
        self.agenda = self.agenda[order[(rank > 0) & (rank <= self.samples)]]
        return best

    def _complete(self, popped: np.ndarray, sample_idx: int) -> np.ndarray:
        """Store the popped prefixes and their best completions as sample `sample_idx`; return prefix end offsets."""
        lattice = self.lattice
        path = self.paths[sample_idx]
        texts = popped["text"]
        streams = derive_seeds(self.seeds, 2 * sample_idx) - self.offsets[:-1]
        prefix_ends = self.offsets[texts]
        if sample_idx:
            sizes = popped["position"] - prefix_ends
            shared_positions = concat_ranges(prefix_ends, sizes)
            path[shared_positions] = self.paths[
                np.repeat(popped["sample"], sizes), shared_positions
            ]
            path[popped["position"]] = popped["edge"]
            prefix_ends = popped["position"] + lattice.length[popped["edge"]]
            self._walk(
                path, lattice.target[popped["edge"]], prefix_ends, streams[texts]
            )
        suffix_starts = self.offsets[1:].copy()
        suffix_starts[texts] = prefix_ends
        units = np.flatnonzero(
            lattice.unit_starts >= suffix_starts.take(self.unit_texts)
        )
        self._walk(
            path,
            lattice.unit_nodes[units],
            lattice.unit_starts[units],
            streams[self.unit_texts[units]],
        )
        return prefix_ends

    def _walk(
        self,
        path: np.ndarray,
        nodes: np.ndarray,
        positions: np.ndarray,
        streams: np.ndarray,
    ) -> None:
        """Run a random walk from each of `nodes` to the end of its unit, recording the edges in `path`."""
        lattice = self.lattice
        while len(active := np.flatnonzero(nodes >= lattice.n_ends)):
            positions = positions.take(active)
            streams = streams.take(active)
            edges = lattice.edge_offsets.take(nodes.take(active))
            residual = _uniform_noise(streams + positions) - self.chance.take(edges)
            pending = np.arange(len(edges))
            while len(to_advance := np.flatnonzero(residual >= 0)):
                pending = pending.take(to_advance)
                edges[pending] = next_edges = edges.take(pending) + 1
                residual = residual.take(to_advance) - self.chance.take(next_edges)
            path[positions] = edges
            nodes = lattice.target.take(edges)
            positions = positions + lattice.length.take(edges)

    def _within_reach(
        self,
        forks: np.ndarray,
        edges: np.ndarray,
        bounds: np.ndarray,
        cum_ticks: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Prune forks that cannot outscore the first `samples` forks of their path under any noise value.

        Returns the remaining forks and their path indices.
        """
        fork_offsets = np.searchsorted(forks, bounds)
        starts, ends = (
            side[np.diff(fork_offsets) > 0]
            for side in (fork_offsets[:-1], fork_offsets[1:])
        )
        first_forks = forks[
            np.minimum(starts[:, None] + np.arange(self.samples), ends[:, None] - 1)
        ]
        first_edges = self.lattice.edge_offsets[self.lattice.source[edges[first_forks]]]
        cutoff = (
            cum_ticks[first_forks]
            + self.ticks[first_edges + (first_edges == edges[first_forks])]
        ).min(axis=1)
        keep = np.flatnonzero(
            cum_ticks.take(forks)
            >= np.repeat(cutoff - int(NOISE_SPAN * TICKS_PER_NAT), ends - starts)
        )
        return forks[keep], owners(np.searchsorted(keep, fork_offsets))

    def _rivals(
        self,
        texts: np.ndarray,
        sample_idx: int,
        positions: np.ndarray,
        path_edges: np.ndarray,
        log_prefix: np.ndarray,
    ) -> np.ndarray:
        """Return the best prefixes that branch off sample `sample_idx` at `path_edges`, with untruncated noise."""
        lattice = self.lattice
        first_edges = lattice.edge_offsets[lattice.source[path_edges]]
        counts = lattice.edge_offsets[lattice.source[path_edges] + 1] - first_edges - 1
        fork = np.repeat(np.arange(len(path_edges)), counts)
        edges = concat_ranges(first_edges, counts)
        edges += edges >= path_edges[fork]
        streams = derive_seeds(
            derive_seeds(self.seeds, 2 * sample_idx + 1)[texts],
            positions - self.offsets[texts],
        )
        scores = (
            log_prefix[fork]
            + lattice.log_chance[edges]
            + _gumbel_noise(streams[fork] + lattice.piece[edges])
        )

        text_offsets = run_offsets(texts[fork])
        head_idx = text_offsets[:-1, None] + np.arange(8 * self.samples)
        head_scores = np.where(
            head_idx < text_offsets[1:, None],
            scores.take(head_idx, mode="clip"),
            -np.inf,
        )
        keep = np.flatnonzero(
            scores
            >= np.repeat(np.sort(head_scores)[:, -self.samples], np.diff(text_offsets))
        )
        columns = [
            texts[fork[keep]],
            np.full(len(keep), sample_idx),
            positions[fork[keep]],
            edges[keep],
            scores[keep],
        ]
        return np.rec.fromarrays(columns, PREFIX_DTYPE)


def log_inclusion(log_probability: np.ndarray, threshold: np.ndarray) -> np.ndarray:
    """Return the log probability that a path's perturbed value exceeds `threshold`."""
    margin = log_probability - threshold
    return np.where(
        margin < -30, margin, np.log(-np.expm1(-np.exp(np.clip(margin, -30, 30))))
    )
