"""What makes two lines near copies, and the SimHashes by which they find each other inside tasks.

In a short SimHash every n-gram votes on every bit, so a few edits flip bits in all of its blocks. A line's SimHash is
therefore long and sparse. Its n-grams are ranked by their hashes, and every three neighbours in that ranking vote on
the 64 bits of one block. An edit then spoils only the blocks in which its own n-grams vote, or would come to vote.
"""

import itertools
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from pricelever.llm.arrays import (
    GOLDEN_RATIO_64,
    to_binary_array,
    blocks,
    flatten_bytes,
    group_sums,
    to_list_array,
    mix64,
    sizes_to_offsets,
    owners,
    concat_ranges,
    run_offsets,
    stable_argsort,
    to_struct_array,
)
from pricelever.llm.buckets import find_pairs_within_groups
from pricelever.llm.collisions import LARGE_BUCKET_SIZE
from pricelever.llm.components import build_spanning_forest
from pricelever.llm.edit_distance import are_similar
from pricelever.llm.words import decode_code_points, normalize

# From each of these line lengths on, n-grams have this many characters. An edit would leave a short line few long
# n-grams, and unrelated long lines share most of their short ones.
NGRAM_ORDER_BY_LENGTH = {
    0: 2,
    12: 3,
    24: 4,
    56: 5,
    160: 6,
    512: 7,
    4_096: 10,
    32_768: 16,
}
SHORT_NGRAM_ORDER = 3
# The 64-bit words of a short SimHash of a line's five-grams, which screens the lines that meet.
SKETCH = ("bits_0", "bits_1", "bits_2", "bits_3")
SKETCH_ORDER = 5
LINE_FEATURES_TYPE = (
    f"line STRING, size INT, {', '.join(f'{word} BIGINT' for word in SKETCH)}"
)
# A block's `spot` says in which of so many parts of the line its first voter starts, and its `scale` how long the line
# is, in so many steps per doubling and modulo 256. Its `tag` is not negative, and the same for equal lines.
SPOTS, SCALE_STEPS = 128, 32
KEY_FIELDS = np.dtype(
    [
        ("tag", "i1"),
        ("spot", "i1"),
        ("scale", "i1"),
        ("doc_id", "i8"),
        ("line_no", "i4"),
    ]
)
# A meeting is a bucket times `SPOTS`, plus the line's spot there.
COLLISION_SCHEMA = "doc_id BIGINT, copies ARRAY<INT>, suspects ARRAY<STRUCT<line_no: INT, meetings: ARRAY<BIGINT>>>"
FILTER_COLUMNS = ("size", "spot", *SKETCH)
MAX_CACHED_LINES = 200_000
# So many n-grams are ranked for each block that is wanted, since few neighbours in rank span this share of their line.
VOTERS_PER_BLOCK, SPAN_SHARE = 3, 0.6
PAIRS_PER_TILE = 1024
SIGNING_BYTES, VOTING_BYTES = 2**22, 2**18
_HASH_MULTIPLIER = int(GOLDEN_RATIO_64 >> 32)


@dataclass(frozen=True)
class LineMatching:
    """Two normalised lines match if their edit similarity is at least `min_similarity`.

    It is computed for lines that share one of the about `blocks` blocks of their SimHashes, and whose sketches differ
    in at most `max_sketch_gap` times as many bits as those of unrelated lines. By the pigeonhole principle, SimHashes
    within a radius of one bit less than their number of blocks always share one. Edits scattered all over a line can
    spoil every block; the package's README has the measured recall. More `blocks` raise it, in proportion to the cost.
    A `quorum` of 4 voters per block lowers it, but keeps buckets small on a corpus of billions of lines.

    `exact` misses no match. It verifies all lines of comparable length, so its cost is quadratic.
    """

    min_similarity: float = 0.8
    blocks: int = 32
    quorum: int = 3
    max_sketch_gap: float = 0.75
    exact: bool = False

    def __post_init__(self) -> None:
        if not (0 < self.min_similarity <= 1 and min(self.blocks, self.quorum) > 1):
            raise ValueError(
                "min_similarity must be above 0 and at most 1, and blocks and quorum at least 2."
            )

    def keys(self, docs: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each `key` of the lines that have a word, with its `KEY_FIELDS`, for documents in the order of their ids.

        Every line has one key for its whole text. Its tag is negative, and its tag, spot and scale go on with the
        line's digest. The keys of its blocks are left out if the task has lately seen an earlier, equal line.
        """
        seen: set[bytes] = set()
        for part in (
            batch[rows]
            for batch in docs
            for rows in blocks(batch["text"], SIGNING_BYTES)
        ):
            split = pc.split_pattern(part["text"].cast(pa.string()), "\n")
            points, offsets = normalize(split.flatten(), np.strings.isalnum)
            filled = np.flatnonzero(np.diff(offsets) > 1)
            counts = split.value_lengths().to_numpy()
            doc_ids = np.repeat(part["doc_id"].to_numpy(), counts)[filled]
            line_nos = concat_ranges(0, counts)[filled]
            bounds = zip(
                offsets[filled].tolist(), offsets[filled + 1].tolist(), strict=True
            )
            characters, fresh = memoryview(points), []
            digests = [
                xxhash.xxh3_128_digest(characters[start:end]) for start, end in bounds
            ]
            for row, digest in enumerate(digests):
                if digest not in seen:
                    seen.add(digest)
                    fresh.append(row)
            if len(seen) > MAX_CACHED_LINES:
                seen.clear()

            digests = np.frombuffer(b"".join(digests), np.uint64).reshape(-1, 2)
            fresh = np.array(fresh, np.int64)
            lines = to_binary_array(points.astype(np.uint8), offsets).take(
                filled[fresh]
            )
            rows, keys, spots = self._blocks(lines)
            scales = (
                (SCALE_STEPS * np.log2(pc.binary_length(lines).to_numpy()))
                .astype(np.int64)
                .take(rows)
            )
            rows, more = fresh.take(rows), digests.view(np.int8)[:, 8:].T
            tags = np.maximum(
                (digests[:, 0].take(rows) ^ keys) * GOLDEN_RATIO_64 >> 57, 1
            ) * (not self.exact)
            yield _build_key_batch(
                keys, tags, spots, scales, doc_ids.take(rows), line_nos.take(rows)
            )
            yield _build_key_batch(
                digests[:, 0], more[0] | -128, more[1], more[2], doc_ids, line_nos
            )

    def _blocks(self, lines: pa.Array) -> tuple[np.ndarray, ...]:
        """The line, key and spot of each block of lines that are given as one byte per character.

        A line is hashed for its own order of n-grams and for that of every longer line that it could match.
        """
        sizes = pc.binary_length(lines).to_numpy() - 2
        every = np.arange(len(lines))
        if self.exact:
            band = np.log(sizes) // np.log(1.01 / self.min_similarity)
            keys = mix64(np.append(band, band + 1).astype(np.uint64) + GOLDEN_RATIO_64)
            return np.tile(every, 2), keys, np.zeros(len(keys))
        found = [(every[:0], np.empty(0, np.uint64), every[:0])]
        for low, high in itertools.pairwise([*NGRAM_ORDER_BY_LENGTH, np.inf]):
            fitting = every[(sizes >= int(low * self.min_similarity)) & (sizes < high)]
            costs = np.maximum(sizes[fitting], VOTERS_PER_BLOCK * self.blocks)
            for start, end in itertools.pairwise(
                run_offsets(np.cumsum(costs) // VOTING_BYTES).tolist()
            ):
                rows, keys, spots = self._vote(
                    lines.take(fitting[start:end]), NGRAM_ORDER_BY_LENGTH[low]
                )
                found.append((fitting.take(start + rows), keys, spots))
        return tuple(map(np.concatenate, zip(*found, strict=True)))

    def _ranked_voters(
        self, lines: pa.Array, order: int, count_repeats: bool
    ) -> tuple[np.ndarray, np.ndarray]:
        """The distinct n-grams with the smallest hashes, ranked within each line, as (line << 32 | hash) and start.

        A line with too few n-grams is ranked several times, by different hashes.
        """
        share = VOTERS_PER_BLOCK * self.blocks / pc.binary_length(lines).to_numpy()
        turns = np.ceil(share).astype(np.int64)
        line = owners(sizes_to_offsets(turns))
        turn = concat_ranges(0, turns)
        data, offsets = flatten_bytes(lines.take(line) if turn.any() else lines)
        sizes = np.diff(offsets)
        salts = mix64(turn.view(np.uint64) * GOLDEN_RATIO_64 + order).astype(np.uint32)
        hashes = _hash_ngrams(
            data, order, np.repeat(salts, sizes) if turn.any() else salts[0]
        )
        if count_repeats:
            hashes = _mix32(
                _mix32(hashes + _cumulative_count(owners(offsets) << 32 | hashes))
            )
        is_voter = hashes <= np.repeat(
            (np.minimum(share[line] - turn, 1) * (2**32 - 1)).astype(np.uint32), sizes
        )
        is_voter[_boundary_crossing_positions(offsets, order)] = False
        starts = np.flatnonzero(is_voter)
        ranking = owners(np.searchsorted(starts, offsets))
        starts = starts.take(stable_argsort(ranking << 24 | hashes.take(starts) >> 8))
        voters = line.take(ranking) << 32 | hashes.take(starts)
        distinct = run_offsets(voters)[:-1]
        return voters.take(distinct), (starts - offsets.take(ranking)).astype(
            np.int32
        ).take(distinct)

    def _vote(
        self, lines: pa.Array, order: int, count_repeats: bool = False
    ) -> tuple[np.ndarray, ...]:
        """The line, key and spot of each block. Beside its bits, a key holds how its voters lie to each other.

        Voters must not overlap, and must span so much of the line that a passage shared by otherwise different lines
        cannot hold them all. In short lines any edit changes such distances, so there only their order counts.
        """
        (voters, starts), sizes = (
            self._ranked_voters(lines, order, count_repeats),
            pc.binary_length(lines).to_numpy(),
        )
        rows = voters >> 32
        count = max(len(voters) - self.quorum + 1, 0)
        is_short = order <= SHORT_NGRAM_ORDER
        places = [starts[seat : seat + count] for seat in range(self.quorum)]
        spans = reduce(np.maximum, places) - reduce(np.minimum, places) + order
        least_spans = (
            sizes * (0 if is_short else min(2 * self.min_similarity - 1, SPAN_SHARE))
        ).astype(np.int32)
        firsts = np.flatnonzero(
            (rows[:count] == rows[self.quorum - 1 :])
            & (spans >= least_spans.take(rows[:count]))
        )

        seats = firsts + np.arange(self.quorum)[:, None]
        majorities = itertools.combinations(
            mix64(voters.take(seats).view(np.uint64) << 32), self.quorum // 2 + 1
        )
        bits = reduce(
            np.bitwise_or, [reduce(np.bitwise_and, majority) for majority in majorities]
        )
        shapes = np.zeros(len(firsts), np.int32)
        are_apart = np.ones(len(firsts), bool)
        for left, right in itertools.combinations(starts.take(seats), 2):
            distance = np.abs(right - left)
            octave = 0 if is_short else distance.astype(np.float32).view(np.int32) >> 23
            shapes = shapes * 523 + 2 * octave + (left < right)
            are_apart = are_apart & (distance >= order - 1)

        # In a repetitive line, the k-th occurrence of an n-gram has to be a voter of its own.
        owner = rows.take(firsts)
        keys = mix64(bits + shapes.astype(np.uint64) * GOLDEN_RATIO_64)
        enough = (
            0
            if count_repeats
            else VOTERS_PER_BLOCK * self.blocks / 2 * (1 - (order - 1) / sizes)
        )
        is_varied = np.bincount(rows, minlength=len(lines)) >= enough
        limits = (
            is_varied
            * (self.blocks << 16)
            // np.maximum(np.bincount(owner[are_apart], minlength=len(lines)), 1)
        )
        kept = np.flatnonzero(
            are_apart
            & ((keys * GOLDEN_RATIO_64 >> 48).view(np.int64) < limits.take(owner))
        )
        owner = owner.take(kept)
        found = (
            owner,
            keys.take(kept),
            starts.take(firsts.take(kept)) * np.int64(SPOTS) // sizes.take(owner),
        )
        if not len(repetitive := np.flatnonzero(~is_varied)):
            return found
        again, *rest = self._vote(lines.take(repetitive), order, count_repeats=True)
        return tuple(map(np.append, found, (repetitive[again], *rest)))

    def narrow(self, members: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Which members of buckets of these sizes are copies of an earlier line, or may have a partner in a block.

        Equal lines are no partners, because all but the first go as copies.
        """
        tags, spots, scales, offsets = (
            members["tag"],
            members["spot"],
            members["scale"],
            sizes_to_offsets(sizes),
        )
        is_varied = (
            group_sums(tags != np.repeat(tags[offsets[:-1]], sizes), offsets) > 0
        )
        kept = (tags <= 0) | np.repeat(is_varied & (sizes >= LARGE_BUCKET_SIZE), sizes)
        wholes = np.flatnonzero(tags < 0)
        digests = reduce(
            lambda high, low: high * 256 + low[wholes],
            (tags, spots, scales),
            owners(offsets)[wholes],
        )
        order = np.lexsort(
            (members["line_no"][wholes], members["doc_id"][wholes], digests)
        )
        kept[wholes[order[run_offsets(digests[order])[:-1]]]] = False

        open_rows = np.flatnonzero(
            np.repeat(is_varied & (sizes < LARGE_BUCKET_SIZE), sizes) & (tags > 0)
        )
        tags, spots, scales = tags[open_rows], spots[open_rows], scales[open_rows]

        def may_match(a: np.ndarray, b: np.ndarray) -> np.ndarray:
            ratio = np.exp2((scales[a] - scales[b]) / np.float32(SCALE_STEPS))
            return (tags[a] != tags[b]) & self._line_up(
                ratio, spots[a], 1, spots[b], slack=1 / SCALE_STEPS
            )

        kept[
            open_rows[find_pairs_within_groups(owners(offsets)[open_rows], may_match)]
        ] = True
        return kept

    def _line_up(
        self,
        size: np.ndarray,
        spot: np.ndarray,
        other: np.ndarray,
        other_spot: np.ndarray,
        slack: float,
    ) -> np.ndarray:
        """Whether the allowed edits can bring a block's voters in line, in two lines of these sizes."""
        shift = size * (spot / SPOTS) - other * (other_spot / SPOTS)
        allowed = (1 - self.min_similarity + 2 / SPOTS + slack) * np.maximum(
            size, other
        )
        return np.abs(shift) + np.abs(size - other - shift) <= allowed

    def are_close(self, left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
        """Which pairs of a bucket's members are worth verifying, given the `TRAITS` of either side."""
        comparable = self._line_up(
            left[0] + 2, left[1], right[0] + 2, right[1], slack=0
        )
        if self.exact:
            return comparable
        ours, theirs, gap = map(
            _popcount, (left[2:], right[2:], map(np.bitwise_xor, left[2:], right[2:]))
        )
        by_chance = ours + theirs - ours * theirs / (32 * len(SKETCH))
        return comparable & (gap <= self.max_sketch_gap * by_chance + SKETCH_ORDER)

    def open_pairs(self, tiles: pa.RecordBatch) -> pa.RecordBatch:
        """The close pairs within whole tiles whose `node` and smaller `parent` are not yet in one `component`.

        A pair that lines up in one of its `earlier` meetings is left to that bucket, so each is given only once.
        """
        tile, nodes, groups, sides = (
            tiles[name].to_numpy() for name in ("tile", "node", "component", "side")
        )
        traits = [tiles[name].to_numpy() for name in FILTER_COLUMNS]
        earlier = tiles["earlier"].flatten().to_numpy()
        offsets, (buckets, spots) = sizes_to_offsets(
            tiles["earlier"].value_lengths().to_numpy()
        ), np.divmod(earlier, SPOTS)
        buckets = mix64(buckets.view(np.uint64)).view(np.int64)
        order = np.argsort(attended := buckets + owners(offsets))
        attended = attended.take(order)

        def is_open(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            is_due = (sides[left] != sides[right]) | (sides[left] == 0)
            chosen = np.flatnonzero(is_due & (groups[left] != groups[right]))
            chosen = chosen[
                self.are_close(
                    *(
                        [trait.take(end[chosen]) for trait in traits]
                        for end in (left, right)
                    )
                )
            ]
            counts = offsets[left[chosen] + 1] - offsets[left[chosen]]
            pair = np.repeat(chosen, counts)
            ours = concat_ranges(offsets[left[chosen]], counts)
            sought = buckets[ours] + right[pair]
            places = np.searchsorted(attended[:-1], sought)
            ends = (
                traits[0][left[pair]] + 2,
                spots[ours],
                traits[0][right[pair]] + 2,
                spots[order[places]],
            )
            return np.setdiff1d(
                chosen,
                pair[(attended[places] == sought) & self._line_up(*ends, slack=0)],
            )

        pairs = find_pairs_within_groups(tile, is_open)
        pairs = pairs[:, stable_argsort(pairs[0])]
        ends, found_in = nodes[pairs], tile[pairs[0]]
        portions = concat_ranges(0, np.diff(run_offsets(found_in))) // PAIRS_PER_TILE
        return pa.record_batch(
            {
                "node": ends.max(axis=0),
                "parent": ends.min(axis=0),
                "tile": found_in ^ portions,
            }
        )

    def links(self, tiles: pa.RecordBatch) -> pa.RecordBatch:
        """Links for the matching pairs of whole tiles, whose rows give a `node` either a `parent` or its `line`."""
        lines, pairs = (
            tiles.filter(tiles[name].is_valid()) for name in ("line", "parent")
        )
        nodes, firsts = np.unique(lines["node"].to_numpy(), return_index=True)
        ends = np.stack([pairs[name].to_numpy() for name in ("node", "parent")])
        similar = are_similar(
            lines["line"].take(firsts),
            np.searchsorted(nodes, ends),
            self.min_similarity,
        )
        return build_spanning_forest(*ends[:, similar])


def _build_key_batch(keys: np.ndarray, *fields: np.ndarray) -> pa.RecordBatch:
    columns = [
        values.astype(KEY_FIELDS[number], copy=False)
        for number, values in enumerate(fields)
    ]
    return pa.record_batch([keys, *columns], ["key", *KEY_FIELDS.names])


def encounters_of(members: np.ndarray) -> pa.RecordBatch:
    """For each document, its lines that are `copies`, and its other `suspects` with their `meetings` in buckets."""
    lines = np.union1d(run_offsets(members["doc_id"]), run_offsets(members["line_no"]))
    is_copy = group_sums(members["tag"] < 0, lines) > 0
    firsts = members.take(lines[:-1])
    met = members.take(np.flatnonzero(np.repeat(~is_copy, np.diff(lines))))
    docs = run_offsets(firsts["doc_id"])
    # A named bucket stands for several blocks, and so for no one spot.
    meetings = to_list_array(
        met["bucket"] * SPOTS + met["spot"] * (met["bucket"] >= 0),
        sizes_to_offsets(np.diff(lines)[~is_copy]),
    )
    suspects = to_struct_array(line_no=firsts["line_no"][~is_copy], meetings=meetings)
    return pa.record_batch(
        {
            "doc_id": firsts["doc_id"][docs[:-1]],
            "copies": to_list_array(
                firsts["line_no"][is_copy], sizes_to_offsets(is_copy)[docs]
            ),
            "suspects": to_list_array(suspects, sizes_to_offsets(~is_copy)[docs]),
        }
    )


def _popcount(words: Iterable[np.ndarray]) -> np.ndarray:
    return sum(
        np.bitwise_count(word.view(np.uint64)).astype(np.int32) for word in words
    )


def _mix32(hashes: np.ndarray) -> np.ndarray:
    hashes *= _HASH_MULTIPLIER
    hashes ^= hashes >> 15
    return hashes


def _hash_ngrams(
    data: np.ndarray, order: int, salts: np.ndarray | int = 0
) -> np.ndarray:
    """A 32-bit hash of the `order` bytes from each place on."""
    padded = np.pad(data, (0, order + 4))
    hashes = salts
    for start in range(0, order, 4):
        word = np.ndarray(len(data), "<u4", padded, start, strides=1).copy()
        word <<= 8 * max(start + 4 - order, 0)
        word += hashes
        hashes = _mix32(word)
    hashes *= _HASH_MULTIPLIER
    return hashes


def _boundary_crossing_positions(offsets: np.ndarray, order: int) -> np.ndarray:
    """The places at which an n-gram would run over the end of its line."""
    overhang = np.minimum(np.diff(offsets), order - 1)
    return concat_ranges(offsets[1:] - overhang, overhang)


def _cumulative_count(values: np.ndarray) -> np.ndarray:
    """How many equal values stand before each."""
    order = stable_argsort(values)
    counts = np.empty(len(values), np.uint32)
    counts[order] = concat_ranges(0, np.diff(run_offsets(values[order])))
    return counts


def describe_lines(lines: pa.Array) -> pa.Array:
    """As `DESCRIPTION_TYPE`, each line's lower-case words joined by single spaces, their length and their sketch."""
    points, offsets = normalize(lines, np.strings.isalnum)
    joined = decode_code_points(points)
    width = 64 * len(SKETCH)
    hashes = _hash_ngrams(points.astype(np.uint8), SKETCH_ORDER)
    # Each bit has a box for the ayes and one for the noes. The last box takes what is no five-gram.
    boxes = np.repeat(np.arange(len(lines)) * 2 * width, np.diff(offsets))
    boxes += hashes // (2**31 // width)
    boxes[_boundary_crossing_positions(offsets, SKETCH_ORDER)] = len(lines) * 2 * width
    votes = np.bincount(boxes)[:-1]
    words = (
        np.packbits(votes[::2] > votes[1::2])
        .view(np.int64)
        .reshape(len(lines), -1)
        .T.copy()
    )
    trimmed = [
        joined[start + 1 : end - 1]
        for start, end in itertools.pairwise(offsets.tolist())
    ]
    return to_struct_array(
        line=pa.array(trimmed, pa.string()),
        size=np.maximum(np.diff(offsets) - 2, 0).astype(np.int32),
        **dict(zip(SKETCH, words, strict=True)),
    )
