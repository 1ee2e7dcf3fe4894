"""Reassemble CSV records from the lines that Spark's text source reads from large or compressed files.

Spark splits, decompresses and reads files from any file system, but it breaks lines at every line feed, even inside
quoted fields. A first scan therefore reduces each split to its quote state transition, and a window over these few
rows determines which splits start inside a quoted field. The second scan batches lines within each partition.
Only records at split boundaries are shuffled; the first of them is the file's header.
"""

import itertools
from collections.abc import Iterable, Iterator
from functools import partial
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast

from pricelever.functions.formulas import add_derived_columns, to_aliased_columns
from pricelever.sources import files
from pricelever.sources.csv_grammar import (
    CLOSING_QUOTE_LINE_PATTERN,
    OPEN_QUOTE_LINE_PATTERN,
    RECORD_PATTERN,
)
from pricelever.workspace import materialize

MAX_BROADCAST_BYTES = 64 * 2**20

# A split's head extends to its first record terminator. Its tail is a record that continues in the next split.
_HEAD, _BODY, _TAIL = range(3)
_SPLIT_PART_ARROW_SCHEMA = pa.schema(
    {
        "url": pa.string(),
        "split": pa.int64(),
        "part": pa.int32(),
        "text": pa.binary(),
        "own_head": pa.binary(),
    }
)
_SPLIT_PART_SCHEMA = "url STRING, split BIGINT, part INT, text BINARY, own_head BINARY"


def lines_from_scan(scan: DataFrame) -> DataFrame:
    """Return each `line` of a "\\n"-delimited text scan with its `url`, `split` and multi-split file flag `is_cut`."""
    return scan.select(
        *to_aliased_columns(
            url="_metadata.file_path",
            split="_metadata.file_block_start",
            is_cut="_metadata.file_block_length < _metadata.file_size",
            line="value",
        )
    )


def lines_from_chunks(chunks: DataFrame) -> DataFrame:
    """Explode line-aligned chunks (`file`, `piece`, `text`) into lines with the same schema as `lines_from_scan`."""
    url_expr = "replace(file, '%', '%25')"
    return chunks.select(
        *to_aliased_columns(
            url=url_expr,
            split="piece",
            is_cut="true",
            line=r"explode(split(text, '\n'))",
        )
    )


def _describe_lines(lines: DataFrame) -> DataFrame:
    """Flag non-empty lines, and lines that end inside quotes when starting outside (`opens`) or inside (`stays`)."""
    return add_derived_columns(
        lines,
        is_filled=r"line NOT IN ('', '\r')",
        opens=f"""contains(line, '"') AND line RLIKE r'{OPEN_QUOTE_LINE_PATTERN}'""",
        stays=f"""(NOT contains(line, '"') OR concat('"', line) RLIKE r'{OPEN_QUOTE_LINE_PATTERN}')""",
    )


def _compute_split_quote_states(lines: DataFrame) -> DataFrame:
    """Return each split's first non-empty line (`lead`) and the quote state at its boundaries.

    `entered` is true if the split starts inside quotes, and `goes_on` if the next split does. Each line either resets
    the state to a fixed value (`forcing`), toggles it (`flips`) or leaves it unchanged, so a split reduces to its last
    reset and the toggles after it. The same holds for a sequence of splits.
    """
    split_states = add_derived_columns(
        lines, place="monotonically_increasing_id()"
    ).groupBy("url", "split", "is_cut")
    split_states = split_states.agg(
        *to_aliased_columns(
            lead="min_by(struct(line, opens), place) FILTER (WHERE is_filled)",
            forcing="max(struct(place, opens)) FILTER (WHERE is_cut AND opens = stays)",
            flips="collect_list(place) FILTER (WHERE is_cut AND opens AND NOT stays)",
            closes=f"""bool_or(is_cut AND contains(line, '"') AND line RLIKE r'{CLOSING_QUOTE_LINE_PATTERN}')""",
        )
    )
    file_window = "PARTITION BY url ORDER BY split"
    over_preceding = (
        f"OVER ({file_window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    column_exprs = {
        "flipped": "size(filter(flips, place -> place > coalesce(forcing.place, -1)))",
        "flipped_before": f"coalesce(sum(flipped) {over_preceding}, 0)",
        "forced_before": f"coalesce(last(int(forcing.opens) - flipped_before, true) {over_preceding}, 0)",
        # An unterminated quote does not start a quoted field.
        "entered": f"(forced_before + flipped_before) % 2 = 1 AND bool_or(closes) OVER ({file_window} DESC)",
        "goes_on": f"lead(entered, 1, false) OVER ({file_window})",
    }
    for name, expr in column_exprs.items():
        split_states = add_derived_columns(split_states, **{name: expr})
    return split_states.select("url", "split", "is_cut", "lead", "entered", "goes_on")


def _slice_batches_by_split(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    for batch in batches:
        keys = [batch[name] for name in ("url", "split", "is_cut")]
        run_ends = np.union1d(
            *(pc.run_end_encode(key).run_ends.to_numpy() for key in keys[:2])
        ).tolist()
        for start, end in itertools.pairwise([0, *run_ends]):
            yield tuple(key[start].as_py() for key in keys), batch[start:end]


def _ends_inside_quotes(lines: pa.RecordBatch, inside: bool) -> np.ndarray:
    """Return a mask of which consecutive lines end inside quotes, given the initial quote state `inside`."""
    opens, stays = (
        np.append(inside, lines[name].to_numpy(zero_copy_only=False))
        for name in ("opens", "stays")
    )
    toggle_parity = np.logical_xor.accumulate(opens & ~stays)
    last_reset_index = np.maximum.accumulate(
        np.where(opens == stays, np.arange(len(opens)), 0)
    )
    return (opens[last_reset_index] ^ toggle_parity[last_reset_index] ^ toggle_parity)[
        1:
    ]


def _concat_lines(lines: pa.Array) -> bytes:
    return pc.binary_join(
        pa.ListArray.from_arrays([0, len(lines)], lines.cast(pa.binary())), b""
    )[0].as_py()


def _iter_split_parts(
    batches: Iterable[pa.RecordBatch], inside: bool, goes_on: bool
) -> Iterator[tuple[int, bytes]]:
    """Yield a split's head, body and tail, keeping only one batch of lines and one partial record in memory."""
    part, partial_record = _HEAD, []
    for lines in batches:
        in_quotes = _ends_inside_quotes(lines, inside)
        start = 0
        record_ends = (
            np.flatnonzero(
                ~in_quotes & lines["is_filled"].to_numpy(zero_copy_only=False)
            )
            + 1
        )
        for end in sorted({*record_ends[: int(part == _HEAD)], *record_ends[-1:]}):
            yield part, b"".join(
                [*partial_record, _concat_lines(lines["line"][start:end])]
            )
            part, partial_record, start = _BODY, [], end
        if inside := in_quotes[-1]:
            partial_record.append(_concat_lines(lines["line"][start:]))
    if partial_record:
        yield _TAIL if goes_on and part == _BODY else part, b"".join(partial_record)


def _build_split_part_batches(
    batches: Iterable[pa.RecordBatch], crossings: Broadcast
) -> Iterator[pa.RecordBatch]:
    for (url, split, is_multi_split), lines in itertools.groupby(
        _slice_batches_by_split(batches), itemgetter(0)
    ):
        local_head = None
        for part, text in _iter_split_parts(
            map(itemgetter(1), lines),
            *crossings.value.get((url, split), (False, False)),
        ):
            local_head = text if part == _HEAD and not is_multi_split else local_head
            yield pa.record_batch(
                [[url], [split], [part], [text], [local_head]],
                schema=_SPLIT_PART_ARROW_SCHEMA,
            )


def _build_split_parts(lines: DataFrame, crossings: Broadcast) -> DataFrame:
    terminated_lines = lines.withColumn("line", F.expr(r"binary(concat(line, '\n'))"))
    return terminated_lines.mapInArrow(
        partial(_build_split_part_batches, crossings=crossings), _SPLIT_PART_SCHEMA
    )


def _stitch_boundary_records(
    lines: DataFrame, splits: DataFrame, crossings: Broadcast
) -> DataFrame:
    """Reassemble the `text` of records at split boundaries and assign each a one-based `number` within its file.

    Single-line heads are available from the first scan. Multiline heads and all tails require another scan.
    """
    has_single_line_head = "NOT entered AND NOT lead.opens"
    parts = splits.filter(has_single_line_head).selectExpr(
        "url", "split", f"{_HEAD} AS part", "binary(lead.line) AS text"
    )
    rescan_splits = splits.filter("entered OR goes_on OR lead.opens").select(
        "url", "split"
    )
    rescan_count, broadcast_bytes = rescan_splits.selectExpr(
        "count(*)", "sum(octet_length(url) + 8)"
    ).first()
    if rescan_count:
        # Only a broadcast join preserves line order.
        if broadcast_bytes <= MAX_BROADCAST_BYTES:
            lines = lines.join(broadcast(rescan_splits), ["url", "split"], "left_semi")
        rescanned_parts = (
            _build_split_parts(lines, crossings)
            .filter(f"part != {_BODY}")
            .join(splits, ["url", "split"])
        )
        parts = parts.union(
            rescanned_parts.filter(
                f"part = {_TAIL} OR NOT ({has_single_line_head})"
            ).select(*parts.columns)
        )
    starts_record = f"int(part = {_TAIL} OR NOT entered)"
    parts_with_state = parts.join(splits.drop("lead"), ["url", "split"])
    numbered_parts = add_derived_columns(
        parts_with_state,
        number=f"sum({starts_record}) OVER (PARTITION BY url ORDER BY split, part)",
    )
    sorted_texts = "sort_array(collect_list(struct(split, string(text) AS text))).text"
    return numbered_parts.groupBy("url", "number", "is_cut").agg(
        *to_aliased_columns(text=f"array_join({sorted_texts}, '')")
    )


def reassemble_csv_texts(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Reassemble the output of `lines_from_scan` or `lines_from_chunks` into small, self-contained CSV texts.

    Returns two DataFrames of `file` and `csv_text`. The first has the start of every file with at least one record.
    The second has all remaining records, in batches prefixed with the header. The files are scanned eagerly, so a
    corrupt file fails during this call.
    """
    lines = _describe_lines(lines)
    splits = materialize(_compute_split_quote_states(lines))
    # Safe to collect: at most one row per split, and the driver has already listed every split.
    crossing_rows = (
        splits.filter("entered OR goes_on")
        .select("url", "split", "entered", "goes_on")
        .collect()
    )
    crossings = lines.sparkSession.sparkContext.broadcast(
        {row[:2]: row[2:] for row in crossing_rows}
    )
    boundary_records = materialize(_stitch_boundary_records(lines, splits, crossings))

    first_records = boundary_records.filter("number = 1")
    headers = first_records.filter("is_cut").select(
        "url",
        *to_aliased_columns(header=f"regexp_extract(text, r'{RECORD_PATTERN}', 0)"),
    )
    if (
        headers.selectExpr("coalesce(sum(octet_length(url || header)), 0)").first()[0]
        <= MAX_BROADCAST_BYTES
    ):
        headers = broadcast(headers)
    bodies = (
        _build_split_parts(lines, crossings)
        .filter(f"part = {_BODY}")
        .selectExpr("url", "string(text)", "string(own_head)")
    )
    remaining_records = bodies.union(
        boundary_records.filter("number > 1").selectExpr("url", "text", "NULL")
    ).join(headers, "url", "left")
    header_expr = f"coalesce(header, regexp_extract(own_head, r'{RECORD_PATTERN}', 0))"
    return (
        first_records.select(
            *to_aliased_columns(file=files.url_to_path_expr("url"), csv_text="text")
        ),
        remaining_records.select(
            *to_aliased_columns(
                file=files.url_to_path_expr("url"),
                csv_text=rf"concat({header_expr}, '\r\n', text)",
            )
        ),
    )
