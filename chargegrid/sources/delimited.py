"""Splittable CSV readers that resolve columns by name and support multiline fields.

In multiline mode Spark reads each file in a single task, because a task that starts mid-file cannot know whether it
is inside quotes. Here each task tracks the quote state for both possible start states:

1. The two states nearly always converge at the first quoted field. From there on, record boundaries are unambiguous
   and the task parses the records directly.
2. Lines before that point, and lines of a record that crosses the end of the split, are deferred as *fragments* (the
   ``loose`` column) along with both states.
3. Chaining the splits' end states resolves the actual start state of each split. A fragment that turns out to be a
   complete record is parsed without a shuffle. Only the rest are shuffled and reassembled into records.

No heuristics are used, and the files are read once. The states never converge in a split without quotes, so all its
lines are deferred to step 3.
"""

from __future__ import annotations

import csv
import re
import sys
from collections import defaultdict
from collections.abc import Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import csv as arrow_csv
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    bool_and,
    col,
    count,
    count_if,
    expr,
    last,
    max_by,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema

from chargegrid.operators.scaling import materialize, with_join_hint
from chargegrid.schemas import STRING, make_schema
from chargegrid.sources.files import read_first_bytes, escape_glob
from chargegrid.sources.splits import (
    group_by_split,
    concat_chunks,
    preceding_rows_window,
    read_text_chunks,
    concat_ordered,
)

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Increasing read sizes to try when looking for a header, and the number of files to read concurrently.
_HEADER_BYTES = (2**12, 2**16, 2**20)
_FILES_AT_ONCE = 16
_HEADER_PATTERN = re.compile(r'\s*+((?:[^"\n]++|"[^"]*+")*+)')

# A deferred line. For each start state of its split (outside or inside quotes), the flags record whether the line
# ends inside quotes and whether it is a complete record.
_FRAGMENT_TYPE = pa.struct(
    {
        "file": pa.string(),
        "start": pa.int64(),
        "line_no": pa.int64(),
        "line": pa.string(),
        **dict.fromkeys(
            ("if_outside", "if_inside", "whole_if_outside", "whole_if_inside"),
            pa.bool_(),
        ),
    }
)


class CsvLayout(NamedTuple):
    """A group of UTF-8 files with the same header and LF or CRLF line endings."""

    paths: list[str]
    header: str
    delimiter: str

    @property
    def names(self) -> list[str]:
        """Lowercase column names. Empty or duplicate names are replaced with ``_c<index>``."""
        raw_names = next(csv.reader([self.header.lower()], delimiter=self.delimiter))
        return [
            name if name and name not in raw_names[:i] else f"_c{i}"
            for i, name in enumerate(raw_names)
        ]


def find_layouts(
    spark: SparkSession, path: str | list[str], delimiter: str
) -> list[CsvLayout]:
    """Group the given files, or a folder's files, by header, skipping blank ones. Only their first bytes are read."""
    input_paths = [path] if isinstance(path, str) else path
    files = [unquote(uri) for uri in spark.read.text(input_paths).inputFiles()]
    paths_by_header = defaultdict(list)
    with ThreadPoolExecutor(_FILES_AT_ONCE) as pool:
        for file, header in zip(files, pool.map(partial(_read_header, spark), files)):
            if header:
                paths_by_header[header].append(escape_glob(file))
    return [
        CsvLayout(paths if len(paths_by_header) > 1 else input_paths, header, delimiter)
        for header, paths in paths_by_header.items()
    ]


def _read_header(spark: SparkSession, file: str) -> str:
    for size in _HEADER_BYTES:
        data = read_first_bytes(spark, file, size)
        text = data.decode("utf-8-sig", "replace")
        header_match = _HEADER_PATTERN.match(text)
        if len(data) < size or text.startswith("\n", header_match.end()):
            return header_match[1].rstrip()
    raise ValueError(f"{file} does not begin with a CSV header")


def read_single_line_csv(spark: SparkSession, layout: CsvLayout) -> DataFrame:
    """Read all columns as strings from files with one record per line, which Spark's built-in reader can split."""
    schema = make_schema(**dict.fromkeys(layout.names, STRING))
    return spark.read.csv(
        layout.paths, schema, sep=layout.delimiter, header=True, escape='"'
    )


def read_multiline_csv(
    spark: SparkSession, layout: CsvLayout, columns: Sequence[str]
) -> DataFrame:
    """Read the given columns (lowercase names) as strings. Quoted fields may have any content and length.

    Empty or missing fields become null, and extra fields are ignored. Blank lines and repeated headers are skipped.
    A quote that does not start a field is treated as a literal character. If a file ends inside quotes, its truncated
    last record is kept.
    """
    parser = _SplitParser(layout._replace(paths=[]), list(columns))
    schema = from_arrow_schema(parser.schema)
    scanned = materialize(
        read_text_chunks(spark, layout.paths, "\n").mapInArrow(parser.scan, schema),
        loose=count("loose"),
    )
    records = scanned.rows.where("loose IS NULL")
    if scanned.facts["loose"]:
        fragments = materialize(
            scanned.rows.where("loose IS NOT NULL").select("loose.*")
        ).rows
        records = records.union(
            _reassemble_records(fragments).mapInArrow(parser.parse, schema)
        )
    return records.drop("loose")


def _reassemble_records(fragments: DataFrame) -> DataFrame:
    """Reassemble fragments into records and return the text of each record."""
    state_columns = ("if_outside", "if_inside")
    splits = fragments.groupBy("file", "start").agg(
        *(max_by(column, "line_no").alias(column) for column in state_columns),
        *(
            expr(f"count_if(NOT {column} AND NOT whole_{column}) AS ends_{column}")
            for column in state_columns
        ),
    )
    # A split either ends in the same quote state regardless of its start state, preserves the state, or inverts it.
    preceding_splits = preceding_rows_window(
        Window.partitionBy("file").orderBy("start")
    )
    last_known_state = last(
        expr("IF(if_outside = if_inside, int(if_outside) + flips, NULL)"),
        ignorenulls=True,
    )
    start_states = materialize(
        splits.withColumn(
            "flips",
            expr("count_if(if_outside AND NOT if_inside)").over(preceding_splits),
        )
        .withColumn(
            "starts_inside",
            (zeroifnull(last_known_state.over(preceding_splits)) + col("flips")) % 2
            == 1,
        )
        .withColumn(
            "ended",
            expr("sum(IF(starts_inside, ends_if_inside, ends_if_outside))").over(
                preceding_splits
            ),
        )
        .select("file", "start", "starts_inside", "ended")
    )
    fragments_with_state = fragments.join(
        with_join_hint(start_states.rows, start_states.size), ["file", "start"]
    )
    is_complete = expr("IF(starts_inside, whole_if_inside, whole_if_outside)")
    preceding_lines = preceding_rows_window(
        Window.partitionBy("file", "start").orderBy("line_no")
    )
    reassembled = (
        fragments_with_state.where(~is_complete)
        .withColumn("inside", expr("IF(starts_inside, if_inside, if_outside)"))
        .withColumn(
            "record_no",
            zeroifnull("ended") + count_if(~col("inside")).over(preceding_lines),
        )
        .groupBy("file", "record_no")
        .agg(
            concat_ordered("line", "start", "line_no").alias("text"),
            bool_and("inside").alias("is_cut_off"),
        )
        .selectExpr(
            """IF(is_cut_off, concat(left(text, length(text) - 1), '"\\n'), text) AS text"""
        )
    )
    return reassembled.union(fragments_with_state.where(is_complete).select("line"))


@dataclass(frozen=True)
class _SplitParser:
    """Executor-side parsing logic. Each output row holds either parsed fields or a fragment in ``loose``."""

    layout: CsvLayout
    columns: list[str]

    @property
    def schema(self) -> pa.Schema:
        return pa.schema(
            {**dict.fromkeys(self.columns, pa.string()), "loose": _FRAGMENT_TYPE}
        )

    def scan(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file, start, line_batches in group_by_split(batches):
            for table in self._scan_split(file, start, line_batches):
                yield from table.to_batches()

    def parse(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from self._parsed(batch["text"].cast(pa.string())).to_batches()

    def _scan_split(
        self, file: str, start: int, line_batches: Iterator[pa.Array]
    ) -> Iterator[pa.Table]:
        states = np.array([[False], [start > 0]])
        converged = start == 0
        lines_seen = 0
        pending_lines = pa.array([], pa.string())
        for lines in line_batches:
            in_quotes = self._inside_after(lines, states)
            record_ends = np.flatnonzero(~in_quotes.any(axis=0)) + 1
            boundary_states = np.hstack([states, in_quotes])
            states = in_quotes[:, -1:]
            first_line_no = lines_seen
            lines_seen = lines_seen + len(lines)
            if not converged:
                converged = len(record_ends) > 0
                num_ambiguous = record_ends[0] if converged else len(lines)
                yield self._set_aside(
                    file,
                    start,
                    first_line_no,
                    lines[:num_ambiguous],
                    boundary_states[:, : num_ambiguous + 1],
                )
                lines = lines[num_ambiguous:]
                record_ends = record_ends[1:] - num_ambiguous
            pending_lines, record_ends = pa.concat_arrays(
                [pending_lines, lines]
            ), record_ends + len(pending_lines)
            if len(record_ends):
                yield self._parsed(concat_chunks(pending_lines, record_ends))
                pending_lines = pending_lines[record_ends[-1] :]
        yield self._set_aside(
            file,
            start,
            lines_seen,
            pending_lines,
            np.ones((2, len(pending_lines) + 1), bool),
        )

    def _inside_after(self, lines: pa.Array, states: np.ndarray) -> np.ndarray:
        """Return whether each line ends inside quotes, with one row per possible start state of the first line."""
        delimiter = f"\\x{ord(self.layout.delimiter):02x}"
        quoted = '(?:[^"]|"")*'
        unquoted = f'(?:[^"{delimiter}][^{delimiter}]*)?'
        unclosed_quote = f'(?:(?:"{quoted}")?{unquoted}{delimiter})*"{quoted}'
        from_outside, from_inside = (
            pc.match_substring_regex(lines, rf"\A{pattern}\z").to_numpy(
                zero_copy_only=False
            )
            for pattern in (
                unclosed_quote,
                f'{quoted}(?:"{unquoted}{delimiter}{unclosed_quote})?',
            )
        )
        flipped = np.logical_xor.accumulate(from_outside & ~from_inside)
        last_known_index = np.maximum.accumulate(
            np.where(from_outside == from_inside, np.arange(len(lines)), -1)
        )
        return (
            np.where(
                last_known_index < 0, states, (from_outside ^ flipped)[last_known_index]
            )
            ^ flipped
        )

    def _set_aside(
        self,
        file: str,
        start: int,
        first_line_no: int,
        lines: pa.Array,
        in_quotes: np.ndarray,
    ) -> pa.Table:
        """Build fragment rows, given both possible quote states before the first line and after each line."""
        num_lines = len(lines)
        end_states = in_quotes[:, 1:]
        is_complete = ~(in_quotes[:, :-1] | in_quotes[:, 1:])
        arrays = [
            pa.repeat(file, num_lines),
            pa.repeat(start, num_lines),
            first_line_no + np.arange(num_lines),
            lines,
            *end_states,
            *is_complete,
        ]
        fragments = pa.StructArray.from_arrays(arrays, fields=list(_FRAGMENT_TYPE))
        return pa.table(
            [*(pa.nulls(num_lines, pa.string()) for _ in self.columns), fragments],
            self.schema,
        )

    def _parsed(self, records: pa.Array) -> pa.Table:
        is_blank_or_header = pc.is_in(
            pc.ascii_trim_whitespace(records), pa.array(["", self.layout.header])
        )
        records = records.filter(pc.invert(is_blank_or_header))
        text = concat_chunks(records, [len(records)])[0].as_buffer().to_pybytes()
        table = self._fields(text, len(self.layout.names))
        return table.append_column("loose", pa.nulls(len(table), _FRAGMENT_TYPE))

    def _fields(self, text: bytes, num_fields: int) -> pa.Table:
        """Parse the selected columns of complete records. Ragged rows are grouped by field count and reparsed."""
        ragged_rows = defaultdict(list)

        def collect_ragged_row(row: arrow_csv.InvalidRow) -> str:
            ragged_rows[row.actual_columns].append(row.text)
            return "skip"

        names, delimiter = self.layout.names[:num_fields], self.layout.delimiter
        names += [f"_c{i}" for i in range(len(names), num_fields)]
        table = arrow_csv.read_csv(
            # Prepend a newline so that Arrow does not strip BOM-like bytes from the start of the first field.
            pa.BufferReader(b"\n" + text),
            arrow_csv.ReadOptions(
                column_names=names, use_threads=False, block_size=len(text) + 2
            ),
            arrow_csv.ParseOptions(
                delimiter=delimiter,
                newlines_in_values=True,
                invalid_row_handler=collect_ragged_row,
            ),
            arrow_csv.ConvertOptions(
                column_types=dict.fromkeys(self.columns, pa.string()),
                include_columns=self.columns,
                include_missing_columns=True,
                null_values=[""],
                strings_can_be_null=True,
            ),
        )
        ragged_tables = (
            self._fields("\n".join(rows).encode(), field_count)
            for field_count, rows in ragged_rows.items()
        )
        return pa.concat_tables([table, *ragged_tables])
