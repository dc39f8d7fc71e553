"""Read multiple xlsx workbooks into a single DataFrame.

The input DataFrame has the columns ``workbook_id``, ``file_name`` and ``content``. Each file is
decoded once. Header validation, type inference and cell conversion then run as native Spark
aggregations, joins and expressions over the decoded rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from spanpanel.functions.cells import ANY_TEXT, cell_as, whole_number
from spanpanel.functions.clock import parse_iso_time
from spanpanel.functions.names import quote_identifier, resolve_name_collisions
from spanpanel.operators.joins import lookup_join
from spanpanel.sources import xlsx
from spanpanel.sources.checkpoints import checkpoint
from spanpanel.sources.tables import ensure_min_parallelism
from spanpanel.sources.xlsx import NUMBER, TEMPORAL, TEXT

# Pickle the xlsx module by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(xlsx)

ACCEPTED = "ok"
BLOCK_BYTES = 1 << 19
SHEET_KEY = ("workbook_id", "sheet_number")
ROW_KEY = (*SHEET_KEY, "sheet_row")

_BATCH_ROWS = 2000
_SHARED_FIELDS = "workbook_id bigint, sheet_number int, date_1904 boolean, error string"
_BLOCK_FIELDS = (
    "rows_before bigint, xml binary, strings map<int, string>, date_styles array<int>"
)
_ROW_FIELDS = "sheet_row int, kinds string, cells array<string>"


@dataclass(frozen=True)
class Layout:
    """The expected schema and header layout of a workbook.

    Attributes:
        types: SQL types of the declared columns, keyed by output column name.
        header_row: the 1-based row number of the header.
        required: required headers, before renaming. A workbook missing any is rejected.
        normalize_names: whether to lowercase headers and replace spaces with underscores.
        renames: mapping from header to output column name.
        max_sheets: the number of leading sheets to read; all by default.
    """

    types: Mapping[str, str]
    header_row: int = 1
    required: Sequence[str] = ()
    normalize_names: bool = False
    renames: Mapping[str, str] = field(default_factory=dict)
    max_sheets: int | None = None


def read_workbook_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Load ``paths`` recursively as binary files, hashing each path into a ``workbook_id``.

    Files are not filtered by name, so non-workbook files are reported rather than skipped.
    """
    files = spark.read.format("binaryFile").load(list(paths), recursiveFileLookup=True)
    return files.select(
        F.xxhash64("path").alias("workbook_id"),
        F.col("path").alias("file_name"),
        "content",
    )


@dataclass(frozen=True)
class Workbooks:
    """Decoded workbooks.

    Attributes:
        layout: the expected workbook layout.
        rows: the non-empty rows below the header, with cells indexed by position.
        sheets: one row per sheet, with its header ``names`` and its workbook's ``status``.
    """

    layout: Layout
    rows: DataFrame
    sheets: DataFrame

    @classmethod
    def decode(
        cls, files: DataFrame, layout: Layout, block_bytes: int = BLOCK_BYTES
    ) -> Workbooks:
        """Decode a DataFrame of workbook files.

        The first block of each sheet is parsed by the task that unpacks it. Only the remaining
        blocks of large sheets are shuffled, so that they can be parsed in parallel.
        """
        max_sheets = layout.max_sheets

        def unpack(workbook: xlsx.Record) -> Iterator[xlsx.Record]:
            for block in xlsx.unpack_workbook(workbook, max_sheets, block_bytes):
                yield from (
                    xlsx.parse(block) if block.get("rows_before") == 0 else [block]
                )

        contents = ensure_min_parallelism(
            files.select("workbook_id", "content"), "workbook_id"
        )
        unpacked = checkpoint(
            _flat_map(contents, unpack, f"{_ROW_FIELDS}, {_BLOCK_FIELDS}")
        )
        unparsed = unpacked.where(F.isnotnull("xml"))
        decoded = unpacked.where(F.isnull("xml")).drop(
            *StructType.fromDDL(_BLOCK_FIELDS).names
        )
        if not unparsed.isEmpty():
            unparsed = unparsed.repartition(*SHEET_KEY, "rows_before")
            decoded = decoded.union(
                checkpoint(_flat_map(unparsed, xlsx.parse, _ROW_FIELDS))
            )
        rows = decoded.where(F.col("sheet_row") > layout.header_row).drop("error")
        return cls(layout, rows, checkpoint(_validate_sheets(decoded, layout)))

    def verdicts(self) -> DataFrame:
        """Return each workbook's ``status``, ``reason`` and, if readable, sheet and row counts."""
        is_readable = F.col("status") != "unreadable"
        return self.sheets.groupBy("workbook_id", "status", "reason").agg(
            F.when(is_readable, F.count("*")).cast("int").alias("sheets"),
            F.when(is_readable, F.sum("data_rows")).alias("data_rows"),
        )

    def table(
        self,
        extra_types: Mapping[str, str] | None = None,
        origin: Sequence[str] = ROW_KEY,
    ) -> DataFrame:
        """Return the typed rows of the accepted workbooks.

        The ``origin`` lineage columns, a subset of ``ROW_KEY``, come first. Data columns are
        matched by name and are null where a workbook lacks them. A name that collides with a
        lineage column gets the suffix ``_raw``.
        """
        types = {**self.layout.types, **(extra_types or {})}
        aliases = resolve_name_collisions(list(types), origin)
        # Use one conversion expression per type, because one per column is slow to compile.
        by_type: dict[str, list[str]] = {}
        for name, dtype in types.items():
            is_free_text = dtype == "string" and name not in self.layout.types
            by_type.setdefault(ANY_TEXT if is_free_text else dtype, []).append(name)

        source_headers = {new: old for old, new in self.layout.renames.items()}

        def get_positions(names: list[str]) -> Column:
            return F.transform(
                F.lit([source_headers.get(name, name) for name in names]),
                _header_position,
            )

        def cast_cells(dtype: str) -> Column:
            date_1904 = F.col("date_1904")
            return F.transform(
                dtype, lambda pos: cell_as(dtype, *_cell_at(pos), date_1904)
            )

        positions = self._accepted().withColumns(
            {t: get_positions(names) for t, names in by_type.items()}
        )
        select_exprs = {
            name: f"{dtype}[{index}] AS {quote_identifier(aliases.get(name, name))}"
            for dtype, names in by_type.items()
            for index, name in enumerate(names)
        }
        return (
            lookup_join(
                self.rows, positions.select(*SHEET_KEY, *by_type), SHEET_KEY, "inner"
            )
            .withColumns({dtype: cast_cells(dtype) for dtype in by_type})
            .selectExpr(*origin, *(select_exprs[name] for name in types))
        )

    @cached_property
    def delivered_columns(self) -> list[str]:
        """The sorted names of all columns found in accepted workbooks, after renaming."""
        headers = (
            self._accepted()
            .select(F.explode("names").alias("header"))
            .where("header != ''")
        )
        renames = self.layout.renames
        return sorted(
            {renames.get(header, header) for (header,) in headers.distinct().collect()}
        )

    def extra_columns(self) -> list[str]:
        """Return the workbook columns that the layout does not declare."""
        return [
            name for name in self.delivered_columns if name not in self.layout.types
        ]

    def extra_types(self) -> dict[str, str]:
        """Infer each extra column's type across sheets, by precedence: temporal, text, numeric."""
        types = dict.fromkeys(self.extra_columns(), "string")
        if not types:
            return types

        def any_sheet_is(sheet_type: str) -> Column:
            return F.bool_or(F.col("sheet_type") == sheet_type)

        is_whole = F.bool_and("all_whole")
        target_type = (
            F.when(
                any_sheet_is("temporal"),
                F.when(is_whole, "date").otherwise("timestamp_ntz"),
            )
            .when(any_sheet_is("text"), "string")
            .otherwise(F.when(is_whole, "bigint").otherwise("double"))
        )
        sheet_types = self._sheet_types(self._accepted(), self._extra_names())
        return types | dict(
            sheet_types.groupBy("column_name").agg(target_type).collect()
        )

    def type_clashes(self) -> DataFrame:
        """Return columns whose type differs across sheets of a workbook with consistent headers."""
        consistent_sheets = self.sheets.where(
            F.col("status").isin(ACCEPTED, "missing_header")
        )
        type_by_sheet = F.map_from_entries(
            F.collect_list(F.struct("sheet_number", "sheet_type"))
        )
        columns = (
            self._sheet_types(
                consistent_sheets, F.array_distinct(F.array_compact("names"))
            )
            .groupBy("workbook_id", "column_name", "sheet_count")
            .agg(type_by_sheet.alias("by_sheet"), F.sum("undatable").alias("undatable"))
        )
        distinct_types = F.array_distinct(F.map_values("by_sheet"))
        ordered_types = F.transform(
            F.sequence(F.lit(1), "sheet_count"),
            lambda sheet: F.coalesce(
                F.try_element_at("by_sheet", sheet), F.lit("none")
            ),
        )
        is_temporal = F.array_contains(distinct_types, "temporal")
        return columns.where(F.size(distinct_types) > 1).select(
            "workbook_id",
            "column_name",
            F.array_join(ordered_types, ",").alias("sheet_types"),
            F.when(is_temporal, "temporal").otherwise("text").alias("target_type"),
            F.when(is_temporal, F.col("undatable")).otherwise(0).alias("cells_lost"),
        )

    def _accepted(self) -> DataFrame:
        return self.sheets.where(F.col("status") == ACCEPTED)

    def _extra_names(self) -> Column:
        excluded_names = ["", *self.layout.types, *self.layout.renames]
        return F.array_except(F.array_compact("names"), F.lit(excluded_names))

    def _sheet_types(self, sheets: DataFrame, names: Column) -> DataFrame:
        """Infer the per-sheet type of each column in ``names``, skipping empty columns."""

        def locate_column(name: Column) -> Column:
            return F.struct(
                name.alias("column_name"), _header_position(name).alias("place")
            )

        positions = sheets.select(
            *SHEET_KEY, "sheet_count", F.transform(names, locate_column).alias("at")
        )
        kind, text = _cell_at(F.col("place"))
        cells = lookup_join(self.rows, positions, SHEET_KEY, "inner").select(
            "*", F.inline("at")
        )
        cells = cells.where(kind.isin(TEXT, NUMBER, TEMPORAL))
        sheet_type = (
            F.when(F.bool_and(kind == TEMPORAL), "temporal")
            .when(F.bool_and(kind == NUMBER), "number")
            .otherwise("text")
        )
        is_whole = (kind == TEXT) | F.isnotnull(whole_number(text).try_cast("bigint"))
        return cells.groupBy(*SHEET_KEY, "sheet_count", "column_name").agg(
            sheet_type.alias("sheet_type"),
            F.bool_and(is_whole).alias("all_whole"),
            F.count_if((kind != TEMPORAL) & F.isnull(parse_iso_time(text))).alias(
                "undatable"
            ),
        )


def _header_position(name: Column) -> Column:
    """Return the 1-based position of a header in its sheet, or 0 if it is missing."""
    return F.array_position("names", name).cast("int")


def _cell_at(position: Column) -> tuple[Column, Column]:
    """Return a cell's type code and text. The text is null if the row has no such cell."""
    return F.substr("kinds", position, F.lit(1)), F.get("cells", position - 1)


def _validate_sheets(decoded: DataFrame, layout: Layout) -> DataFrame:
    """Return one row per sheet, with its header names and its workbook's validation result."""
    row_number = F.col("sheet_row")
    sheets = (
        decoded.withColumn(
            "header", F.when(row_number == layout.header_row, F.col("cells"))
        )
        .groupBy(*SHEET_KEY)
        .agg(
            F.coalesce(F.max("header"), F.array()).alias("header"),
            F.count_if(row_number > layout.header_row).alias("data_rows"),
            F.max("error").alias("error"),
        )
    )
    names = F.col("header")
    if layout.normalize_names:
        names = F.transform(names, lambda name: F.translate(F.lower(name), " ", "_"))

    workbook_window = Window.partitionBy("workbook_id")
    error = F.max("error").over(workbook_window)
    headers = F.array_compact("header")
    missing = F.array_except(F.lit(list(layout.required)).cast("array<string>"), names)

    def build_result(status: str, reason: Column) -> Column:
        return F.struct(F.lit(status).alias("status"), reason.alias("reason"))

    result = (
        F.when(error.isNotNull(), build_result("unreadable", error))
        .when(
            F.min(headers).over(workbook_window)
            != F.max(headers).over(workbook_window),
            build_result(
                "sheets_differ",
                F.lit("The headers of its sheets differ in text or order"),
            ),
        )
        .when(
            F.size(missing) > 0,
            build_result(
                "missing_header",
                F.concat(F.lit("No header "), F.array_join(missing, ", ")),
            ),
        )
        .otherwise(build_result(ACCEPTED, F.lit(None).cast("string")))
    )
    return sheets.withColumns(
        {
            "names": names,
            "sheet_count": F.max("sheet_number").over(workbook_window),
            "verdict": result,
        }
    ).select(*SHEET_KEY, "sheet_count", "names", "data_rows", "verdict.*")


def _flat_map(
    df: DataFrame, func: Callable[[xlsx.Record], Iterator[xlsx.Record]], fields: str
) -> DataFrame:
    """Flat-map ``func`` over the rows of ``df``, buffering at most one output batch."""
    schema = StructType.fromDDL(f"{_SHARED_FIELDS}, {fields}")
    arrow_schema = to_arrow_schema(schema)

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        rows = (row for batch in batches for row in batch.to_pylist())
        for record in (out for row in rows for out in func(row)):
            buffer.append(record)
            if len(buffer) == _BATCH_ROWS or "xml" in record:
                yield pa.RecordBatch.from_pylist(buffer, schema=arrow_schema)
                buffer = []
        yield pa.RecordBatch.from_pylist(buffer, schema=arrow_schema)

    return df.mapInArrow(map_batches, schema)
