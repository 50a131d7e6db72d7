"""Parsers for landed per-team CSV extracts. Each file has its own header, so columns are matched by name per file."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    get,
    isnull,
    posexplode,
    split,
    when,
    xxhash64,
)

from oddsmith.functions.text import parse_csv_line, cast_csv_field
from oddsmith.operators.lookups import join_lookup
from oddsmith.schemas import GAME_LOG_COLUMNS, GAME_LOG_HEADERS
from oddsmith.workspace import materialize

# A row with a null in any of these columns cannot be loaded into the game history.
REQUIRED_COLUMNS = (
    "season_id",
    "team_id",
    "game_id",
    "game_date",
    "team_abbreviation",
    "matchup",
)

_LINEAGE_COLUMNS = ("extract_id", "fetched_at")


def parse_extracts(extracts: DataFrame) -> DataFrame:
    """Return one row per non-empty data line, with its lineage columns, raw text and typed game log columns.

    ``problem`` holds the parse error if a line cannot be split into the header's fields, and is null otherwise.
    Fields that are missing, empty or cannot be cast to the column's type are null.
    """
    extract_lines = extracts.select(
        *_LINEAGE_COLUMNS, split("body", r"\r?\n|\r\z").alias("lines")
    )
    extracts_with_layout = _with_header_layout(extract_lines, get("lines", 0))
    return _parse_typed_columns(
        extracts_with_layout.select(
            *_LINEAGE_COLUMNS,
            "width",
            "places",
            posexplode("lines").alias("offset", "line"),
        ),
        _LINEAGE_COLUMNS,
    )


def parse_extract_files(file_listing: DataFrame, folder: str) -> DataFrame:
    """Parse the files of ``folder`` in ``file_listing`` like :func:`parse_extracts`, adding a ``path`` column.

    Large files are read in blocks by multiple tasks. Line numbers are derived from per-block line counts, so the
    window runs over those counts only. Each line is then parsed using its own file's header.
    """
    raw_lines = file_listing.sparkSession.read.text(
        folder, lineSep="\n", recursiveFileLookup=True
    )
    block_key_exprs = (
        "xxhash64(_metadata.file_path) as file",
        "_metadata.file_block_start as block",
    )
    line_expr = r"regexp_replace(value, r'\r\z', '') as line"
    lines = materialize(
        raw_lines.selectExpr(
            *block_key_exprs, "monotonically_increasing_id() as place", line_expr
        )
    )

    block_stats = lines.groupBy("file", "block").agg(
        count("*").alias("size"), F.min("place").alias("first")
    )
    shift_expr = (
        "sum(size) over (partition by file order by block) - size - first as shift"
    )
    lines_with_shift = join_lookup(
        lines,
        block_stats.selectExpr("file", "block", shift_expr),
        ["file", "block"],
        ["place"],
    )
    numbered_lines = lines_with_shift.selectExpr(
        "file", "int(place + shift) as offset", "line"
    )

    headers = file_listing.withColumn("file", xxhash64("path")).join(
        numbered_lines.filter("offset = 0"), "file"
    )
    layouts = _with_header_layout(headers, col("line")).select(
        "file", *_LINEAGE_COLUMNS, "path", "width", "places"
    )
    return _parse_typed_columns(
        join_lookup(numbered_lines, layouts, ["file"], ["offset"], "inner"),
        (*_LINEAGE_COLUMNS, "path"),
    )


def rejection_reason() -> Column:
    """Return the rejection reason for a row from :func:`parse_extracts`, or null if the row is valid."""
    return coalesce(
        "problem", *(when(isnull(name), f"bad_{name}") for name in REQUIRED_COLUMNS)
    )


def _with_header_layout(df: DataFrame, header: Column) -> DataFrame:
    """Add ``width`` (the header's field count) and ``places`` (each game log column's index, or -1 if missing)."""
    index_exprs = ", ".join(
        f"int(array_position(header, '{name}')) - 1"
        for name in GAME_LOG_HEADERS.values()
    )
    df_with_header = df.withColumn("header", parse_csv_line(header))
    return df_with_header.selectExpr(
        *df.columns, "size(header) as width", f"array({index_exprs}) as places"
    )


def _parse_typed_columns(
    lines_with_layout: DataFrame, lineage_cols: Sequence[str]
) -> DataFrame:
    data_lines = lines_with_layout.filter("offset > 0 and line <> ''").withColumn(
        "fields", parse_csv_line(col("line"))
    )
    raw_fields = data_lines.selectExpr(
        *lineage_cols,
        "offset + 1 as line_no",
        "line",
        "case when fields is null then 'unclosed_quote' when not size(fields) <=> width then 'field_count' end"
        " as problem",
        *(
            f"get(fields, get(places, {position})) as {name}"
            for position, name in enumerate(GAME_LOG_COLUMNS)
        ),
    )
    cast_exprs = (
        f"{cast_csv_field(name, dtype)} as {name}"
        for name, dtype in GAME_LOG_COLUMNS.items()
    )
    return raw_fields.selectExpr(
        *lineage_cols, "line_no", "line", "problem", *cast_exprs
    )
