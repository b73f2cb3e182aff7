"""Normalize scorers' delivery exports, whose column names vary, to a single typed schema."""

from pyspark.sql import DataFrame

from scorebook.errors import MissingInputError
from scorebook.functions.parsing import whole_number
from scorebook.functions.sql import quote_identifier, matching_labels, quote
from scorebook.functions.text import normalize_text, trim_to_null
from scorebook.operators.ordering import (
    Series,
    accumulate_in_slices,
    with_global_row_number,
)
from scorebook.session import materialize
from scorebook.sources.tables import conform_to_schema

# Accepted header aliases for each column, in order of preference.
HEADER_ALIASES = {
    "match_id": ("match_id", "matchid", "game_id", "gameid", "fixture_id", "fixtureid"),
    "innings_no": ("innings", "inning", "innings_no", "inning_no", "innings_number"),
    "over_no": ("over", "over_number", "overs"),
    "ball": ("ball", "ball_number", "delivery", "delivery_number"),
    "batter": ("batter", "striker", "batsman"),
    "non_striker": ("non_striker", "nonstriker", "non-striker"),
    "bowler": ("bowler",),
    "batter_id": (
        "batter_id",
        "striker_id",
        "batsman_id",
        "batter_player_id",
        "striker_player_id",
    ),
    "non_striker_id": ("non_striker_id", "nonstriker_id", "non_striker_player_id"),
    "bowler_id": ("bowler_id", "bowler_player_id"),
}
EXPORT_SCHEMA = {
    "match_id": "bigint",
    **dict.fromkeys(("innings_no", "over_no", "ball"), "int"),
    **dict.fromkeys(("batter", "non_striker", "bowler"), "string"),
    **dict.fromkeys(("batter_id", "non_striker_id", "bowler_id"), "bigint"),
}
# Required fields. An export must have at least one of the listed columns for each.
REQUIRED_COLUMNS = {
    "match": ("match_id",),
    "innings": ("innings_no",),
    "batter": ("batter", "batter_id"),
    "bowler": ("bowler", "bowler_id"),
}

# Spark's CSV reader requires all files to share a header, so file bodies are parsed here instead. A field may
# start with a quoted section, in which commas and line breaks are literal. The patterns never backtrack.
_QUOTED_CONTENT_PATTERN = '(?:[^"]++|"")*+'
_FIELD_PATTERN = rf'(?:"{_QUOTED_CONTENT_PATTERN}"?)?+[^,\n]*+'
_RECORD_PATTERN = quote(rf"(?:^\x{{FEFF}})?+({_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+)")
_NEXT_FIELD_PATTERN = quote(f",({_FIELD_PATTERN})")
_QUOTED_PART_PATTERN = quote(f'^"({_QUOTED_CONTENT_PATTERN})"?')


def _split_csv_record(record: str) -> str:
    quoted_content = (
        f"""replace(regexp_extract(field, {_QUOTED_PART_PATTERN}), '""', '"')"""
    )
    unquoted_field = f"""if(startswith(field, '"'), {quoted_content} || regexp_replace(field, {_QUOTED_PART_PATTERN}, ''), field)"""
    quote_aware_split = f"transform(regexp_extract_all(',' || {record}, {_NEXT_FIELD_PATTERN}), field -> {unquoted_field})"
    return f"""if(contains({record}, '"'), {quote_aware_split}, split({record}, ','))"""


def _parse_exports(files: DataFrame) -> DataFrame:
    """Split each CSV file into ``records``, find column positions, and list missing required fields in ``lacking``."""
    records_expr = rf"array_remove(array_remove(regexp_extract_all(body, {_RECORD_PATTERN}), ''), '\r')"
    header_expr = f"transform({_split_csv_record('get(records, 0)')}, heading -> {normalize_text('heading')})"

    def build_position_expr(name: str) -> str:
        aliases = f"array({', '.join(map(quote, HEADER_ALIASES[name]))})"
        preferred_alias = (
            f"get(filter({aliases}, heading -> array_contains(header, heading)), 0)"
        )
        return f"int(array_position(header, {preferred_alias})) AS {name}_at"

    missing_conditions = {
        field: " AND ".join(f"{name}_at IS NULL" for name in names)
        for field, names in REQUIRED_COLUMNS.items()
    }
    return (
        files.filter("endswith(file_name, '.csv')")
        .selectExpr("file_no", "file_name", f"{records_expr} AS records")
        # Use a generator so the header is parsed once; a plain column would be inlined into every filter.
        .selectExpr("*", f"explode(array({header_expr})) AS header")
        .selectExpr("*", *map(build_position_expr, EXPORT_SCHEMA))
        .selectExpr("*", f"{matching_labels(**missing_conditions)} AS lacking")
    )


def get_rejected_exports(files: DataFrame) -> DataFrame:
    """Return the rejected inbox CSV files and the required fields each is missing."""
    rejected = _parse_exports(files).filter("size(lacking) > 0")
    return rejected.selectExpr(
        "file_no", "file_name", "array_join(lacking, ', ') AS lacking"
    )


def parse_export_deliveries(files: DataFrame) -> DataFrame:
    """Parse the records of all valid CSV files into :data:`EXPORT_SCHEMA`. Blank and unparseable values become null."""

    def build_typed_column_expr(name: str) -> str:
        raw_value = f"get(fields, {name}_at - 1)"
        return f"{trim_to_null(raw_value) if EXPORT_SCHEMA[name] == 'string' else whole_number(raw_value, EXPORT_SCHEMA[name])} AS {name}"

    return (
        _parse_exports(files)
        .filter("size(lacking) = 0")
        .selectExpr(
            "file_no",
            *(f"{name}_at" for name in EXPORT_SCHEMA),
            "posexplode_outer(records) AS (row_no, record)",
        )
        .selectExpr("*", f"{_split_csv_record('record')} AS fields")
        .filter("row_no > 0")
        .selectExpr(
            "file_no",
            "bigint(row_no) AS row_no",
            *map(build_typed_column_expr, EXPORT_SCHEMA),
        )
    )


def add_delivery_seq(deliveries: DataFrame) -> DataFrame:
    """Add a global ``delivery_seq``, ordered by file and row, to the output of :func:`parse_export_deliveries`."""
    return with_global_row_number(deliveries, "file_no", "row_no", "delivery_seq")


def conform_deliveries(df: DataFrame) -> DataFrame:
    """Rename and cast a delivery table's recognized columns to match :data:`EXPORT_SCHEMA`.

    Missing name, over and ball columns are filled with nulls; missing id columns are not added.
    If ``delivery_seq`` is missing, it is derived from file path order and row order within each file.
    """
    columns_by_lower_name = {name.lower(): name for name in df.columns}
    resolved_columns = {}
    for name, aliases in {"delivery_seq": (), **HEADER_ALIASES}.items():
        if matched_aliases := [
            alias for alias in (*aliases, name) if alias in columns_by_lower_name
        ]:
            resolved_columns[name] = quote_identifier(
                columns_by_lower_name[matched_aliases[0]]
            )
    if missing_fields := [
        field
        for field, names in REQUIRED_COLUMNS.items()
        if resolved_columns.keys().isdisjoint(names)
    ]:
        raise MissingInputError(
            f"the deliveries have no column for {', '.join(missing_fields)}"
        )

    defaults = dict.fromkeys(
        ("over_no", "ball", "batter", "non_striker", "bowler"), "NULL"
    )
    column_exprs = defaults | resolved_columns
    renamed = df.selectExpr(
        *(f"{expr} AS {name}" for name, expr in column_exprs.items())
    )
    conformed = conform_to_schema(
        renamed,
        {name: EXPORT_SCHEMA.get(name, "bigint") for name in column_exprs},
        "deliveries",
    )
    return (
        conformed
        if "delivery_seq" in resolved_columns
        else _add_seq_in_file_order(conformed)
    )


def _add_seq_in_file_order(df: DataFrame) -> DataFrame:
    """Add a ``delivery_seq`` that increases monotonically in file order.

    Spark assigns files to tasks by size, so ``monotonically_increasing_id`` alone does not follow file order.
    Only the input splits are sorted; within a split, the low 33 bits of the id give the row order.
    """
    split_expr = "struct(input_file_name() AS file, input_file_block_start() AS start, spark_partition_id() AS task)"
    rows_with_split = materialize(
        df.selectExpr(
            "*", f"{split_expr} AS piece", "monotonically_increasing_id() AS row_id"
        )
    )
    numbered_splits = accumulate_in_slices(
        rows_with_split.select("piece").distinct(),
        Series([], ["piece"], position="piece_no"),
    )
    seq_expr = f"shiftleft(piece_no, 33) + row_id % {2**33} AS delivery_seq"
    return rows_with_split.join(numbered_splits, "piece").selectExpr(
        seq_expr, *df.columns
    )
