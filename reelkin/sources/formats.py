"""Parsers for the input text formats, implemented as DataFrame transformations of numbered lines.

Each parser returns one row per line and adds the typed fields, a ``status`` and, for malformed or
unusable lines, a ``reason``. Whitespace is not trimmed and only ASCII digits are accepted.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    btrim,
    coalesce,
    col,
    expr,
    get,
    lit,
    min_by,
    nullif,
    rtrim,
    size,
    split,
    timestamp_seconds,
    transform,
    translate,
    when,
)

from reelkin.functions.text import fully_matches, unquote
from reelkin.sources.workspace import materialize

BLANK = "blank"
HEADER = "header"
MALFORMED = "malformed"
UNUSABLE = "unusable"
VALID = "good"
STATUSES = (BLANK, HEADER, MALFORMED, UNUSABLE, VALID)

# Column names in the headers of the CSV files.
USER_HEADER = "userId"
MOVIE_HEADER = "movieId"
CSV_COLUMN_NAMES = {
    "user_id": USER_HEADER,
    "movie_id": MOVIE_HEADER,
    "rating": "rating",
    "rated_at": "timestamp",
}

HEADER_MISMATCH_REASON = f"the header is not {','.join(CSV_COLUMN_NAMES.values())}"

# Validation patterns for the raw text of each field.
_ID_PATTERN = "-?[0-9]{1,18}"
_DECIMAL_PATTERN = "-?[0-9]{1,9}(?:[.][0-9]+)?"
_FIELD_PATTERNS = {
    "user_id": _ID_PATTERN,
    "movie_id": _ID_PATTERN,
    "rating": _DECIMAL_PATTERN,
    "rated_at": "[0-9]{1,10}",
}
_WEIGHT_LINE_PATTERN = (
    rf"\(\({_ID_PATTERN},{_ID_PATTERN}\),{_DECIMAL_PATTERN}(?:[eE][-+]?[0-9]{{1,2}})?\)"
)


def parse_rating_csv(lines: DataFrame) -> DataFrame:
    """Lenient ``userId,movieId,rating,timestamp`` lines, with the time in seconds since 1970.

    Fields may be quoted and further ones are ignored. A missing or empty field is null, which
    makes the line unusable but not malformed. Headers may stand anywhere.
    """
    return _parse_csv(lines, list(CSV_COLUMN_NAMES), _check_header_order())


def parse_named_ratings(lines: DataFrame) -> DataFrame:
    """Parse rating lines using each file's header, ignoring column order and case.

    Only the timestamp column is optional; if another is missing, every line in the file is
    malformed. ``is_complete`` flags lines that populate every column in their file's header.
    """
    fields = _extract_fields_by_header(lines, list(CSV_COLUMN_NAMES))
    has_required_cols = expr("user_id_at + movie_id_at + rating_at IS NOT NULL")
    non_empty = F.filter(
        F.slice("fields", 1, size("names")), lambda field: unquote(field) != ""
    )
    return _classify_fields(
        fields,
        list(CSV_COLUMN_NAMES),
        is_header=has_required_cols
        & (_ascii_lower(col("user_id")) == USER_HEADER.lower())
        & _is_repeated_header(),
        layout_fault=when(
            ~has_required_cols, "the file's header lacks userId, movieId or rating"
        ),
        is_complete=size(non_empty) == size("names"),
    )


def parse_pair_csv(lines: DataFrame) -> DataFrame:
    """Lenient ``userId,movieId`` lines, under the same rules as ``parse_rating_csv``."""
    return _parse_csv(lines, ["user_id", "movie_id"])


def parse_positional_ratings(lines: DataFrame) -> DataFrame:
    """Strictly parse rating lines with exactly four unquoted fields, ignoring the last one's value.

    Trailing empty fields are not counted.
    """
    fields = split(rtrim("line", lit(",")), ",", 5)
    names = ["user_id", "movie_id", "rating"]
    return _parse_positional(
        lines, fields, names, n_fields=4, objection=_check_header_order()
    )


def parse_positional_pairs(lines: DataFrame) -> DataFrame:
    """Strictly parse pair lines with exactly two unquoted IDs."""
    return _parse_positional(
        lines, split("line", ",", 3), ["user_id", "movie_id"], n_fields=2
    )


def parse_probe_csv(lines: DataFrame) -> DataFrame:
    """Parse pair lines using each file's header, ignoring column order and case.

    If the header is missing either ID column, every line in the file is malformed.
    """
    fields = _extract_fields_by_header(lines, ["user_id", "movie_id"])
    has_required_cols = col("user_id_at").isNotNull() & col("movie_id_at").isNotNull()
    return _classify_fields(
        fields,
        ["user_id", "movie_id"],
        is_header=has_required_cols & (col("line_no") == 1),
        layout_fault=when(
            ~has_required_cols,
            f"the file's header lacks {USER_HEADER} or {MOVIE_HEADER}",
        ),
    )


def parse_weight_text(lines: DataFrame) -> DataFrame:
    """Parse ``((user,neighbor),weight)`` lines, marking self-pairs as unusable."""
    is_well_formed = fully_matches(col("line"), _WEIGHT_LINE_PATTERN)
    fields = when(is_well_formed, split("line", ","))
    column_types = {"user_id": "bigint", "neighbor_id": "bigint", "weight": "double"}
    parsed = lines.withColumn("fields", fields).withColumns(
        {
            name: btrim(get("fields", position), lit("()")).cast(data_type)
            for position, (name, data_type) in enumerate(column_types.items())
        }
    )
    return _classify_lines(
        parsed,
        {name: col(name) for name in column_types},
        is_header=lit(False),
        fault=when(col("fields").isNull(), "not of the form ((user,neighbour),weight)"),
        shortfall=when(
            col("user_id") == col("neighbor_id"), "user and neighbour are equal"
        ),
    )


def _parse_csv(
    lines: DataFrame, names: list[str], objection: Column | None = None
) -> DataFrame:
    fields = lines.withColumn("fields", split("line", ",", len(names) + 1)).withColumns(
        {name: _get_csv_field(lit(position)) for position, name in enumerate(names)}
    )
    return _classify_fields(
        fields, names, col("user_id") == USER_HEADER, objection=objection
    )


def _parse_positional(
    lines: DataFrame,
    fields: Column,
    names: list[str],
    n_fields: int,
    objection: Column | None = None,
) -> DataFrame:
    tokenized = lines.withColumn("fields", fields).withColumns(
        {name: get("fields", position) for position, name in enumerate(names)}
    )
    return _classify_fields(
        tokenized,
        names,
        is_header=col("user_id") == USER_HEADER,
        layout_fault=when(size("fields") != n_fields, f"not exactly {n_fields} fields"),
        objection=objection,
    )


def _get_csv_field(position: Column) -> Column:
    return nullif(unquote(get("fields", position)), lit(""))


def _check_header_order() -> Column:
    """Return a rejection reason if a first-line header differs from the expected column order."""
    has_id_header = col("line").rlike(
        rf'(?i)(\A|,)"?({USER_HEADER}|{MOVIE_HEADER})"?(,|\z)'
    )
    expected_pattern = ",".join(f'"?{header}"?' for header in CSV_COLUMN_NAMES.values())
    matches_expected = col("line").rlike(rf"(?i)\A{expected_pattern}(,|\z)")
    return when(
        (col("line_no") == 1) & has_id_header & ~matches_expected,
        HEADER_MISMATCH_REASON,
    )


def _ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _parse_header_names() -> Column:
    return transform(split(_ascii_lower(col("line")), ","), unquote)


def _is_repeated_header() -> Column:
    return _parse_header_names() == col("names")


def _extract_fields_by_header(lines: DataFrame, columns: list[str]) -> DataFrame:
    """Add the file's header ``names``, plus each column's header position and raw value."""

    def get_position(column: str) -> Column:
        position = array_position("names", CSV_COLUMN_NAMES[column].lower())
        return (nullif(position, lit(0)) - 1).cast("int")

    headers = (
        lines.filter(col("line_no") == 1)
        .groupBy("file_name")
        .agg(min_by("line", "line_id").alias("line"))
        .select("file_name", _parse_header_names().alias("names"))
        .withColumns({f"{column}_at": get_position(column) for column in columns})
    )
    return (
        lines.join(materialize(headers), "file_name", "left")
        .withColumn("fields", split("line", ","))
        .withColumns(
            {column: _get_csv_field(col(f"{column}_at")) for column in columns}
        )
    )


def _cast_field(name: str) -> Column:
    if name == "rated_at":
        return timestamp_seconds(col(name).cast("bigint"))
    return col(name).cast("double" if name == "rating" else "bigint")


def _classify_fields(
    fields: DataFrame,
    names: list[str],
    is_header: Column,
    layout_fault: Column | None = None,
    objection: Column | None = None,
    **extra_columns: Column,
) -> DataFrame:
    """Classify lines by validating the string columns in ``names`` against their patterns."""
    errors = [] if layout_fault is None else [layout_fault]
    errors += [
        when(~fully_matches(col(n), _FIELD_PATTERNS[n]), f"invalid {n}") for n in names
    ]
    return _classify_lines(
        fields,
        {name: _cast_field(name) for name in names} | extra_columns,
        is_header,
        fault=coalesce(*errors),
        shortfall=coalesce(*(when(col(n).isNull(), f"missing {n}") for n in names)),
        objection=objection,
    )


def _classify_lines(
    lines: DataFrame,
    output_columns: dict[str, Column],
    is_header: Column,
    fault: Column,
    shortfall: Column,
    objection: Column | None = None,
) -> DataFrame:
    """Assign the first matching status to each line and populate values for well-formed lines.

    ``fault`` is the reason a line is malformed and ``shortfall`` the reason it is unusable; both
    are null otherwise. ``objection`` is a rejection reason that does not affect the status. Only
    lines with a reason retain their raw text, which the quarantine table needs.
    """
    status = (
        when(col("line").isNull() | (col("line") == ""), BLANK)
        .when(is_header, HEADER)
        .when(col("fault").isNotNull(), MALFORMED)
        .when(col("shortfall").isNotNull(), UNUSABLE)
        .otherwise(VALID)
    )
    is_well_formed = col("status").isin(VALID, UNUSABLE)
    objection = lit(None) if objection is None else objection
    is_rejected = col("status").isin(MALFORMED, UNUSABLE) | col("objection").isNotNull()
    return (
        lines.withColumns(
            {"fault": fault, "shortfall": shortfall, "objection": objection}
        )
        .withColumn("status", status)
        .select(
            "line_id",
            "file_name",
            "line_no",
            "status",
            when(is_rejected, coalesce("objection", "fault", "shortfall")).alias(
                "reason"
            ),
            when(is_rejected, col("line")).alias("line"),
            *(
                when(is_well_formed, value).alias(name)
                for name, value in output_columns.items()
            ),
        )
    )
