"""Parse CSV text into typed raw columns.

Numbers are parsed strictly: digits with an optional sign and, for doubles, an optional decimal point. Spark's own
casts would also accept padded text, ``1e3``, ``12d`` or ``NaN``, which indicate corrupt data in these files.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytally.schema import RAW_COLUMNS, RAW_FIELDS

INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)\z"

# Spark's casts are strict for strings of these characters, and the length limit prevents overflowing a double.
_PLAIN_NUMBER_PATTERN = r"\A[0-9.+-]{0,308}+\z"

_NUMBER_TYPES = ("int", "bigint", "double")

# Matches one field and its trailing comma, capturing the field without its outer quotes. The quantifiers are
# possessive so that a field of any length matches without backtracking.
_FIELD_PATTERN = r'"?((?<=")[^"]*+(?:""[^"]*+)*+|[^,]*+)"?,'

# Per-type patterns for values guaranteed to be valid: strings without embedded quotes, numbers too short to overflow.
_WELL_FORMED_NUMBER_PATTERNS = {
    "int": "[0-9]{0,9}+",
    "bigint": "[0-9]{0,18}+",
    "double": r"(?:[0-9]{1,18}+(?:\.[0-9]*+)?+)?+",
}
_WELL_FORMED_FIELD_PATTERNS = {
    "string": '(?:"[^"]*+"|[^,"]*+)',
    **{
        sql_type: f'(?:"{pattern}"|{pattern})'
        for sql_type, pattern in _WELL_FORMED_NUMBER_PATTERNS.items()
    },
}

# Matches only lines whose field count and types conform to the raw schema. A few valid lines do not match.
WELL_FORMED_LINE_PATTERN = (
    r"\A"
    + ",".join(_WELL_FORMED_FIELD_PATTERNS[field.type] for field in RAW_FIELDS)
    + r"\z"
)


def split_fields(line_col: str) -> Column:
    """Split a CSV line into unquoted fields. Unlike ``from_csv``, this preserves the original field count."""
    return F.expr(
        f"""transform(regexp_extract_all(concat({line_col}, ','), r'{_FIELD_PATTERN}', 1),
                      field -> replace(field, '""', '"'))"""
    )


def field_pattern(position: Column) -> Column:
    """Build a regex capturing the field at 1-based ``position`` in a comma-terminated line; null for position 0."""
    skip_pattern = F.format_string(r'\A(?:(?:"[^"]*+")*+[^,]*+,){%d}', position - 1)
    return F.when(position > 0, F.concat(skip_pattern, F.lit(_FIELD_PATTERN)))


def raw_column_positions(header_names: str) -> Column:
    """Return each raw column's 0-based position in an array of header names, or -1 if it is missing."""
    column_literals = ", ".join(f"'{name}'" for name in RAW_COLUMNS)
    return F.expr(
        f"transform(array({column_literals}), name -> int(array_position({header_names}, name)) - 1)"
    )


def build_safe_cast_sql(
    text_expr: str, sql_type: str, is_plain_expr: str = "false"
) -> str:
    """Build SQL that casts ``text_expr`` to ``sql_type``, yielding null for empty or unparsable text.

    Where ``is_plain_expr`` is true, the text is known to match ``_PLAIN_NUMBER_PATTERN`` and needs no further check.
    """
    if sql_type == "string":
        return f"nullif({text_expr}, '')"
    is_number = f"{text_expr} RLIKE r'{INTEGER_PATTERN}'"
    if sql_type == "double":
        is_number = f"{text_expr} RLIKE r'{DECIMAL_PATTERN}' AND abs(try_cast({text_expr} AS double)) < double('infinity')"
    return f"CASE WHEN {is_plain_expr} OR {is_number} THEN try_cast({text_expr} AS {sql_type}) END"


def parse_typed_records(
    lines_df: DataFrame, column_types: Mapping[str, str], *passthrough_cols: str
) -> DataFrame:
    """Parse the ``fields`` array into the columns in ``column_types``, followed by ``passthrough_cols``.

    The ``positions`` array holds each column's index in ``fields``, so one query plan handles any mix of headers. A
    single regex match validates all numbers in a well-formed line; only malformed lines are checked field by field.
    """
    field_exprs = {
        name: f"get(fields, positions[{index}])"
        for index, name in enumerate(column_types)
    }
    numeric_fields_sql = ", ".join(
        expr for name, expr in field_exprs.items() if column_types[name] != "string"
    )
    flagged_df = lines_df.selectExpr(
        "*",
        f"concat_ws('', {numeric_fields_sql}) RLIKE r'{_PLAIN_NUMBER_PATTERN}' AS _is_plain",
    )
    cast_exprs = {
        name: build_safe_cast_sql(
            expr, column_types[name], f"_is_plain AND {expr} != ''"
        )
        for name, expr in field_exprs.items()
    }
    return flagged_df.selectExpr(
        *(f"{expr} AS {name}" for name, expr in cast_exprs.items()), *passthrough_cols
    )


def find_first_invalid_number(column_types: Mapping[str, str]) -> Column:
    """Return the position of the first invalid numeric field. Expects the same input as ``parse_typed_records``."""
    first_invalid_positions = []
    for sql_type in _NUMBER_TYPES:
        positions = _field_positions_sql(column_types, sql_type).values()
        fields_sql = ", ".join(
            f"struct(get(fields, {position}) AS text, {position} AS place)"
            for position in positions
        )
        is_invalid = f"field.text != '' AND {build_safe_cast_sql('field.text', sql_type)} IS NULL"
        first_invalid_positions.append(
            F.expr(
                f"array_min(filter(array({fields_sql}), field -> {is_invalid}).place)"
            )
        )
    return F.least(*first_invalid_positions)


def _field_positions_sql(
    column_types: Mapping[str, str], sql_type: str
) -> dict[str, str]:
    """Map each column of type ``sql_type`` to a SQL expression for its position in ``fields``."""
    return {
        name: f"positions[{index}]"
        for index, name in enumerate(column_types)
        if column_types[name] == sql_type
    }
