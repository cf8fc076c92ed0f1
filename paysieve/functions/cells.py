"""Parse CSV string cells into typed values. Unparseable cells become null."""

from __future__ import annotations

import math
import sys
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from paysieve.functions.times import parse_iso_time

# Accepted boolean values, in lower case.
TRUE_VALUES = ("true", "1")
FALSE_VALUES = ("false", "0")

# Accepted values of the label column, in lower case.
FRAUD_LABELS = ("1", "true", "fraud", "yes")
NORMAL_LABELS = ("0", "false", "normal", "no")

# Values that denote a normal payment in any target column, in lower case.
NORMAL_TARGETS = ("", "0", "false", "normal", "none", "nan", "no", "not_fraud")

# Restricts the strings that Spark can cast to a number to plain decimals.
_DECIMAL_CHARS_PATTERN = r"\A[0-9.eE +-]++\z"
_CSV_CELL_PATTERN = r'\G("(?:[^"]++|"")*+"|[^,]*+),'
_QUOTED_CELL_PATTERN = r'\A"(?:[^"]++|"")*+"\z'


def is_finite(number: Column) -> Column:
    """Check that the number is neither NaN nor infinite. Relies on Spark ordering NaN above every other number."""
    return F.abs(number) <= sys.float_info.max


def finite_or_null(number: Column) -> Column:
    """Replace NaN and infinity with null. Unlike a ``when``, this evaluates ``number`` only once."""
    return F.nanvl(number % math.inf, F.lit(None))


def null_if_empty(text: Column | str) -> Column:
    """Replace empty strings with null."""
    return F.nullif(text, F.lit(""))


def parse_number(cell: Column) -> Column:
    """Parse a finite decimal as a double, allowing scientific notation and surrounding spaces."""
    return F.when(
        cell.rlike(_DECIMAL_CHARS_PATTERN), finite_or_null(cell.try_cast("double"))
    )


def parse_whole_number(cell: Column) -> Column:
    """Parse a whole number, such as 3 or 3.0, that fits in a 32-bit integer."""
    number = parse_number(cell)
    return F.when(number == F.rint(number), number.try_cast("int"))


def parse_flag(cell: Column) -> Column:
    """Parse true/1 or false/0 as a boolean, ignoring case."""
    return F.when(_isin_ignore_case(cell, TRUE_VALUES), True).when(
        _isin_ignore_case(cell, FALSE_VALUES), False
    )


def parse_label(cell: Column) -> Column:
    """Parse a label as 1 (fraud) or 0 (normal), ignoring case and surrounding spaces. Unknown values become null."""
    return F.when(_isin_ignore_case(F.trim(cell), NORMAL_LABELS), 0).when(
        _isin_ignore_case(F.trim(cell), FRAUD_LABELS), 1
    )


def parse_target(cell: Column) -> Column:
    """Binarize any target column: 0 for null or ``NORMAL_TARGETS``, otherwise 1 (fraud), including scenario names."""
    return F.when(
        cell.isNull() | _isin_ignore_case(F.trim(cell), NORMAL_TARGETS), 0
    ).otherwise(1)


def _isin_ignore_case(cell: Column, values: Sequence[str]) -> Column:
    """Check whether the cell matches one of ``values``, ignoring case."""
    return cell.rlike(rf"(?i)\A(?:{'|'.join(values)})\z")


_PARSERS = {
    "double": parse_number,
    "int": parse_whole_number,
    "boolean": parse_flag,
    "timestamp": parse_iso_time,
}


def parse_cell(cell: Column, data_type: str) -> Column:
    """Parse the cell as ``data_type``."""
    return cell if data_type == "string" else _PARSERS[data_type](cell)


def split_csv_line(line: Column) -> Column:
    """Split a CSV line into any number of cells. Cells may be quoted, with embedded quotes escaped by doubling."""

    def unquote(cell: Column) -> Column:
        content = F.substring(cell, 2, F.length(cell) - 2)
        return F.when(
            cell.rlike(_QUOTED_CELL_PATTERN),
            F.replace(content, F.lit('""'), F.lit('"')),
        ).otherwise(cell)

    quoted_cells = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(_CSV_CELL_PATTERN), 1
    )
    return F.when(line.contains('"'), F.transform(quoted_cells, unquote)).otherwise(
        F.split(line, ",", -1)
    )
