"""Column expressions for parsing and formatting delimited (CSV/TSV) lines.

Spark's CSV reader creates one column per field, which does not work for matrices with tens of
thousands of features or with a schema that varies between files. These expressions parse a line's
fields into a single array column.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Possessive quantifiers prevent a stack overflow in the regex engine on very long lines.
_QUOTED_CONTENT_PATTERN = '(?:[^"]++|"")*+'


def infer_separator(file_name: str) -> str:
    """Return a comma if the file name ends in ``csv``, otherwise a tab."""
    return "," if file_name.endswith("csv") else "\t"


def split_fields(line: Column, separator: str) -> Column:
    """Split a line into fields and remove CSV quoting. Return null on an unterminated quote."""
    field_pattern = (
        f'{separator}("{_QUOTED_CONTENT_PATTERN}"?[^{separator}]*+|[^{separator}]*+)'
    )
    valid_field_pattern = f'(?:"{_QUOTED_CONTENT_PATTERN}"|(?!"))[^{separator}]*+'
    is_well_formed = line.rlike(
        rf"\A{valid_field_pattern}(?:{separator}{valid_field_pattern})*+\z"
    )
    raw_fields = F.regexp_extract_all(
        F.concat(F.lit(separator), line), F.lit(field_pattern), 1
    )
    return F.when(~line.contains('"'), F.split(line, separator)).when(
        is_well_formed, F.transform(raw_fields, _unquote)
    )


def _unquote(field: Column) -> Column:
    pattern = f'(?s)"({_QUOTED_CONTENT_PATTERN})"(.*)'
    content = F.replace(F.regexp_extract(field, pattern, 1), F.lit('""'), F.lit('"'))
    suffix = F.regexp_extract(field, pattern, 2)
    return F.when(field.startswith('"'), F.concat(content, suffix)).otherwise(field)


def split_by_file_name(line: Column, file_name: Column) -> Column:
    """Apply ``split_fields`` with the separator inferred from the file name."""
    return F.when(file_name.endswith("csv"), split_fields(line, ",")).otherwise(
        split_fields(line, "\t")
    )


def join_fields(separator: str, *fields: Column | str) -> Column:
    """Join fields into a delimited line, quoting where needed. Nulls become empty fields."""

    def quote_if_needed(field: Column | str) -> Column:
        text = (F.col(field) if isinstance(field, str) else field).cast("string")
        escaped = F.concat(
            F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"')
        )
        return F.coalesce(
            F.when(text.rlike(f'[{separator}"\r\n]'), escaped), text, F.lit("")
        )

    return F.concat_ws(separator, *map(quote_if_needed, fields))
