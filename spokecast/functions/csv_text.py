"""Column expressions for parsing CSV lines.

Spark's CSV reader applies one schema to all files by position, which misaligns values when the
column order differs between files. These expressions let each line be parsed against its own
file's header.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

from spokecast.functions.literals import sql_string

# Field values that exporters write in place of a missing value.
NULL_TOKENS = (
    "",
    "\\N",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Matches a comma and the next field. Possessive quantifiers avoid a stack overflow on long fields.
_FIELD = r',(\uFEFF?"(?:[^"]++|"")*+"[^,]*+|[^,]*+)'


def _char_count_sql(line: str, character: str) -> str:
    return f"(octet_length({line}) - octet_length(replace({line}, '{character}', '')))"


def _split_quoted_fields_sql(line: str) -> str:
    return f"regexp_extract_all(concat(',', {line}), r'{_FIELD}', 1)"


def split_raw_fields(line: str) -> Column:
    """Split a line into fields, preserving quotes. Lines without quotes skip the regex."""
    return expr(
        f"""IF(contains({line}, '"'), {_split_quoted_fields_sql(line)}, split({line}, ','))"""
    )


def balanced_quotes_sql(line: str) -> str:
    """Return a SQL predicate that checks a line has an even number of double quotes."""
    return f"""(NOT contains({line}, '"') OR {_char_count_sql(line, '"')} % 2 = 0)"""


def field_count(line: str) -> Column:
    """Return the number of fields in a line, or null if its quotes are unbalanced."""
    return expr(f"""CASE
            WHEN NOT contains({line}, '"') THEN {_char_count_sql(line, ",")} + 1
            WHEN {balanced_quotes_sql(line)} THEN size({_split_quoted_fields_sql(line)})
        END""")


def _unquote_sql(field: str) -> str:
    return f"""CASE
        WHEN NOT startswith({field}, '"') THEN {field}
        WHEN endswith({field}, '"') THEN replace(substr({field}, 2, length({field}) - 2), '""', '"')
        ELSE regexp_replace(substr({field}, 2), '"("?)', '$1')
    END"""


def unquote(field: str) -> Column:
    """Strip a raw field's enclosing quotes and unescape doubled quotes."""
    return expr(_unquote_sql(field))


def header_names(line: str) -> Column:
    """Parse column names from a header line, stripping any byte-order mark."""
    fields = _split_quoted_fields_sql(rf"regexp_replace({line}, r'^\uFEFF', '')")
    return expr(f"transform({fields}, field -> {_unquote_sql('field')})")


def null_if_token(value: str) -> Column:
    """Replace any value in :data:`NULL_TOKENS` with null."""
    tokens = ", ".join(map(sql_string, NULL_TOKENS))
    is_short = f"octet_length({value}) <= {max(map(len, NULL_TOKENS))}"
    return expr(f"IF({is_short} AND {value} IN ({tokens}), NULL, {value})")
