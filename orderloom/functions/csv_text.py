"""Parse CSV text stored in a column, where Spark's file reader cannot be used.

`from_csv` parses only one record and does not expose its field count, so two regexes are used
instead. Possessive quantifiers keep matching linear in the text size, regardless of field length.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_QUOTED = r'"(?:[^"]++|"")*+"'
_FIELD = rf"(?:{_QUOTED})?+(?:[^,\r\n]++|\r(?!\n))*+"
_RECORD = rf"(?:\A\uFEFF)?+({_FIELD}(?:,{_FIELD})*+)(?:\r?\n|\z)"


def csv_records(content: Column) -> Column:
    """Split file content into records, dropping the byte-order mark and empty lines.

    A record ends at LF, CRLF or the end of the text; line breaks inside quotes are preserved.
    """
    return F.array_remove(F.regexp_extract_all(content, F.lit(_RECORD), 1), "")


def csv_fields(record: Column) -> Column:
    """Split a record into unquoted fields. Empty fields become null."""
    fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(f"({_FIELD}),"), 1
    )
    return F.transform(
        fields, lambda field: F.when(~field.isin("", '""'), _unquote(field))
    )


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        F.substr(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.like('"%"'), unquoted).otherwise(field)
