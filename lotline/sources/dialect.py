"""The feed's CSV dialect, as Spark reader and writer options and as column expressions.

Fields are comma-separated. A double-quoted field may contain commas, line breaks and doubled
quotes; backslash is not an escape character. Lines end in LF or CRLF. A leading byte-order mark
and empty lines are ignored.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    substr,
    when,
)

BYTE_ORDER_MARK = "\ufeff"

READ_OPTIONS = {"header": True, "escape": '"', "multiLine": True}
WRITE_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Possessive quantifiers keep matching linear and avoid stack overflows. A quote is special only
# at the start of a field, so a stray one, as in 5" pipe, does not consume the following lines.
OPEN_QUOTE_PATTERN = r'"[^"]*+(?:""[^"]*+)*+'
QUOTED_FIELD_PATTERN = f'{OPEN_QUOTE_PATTERN}"'
FIELD_IN_FILE = rf"(?:{QUOTED_FIELD_PATTERN})?+[^,\r\n]*+(?:\r(?!\n)[^,\r\n]*+)*+"
RECORD = rf"(?!\r?\n|\z){FIELD_IN_FILE}(?:,{FIELD_IN_FILE})*+"
FIELD_AFTER_COMMA = rf",((?:{QUOTED_FIELD_PATTERN})?+[^,]*+)"
VALID_FIELD = rf'(?:{QUOTED_FIELD_PATTERN}|(?!")[^,]*+)'
ENDS_IN_OPEN_QUOTES = rf"\A(?:{VALID_FIELD},)*+{OPEN_QUOTE_PATTERN}\z"
VALID_QUOTED_RECORD = rf"\A(?:{VALID_FIELD},)*+{VALID_FIELD}\r?\z"


def split_records(text: Column) -> Column:
    """Split a file's text into its header and records, without line endings."""
    without_bom = when(
        text.startswith(BYTE_ORDER_MARK), substr(text, lit(2))
    ).otherwise(text)
    return regexp_extract_all(without_bom, lit(RECORD), 0)


def split_fields(record: Column) -> Column:
    """Split a record into fields, keeping quotes so callers unquote only the fields they use."""
    return regexp_extract_all(concat(lit(","), record), lit(FIELD_AFTER_COMMA), 1)


def unquote(field: Column) -> Column:
    unquoted = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(field.like('"%"'), unquoted).otherwise(field)
