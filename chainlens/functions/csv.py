"""CSV record fields as column expressions.

The patterns follow the common reading of a CSV record (comma separator,
double-quote quoting, a doubled quote inside quotes for a literal one, text
after a closing quote kept, an unclosed quote running to the end of the
line), so a raw line is split inside the JVM with no parser per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One field: quoted (with any text after the closing quote), quoted and
# unclosed to the end of the line, unquoted, or empty. The quoted body is
# possessive, so a closing quote is never taken from a doubled one.
_FIELD = r'(?:"(?:[^"]|"")*+"[^,]*|"(?:[^"]|"")*+$|[^",][^,]*|)'
_SECOND = "^" + _FIELD + ",(" + _FIELD[3:]  # capture the second field


def _unquote(raw: Column) -> Column:
    body = F.regexp_extract(raw, r'^"((?:[^"]|"")*+)"?(.*)$', 1)
    rest = F.regexp_extract(raw, r'^"((?:[^"]|"")*+)"?(.*)$', 2)
    return F.when(raw.startswith('"'), F.concat(F.replace(body, F.lit('""'), F.lit('"')), rest)).otherwise(raw)


def second_csv_field(line: Column | str) -> Column:
    """The second field of a one-line CSV record, or NULL with fewer than two."""
    c = F.col(line) if isinstance(line, str) else line
    raw = F.regexp_extract(c, _SECOND, 1)
    return F.when(c.rlike(_SECOND), _unquote(raw))
