"""Text splitting and rendering.

Exported data was produced by code that split text the way the JVM's ``String.split`` does:
leading and inner empty pieces are kept, trailing empty pieces are dropped, an empty string is
one empty piece and a string made only of separators has no pieces. Spark's ``split`` keeps
trailing empty pieces, so :func:`split_like_jvm` trims them first.
"""

from __future__ import annotations

import re
import string

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_like_jvm(c, sep: str) -> Column:
    """Split on the literal separator ``sep`` with the JVM's rule for empty pieces.

    Returns ``array<string>``; a null input gives null, so ``explode`` emits no row for it.
    """
    c = _col(c)
    esc = re.escape(sep)
    trimmed = F.regexp_replace(c, f"(?:{esc})+\\z", "")
    return (
        F.when(c == "", F.array(F.lit("")))
        .when(trimmed == "", F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, esc, -1))
    )


def lower_ascii(c) -> Column:
    """A-Z in lower case and every other character as it is, whatever the locale."""
    return F.translate(_col(c), string.ascii_uppercase, string.ascii_lowercase)


def strip_one_cr(c) -> Column:
    """Drop one carriage return at the end of a line, as left by CRLF line ends."""
    return F.regexp_replace(_col(c), "\\r\\z", "")


def split_at_newline(c) -> Column:
    """Split file content at every LF, keeping every piece (the last may be empty)."""
    return F.split(_col(c), "\n", -1)


def split_lines_any_terminator(c) -> Column:
    """Split text into lines at LF, CRLF or CR, as a text-file reader does.

    A final terminator does not start a new line and empty content has no lines.
    """
    c = _col(c)
    pieces = F.split(c, "\r\n|\r|\n", -1)
    return (
        F.when(c == "", F.array().cast("array<string>"))
        .when(c.rlike("[\r\n]\\z"), F.slice(pieces, 1, F.size(pieces) - 1))
        .otherwise(pieces)
    )


def file_name(path) -> Column:
    """The last segment of a path."""
    return F.regexp_extract(_col(path), "([^/]*)\\z", 1)


def parent_folder(path) -> Column:
    """A path up to, not including, its last ``/``."""
    return F.regexp_extract(_col(path), "^(.*)/[^/]*\\z", 1)


def csv_field(c, null_text: str = "null") -> Column:
    """Render one value for a comma-separated line.

    A null becomes ``null_text``; a value holding a comma, a double quote, CR or LF is enclosed
    in double quotes with inner quotes doubled; other values are written as they are.
    """
    c = _col(c).cast("string")
    quoted = F.concat(F.lit('"'), F.replace(c, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(c.isNull(), F.lit(null_text)).when(c.rlike('[,"\r\n]'), quoted).otherwise(c)


def csv_line(cols, sep: str = ",", null_text: str = "null") -> Column:
    """Join rendered values into one delimited line; nulls keep their place as ``null_text``."""
    return F.concat_ws(sep, *[csv_field(c, null_text) for c in cols])


#: Characters that would end or quote a field, and the letter that stands for each after a backslash.
#: The backslash itself comes first when escaping and last when reading, so codes never mix.
_ESCAPES = (("\\", "s"), ("\n", "n"), ("\r", "r"), ('"', "q"), ("\0", "0"))


def reversible_field(c, sep: str = ",") -> Column:
    """A text as one field of an unquoted line, from which :func:`original_text` gets it back.

    Null becomes an empty field and every text starts with ``=``, so null, empty text and the word
    ``null`` stay apart, and spaces at either end are kept (the field ends with ``=`` too).
    """
    c = _col(c)
    for character, code in (*_ESCAPES, (sep, "c")):
        c = F.replace(c, F.lit(character), F.lit("\\" + code))
    return F.coalesce(F.concat(F.lit("="), c, F.lit("=")), F.lit(""))


def original_text(field, sep: str = ",") -> Column:
    """The text that :func:`reversible_field` wrote; null for a null or empty field."""
    c = F.when(F.length(_col(field)) > 1, F.substring(_col(field), F.lit(2), F.length(_col(field)) - 2))
    for character, code in reversed((*_ESCAPES, (sep, "c"))):
        c = F.replace(c, F.lit("\\" + code), F.lit(character))
    return c
