"""Column expressions for raw CSV lines.

All of these are built-in Spark expressions, so they run inside the JVM and
stay in whole-stage code generation; no Python runs per row.
"""

from __future__ import annotations

import sys
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters trimmed from both ends of a line and of every field: U+0000 to U+0020.
TRIM_CHARS = "".join(chr(c) for c in range(0x21))

BOM = "﻿"

# A line is blank when it is empty or every character is whitespace:
# U+0009-U+000D, U+001C-U+001F and the Unicode space, line and paragraph
# separators (Zs, Zl, Zp) other than the no-break spaces U+00A0, U+2007, U+202F.
_NO_BREAK_SPACES = {0x00A0, 0x2007, 0x202F}
WHITESPACE_CHARS = "".join(
    [chr(c) for c in range(0x09, 0x0E)]
    + [chr(c) for c in range(0x1C, 0x20)]
    + [
        chr(c)
        for c in range(sys.maxunicode + 1)
        if unicodedata.category(chr(c)) in ("Zs", "Zl", "Zp") and c not in _NO_BREAK_SPACES
    ]
)

# One CSV field per match, after a comma is put in front of the line: runs of
# characters other than comma and quote, or quoted sections (an unclosed quote
# runs to the end of the line).
_FIELD_PATTERN = r',((?:[^,"]++|"[^"]*+"?)*+)'
# A comma with a character to trim beside it.
_PADDED_COMMA = r"[\x00-\x20],|,[\x00-\x20]"
# A quoted section inside a field; its content keeps doubled quotes for now.
_QUOTED_PATTERN = r'"((?:[^"]++|"")*+)"?'


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_blank(value: Column | str) -> Column:
    """True for an empty or all-whitespace line; null values count as blank."""
    v = _col(value)
    # Only a line that starts with whitespace can be blank; the others skip the scan.
    starts_blank = F.substring(v, 1, 1).isin(*WHITESPACE_CHARS)
    return v.isNull() | (v == "") | (starts_blank & (F.btrim(v, F.lit(WHITESPACE_CHARS)) == ""))


def clean_line(value: Column | str) -> Column:
    """Strip one leading byte-order mark, then trim U+0000-U+0020 at both ends.

    A null line gives ''. Inner characters, a second BOM and non-ASCII spaces stay.
    """
    v = F.coalesce(_col(value), F.lit(""))
    no_bom = F.when(v.startswith(BOM), F.substring(v, 2, 2147483647)).otherwise(v)
    # Most lines begin and end with other characters, and are clean as they are.
    clean = (F.substring(v, 1, 1) > " ") & (F.substring(v, -1, 1) > " ") & ~v.startswith(BOM)
    return F.when(clean, v).otherwise(F.btrim(no_bom, F.lit(TRIM_CHARS)))


def split_fields(clean: Column | str) -> Column:
    """Split a cleaned line into trimmed CSV fields.

    A comma outside quotes ends a field; a quote toggles quoting anywhere and is
    dropped; inside quotes a doubled quote is one literal quote; an unclosed quote
    runs to the end of the line. Fields are trimmed after unquoting, trailing empty
    fields count, and an empty line gives one empty field.

    Lines without a quote take a plain split, and only those with padding beside a comma have
    their fields trimmed; only quoted lines pay for the regular expressions. Either way the work
    grows in proportion to the line's length.
    """
    c = _col(clean)
    parts = F.split(c, ",", -1)
    plain = F.when(c.rlike(_PADDED_COMMA), F.transform(parts, lambda f: F.btrim(f, F.lit(TRIM_CHARS)))).otherwise(parts)
    raw = F.regexp_extract_all(F.concat(F.lit(","), c), F.lit(_FIELD_PATTERN), 1)
    quoted = F.transform(
        raw,
        lambda f: F.btrim(
            F.regexp_replace(F.regexp_replace(f, _QUOTED_PATTERN, "$1"), '""', '"'),
            F.lit(TRIM_CHARS),
        ),
    )
    return F.when(F.instr(c, '"') == 0, plain).otherwise(quoted)


def is_header(clean: Column | str, fields: Column | str, token: Column | str) -> Column:
    """True when a cleaned line is a header for the record type's token.

    Its first field equals the token. Case, quotes, padding and one leading BOM do not
    matter; an empty line is never a header.
    """
    t = F.lower(_col(token) if not isinstance(token, str) else F.lit(token))
    return (_col(clean) != "") & (F.lower(F.get(_col(fields), 0)) == t)


def utf16_units(text: Column | str) -> Column:
    """Length in UTF-16 code units: characters outside the BMP count two."""
    return (F.octet_length(F.encode(_col(text), "UTF-16BE")) / 2).cast("int")


def path_name(path: Column | str) -> Column:
    """Last segment of a slash-separated path."""
    return F.regexp_extract(_col(path), r"[^/]*$", 0)


def is_visible_path(path: Column | str) -> Column:
    """A landed file is read only when its name does not start with '_' or '.'."""
    name = path_name(path)
    return ~(name.startswith("_") | name.startswith("."))
