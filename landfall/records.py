"""Record types of the two landing feeds.

A record type is data: a name, the feed (folder) it lands in, the header token
that marks a header line, and the lines table that holds its raw lines.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T


@dataclass(frozen=True)
class RecordType:
    name: str  # value of the record_type column
    feed: str  # value of the feed column, and the landing folder's name
    header_token: str  # first field of a header line, compared lower-case
    lines_table: str  # table of raw lines for this feed


CUSTOMER = RecordType("customer", "customers", "id", "customer_lines")
ORDER = RecordType("order", "orders", "order_id", "order_lines")
RECORD_TYPES = (CUSTOMER, ORDER)

# Join state lifetime: a remembered record expires six hours after it was written.
TTL_SECONDS = 6 * 60 * 60

# The target table stores text in columns of at most this many UTF-16 code units.
TARGET_TEXT_UNITS = 255

# Schema of a raw lines table as the file reader delivers it.
LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_path", T.StringType(), False),
        T.StructField("line_no", T.LongType(), False),
        T.StructField("value", T.StringType(), True),
        T.StructField("landed_at", T.TimestampType(), False),
    ]
)

AMOUNT_TYPE = T.DecimalType(18, 2)
TOTAL_TYPE = T.DecimalType(38, 2)

# Columns of the relational target table.
TARGET_COLUMNS = ["order_id", "customer_id", "customer_name", "city", "amount"]
TARGET_SCHEMA = T.StructType(
    [
        T.StructField("order_id", T.IntegerType(), False),
        T.StructField("customer_id", T.IntegerType(), False),
        T.StructField("customer_name", T.StringType(), False),
        T.StructField("city", T.StringType(), False),
        T.StructField("amount", AMOUNT_TYPE, False),
    ]
)


_SIMPLE_TYPES = {
    "string": T.StringType(),
    "int": T.IntegerType(),
    "bigint": T.LongType(),
    "long": T.LongType(),
    "double": T.DoubleType(),
    "boolean": T.BooleanType(),
    "timestamp": T.TimestampType(),
    "timestamp_ntz": T.TimestampNTZType(),
    "date": T.DateType(),
}


def _split_top(text: str, sep: str) -> list[str]:
    parts, depth, cur = [], 0, []
    for ch in text:
        if ch in "<(":
            depth += 1
        elif ch in ">)":
            depth -= 1
        if ch == sep and depth == 0:
            parts.append("".join(cur).strip())
            cur = []
        else:
            cur.append(ch)
    if "".join(cur).strip():
        parts.append("".join(cur).strip())
    return parts


def data_type(text: str) -> T.DataType:
    """A Spark type from its SQL name: simple types, decimal(p,s), struct<...>."""
    t = text.strip()
    low = t.lower()
    if low in _SIMPLE_TYPES:
        return _SIMPLE_TYPES[low]
    if low.startswith("decimal(") and low.endswith(")"):
        p, s = (int(x) for x in low[8:-1].split(","))
        return T.DecimalType(p, s)
    if low.startswith("struct<") and low.endswith(">"):
        return schema(",".join(_split_top(t[7:-1], ",")).replace(":", " "))
    raise ValueError(f"unsupported type {text}")


def schema(ddl: str) -> T.StructType:
    """A StructType from 'name type, name type, ...', without a running session."""
    fields = []
    for part in _split_top(ddl, ","):
        name, typ = part.split(None, 1)
        fields.append(T.StructField(name, data_type(typ), True))
    return T.StructType(fields)
