"""Formats of the shop's feeds, and parsers that produce the column names used by the jobs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.text import tokens
from millrace.sources.delimited import Field, LineFormat
from millrace.sources.json_records import JsonFormat

# Time zone used by the user database and the shop's apps.
SHOP_ZONE = "Asia/Shanghai"

BEHAVIOR = JsonFormat({"name": Field.TEXT, "id": Field.INTEGER, "aptime": Field.TEXT})
ORDER_RECORD = JsonFormat({"orderName": Field.TEXT, "id": Field.INTEGER})

ORDER_LINE = LineFormat(
    {"order_id": Field.INTEGER, "order_time": Field.TIME, "good_id": Field.INTEGER},
    "payload",
)
LINK = LineFormat({"user_id": Field.INTEGER, "order_id": Field.INTEGER})
FACT = LineFormat({"id": Field.INTEGER, "payload": Field.TEXT})
READING = LineFormat({"device": Field.TEXT, "ms": Field.TIME})


def order_records(records: DataFrame) -> DataFrame:
    """Decode ``order_id`` and ``order_name``, dropping malformed records and null IDs."""
    return (
        ORDER_RECORD.decode(records)
        .filter("id IS NOT NULL")
        .withColumnsRenamed({"id": "order_id", "orderName": "order_name"})
        .select("record_id", "rowtime", "arrived_at", "order_id", "order_name")
    )


def parsed_order_lines(records: DataFrame) -> DataFrame:
    """Parse the order feed, keeping both valid and rejected lines and dropping topic metadata."""
    return ORDER_LINE.parse(records.select("record_id", "arrived_at", "payload"))


def order_lines(records: DataFrame) -> DataFrame:
    """Return the valid lines of the order feed."""
    return ORDER_LINE.accepted(parsed_order_lines(records))


def words(lines: DataFrame) -> DataFrame:
    """Explode lines into one row per token, with ``word`` and its 0-based position ``pos``."""
    return lines.select("*", F.posexplode(tokens("line")).alias("pos", "word")).drop(
        "line"
    )
