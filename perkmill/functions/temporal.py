"""Date and time expressions. All use UTC, regardless of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    MapType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from perkmill.functions.columns import ColumnOrName
from perkmill.functions.text import trim

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_DAY = 86_400

# Date formats used in posts: 2025-03-09, 2025/3/9 and 2025年3月9日.
DATE_PATTERN = r"\d{4}(?:-\d\d?-\d\d?|/\d\d?/\d\d?|年\d\d?月\d\d?日)"


def time_bucket(timestamp: ColumnOrName, seconds: int) -> Column:
    """Return the index of the timestamp's ``seconds``-wide bucket, counted from the Unix epoch."""
    micros = F.unix_micros(timestamp)
    bucket_micros = F.lit(seconds * MICROS_PER_SECOND)
    return F.call_function("div", micros - F.pmod(micros, bucket_micros), bucket_micros)


def utc_date(timestamp: ColumnOrName) -> Column:
    return F.date_from_unix_date(time_bucket(timestamp, SECONDS_PER_DAY).cast("int"))


def utc_month(timestamp: ColumnOrName) -> Column:
    """Return the first day of the timestamp's month in UTC."""
    return F.trunc(utc_date(timestamp), "month")


def parse_date(text: ColumnOrName) -> Column:
    """Parse the entire trimmed text as a date. Return null for other text or invalid dates."""
    date_str = F.regexp_extract(trim(text), rf"\A{DATE_PATTERN}\z", 0)
    return F.translate(date_str, "/年月日", "---").try_cast("date")


def format_iso_timestamp(timestamp: Column) -> Column:
    """Format a timestamp like 2025-03-09T04:05:06.007000+00:00, omitting the fraction if zero."""
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    timestamp_ntz = epoch + F.unix_micros(timestamp) * F.expr(
        "INTERVAL '0.000001' SECOND"
    )
    return F.concat(_format_iso_datetime(timestamp_ntz), F.lit("+00:00"))


def _format_iso_datetime(timestamp_ntz: Column) -> Column:
    # date_format would apply the session time zone. A cast does not, but drops trailing zeros.
    text = F.replace(timestamp_ntz.cast("string"), F.lit(" "), F.lit("T"))
    is_whole_second = F.date_part(F.lit("second"), timestamp_ntz) == F.second(
        timestamp_ntz
    )
    width = F.when(is_whole_second, len("2025-03-09T04:05:06"))
    return F.rpad(text, width.otherwise(len("2025-03-09T04:05:06.007000")), "0")


def format_temporals_as_iso(value: Column, data_type: DataType) -> Column:
    """Recursively format all dates and timestamps in the value as ISO-8601 strings."""
    match data_type:
        case TimestampType():
            return format_iso_timestamp(value)
        case TimestampNTZType():
            return _format_iso_datetime(value)
        case DateType():
            return value.cast("string")
        case StructType():
            fields = [
                format_temporals_as_iso(value[f.name], f.dataType).alias(f.name)
                for f in data_type
            ]
            return F.when(value.isNotNull(), F.struct(*fields))
        case ArrayType():
            return F.transform(
                value, lambda item: format_temporals_as_iso(item, data_type.elementType)
            )
        case MapType():
            with_iso_keys = F.transform_keys(
                value, lambda key, _: format_temporals_as_iso(key, data_type.keyType)
            )
            return F.transform_values(
                with_iso_keys,
                lambda _, item: format_temporals_as_iso(item, data_type.valueType),
            )
    return value
