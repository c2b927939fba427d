"""Access-log field patterns and the column expressions that apply them.

Each field is group 1 (or 1-3 for the request) of the first match of its
pattern; no match gives '' for text and NULL for numbers.  The patterns are
deliberately narrow and must stay as they are for results to agree with
existing log reports:

* host:    ``(^\\S+\\.[\\S+\\.]+\\S+)\\s``  (needs a dot, so 'localhost' gives '')
* time:    ``\\[(\\d{2}/\\w{3}/\\d{4}:\\d{2}:\\d{2}:\\d{2} [+-]\\d{4})]``  (either offset sign)
* request: ``"(\\S+)\\s(\\S+)\\s*(\\S*)"``  (method, endpoint, optional protocol)
* status:  ``\\s(\\d{3})\\s``
* size:    ``\\s(\\d+)$``  (so '-' sizes and combined-format lines give NULL)
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Field patterns of a Common Log Format line, in field order.
HOST_PATTERN = r"(^\S+\.[\S+\.]+\S+)\s"
TIME_PATTERN = r"\[(\d{2}/\w{3}/\d{4}:\d{2}:\d{2}:\d{2} [+-]\d{4})]"
REQUEST_PATTERN = r"\"(\S+)\s(\S+)\s*(\S*)\""
STATUS_PATTERN = r"\s(\d{3})\s"
SIZE_PATTERN = r"\s(\d+)$"

# How the time field is written, e.g. '01/Mar/2026:19:00:00 -0500'.
TIME_FORMAT = "dd/MMM/yyyy:HH:mm:ss Z"


def parsed_log_columns(value: str = "value") -> list[Column]:
    """The seven parsed fields of a log line, as named columns."""
    v = F.col(value)
    return [
        F.regexp_extract(v, HOST_PATTERN, 1).alias("host"),
        F.regexp_extract(v, TIME_PATTERN, 1).alias("timestamp"),
        F.regexp_extract(v, REQUEST_PATTERN, 1).alias("method"),
        F.regexp_extract(v, REQUEST_PATTERN, 2).alias("endpoint"),
        F.regexp_extract(v, REQUEST_PATTERN, 3).alias("protocol"),
        F.regexp_extract(v, STATUS_PATTERN, 1).try_cast("int").alias("status"),
        F.regexp_extract(v, SIZE_PATTERN, 1).try_cast("bigint").alias("content_size"),
    ]


def event_time(timestamp: str = "timestamp") -> Column:
    """The instant a time field names, offset applied; NULL when it cannot be read."""
    return F.try_to_timestamp(F.col(timestamp), F.lit(TIME_FORMAT))
