"""Summaries of the loader's archived run logs.

Lines read ``dd/MM/yyyy HH:mm:ss - LEVEL:message`` in local time; the message
begins right after the first colon following the level.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LINE_RE = r"^(\d{2}/\d{2}/\d{4} \d{2}:\d{2}:\d{2}) - ([A-Za-z]+):(.*)$"


def parse_log_lines(logs: DataFrame) -> DataFrame:
    """Split each line into time, level and message (one row per line_id)."""
    d = logs.dropDuplicates(["line_id"])
    return d.select(
        "log_name", "line_no",
        F.to_timestamp_ntz(F.regexp_extract("line", LINE_RE, 1), F.lit("dd/MM/yyyy HH:mm:ss")).alias("ts"),
        F.regexp_extract("line", LINE_RE, 2).alias("level"),
        F.regexp_extract("line", LINE_RE, 3).alias("message"))


def load_log_summary(logs: DataFrame) -> DataFrame:
    """Per run log: start time, entity counts loaded (the last one when
    repeated), whether the feed version changed, whether an ERROR was logged
    and whether the run reached ``Closing session``."""
    p = parse_log_lines(logs)

    def count_of(pattern: str):
        n = F.regexp_extract("message", pattern, 1)
        return F.max_by(F.when(n != "", n.cast("int")), F.when(n != "", F.col("line_no")))

    return p.groupBy("log_name").agg(
        F.min_by("ts", "line_no").alias("started_at"),
        count_of(r"^Adding (\d+) trip updates").alias("n_trips"),
        count_of(r"^Adding (\d+) alerts").alias("n_alerts"),
        count_of(r"^Adding (\d+) vehicle").alias("n_vehicles"),
        F.max(F.col("message").startswith("Warning: feed version has changed")).alias("version_warning"),
        F.max(F.col("level") == "ERROR").alias("failed"),
        F.max(F.col("message").startswith("Closing session")).alias("finished"))


# Reference SQL (DuckDB) for load_log_summary; the tests compare against it.
LOAD_LOG_SUMMARY_SQL = """
WITH d AS (SELECT DISTINCT * FROM load_logs),
p AS (SELECT log_name, line_no,
             strptime(regexp_extract(line, '^(\\d{2}/\\d{2}/\\d{4} \\d{2}:\\d{2}:\\d{2}) - ', 1),
                      '%d/%m/%Y %H:%M:%S') AS ts,
             regexp_extract(line, '^[^-]+ - ([A-Za-z]+):', 1) AS level,
             regexp_extract(line, '^[^-]+ - [A-Za-z]+:(.*)$', 1) AS message
      FROM d)
SELECT log_name, arg_min(ts, line_no) AS started_at,
       CAST(arg_max(regexp_extract(message, '^Adding (\\d+) trip updates', 1), line_no)
            FILTER (WHERE regexp_matches(message, '^Adding \\d+ trip updates')) AS INTEGER) AS n_trips,
       CAST(arg_max(regexp_extract(message, '^Adding (\\d+) alerts', 1), line_no)
            FILTER (WHERE regexp_matches(message, '^Adding \\d+ alerts')) AS INTEGER) AS n_alerts,
       CAST(arg_max(regexp_extract(message, '^Adding (\\d+) vehicle', 1), line_no)
            FILTER (WHERE regexp_matches(message, '^Adding \\d+ vehicle')) AS INTEGER) AS n_vehicles,
       bool_or(starts_with(message, 'Warning: feed version has changed')) AS version_warning,
       bool_or(level = 'ERROR') AS failed,
       bool_or(starts_with(message, 'Closing session')) AS finished
FROM p GROUP BY 1
"""
