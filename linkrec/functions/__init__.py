"""Column expressions shared by the jobs; all run inside the JVM."""

from linkrec.functions.columns import (
    LOCAL_TIME_PATTERN,
    java_trim,
    local_timestamp,
    normalize_url,
    strict_int,
    strict_long,
    strip_one,
)

__all__ = [
    "LOCAL_TIME_PATTERN",
    "java_trim",
    "local_timestamp",
    "normalize_url",
    "strict_int",
    "strict_long",
    "strip_one",
]
