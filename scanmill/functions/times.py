"""Arithmetic on ``timestamp_ntz`` values that does not depend on the session's time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from scanmill.functions.numeric import as_column

MICROS_PER_SECOND = 1_000_000

# Maximum plausible delay between a sensor reading's event time and its arrival.
MAX_DELAY_SECONDS = 48 * 3600


def timestamp_literal(text: str) -> Column:
    """Return a ``timestamp_ntz`` literal."""
    return F.lit(text).cast("timestamp_ntz")


def interval_seconds(seconds: int) -> Column:
    """Return an interval of the given number of seconds."""
    return F.expr("INTERVAL 1 SECOND") * seconds


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds from ``start`` to ``end``. Avoids ``timestampdiff``, which shifts times in a DST gap."""
    return (
        (as_column(end) - as_column(start)).cast("decimal(20,6)") * MICROS_PER_SECOND
    ).cast("bigint")


def add_micros(timestamp: Column, micros: Column) -> Column:
    return timestamp + F.expr("INTERVAL 1 MICROSECOND") * micros


def time_bucket(timestamp: Column | str, width_seconds: int) -> Column:
    """Return the index of the fixed-width bucket containing ``timestamp``, counted from the Unix epoch."""
    epoch_micros = micros_between(timestamp_literal("1970-01-01"), timestamp)
    width_micros = F.lit(width_seconds * MICROS_PER_SECOND).cast("bigint")
    return F.call_function(
        "div", epoch_micros - F.pmod(epoch_micros, width_micros), width_micros
    )


def received_on() -> Column:
    """Return the date of ``received_at``."""
    return F.col("received_at").cast("date").alias("received_on")
