"""Values derived from a point's 8-bit ``red``, ``green`` and ``blue`` channels."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from scanmill.functions.numeric import total

CHANNELS = ("red", "green", "blue")
MAX_CHANNEL_VALUE = 255


def normalize_channel(channel: str) -> Column:
    """Scale a channel to [0, 1]. Out-of-range values are not clipped."""
    return F.col(channel) / MAX_CHANNEL_VALUE


def brightness() -> Column:
    """Return brightness scaled to [0, 1], or null if any channel is null."""
    return _channel_sum() / (3 * MAX_CHANNEL_VALUE)


def brightness_class() -> Column:
    """Bin brightness into equal-width ``dark``, ``medium`` and ``bright`` classes; null if any channel is null."""
    channel_sum = _channel_sum()
    return (
        F.when(channel_sum < MAX_CHANNEL_VALUE, "dark")
        .when(channel_sum < 2 * MAX_CHANNEL_VALUE, "medium")
        .when(channel_sum.isNotNull(), "bright")
    )


def _channel_sum() -> Column:
    return total(F.col(channel).cast("double") for channel in CHANNELS)
