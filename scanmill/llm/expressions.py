"""Column expressions for text processing."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"


def split_words(text: Column) -> Column:
    """Split text into words on ASCII whitespace. Null text returns an empty array."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD), 0)


def normalize_whitespace(text: Column) -> Column:
    """Collapse each run of ASCII whitespace to a single space and trim both ends."""
    return F.trim(F.regexp_replace(text, r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " "))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    If referenced directly inside a lambda, ``value`` would be re-evaluated for each element.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def map_windows(
    items: Column, window_size: int, combine: Callable[[list[Column], Column], Column]
) -> Column:
    """Apply ``combine(elements, position)`` to each sliding window of ``window_size`` items.

    ``items`` is referenced repeatedly, so it must be cheap to evaluate.
    """
    heads = F.slice(items, 1, F.greatest(F.size(items) - (window_size - 1), F.lit(0)))
    return F.transform(
        heads,
        lambda head, i: combine(
            [head, *(items[i + k] for k in range(1, window_size))], i
        ),
    )
