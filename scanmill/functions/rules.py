"""Point validation rules and rejection reasons."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from scanmill.functions.numeric import AXES

POINT_FIELDS = (*AXES, "intensity", "classification")

# Validation statuses and reason codes exposed to consumers of the clean and dirty outputs.
CLEAN = "clean"
DIRTY = "dirty"
VALID = "valid"
JSON_PARSE_ERROR = "json_parse_error"
PARSE_ERROR = "parse_error"
COORD_OUT_OF_BOUNDS = "coord_out_of_bounds"
INTENSITY_OUT_OF_RANGE = "intensity_out_of_range"
INVALID_CLASS = "invalid_class"

# Classification codes.
UNLABELLED = 0
GROUND_CLASSES = (1, 2, 3)
OBJECT_CLASSES = (4, 5, 6, 7, 8, 9)


@dataclass(frozen=True)
class PointRules:
    """Inclusive bounds for coordinates and intensity, and the allowed classes. NaN is always out of bounds."""

    x: tuple[float, float] = (-2000.0, 2000.0)
    y: tuple[float, float] = (-2000.0, 2000.0)
    z: tuple[float, float] = (-200.0, 500.0)
    intensity: tuple[float, float] = (0.0, 65535.0)
    classes: tuple[int, ...] = (0, 1, 2, 3, 4, 5, 6, 7, 8, 9)

    def accepts(self) -> Column:
        """Return a filter for the valid rows of a typed table. Supports Parquet predicate pushdown."""
        return F.expr(
            f"{self._within(*AXES, 'intensity')} AND {self._allowed('classification')}"
        )

    def reason(self) -> Column:
        """Return the reason code of the first rule a typed row fails, or ``valid``. Any null field is a parse error."""
        return self._first_fault(_any_null(*POINT_FIELDS), "classification")

    def loose_reason(self) -> Column:
        """Return the reason code for doubles from a schemaless source, where null means a field is missing.

        A missing intensity passes, a missing class is invalid, and a fractional class is truncated toward zero.
        """
        parse_error_sql = f"{_any_null(*AXES)} OR abs(classification) >= double('inf')"
        return self._first_fault(parse_error_sql, "try_cast(classification AS bigint)")

    def _first_fault(self, parse_error_sql: str, class_sql: str) -> Column:
        return F.expr(f"""CASE WHEN {parse_error_sql} THEN '{PARSE_ERROR}'
                WHEN NOT ({self._within(*AXES)}) THEN '{COORD_OUT_OF_BOUNDS}'
                WHEN NOT ({self._within("intensity")}) THEN '{INTENSITY_OUT_OF_RANGE}'
                WHEN {self._allowed(class_sql)} THEN '{VALID}'
                ELSE '{INVALID_CLASS}' END""")

    def _within(self, *columns: str) -> str:
        bounds = ((name, *getattr(self, name)) for name in columns)
        return " AND ".join(
            f"{name} >= double('{low}') AND {name} <= double('{high}')"
            for name, low, high in bounds
        )

    def _allowed(self, class_sql: str) -> str:
        return f"{class_sql} IN ({', '.join(map(str, self.classes))})"


def _any_null(*columns: str) -> str:
    return " OR ".join(f"{name} IS NULL" for name in columns)


DEFAULT_RULES = PointRules()


def verdict(reason: Column) -> Column:
    """Return ``clean`` if the reason is ``valid``, otherwise ``dirty``."""
    return F.when(reason == VALID, CLEAN).otherwise(DIRTY)
