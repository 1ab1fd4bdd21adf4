"""Length-of-stay classes for bookings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Stay classes by nights, inclusive upper bounds; labels keep the feed's spelling.
STAY_CLASSES = (
    (4, "Short stay"),
    (10, "Standard stay"),
    (14, "standard extended stay"),
)
LONG_STAY_LABEL = "Long stay"
ERROR_LABEL = "Erroneus data"
CATEGORIES = [*(label for _, label in STAY_CLASSES), LONG_STAY_LABEL, ERROR_LABEL]


def stay_category(
    nights: Column,
    classes: tuple[tuple[int, str], ...] = STAY_CLASSES,
    long_label: str = LONG_STAY_LABEL,
    error_label: str = ERROR_LABEL,
) -> Column:
    """Label a stay by its nights; NULL or non-positive nights get the error label."""
    expr = F.when(nights.isNull() | (nights <= 0), F.lit(error_label))
    for upper, label in classes:
        expr = expr.when(nights <= upper, F.lit(label))
    return expr.otherwise(F.lit(long_label))
