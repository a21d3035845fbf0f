"""Age bands of plan members."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# (label, exclusive lower bound, inclusive upper bound)
AGE_BANDS = (("<30", 0, 30), ("30-50", 30, 50), (">50", 50, 100))
AGE_BAND_LABELS = [label for label, _, _ in AGE_BANDS]


def age_band(age: Column) -> Column:
    """Return the band label for an age, or null if it falls outside all bands."""
    return F.coalesce(
        *[
            F.when((age > lower) & (age <= upper), label)
            for label, lower, upper in AGE_BANDS
        ]
    )
