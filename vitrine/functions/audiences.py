"""Customer segments used in report breakdowns."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def gender() -> Column:
    """Return 'man' or 'woman' when the two independent flags agree, otherwise 'other'."""
    man, woman = F.col("man"), F.col("woman")
    return (
        F.when((man == 1) & (woman == 0), "man")
        .when((man == 0) & (woman == 1), "woman")
        .otherwise("other")
    )


def age_band() -> Column:
    """Bucket the ``age`` column into bands. Invalid ages are bucketed like any other value."""
    age = F.col("age")
    return (
        F.when(age < 35, "under_35")
        .when(age <= 54, "35_to_54")
        .when(age > 54, "over_54")
        .otherwise("unknown")
    )
