"""Customer profiles that combine the latest message of each input topic into one row."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.schemas import DEMOGRAPHIC, DEMOGRAPHIC_FEATURES, HISTORY

PROFILE_SCHEMA = (
    "uuid bigint, demographic_seq bigint, age int, man int, woman int,"
    " history_seq bigint, products map<string, int>"
)


def merge_profiles(profiles: DataFrame) -> DataFrame:
    """Merge partial profiles into one per customer, keeping each topic's latest values by seq.

    Row order and duplicates do not affect the result. Partial aggregation runs before the shuffle.
    """
    return profiles.groupBy("uuid").agg(
        F.max("demographic_seq").alias("demographic_seq"),
        *(
            F.max_by(name, "demographic_seq").alias(name)
            for name in DEMOGRAPHIC_FEATURES
        ),
        F.max("history_seq").alias("history_seq"),
        F.max_by("products", "history_seq").alias("products"),
    )


def get_latest_profiles(messages: DataFrame) -> DataFrame:
    """Build one profile per customer from valid messages. Fields of a missing topic are null."""
    partial_profiles = messages.selectExpr(
        "*",
        f"if(topic = '{DEMOGRAPHIC}', seq, NULL) AS demographic_seq",
        f"if(topic = '{HISTORY}', seq, NULL) AS history_seq",
    )
    return merge_profiles(partial_profiles)


def filter_complete_profiles(profiles: DataFrame) -> DataFrame:
    """Return the profiles that have a message from both topics."""
    return profiles.filter("demographic_seq IS NOT NULL AND history_seq IS NOT NULL")
