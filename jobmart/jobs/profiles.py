"""Job that repairs and publishes user profiles."""

from pyspark.sql import DataFrame

from jobmart.operators.profiles import (
    repairs_to_profiles,
    build_term_dictionary,
    repairs,
    get_unresolved_profiles,
)
from jobmart.runtime import materialize
from jobmart.sources.files import replace_table
from jobmart.sources.tables import table_path


def publish_repaired_profiles(
    lake_df: DataFrame, profiles_df: DataFrame, root: str
) -> DataFrame:
    """Repair profiles using the lake's job names as a dictionary, and return the full ``repairs`` result.

    Overwrites two tables under ``root``: ``user_profiles.parquet``, which any job accepts in place of the
    raw profiles, and ``unknown``, a report of the entries that could not be repaired.
    """
    repairs_df = materialize(repairs(profiles_df, build_term_dictionary(lake_df)))
    replace_table(repairs_to_profiles(repairs_df), table_path(root, "user_profiles"))
    replace_table(get_unresolved_profiles(repairs_df), f"{root}/unknown")
    return repairs_df
