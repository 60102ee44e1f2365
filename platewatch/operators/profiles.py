"""Build, repair and sample restaurant profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, struct

from platewatch import rules
from platewatch.functions import categories
from platewatch.functions.addresses import address_street, address_zip
from platewatch.operators.rows import first_per_key, latest_version, exclude_known_keys
from platewatch.operators.sampling import sampling_hash, sample_rows
from platewatch.operators.skew import join_lookup

PLACE_DETAILS = ("dba_name", "address", "zip")


def build_new_profiles(
    matches: DataFrame, profiles: DataFrame, zip_from_street: bool = False
) -> DataFrame:
    """Build a classified profile for each matched place without one, using the first request that matched it."""
    first_matches_df = first_per_key(
        matches.filter(col("place_id").isNotNull()), ["place_id"], "request_no"
    )
    address = col("address")
    return exclude_known_keys(first_matches_df, profiles, "place_id").select(
        "place_id",
        "dba_name",
        "matched_name",
        address_street(address).alias("address"),
        coalesce(address_zip(address, zip_from_street), "zip").alias("zip"),
        "rating",
        "price_level",
        "user_ratings_total",
        "business_status",
        "types",
        categories.classify_venue(col("types")).alias("category"),
        categories.price_category(col("price_level")).alias("price_category"),
        categories.popularity_category(col("user_ratings_total")).alias(
            "popularity_category"
        ),
    )


def repair_types(profiles: DataFrame, checkpoints: DataFrame) -> DataFrame:
    """Overwrite `types` from each place's first checkpoint record, if any, and flag those rows as `repaired`."""
    records_df = checkpoints.filter(col("place_id").isNotNull()).select(
        "place_id", "file_name", "record_no", "types"
    )
    fixes_df = first_per_key(records_df, ["place_id"], struct("file_name", "record_no"))
    fixed_types = col("fixed_types")
    return (
        join_lookup(
            profiles,
            fixes_df.select("place_id", col("types").alias("fixed_types")),
            ["place_id"],
        )
        .withColumn("types", coalesce(fixed_types, "types"))
        .select(*profiles.columns, fixed_types.isNotNull().alias("repaired"))
    )


def get_profiles_with_venue_flags(profiles: DataFrame) -> DataFrame:
    """Return the latest profile of each place, with a 0/1 flag per venue type."""
    return latest_version(profiles, "place_id").withColumns(
        categories.venue_flags(col("types"))
    )


def get_open_places(profiles: DataFrame) -> DataFrame:
    """Return the name, address and ZIP of every place whose latest profile has an open status."""
    latest_df = latest_version(
        profiles, "place_id", [*PLACE_DETAILS, "business_status"]
    )
    return latest_df.filter(col("business_status") == rules.OPEN_STATUS).drop(
        "business_status"
    )


def sample_open_places(
    profiles: DataFrame, n: int = 30, seed: int = rules.SEED
) -> DataFrame:
    """Return a deterministic sample of open places."""
    return sample_rows(get_open_places(profiles), ["place_id"], n, seed).drop("rank")


def sample_profile_per_name(profiles: DataFrame, seed: int = rules.SEED) -> DataFrame:
    """Sample one current profile per business name, with the number of `places` sharing that name."""
    latest_df = latest_version(
        profiles, "place_id", ["dba_name", "matched_name", "address", "zip"]
    )
    hashed_df = latest_df.filter(col("dba_name").isNotNull()).withColumn(
        "draw", sampling_hash(["place_id"], seed)
    )
    return first_per_key(
        hashed_df, ["dba_name"], "draw", count("*").alias("places")
    ).drop("draw")
