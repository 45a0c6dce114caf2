"""Approximate audience sizes and overlap using theta sketches instead of user lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recgraph.config import STUDY, Study
from recgraph.operators.overlap import with_pair_attributes
from recgraph.operators.similarity import minhash_pairs
from recgraph.operators.sketches import estimated_size, rolling_sketches, sketch_by
from recgraph.plans.export.audiences import (
    get_last_window_members,
    get_recommended_pairs,
)
from recgraph.plans.export.edges import (
    CHANNEL_PAIR_KEY,
    build_edges,
    with_channel_facts,
)
from recgraph.plans.export.shares import filter_known_users, channel_shares
from recgraph.scratch import materialize, materialize_all, resolve_output_folder
from recgraph.sources.readers import Sources
from recgraph.sources.tables import store


def build_daily_sketches(shares: DataFrame) -> DataFrame:
    """Build one user sketch per channel and day. These can be merged to estimate any period."""
    return sketch_by(
        filter_known_users(shares), ["creation_date", "channel_id"], "user_id"
    )


def audience_sketches(daily_sketches: DataFrame, study: Study) -> DataFrame:
    """Return each channel's rolling ``sketch`` and estimated ``users`` on days with an audience."""
    sketches = rolling_sketches(
        daily_sketches,
        "channel_id",
        "creation_date",
        study.window_ends,
        study.window_days,
    )
    return sketches.withColumn("users", estimated_size("sketch"))


def with_estimated_user_counts(pairs: DataFrame, sketches: DataFrame) -> DataFrame:
    """Add both channels' estimated audience sizes and common user count, defaulting to 0.

    Both inputs should be materialized. Each pair is joined to its smaller sketch first, so the
    large sketch of a frequently recommended channel is not shuffled once per pair.
    """
    seed_users = F.zeroifnull("seed_users")
    recommended_users = F.zeroifnull("recommended_users")
    ids_by_size = F.when(
        seed_users <= recommended_users, F.array(*CHANNEL_PAIR_KEY)
    ).otherwise(F.array(*reversed(CHANNEL_PAIR_KEY)))
    side_columns = {
        "smaller_channel_id": ids_by_size[0],
        "larger_channel_id": ids_by_size[1],
    }
    sized_pairs = materialize(
        with_channel_facts(pairs, sketches.drop("sketch")).withColumns(side_columns)
    )
    common_users = estimated_size(
        F.theta_intersection("smaller_sketch", "larger_sketch")
    )
    return with_channel_facts(
        sized_pairs, sketches.drop("users"), ["smaller", "larger"]
    ).select(
        *pairs.columns,
        seed_users.alias("approx_seed_users"),
        recommended_users.alias("approx_recommended_users"),
        F.least(common_users, seed_users, recommended_users).alias(
            "approx_common_users"
        ),
    )


def find_similar_channels_minhash(members: DataFrame, min_jaccard: float) -> DataFrame:
    """Find candidate channel pairs with MinHash and filter by estimated Jaccard similarity."""
    candidates, sketches = materialize_all(
        minhash_pairs(members, "channel_id", "user_id", min_jaccard),
        sketch_by(members, ["channel_id"], "user_id", F.count("*").alias("users")),
    )
    intersection_size, union_size = (
        estimated_size(set_op("sketch_1", "sketch_2"))
        for set_op in (F.theta_intersection, F.theta_union)
    )
    return (
        with_pair_attributes(candidates, sketches, "channel_id")
        .select(
            F.col("channel_id_1").alias("channel_1"),
            F.col("channel_id_2").alias("channel_2"),
            "users_1",
            "users_2",
            F.least(intersection_size / union_size, F.lit(1.0)).alias("approx_jaccard"),
        )
        .filter(F.col("approx_jaccard") >= min_jaccard)
    )


def approx_rolling_audience(
    spark: SparkSession, data_dir: str, study: Study = STUDY, output: str | None = None
) -> DataFrame:
    """Estimate rolling audience sizes from stored daily sketches instead of user lists.

    Returns the same rows as ``rolling_channel_audience``. Estimates are exact up to 4,096 users and
    typically within 2% above that. The sketches can be reused to estimate any other period.
    """
    shares = channel_shares(Sources(spark, data_dir), study)
    folder = resolve_output_folder(spark, output)
    daily_sketches = store(build_daily_sketches(shares), folder / "audience_sketches")
    estimates = audience_sketches(daily_sketches, study).select(
        "creation_date", "channel_id", F.col("users").alias("approx_user_count")
    )
    return store(estimates, folder / "estimated_audiences")


def approx_pair_overlap(
    spark: SparkSession, data_dir: str, study: Study = STUDY
) -> DataFrame:
    """Estimate user counts for recommended pairs at a cost independent of audience size.

    Returns the same rows as ``recommended_pair_overlap``, with 0 instead of null. The error in the
    common user count is typically under 2% of the geometric mean of the two audience sizes.
    """
    sources = Sources(spark, data_dir)
    sketches = audience_sketches(
        build_daily_sketches(channel_shares(sources, study)), study
    )
    pairs, sketches = materialize_all(
        get_recommended_pairs(build_edges(sources, study)),
        sketches.withColumn(
            "creation_date", F.date_sub("creation_date", study.audience_lead)
        ),
    )
    return with_estimated_user_counts(pairs, sketches)


def approx_similar_channels(
    spark: SparkSession, data_dir: str, study: Study = STUDY, min_jaccard: float = 0.2
) -> DataFrame:
    """Find channel pairs with similar audiences in the final window, approximated with MinHash.

    Returns one row per candidate pair with estimated Jaccard similarity of at least
    ``min_jaccard``, with exact audience sizes. The false negative rate is about 7% at a similarity
    of 0.2, and 0.2% at 0.3.
    """
    members = get_last_window_members(Sources(spark, data_dir), study)
    return find_similar_channels_minhash(members, min_jaccard)
