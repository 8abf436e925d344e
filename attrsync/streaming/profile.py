"""Change detection fed by the review and bonus streams, against static tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from attrsync.plans.changes import detect_changes
from attrsync.plans.profile import ProfileRules, assemble_profile, eligible_users
from attrsync.sources.store import Table
from attrsync.streaming.bonus import GRANTS, STATE_KEYS, stream_grants, stream_unclaimed_bonus_counts, unclaimed_from_grants
from attrsync.streaming.review import LATEST_REVIEW, stream_latest_review
from attrsync.streaming.state import compact, open_state


@dataclass(frozen=True)
class StreamState:
    """Folders of the maintained state tables and the two stream checkpoints."""

    root: str

    def reviews(self, spark: SparkSession) -> Table:
        return Table(spark, f"{self.root}/latest_review", LATEST_REVIEW)

    def grants(self, spark: SparkSession) -> Table:
        return Table(spark, f"{self.root}/grants", GRANTS)

    @property
    def review_checkpoint(self) -> str:
        return f"{self.root}/checkpoints/reviews"

    @property
    def bonus_checkpoint(self) -> str:
        return f"{self.root}/checkpoints/bonuses"

    def compact(self, spark: SparkSession) -> None:
        """Fold both update logs to one row per key, between two runs of the streams."""
        compact(open_state(spark, self.reviews(spark), LATEST_REVIEW), ["username"])
        compact(open_state(spark, self.grants(spark), GRANTS), STATE_KEYS)


def stream_account_state(
    spark: SparkSession,
    review_source: str,
    bonus_source: str,
    rules: ProfileRules,
    state: StreamState,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Consume both streams; return the latest review and the unclaimed bonus count per username that has either."""
    reviews = stream_latest_review(
        spark, review_source, rules.brand, state.reviews(spark), state.review_checkpoint, max_files_per_trigger
    )
    counts = stream_unclaimed_bonus_counts(
        spark, bonus_source, rules.as_of, state.grants(spark), state.bonus_checkpoint, max_files_per_trigger
    )
    return reviews.join(counts, "username", "full")


def stream_profile_changes(
    spark: SparkSession,
    review_source: str,
    bonus_source: str,
    accounts: DataFrame,
    crm: DataFrame,
    snapshot: DataFrame,
    rules: ProfileRules,
    state: StreamState,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Consume both streams into their state tables, then detect changes against the snapshot.

    The static tables are read once, when the final profile is assembled.
    """
    reviews = stream_latest_review(
        spark, review_source, rules.brand, state.reviews(spark), state.review_checkpoint, max_files_per_trigger
    )
    grants = stream_grants(
        spark, bonus_source, rules.as_of, state.grants(spark), state.bonus_checkpoint, max_files_per_trigger
    )
    brand_grants = grants.where(grants["username"].contains(rules.brand))
    profile = assemble_profile(
        eligible_users(accounts, crm, rules), reviews, unclaimed_from_grants(brand_grants)
    )
    return detect_changes(profile, snapshot)
