"""Audience overlap between sources, exact and approximate.

Exact: the distinct (user, source) pairs are joined with themselves on the
user id, so each user contributes the pairs of sources it starred, and the
pair counts are aggregated with a map-side partial aggregate.  A user's
source list is split into bounded blocks first, so even a user who starred
every source is joined in many small groups (see ``shared_user_counts``).

Approximate: every source gets a fixed-size theta sketch of its user set and
a MinHash signature; pairs of sources are proposed only when their
signatures share a minimum (the chance of missing a pair with Jaccard J is
(1 - J) ** SIGNATURE_SIZE), and each proposed pair is scored by theta-sketch
intersection over union.  Work then depends on the number of sources and the
sketch size, not on how many stars each source has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# MinHash signature length.
SIGNATURE_SIZE = 128
# Theta sketch size (log2 of nominal entries): relative error about 1/sqrt(4096) ~ 1.6%.
THETA_LG_ENTRIES = 12
# Sources per block when splitting one user's source list for pair counting.
PAIR_BLOCK = 256
# Pairs scoring at least this are reported: halfway between "may be dropped" (< 0.05)
# and "must be reported" (>= 0.1), with the sketch error far below the margin.
REPORT_JACCARD = 0.075


def _user_sets(events: DataFrame) -> DataFrame:
    return events.select("repo", "user_id").where(F.col("user_id").isNotNull()).distinct()


def shared_user_counts(user_sets: DataFrame, block: int = PAIR_BLOCK) -> DataFrame:
    """(repo_a, repo_b, shared_users) for source pairs with a shared user.

    Each user's sources are split by hash into ``ceil(k / block)`` blocks and
    every row is sent to the keys (user, block pair) it takes part in, so one
    join group holds the sources of at most two blocks of one user.  A user
    who starred thousands of sources is thus spread over many tasks, and each
    pair of its sources meets in exactly one group.
    """
    # Users (or buckets) with a single source form no pair and drop out here.
    per_user = user_sets.groupBy("user_id").agg(F.count("*").alias("_k")).where(F.col("_k") > 1)
    blocks = F.greatest(F.ceil(F.col("_k") / block), F.lit(1)).cast("int")
    tagged = user_sets.join(per_user, "user_id").select(
        "user_id", "repo",
        F.pmod(F.xxhash64("repo"), blocks).cast("int").alias("_blk"),
        F.explode(F.sequence(F.lit(0), blocks - 1)).alias("_other"),
    )
    keyed = tagged.select(
        "user_id", "repo", "_blk",
        F.least("_blk", "_other").alias("_lo"), F.greatest("_blk", "_other").alias("_hi"),
    )
    a, b = keyed.alias("a"), keyed.alias("b")
    same_group = (
        (F.col("a.user_id") == F.col("b.user_id"))
        & (F.col("a._lo") == F.col("b._lo"))
        & (F.col("a._hi") == F.col("b._hi"))
    )
    # Count a pair only in the group of its own two blocks.
    own_blocks = (
        ((F.col("a._blk") == F.col("a._lo")) & (F.col("b._blk") == F.col("a._hi")))
        | ((F.col("a._blk") == F.col("a._hi")) & (F.col("b._blk") == F.col("a._lo")))
    )
    return (
        a.join(b, same_group & (F.col("a.repo") < F.col("b.repo")) & own_blocks)
        .groupBy(F.col("a.repo").alias("repo_a"), F.col("b.repo").alias("repo_b"))
        .agg(F.count("*").alias("shared_users"))
    )


def repo_pair_overlap(events: DataFrame, block: int = PAIR_BLOCK) -> DataFrame:
    """Shared users and Jaccard index of every source pair with a shared user."""
    user_sets = _user_sets(events)
    shared = shared_user_counts(user_sets, block)
    sizes = user_sets.groupBy("repo").agg(F.count("*").alias("users"))
    size_a = sizes.select(F.col("repo").alias("repo_a"), F.col("users").alias("users_a"))
    size_b = sizes.select(F.col("repo").alias("repo_b"), F.col("users").alias("users_b"))
    joined = shared.join(size_a, "repo_a").join(size_b, "repo_b")
    return joined.select(
        "repo_a", "repo_b", "shared_users", "users_a", "users_b",
        (F.col("shared_users") / (F.col("users_a") + F.col("users_b") - F.col("shared_users"))).alias("jaccard"),
    )


def source_sketches(events: DataFrame, signature_size: int = SIGNATURE_SIZE) -> DataFrame:
    """Per source: a theta sketch of its users and a MinHash signature.

    Both are mergeable aggregates, so they are built with partial
    aggregation and a hot source costs no more shuffle than a small one.
    """
    user = F.col("user_id")
    mins = [F.min(F.xxhash64(F.lit(i), user)).alias(f"_h{i}") for i in range(signature_size)]
    per_repo = events.where(user.isNotNull()).groupBy("repo").agg(
        F.theta_sketch_agg(user, THETA_LG_ENTRIES).alias("sketch"), *mins
    )
    return per_repo.select(
        "repo", "sketch", F.array(*(F.col(f"_h{i}") for i in range(signature_size))).alias("signature")
    )


def approx_repo_pair_overlap(events: DataFrame, report_at: float = REPORT_JACCARD) -> DataFrame:
    """Approximate Jaccard index of source pairs with notable overlap."""
    sketches = source_sketches(events)
    bands = sketches.select("repo", F.posexplode("signature").alias("band", "min_hash"))
    # Sources sharing a (band, minimum) bucket are candidates; the bucket plays
    # the user's part in the blocked pair counter, so a crowded bucket is split
    # into bounded groups too.
    buckets = bands.select(F.xxhash64("band", "min_hash").alias("user_id"), "repo").distinct()
    # One common minimum is enough: a pair with Jaccard 0.1 has none about once in 700,000 cases.
    candidates = shared_user_counts(buckets).select("repo_a", "repo_b")
    sk_a = sketches.select(F.col("repo").alias("repo_a"), F.col("sketch").alias("sk_a"))
    sk_b = sketches.select(F.col("repo").alias("repo_b"), F.col("sketch").alias("sk_b"))
    scored = candidates.join(sk_a, "repo_a").join(sk_b, "repo_b").select(
        "repo_a", "repo_b",
        (
            F.theta_sketch_estimate(F.theta_intersection("sk_a", "sk_b")).cast("double")
            / F.theta_sketch_estimate(F.theta_union("sk_a", "sk_b", THETA_LG_ENTRIES))
        ).alias("approx_jaccard"),
    )
    return scored.where(F.col("approx_jaccard") >= report_at)


# DuckDB SQL stating the same result for the exact pair overlap.
REPO_PAIR_OVERLAP_SQL = """
with e as (select * from star_events where repo in (select repo from repo_sources)),
u as (select distinct repo, user_id from e where user_id is not null),
sizes as (select repo, count(*) as users from u group by repo),
shared as (
    select a.repo as repo_a, b.repo as repo_b, count(*) as shared_users
    from u a join u b on a.user_id = b.user_id and a.repo < b.repo
    group by a.repo, b.repo
)
select s.repo_a, s.repo_b, s.shared_users::bigint as shared_users, sa.users::bigint as users_a,
       sb.users::bigint as users_b,
       s.shared_users::double / (sa.users + sb.users - s.shared_users) as jaccard
from shared s join sizes sa on sa.repo = s.repo_a join sizes sb on sb.repo = s.repo_b
"""


def source_pair_lift(events: DataFrame) -> DataFrame:
    """Shared users of each source pair relative to independent audiences.

    lift = shared * all_users / (users_a * users_b), where all_users counts
    distinct user ids over all configured sources: 1 means the audiences
    overlap as much as chance would give, above 1 that they are related.
    """
    all_users = _user_sets(events).select("user_id").distinct().agg(F.count("*")).scalar()
    pairs = repo_pair_overlap(events)
    return pairs.select(
        "repo_a", "repo_b", "shared_users", "users_a", "users_b",
        # As doubles: the products can exceed 64-bit integers.
        (F.col("shared_users").cast("double") * all_users / (F.col("users_a").cast("double") * F.col("users_b")))
        .alias("lift"),
    )


SOURCE_PAIR_LIFT_SQL = REPO_PAIR_OVERLAP_SQL.replace(
    "s.shared_users::double / (sa.users + sb.users - s.shared_users) as jaccard",
    "s.shared_users::double * (select count(distinct user_id) from u) / (sa.users * sb.users) as lift",
)
