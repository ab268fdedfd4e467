"""Co-locate candidates of a hash-based similarity search without materializing their pairs.

The input is a table of *index entries*. Each row says that a ``member`` is indexed under a ``key``
(``posts``), looks up that key (``probes``), or both. A probe and a posting with the same key form a
candidate pair. Members are sorted by connected component (``family``) and split into blocks of
bounded size. A *tile* is a pair of blocks, verified by one task. A skewed component with a third of
all rows is thus spread over many tasks, and each member is shuffled once per tile, not per pair.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.frames import union_all
from millrace.operators.graphs import connected_components
from millrace.storage import saved, saved_briefly


def find_collisions(entries_df: DataFrame) -> DataFrame:
    """Return entries whose key has a candidate pair, with the key's minimum member as ``hub``."""
    hubs_df = (
        entries_df.groupBy("key")
        .agg(
            F.expr("min(member) AS hub"),
            F.expr(
                "min(member) < max(member) AND any(probes) AND any(posts) AS is_met"
            ),
        )
        .filter("is_met")
        .select("key", "hub")
    )
    return saved(entries_df.join(saved(hubs_df), "key"))


def assign_families(collisions_df: DataFrame) -> DataFrame:
    """Label each colliding ``member`` with its connected component as ``family``."""
    return connected_components(
        collisions_df.selectExpr("member AS a", "hub AS b")
    ).toDF("member", "family")


def find_cross_party_collisions(entries_df: DataFrame) -> DataFrame:
    """Find collisions between different parties. Entries must have ``block`` and ``party``."""
    postings_df = entries_df.filter("posts")
    return _match_probes(
        _filter_cross_party_entries(entries_df.filter("probes"), postings_df),
        postings_df,
    )


def select_cheaper_collisions(
    first_df: DataFrame, second_df: DataFrame, members_df: DataFrame
) -> DataFrame:
    """Find cross-party collisions, probing only the cheaper of two indexes for each member.

    Each index must find all of a member's matches on its own; the one with shorter posting lists
    is used. Only members in ``members_df``, which supplies ``block`` and ``party``, are included.
    """
    index_dfs = [
        df.select("member", "key", "probes", "posts", F.lit(is_first).alias("is_first"))
        for df, is_first in ((first_df, True), (second_df, False))
    ]
    assignments_df = members_df.select("member", "block", "party")
    with saved_briefly(
        union_all(index_dfs).join(assignments_df, "member")
    ) as entries_df:
        postings_df = entries_df.filter("posts")
        cost_diff_sql = (
            "sum(if(is_first, n_rivals, -n_rivals)) OVER (PARTITION BY member)"
        )
        probes_df = (
            _filter_cross_party_entries(entries_df.filter("probes"), postings_df)
            .withColumn("excess", F.expr(cost_diff_sql))
            .filter("is_first = (excess <= 0)")
        )
        return _match_probes(probes_df, postings_df)


def find_candidate_block_pairs(entries_df: DataFrame) -> DataFrame:
    """For each ``block`` and ``party``, return every ``other_block`` containing a candidate.

    Entries must have a block and a party (members that need not be compared with each other).
    A key's dominant party is joined only to blocks containing another party, so its cost is
    linear rather than quadratic in the number of blocks it fills.
    """
    multi_party_df = _filter_multi_party_keys(entries_df)
    party_ranges = [
        F.expr(
            f"array(min(if({role}, party, NULL)), max(if({role}, party, NULL))) AS {name}"
        )
        for role, name in (("probes", "probers"), ("posts", "posters"))
    ]
    other_blocks_df = saved(
        multi_party_df.groupBy("key", F.col("block").alias("other_block"))
        .agg(*party_ranges, F.expr("every(leads) AS leader_only"))
        .withColumn(
            "leads",
            F.expr("explode(if(leader_only, array(false), array(false, true)))"),
        )
    )
    return (
        multi_party_df.join(other_blocks_df, ["key", "leads"])
        .filter("block != other_block")
        .filter(
            "probes AND (posters[0] != party OR posters[1] != party)"
            " OR posts AND (probers[0] != party OR probers[1] != party)"
        )
        .select("block", "party", "other_block")
        .distinct()
    )


def _match_probes(probes_df: DataFrame, postings_df: DataFrame) -> DataFrame:
    """Find collisions between the probes and postings from other parties."""
    probe_only_df = saved(
        probes_df.selectExpr(
            "member", "key", "block", "party", "probes", "false AS posts"
        )
    )
    matched_df = _filter_cross_party_entries(postings_df, probe_only_df).withColumn(
        "probes", F.lit(False)
    )
    return find_collisions(
        probe_only_df.union(matched_df.select(probe_only_df.columns)).drop(
            "block", "party"
        )
    )


def _filter_cross_party_entries(
    entries_df: DataFrame, other_df: DataFrame
) -> DataFrame:
    """Keep entries whose key appears in ``other_df`` under a different party.

    ``n_rivals`` counts the key's distinct (block, party) pairs in ``other_df``.
    """
    key_stats_df = other_df.groupBy("key").agg(
        F.expr("count(DISTINCT block, party) AS n_rivals"),
        F.expr("array(min(party), max(party)) AS rivals"),
    )
    return entries_df.join(saved(key_stats_df), "key").filter(
        "rivals[0] != party OR rivals[1] != party"
    )


def _filter_multi_party_keys(entries_df: DataFrame) -> DataFrame:
    """Keep keys spanning multiple parties and blocks. ``leads`` flags the most frequent party."""
    distinct_df = saved(
        entries_df.select("key", "block", "party", "probes", "posts").distinct()
    )
    dominant_parties_df = (
        distinct_df.groupBy("key", "party")
        .agg(
            F.expr("count(*) AS n"),
            F.expr("min(block) AS first"),
            F.expr("max(block) AS last"),
        )
        .groupBy("key")
        .agg(
            F.expr("max_by(party, n) AS leader"),
            F.expr("count(*) > 1 AND min(first) < max(last) AS is_contested"),
        )
        .filter("is_contested")
        .select("key", "leader")
    )
    flagged_df = distinct_df.join(saved(dominant_parties_df), "key").withColumn(
        "leads", F.expr("party = leader")
    )
    return saved(flagged_df.drop("leader"))
