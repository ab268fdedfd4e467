import random
from collections import Counter

from millrace.frames import create_local_df
from millrace.llm import tiles
from tests.support import row_multiset

MEMBERSHIP_SCHEMA = (
    "key bigint, block bigint, party bigint, probes boolean, posts boolean"
)


def test_candidate_block_pairs_match_brute_force(spark):
    rng = random.Random(8)
    roles = [(True, False), (False, True), (True, True)]
    rows = [
        (rng.randrange(40), rng.randrange(12), party, *rng.choice(roles))
        for party in rng.choices(range(5), [12, 1, 1, 1, 1], k=160)
    ]

    pairs_df = tiles.find_candidate_block_pairs(
        create_local_df(spark, rows, MEMBERSHIP_SCHEMA)
    )

    assert row_multiset(pairs_df) == Counter(
        {
            (block, party, other_block)
            for key, block, party, probes, posts in rows
            for other_key, other_block, other_party, other_probes, other_posts in rows
            if key == other_key and block != other_block and party != other_party
            if (probes and other_posts) or (posts and other_probes)
        }
    )


def test_skewed_party_is_paired_only_with_other_parties(spark):
    # A full self-join of these blocks would take hours.
    n_blocks = 400_000
    memberships = spark.range(n_blocks).selectExpr(
        "0L AS key",
        "id AS block",
        "if(id = 7, 1L, 2L) AS party",
        "true AS probes",
        "true AS posts",
    )

    assert tiles.find_candidate_block_pairs(memberships).count() == 2 * (n_blocks - 1)
