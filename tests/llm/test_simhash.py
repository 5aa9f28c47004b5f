"""Test SimHash fingerprints and block-based near-duplicate search against brute-force references."""

import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import row_counter, documents, generate_text
from threadtone.llm import simhash


def _hamming_distance(left: int, right: int) -> int:
    return ((left ^ right) % (1 << 64)).bit_count()


def _to_signed_int64(bits: int) -> int:
    return int.from_bytes(bits.to_bytes(8), signed=True)


def _generate_clustered_fingerprints() -> list[int]:
    rng = random.Random(5)
    centres = [0, (1 << 64) - 1, rng.getrandbits(64)]
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 4)))
        for _ in range(300)
    )
    return [_to_signed_int64(rng.choice(centres) ^ mask) for mask in flip_masks] + [
        _to_signed_int64(rng.getrandbits(64)) for _ in range(20)
    ]


def test_fingerprint_is_weighted_bitwise_majority_of_term_hashes(spark):
    words = f"{generate_text(1, 300)} extraordinarily-long supercalifragilistic über".replace(
        "-", " "
    ).split()
    terms_df = spark.createDataFrame(
        Counter(words).items(), "term STRING, occurrences INT"
    )
    hashed_terms = terms_df.selectExpr(
        "xxhash64(xxhash64(term) & -16L | least(length(term), 15))",
        "term",
        "occurrences",
    ).collect()
    weighted_hashes = [
        (term_hash, min(len(term), 15) * occurrences.bit_length())
        for term_hash, term, occurrences in hashed_terms
    ]
    expected = sum(
        1 << bit
        for bit in range(64)
        if sum(w if term_hash >> bit & 1 else -w for term_hash, w in weighted_hashes)
        > 0
    )
    docs = documents(
        spark, [(1, " ".join(words)), (2, "... " + ",\n".join(reversed(words)).upper())]
    )
    assert row_counter(simhash.fingerprint_documents(docs)) == Counter(
        [(1, _to_signed_int64(expected)), (2, _to_signed_int64(expected))]
    )


def test_fingerprints_every_row_with_zero_only_for_blank_texts(spark, rows):
    fingerprints_df = simhash.fingerprint_documents(documents(spark, rows))
    assert row_counter(fingerprints_df, "doc_id", "fingerprint = 0") == Counter(
        (doc_id, not (text or "").strip()) for doc_id, text in rows
    )


def test_near_duplicates_are_closer_than_unrelated_texts(spark):
    texts = [generate_text(seed, 1_000) for seed in range(20)]
    rows = list(enumerate(texts + [f"{text} and one more remark" for text in texts]))
    fingerprints = dict(simhash.fingerprint_documents(documents(spark, rows)).collect())
    assert (
        max(_hamming_distance(fingerprints[i], fingerprints[i + 20]) for i in range(20))
        <= 4
    )
    assert (
        min(
            _hamming_distance(fingerprints[a], fingerprints[b])
            for a, b in combinations(range(20), 2)
        )
        >= 12
    )
    assert (
        spark.range(1)
        .select(simhash.hamming_similarity(F.lit(-1).cast("long"), F.lit(65_535)))
        .first()[0]
        == 0.25
    )


@pytest.mark.parametrize("radius", [1, 3])
def test_near_pairs_match_brute_force(spark, radius):
    fingerprints = _generate_clustered_fingerprints()
    df = spark.createDataFrame(
        list(enumerate(fingerprints)), "doc_id BIGINT, fingerprint BIGINT"
    )
    expected = [
        pair
        for pair in combinations(sorted(set(fingerprints)), 2)
        if _hamming_distance(*pair) <= radius
    ]
    assert row_counter(simhash.find_near_pairs(df, radius, slice_size=8)) == Counter(
        expected
    )


@pytest.mark.parametrize("prints, pairs", [([], []), ([None, None, 0, 0, 1], [(0, 1)])])
def test_near_pairs_ignore_null_and_duplicate_fingerprints(spark, prints, pairs):
    assert row_counter(
        simhash.find_near_pairs(
            spark.createDataFrame(zip(prints), "fingerprint BIGINT")
        )
    ) == Counter(pairs)


@pytest.mark.parametrize(
    "prints", [_generate_clustered_fingerprints(), []], ids=["clustered", "empty"]
)
def test_neighbours_match_brute_force(spark, as_if_large, prints):
    df = spark.createDataFrame(
        list(enumerate(prints)), "doc_id BIGINT, fingerprint BIGINT"
    )
    neighbours = [
        [
            other_id
            for other_id, other in enumerate(prints)
            if _hamming_distance(fingerprint, other) <= 3
        ]
        for fingerprint in prints
    ]
    expected = Counter(
        (doc_id, prints[doc_id], len(neighbour_ids) - 1, neighbour_ids[0])
        for doc_id, neighbour_ids in enumerate(neighbours)
    )
    assert row_counter(simhash.with_neighbours(df, slice_size=8)) == expected
