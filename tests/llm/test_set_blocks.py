"""Sets that share a family over several blocks, and sets at the very edge of similarity."""

import numpy as np
import pytest

from tidemark.llm import ngram_join


def near_copies(n, size, changed, seed=3):
    """Sorted sets of random numbers that each differ from a common one in ``changed`` places."""
    rng = np.random.default_rng(seed)
    base = rng.integers(0, 1 << 47, size, dtype=np.uint64)
    sets = []
    for _ in range(n):
        own = base.copy()
        own[rng.choice(size, changed, replace=False)] = rng.integers(0, 1 << 47, changed, dtype=np.uint64)
        sets.append(np.unique(own))
    return sets


@pytest.mark.parametrize(("size", "percent"), [(7, 80), (20, 80), (90, 85), (400, 80), (1500, 85)])
def test_similar_sets_share_a_part_key(size, percent):
    sets = near_copies(60, size, size * (100 - percent) // 200)
    keys = [set(ngram_join.part_keys(x, percent).tolist()) for x in sets]
    for i, x in enumerate(sets):
        for j in range(i):
            common = len(np.intersect1d(x, sets[j]))
            if 100 * common >= percent * (len(x) + len(sets[j]) - common) and common < len(x):
                assert keys[i] & keys[j]


@pytest.mark.parametrize(("whole", "size"), [(True, 200), (False, 200), (True, 1030), (False, 1030)])
def test_links_of_split_families_connect_like_those_of_whole_ones(whole, size):
    # Around 1,024 n-grams the sketches of a family have two lengths.
    sets = [x[i % 2 * size // 100 :] for i, x in enumerate(near_copies(40, size, size // 40))] + near_copies(30, size, size // 40, seed=4)
    first = np.concatenate([[0], np.cumsum([len(x) for x in sets])])
    grams = np.concatenate(sets)
    content = grams if whole else ngram_join._sketches(grams, first)
    order = np.arange(len(sets))
    rows = ngram_join._Rows(np.ones(len(sets), dtype=np.int64), order, np.diff(first), content, whole)

    def groups(links):
        group = order.copy()
        for a, b in links:
            group[group == group[b]] = group[a]
        return {frozenset(np.flatnonzero(group == x).tolist()) for x in group}

    expected = {frozenset(range(40)), frozenset(range(40, 70))}
    assert groups(ngram_join._links(rows, 85)) == expected
    for split in (1, 25, 55):
        parts = [ngram_join._links(rows.cut(0, split), 85), ngram_join._links(rows.cut(split, 70), 85)]
        known = np.concatenate(parts)
        assert groups(np.concatenate([known, ngram_join._links(rows, 85, split, known)])) == expected


def test_family_of_long_documents_is_not_sent_around_in_small_blocks(spark):
    # Texts made up for the test: 300 documents of 5,000 words that differ in one, 12 MB of n-grams.
    common = " ".join(f"w{i}" for i in range(5000))
    rows = spark.range(0, 300, 1, 1).selectExpr("1L family", "5000L n", "id rep", f"concat('own', id, ' {common}') text")
    blocks = rows.mapInArrow(ngram_join._blocked(5, 80), ngram_join._BLOCK_DDL).selectExpr("block", "size(links) n").collect()
    assert [b["n"] for b in blocks] == [299]
