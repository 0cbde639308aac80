"""Tests for SimHash fingerprints, their index and benchmark contamination detection."""

import random
from itertools import product

import pytest
from pyspark.sql.functions import col

from snapledger.llm import plans, simhash
from snapledger.llm.decontamination import (
    DecontaminationConfig,
    find_leaks,
    flag_contaminated,
)
from tests.llm.samples import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    edited,
    generate_prose,
    collect_rows,
    with_clashing_columns,
)
from tests.support import row_multiset, make_df

BENCHMARK_ITEM = generate_prose("item", 50)


def items(spark, rows):
    return make_df(spark, list(rows), "item_id long, text string")


def test_contamination_flags_match_substring_search(spark, sample_dir):
    item_texts = [
        text.lower()
        for (text,) in collect_rows(spark, sample_dir, "benchmark", ["text"])
    ]
    expected = [
        (doc_id, any(item in text.lower() for item in item_texts))
        for doc_id, text in collect_rows(spark, sample_dir)
    ]
    actual = plans.benchmark_contamination(spark, sample_dir).select(
        "doc_id", "contaminated"
    )
    assert row_multiset(actual) == row_multiset(expected) and any(
        flag for _, flag in expected
    )


def test_fingerprint_is_bitwise_majority_of_word_hashes(spark):
    rng, sizes = random.Random(0), (1, 6, 21)
    hashes = [*(rng.getrandbits(64) - 2**63 for _ in range(30)), *[-1] * 25]

    def bitwise_majority(window):
        bits = (
            bit
            for bit in range(64)
            if 2 * sum(value >> bit & 1 for value in window) > len(window)
        )
        return sum(1 << bit for bit in bits)

    actual = simhash.compute_window_fingerprints(
        make_df(spark, [(hashes,)], "words array<long>"), sizes, 3
    )
    assert {
        (row.start, row.size): row.fingerprint % 2**64 for row in actual.collect()
    } == {
        (start, size): bitwise_majority(hashes[start : start + size])
        for size in sizes
        for start in range(0, len(hashes) - size + 1, 3)
    }


@pytest.mark.parametrize("radius", [0, 3, 7, 8])
def test_fingerprints_within_hamming_radius_share_index_key(spark, radius):
    rng, pairs = random.Random(radius), []
    for pair_id in range(300):
        fingerprint = rng.getrandbits(64)
        mask = sum(1 << bit for bit in rng.sample(range(64), radius))
        pairs.append((pair_id, 8, fingerprint - 2**63, (fingerprint ^ mask) - 2**63))
    df = make_df(spark, pairs, "pair int, size int, fingerprint long, other long")
    probes = df.withColumn("fingerprint", col("other")).select(
        "pair", simhash.probe_keys()
    )
    matches = df.select("pair", simhash.index_keys(radius)).join(
        probes, ["pair", "key"]
    )
    assert matches.select("pair").distinct().count() == 300


def test_finds_verbatim_copies_of_any_length_at_any_offset(spark):
    item_texts = {
        length: generate_prose(f"item {length}", length)
        for length in (5, 10, 11, 12, 18, 19, 35, 300)
    }
    rows = [
        (
            10 * length + offset,
            " ".join([*["x"] * offset, text.upper(), *["y"] * (offset % 2)]),
        )
        for length, text in item_texts.items()
        for offset in range(5)
    ]
    config = DecontaminationConfig(longest_window=32, max_index_rows=25_000)
    actual = find_leaks(
        documents(spark, rows), items(spark, item_texts.items()), config
    )
    assert row_multiset(
        actual.select("doc_id", "item_id", "similarity")
    ) == row_multiset((n, n // 10, 1.0) for n, _ in rows)


def test_tolerates_edits_up_to_threshold_and_downweights_boilerplate(spark):
    preamble = generate_prose("preamble", 40)
    words = BENCHMARK_ITEM.split()
    benchmark = [
        (1, BENCHMARK_ITEM),
        *((10 + n, f"{preamble} {generate_prose(n, 6)}") for n in range(20)),
    ]
    texts = [
        edited(BENCHMARK_ITEM, 25),
        " ".join(words[:44]),
        " ".join(words[:30]),
        edited(BENCHMARK_ITEM, 10, 20, 30),
    ]
    texts += [
        " ".join(reversed(words)),
        f"{preamble} {generate_prose('other')}",
        benchmark[4][1],
    ]
    actual = find_leaks(documents(spark, enumerate(texts)), items(spark, benchmark))
    assert row_multiset(
        actual.select("doc_id", "item_id", "similarity")
    ) == row_multiset(
        [(0, 1, round(41 / 46, 6)), (1, 1, round(40 / 46, 6)), (6, 13, 1.0)]
    )


def test_finds_edited_copies_with_90_percent_recall_and_no_false_positives(spark):
    def shingles(words):
        return set(zip(*(words[start:] for start in range(5))))

    rng = random.Random(0)
    rows = []
    expected_ids = set()
    originals = [generate_prose(f"item {n}", 14 + n).split() for n in range(46)]
    for doc_id, original in enumerate(originals * 20):
        words = original.copy()
        for _ in range(rng.randint(1, 2)):
            position = rng.randrange(len(words))
            words[position : position + 1] = rng.choice(
                [[], ["new"], ["new", words[position]]]
            )
        rows.append(
            (
                doc_id,
                " ".join(
                    [
                        generate_prose(doc_id, rng.randint(5, 12)),
                        *words,
                        generate_prose(-doc_id),
                    ]
                ),
            )
        )
        if len(shingles(original) & shingles(words)) >= 0.8 * len(shingles(original)):
            expected_ids.add(doc_id)
    benchmark = items(spark, enumerate(map(" ".join, originals)))
    actual_ids = {
        row.doc_id for row in find_leaks(documents(spark, rows), benchmark).collect()
    }
    assert (
        actual_ids <= expected_ids and len(actual_ids) >= 0.9 * len(expected_ids) > 300
    )


def test_finds_item_split_by_inserted_text(spark):
    # The benchmark items and the inserted text are synthetic.
    item_words = {
        length: generate_prose(f"item {length}", length).split()
        for length in (24, 31, 45, 59, 150)
    }
    rows, expected = [], []
    for length, n_inserted, thirds, offset in product(
        item_words, (6, 8, 12, 40), (1, 1.5, 2), range(4)
    ):
        words, split_at = item_words[length], int(length * thirds / 3)
        insertion = [f"aside{n}" for n in range(n_inserted)]
        doc_words = [*["x"] * offset, *words[:split_at], *insertion, *words[split_at:]]
        expected.append((len(rows), length, round((length - 8) / (length - 4), 6)))
        rows.append((len(rows), " ".join(doc_words)))
    benchmark = items(
        spark, ((length, " ".join(words)) for length, words in item_words.items())
    )
    actual = find_leaks(documents(spark, rows), benchmark)
    assert row_multiset(
        actual.select("doc_id", "item_id", "similarity")
    ) == row_multiset(expected)


def test_handles_edge_case_rows_in_documents_and_benchmark(spark):
    benchmark = items(
        spark,
        [
            (2, BENCHMARK_ITEM),
            (2, BENCHMARK_ITEM),
            (3, BENCHMARK_ITEM),
            (4, None),
            (5, ""),
            (6, LONG_TEXT[:12]),
        ],
    )
    rows = [
        *EDGE_CASE_ROWS,
        (906, f"{LONG_TEXT} {BENCHMARK_ITEM}"),
        *[(None, BENCHMARK_ITEM)] * 2,
    ]
    actual = flag_contaminated(with_clashing_columns(documents(spark, rows)), benchmark)
    assert row_multiset(
        actual.select("doc_id", "contaminated", "n_items", "item_id")
    ) == row_multiset(
        [
            *((doc_id, False, 0, None) for doc_id, _ in set(EDGE_CASE_ROWS)),
            (906, True, 2, 2),
            (None, True, 2, 2),
        ]
    )


def test_empty_input_returns_no_leaks(spark):
    assert find_leaks(
        documents(spark, []), items(spark, [(1, BENCHMARK_ITEM)])
    ).isEmpty()
    assert find_leaks(
        documents(spark, [(1, BENCHMARK_ITEM)]), items(spark, [])
    ).isEmpty()
