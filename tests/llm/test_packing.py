"""Tests that sequence packing preserves all token IDs and chooses minimum-cost cut points."""

import math
import random
import zlib
from itertools import groupby, pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from snapledger.llm import packing, plans
from snapledger.llm.packing import (
    PackingConfig,
    assemble_sequences,
    find_optimal_cuts,
    pack_documents,
)
from snapledger.llm.tokens import ChunkEncoder, read_vocabulary
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    documents,
    generate_prose,
    collect_rows,
    with_clashing_columns,
)
from tests.support import row_multiset

FRAGMENTS = [
    *"ab1.,!' \n\t\r\x1c\x85\xa0é\u2003\u3000字😀",
    "  ",
    "'s",
    "'ll",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def encode():
    tokenizer = Tokenizer.from_str(read_vocabulary())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder():
    return ChunkEncoder(read_vocabulary())


@settings(max_examples=1_500, deadline=None, database=None, derandomize=True)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1, max_size=4
    )
)
def test_chunked_encoding_matches_full_text_encoding(encode, encoder, texts):
    ids, ends, _ = encoder.encode([text.encode() for text in texts])
    assert [part.tolist() for part in np.split(ids, ends[:-1])] == list(
        map(encode, texts)
    )


def test_packs_all_sample_tokens_with_under_2_percent_padding(
    spark, sample_dir, encode
):
    token_ids = {
        doc_id: np.array([*encode(text), 0], "<u4")
        for doc_id, text in collect_rows(spark, sample_dir)
    }
    pieces = (
        plans.packed_pieces(spark, sample_dir)
        .orderBy("sequence_id", "offset")
        .collect()
    )
    assert [
        doc_id for doc_id, _ in groupby(piece.doc_id for piece in pieces)
    ] == sorted(token_ids)
    doc_offsets = dict.fromkeys(token_ids, 0)
    sequence_lengths = {}
    for doc_id, start, length, checksum, doc_tokens, sequence_id, offset in pieces:
        assert (start, offset) == (
            doc_offsets[doc_id],
            sequence_lengths.get(sequence_id, 0),
        )
        assert (checksum, doc_tokens) == (
            zlib.crc32(token_ids[doc_id][start:][:length]),
            len(token_ids[doc_id]),
        )
        doc_offsets[doc_id], sequence_lengths[sequence_id] = (
            start + length,
            offset + length,
        )
    assert doc_offsets == {doc_id: len(ids) for doc_id, ids in token_ids.items()}
    assert max(sequence_lengths.values()) <= 1024
    padding = sum(
        1024 - length for length in sequence_lengths.values() if length.bit_count() > 1
    )
    assert padding < 0.02 * sum(sequence_lengths.values())


@pytest.mark.parametrize("seed", range(20))
def test_optimal_cut_cost_matches_brute_force(seed):
    rng = random.Random(seed)
    config = PackingConfig(size=32, shortest_unpadded=8)
    positions = np.cumsum([0, *rng.choices(range(1, 20), k=80)]).tolist()
    penalties = {position: rng.choice([0, 3, 20]) for position in positions}

    def cost(start, end):
        return (0 if end - start in (8, 16) else 32 - (end - start)) + penalties[end]

    min_cost = {0: 0}
    for end in positions[1:]:
        min_cost[end] = min(
            min_cost[start] + cost(start, end)
            for start in min_cost
            if end - start <= 32
        )
    cuts = find_optimal_cuts(
        np.array(positions), np.array(list(penalties.values())), config
    ).tolist()
    assert (cuts[0], cuts[-1], max(np.diff(cuts)) <= 32) == (0, positions[-1], True)
    assert (
        sum(cost(*sequence) for sequence in pairwise(cuts)) == min_cost[positions[-1]]
    )


def test_does_not_split_short_sentences(spark, encode):
    docs = documents(
        spark, [(n, "One more short sentence. " * (20 + n)) for n in range(20)]
    )
    pieces = pack_documents(docs, window=PackingConfig(size=64)).collect()
    assert {np.frombuffer(piece.ids, "<u4")[-1] for piece in pieces} == {
        0,
        *encode("."),
    }


def test_packs_edge_case_rows_in_order_regardless_of_partitioning(
    spark, encode, monkeypatch
):
    monkeypatch.setattr(packing, "RUN_BYTES", 3_000)
    sparse_id_rows = [(n**9 * (-1) ** n, generate_prose(n)) for n in range(100)]
    rows = [
        *EDGE_CASE_ROWS,
        *sparse_id_rows,
        (905, "a second text under one id"),
        (906, "x" * 9_000),
    ]
    docs = with_clashing_columns(documents(spark, rows))
    pieces, repartitioned = (
        pack_documents(docs.repartition(n), shard_documents=10) for n in (1, 7)
    )
    assert row_multiset(pieces) == row_multiset(repartitioned)
    assembled = assemble_sequences(pieces).orderBy("sequence_id").collect()
    sequences = [np.frombuffer(row.ids, "<u4") for row in assembled]
    rows.sort(key=lambda row: (-math.inf if row[0] is None else row[0], row[1] or ""))
    assert np.concatenate(sequences).tolist() == [
        n for _, text in rows for n in [*encode(text), 0]
    ]
    assert max(map(len, sequences)) <= 1024


def test_empty_input_returns_no_rows(spark):
    assert pack_documents(documents(spark, [])).isEmpty()


def test_rejects_tokenizer_incompatible_with_chunked_encoding(tmp_path):
    (tmp_path / "other.json").write_text('{"normalizer": null, "pre_tokenizer": null}')
    with pytest.raises(ValueError, match="byte-level"):
        read_vocabulary(str(tmp_path / "other.json"))
