"""Test that sequence packing matches the brute-force optimum and preserves all tokens in order."""

import os
import random
from collections import Counter
from itertools import accumulate, combinations, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models

from parcelproof.llm import packing
from parcelproof.llm.packing import (
    PackingConfig,
    find_optimal_cuts,
    pack_documents,
    explode_sequence_pieces,
)
from parcelproof.llm.tokens import ChunkEncoder, load_tokenizer
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_df,
    generate_text,
    with_conflicting_columns,
)

WINDOWS = PackingConfig(end_id=1, length=256, pad_id=7, stride=16)
EDGE_CASE_FRAGMENTS = [
    *"aJ1 \t\n\r.,!'é\xa0\u2003\u3000\x85\u030c\x1cΣİ»📦",
    "'s",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def tokenizer_file():
    return str(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


@pytest.fixture(scope="module")
def ids_of(tokenizer_file):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


def unpack(token_ids: bytes) -> list[int]:
    return np.frombuffer(token_ids, "<u4").tolist()


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_chunked_encoding_matches_full_text_encoding(name):
    tokenizer = load_tokenizer(Path(os.environ["TOKENIZER_DIR"], name))
    encoder = ChunkEncoder(tokenizer, {})

    @settings(deadline=None, database=None, derandomize=True, max_examples=300)
    @given(
        st.lists(
            st.none()
            | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=30).map("".join)
        )
    )
    def assert_same_token_ids(texts):
        actual = [
            encoded.ids.tolist()
            for encoded in encoder.encode(pa.array(texts, pa.string()))
        ]
        assert actual == [
            tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts
        ]

    assert_same_token_ids()


def test_sentences_start_after_terminal_punctuation_and_newlines(tokenizer_file):
    encoder = ChunkEncoder(load_tokenizer(tokenizer_file), {})
    first, second = encoder.encode(pa.array(["a b. c 3.5 d\ne, f!", " g"]))
    assert (first.sentence_starts.tolist(), second.sentence_starts.tolist()) == (
        [3, 8],
        [],
    )


def test_rejects_tokenizer_that_does_not_split_words(tmp_path):
    Tokenizer(models.WordLevel({"?": 0}, unk_token="?")).save(
        str(tmp_path / "whole.json")
    )
    with pytest.raises(ValueError, match="does not split"):
        load_tokenizer(tmp_path / "whole.json")


def test_cuts_match_brute_force_minimum_cost():
    rng = random.Random(1)
    for _ in range(150):
        positions = [
            0,
            *accumulate(rng.randint(1, 10) for _ in range(rng.randint(1, 9))),
        ]
        penalty = {position: rng.choice([0, 0, 3, 12]) for position in positions}

        def compute_cost(cuts):
            return sum(
                10 - b + a + penalty[b] if b - a <= 10 else 999
                for a, b in pairwise(cuts)
            )

        candidate_cuts = (
            c
            for size in range(len(positions))
            for c in combinations(positions[1:-1], size)
        )
        actual = find_optimal_cuts(positions, list(penalty.values()), 10)
        assert (actual[0], actual[-1]) == (0, positions[-1])
        assert compute_cost(actual) == min(
            compute_cost([0, *cuts, positions[-1]]) for cuts in candidate_cuts
        )


def test_edge_case_documents_round_trip_in_order(
    spark, tokenizer_file, ids_of, monkeypatch
):
    monkeypatch.setattr(packing, "_MAX_TOKENS_AT_ONCE", 2000)
    rng = random.Random(2)
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(rng, rng.randint(1, 40)) for _ in range(80)),
    ]
    input_rows = [
        (None, "No id."),
        *enumerate(texts, -5),
        (500, "Twice."),
        (500, "Twice."),
    ]
    docs = with_conflicting_columns(
        make_df(spark, DOCS_SCHEMA, input_rows[::-1]), "place stretch length key"
    )
    packed = pack_documents(docs, tokenizer_file, WINDOWS, stretch_bytes=10_000)
    sequences = sorted(packed.collect())

    token_stream = [
        token for row in sequences for token in unpack(row.token_ids)[: row.length]
    ]
    assert token_stream == [token for _, text in input_rows for token in ids_of(text)]
    for row in sequences:
        padding = 0 if row.length.bit_count() == 1 else WINDOWS.length - row.length
        assert (
            padding >= 0
            and unpack(row.token_ids)[row.length :] == [WINDOWS.pad_id] * padding
        )
        boundaries = [0, *accumulate(piece.length for piece in row.pieces)]
        assert [*(piece.offset for piece in row.pieces), row.length] == boundaries

    expected = {doc_id: ids_of(text) for doc_id, text in input_rows}
    for piece in explode_sequence_pieces(packed).collect():
        ids = expected[piece.doc_id]
        assert unpack(piece.token_ids) == ids[piece.start : piece.start + piece.length]
        assert piece.doc_tokens == len(ids)
    repartitioned = pack_documents(
        docs.repartition(3), tokenizer_file, WINDOWS, stretch_bytes=10_000
    )
    assert sorted(repartitioned.collect()) == sequences


def test_splits_prose_only_at_sentence_boundaries_with_little_padding(
    spark, tokenizer_file, ids_of
):
    rng = random.Random(3)
    docs = make_df(
        spark,
        DOCS_SCHEMA,
        [(n, generate_text(rng, rng.randint(5, 200))) for n in range(150)],
    )
    pieces = explode_sequence_pieces(
        pack_documents(docs, tokenizer_file, PackingConfig(end_id=1))
    ).collect()
    assert {unpack(piece.token_ids)[-1] for piece in pieces} == set(ids_of("."))
    capacity = 2048 * len({piece.sequence_id for piece in pieces})
    assert sum(piece.length for piece in pieces) > 0.98 * capacity


def test_distributes_tied_sort_keys_across_partitions(spark, tokenizer_file):
    rng = random.Random(4)
    docs = make_df(
        spark, DOCS_SCHEMA, [(n, generate_text(rng, 2)) for n in range(1200)]
    )
    packed = pack_documents(
        docs, tokenizer_file, WINDOWS, "doc_id div 600", stretch_bytes=8000
    )
    pieces = (
        explode_sequence_pieces(packed)
        .filter("start = 0")
        .select("sequence_id", "offset", "doc_id")
    )
    sorted_pieces = sorted(pieces.collect())
    halves = [
        sorted(piece.doc_id for piece in half)
        for half in (sorted_pieces[:600], sorted_pieces[600:])
    ]
    assert halves == [list(range(600)), list(range(600, 1200))]
    assert (
        max(Counter(piece.sequence_id >> 32 for piece in sorted_pieces).values()) < 200
    )


def test_handles_empty_input(spark, tokenizer_file):
    assert (
        pack_documents(
            make_df(spark, DOCS_SCHEMA, []), tokenizer_file, WINDOWS
        ).collect()
        == []
    )
