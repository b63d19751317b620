"""Test word spans, word hashes, batching and key ranges against plain Python."""

import re
from bisect import bisect_right
from collections import Counter

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from parcelproof.llm.batches import iter_text_slices, rebatch_by_key
from parcelproof.llm.ordering import KeyRanges
from parcelproof.llm.words import LETTERS, PUNCTUATION, Words, byte_classes

TEXTS = st.lists(st.none() | st.text("ab é📦!.\n\x00", max_size=40), max_size=8)
HYPOTHESIS_SETTINGS = settings(deadline=None, database=None, derandomize=True)


@HYPOTHESIS_SETTINGS
@given(TEXTS)
def test_words_split_by_byte_class_and_hash_without_collisions(texts):
    words = Words.of(
        pa.array(["skipped", *texts])[1:], byte_classes(LETTERS, PUNCTUATION)
    )
    spans = [
        words.data[start:end].decode() for start, end in zip(words.starts, words.ends)
    ]
    by_text = [spans[first:end] for first, end in zip(words.bounds, words.bounds[1:])]
    assert by_text == [re.findall("[abé📦]+|[!.]+", text or "") for text in texts]
    hashes = words.hashes().tolist()
    assert len(set(zip(spans, hashes))) == len(set(spans)) == len(set(hashes))


def test_long_word_hashes_depend_on_all_chunks_and_their_order():
    texts = [
        "aaaaaaaabbbbbbbb",
        "bbbbbbbbaaaaaaaa",
        "a" * 5000,
        "a" * 2500 + "b" + "a" * 2499,
    ]
    assert len(set(Words.of(pa.array(texts), byte_classes(LETTERS)).hashes())) == 4


@HYPOTHESIS_SETTINGS
@given(TEXTS)
def test_slicing_preserves_every_text(texts):
    slices = iter_text_slices(pa.array(texts, pa.string()), slice_bytes=16)
    assert [text for text_slice in slices for text in text_slice.to_pylist()] == texts


def test_groups_are_never_split_between_batches():
    keys = [[1, 1], [], [1, 2, 3], [3], [3, 4]]
    batches = [
        pa.record_batch({"key": pa.array(batch_keys, pa.int64())})
        for batch_keys in keys
    ]
    rebatched = rebatch_by_key(batches, "key")
    actual = [
        batch["key"][group].to_pylist()
        for batch, groups in rebatched
        for group in groups
    ]
    assert actual == [[1, 1, 1], [2], [3, 3, 3], [4]]


def test_key_ranges_balance_weights_for_skewed_keys(spark):
    df = spark.range(-3000, 3000).selectExpr(
        "id * id * id AS key", "IF(id < 0, 1, 9) AS weight"
    )
    ranges = KeyRanges.balanced(df, "key", "weight", range_weight=1000)
    assert ranges == KeyRanges.balanced(
        df.repartition(3), "key", "weight", range_weight=1000
    )
    weights = Counter()
    for key, weight, range_id in df.selectExpr("*", ranges.number("key")).collect():
        assert range_id == bisect_right(ranges.cuts, key)
        weights[range_id] += weight
    assert len(weights) > 20 and max(weights.values()) < 2000
