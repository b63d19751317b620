"""Test the corpus queries on the sample tables against SQL or Python reference implementations."""

import os
from collections import Counter, defaultdict
from itertools import cycle
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from parcelproof.llm import presets, queries
from tests.llm.corpus import run_reference_sql
from tests.support.compare import assert_same_rows, index_by_key, to_records

CLASSIFIERS = {
    "toxic": (queries.toxicity_scores, lambda checksum: checksum % 5 == 0, 0.5),
    "quality": (queries.quality_scores, lambda checksum: checksum % 4 == 2, 0.7),
}


@pytest.fixture(scope="module")
def folder(data_dir):
    return data_dir / "sf0.01"


@pytest.fixture(scope="module")
def documents(folder):
    return index_by_key(pq.read_table(folder / "documents.parquet"), "doc_id")


def test_document_shards(spark, folder, documents):
    rows = queries.document_shards(spark, folder).collect()
    assert {(row.shard, row.slot) for row in rows} == {
        (n % 40, n // 40) for n in range(len(rows))
    }
    texts = {doc_id: doc["text"].encode() for doc_id, doc in documents.items()}
    expected = [
        (doc_id, len(text) + 16, crc32(text), "rows") for doc_id, text in texts.items()
    ]
    assert sorted(row[:4] for row in rows) == sorted(expected)


# Some toxic terms in the sample's synthetic languages also occur as ordinary words.
@pytest.mark.parametrize(
    ("label", "recalls"), [("toxic", (0.98, 0.9)), ("quality", (0.97, 0.99))]
)
def test_held_out_recall_per_class(spark, data_dir, label, recalls):
    query, is_held_out, threshold = CLASSIFIERS[label]
    scored = index_by_key(query(spark, data_dir / "sf0.1"), "doc_id")
    for doc_id, row in scored.items():
        assert row["held_out"] == is_held_out(crc32(b"%d" % doc_id))
        assert row["predicted"] == (row["score"] >= threshold)
    labels = to_records(pq.read_table(data_dir / "sf0.1" / "labels.parquet"))
    for value, min_recall in enumerate(recalls):
        rows = [
            scored[example["doc_id"]] for example in labels if example[label] == value
        ]
        assert (
            np.mean([row["predicted"] == value for row in rows if row["held_out"]])
            > min_recall
        )


@pytest.mark.parametrize("label", CLASSIFIERS)
def test_held_out_labels_do_not_leak_into_scores(spark, folder, tmp_path, label):
    query, is_held_out, _ = CLASSIFIERS[label]
    flipped = [
        row | {label: row[label] ^ is_held_out(crc32(b"%d" % row["doc_id"]))}
        for row in to_records(pq.read_table(folder / "labels.parquet"))
    ]
    pq.write_table(pa.Table.from_pylist(flipped), tmp_path / "labels.parquet")
    minimal_docs = pq.read_table(
        folder / "documents.parquet", columns=["doc_id", "text"]
    )
    pq.write_table(minimal_docs, tmp_path / "documents.parquet")
    assert_same_rows(query(spark, tmp_path), query(spark, folder))


def test_packed_pieces(spark, folder, documents):
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], presets.TOKENIZER)
    )
    packed, seq_lengths = Counter(), Counter()
    for piece in (
        queries.packed_pieces(spark, folder).orderBy("sequence_id", "offset").collect()
    ):
        ids = [
            *tokenizer.encode(
                documents[piece.doc_id]["text"], add_special_tokens=False
            ).ids,
            1,
        ]
        piece_tokens = np.array(ids[piece.start : piece.start + piece.length], "<u4")
        assert (piece.ids_crc32, piece.doc_tokens) == (crc32(piece_tokens), len(ids))
        assert piece.start == packed[piece.doc_id, len(ids)]
        assert piece.offset == seq_lengths[piece.sequence_id]
        packed[piece.doc_id, len(ids)] += piece.length
        seq_lengths[piece.sequence_id] += piece.length
    assert [
        doc_id for (doc_id, size), count in packed.items() if size == count
    ] == sorted(documents)
    assert max(
        seq_lengths.values()
    ) <= 2048 and seq_lengths.total() > 0.98 * 2048 * len(seq_lengths)


def test_near_duplicate_groups(spark, folder):
    documents = pq.read_table(folder / "documents.parquet")
    expected = run_reference_sql("near_duplicate_groups", documents=documents)
    assert max(expected["n_links"].to_pylist()) > 1
    assert_same_rows(queries.near_duplicate_groups(spark, folder), expected)


def test_source_mix(spark, folder, documents):
    by_source = defaultdict(list)
    for row in queries.source_mix(spark, folder).collect():
        assert row.size == len(documents[row.doc_id]["text"].encode().split())
        assert 0 <= row.taken <= 2 * row.size
        by_source[documents[row.doc_id]["source"]].append(row)
    sizes = {
        source: sum(row.size for row in rows) for source, rows in by_source.items()
    }
    weights, targets = dict(zip(sorted(sizes), cycle([3, 1, 2]))), {}
    while weights:
        scale = (1.5 * sum(sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        capped = {
            s: 2 * sizes[s]
            for s, weight in weights.items()
            if weight * scale > 2 * sizes[s]
        }
        targets |= capped or {
            source: weight * scale for source, weight in weights.items()
        }
        weights = {
            source: weight
            for source, weight in weights.items()
            if source not in targets
        }
    for source, rows in by_source.items():
        assert rows[0].source_size == sizes[source]
        assert rows[0].target == pytest.approx(targets[source])
        assert sum(row.taken for row in rows) == pytest.approx(
            targets[source], rel=0.01
        )


def test_archived_pages(spark, folder, tmp_path):
    pages = to_records(pq.read_table(folder / "pages.parquet"))
    pages += [page | {"page_id": -n} for n, page in enumerate(pages[:60] * 2, 1)]
    pages = pa.Table.from_pylist([*pages, {"page_id": -999}])
    pq.write_table(pages, tmp_path / "pages.parquet")
    expected = run_reference_sql("archived_pages", pages=pages)
    assert set(expected["record_type"].to_pylist()) == {"response", "revisit"}
    assert_same_rows(queries.archived_pages(spark, tmp_path), expected)


def test_embedding_groups(spark, folder, tmp_path):
    table = pq.read_table(folder / "embeddings.parquet")
    near_dups = [
        row | {"vec_id": -1 - row["vec_id"], "embedding": [0.0, *row["embedding"][1:]]}
        for row in to_records(table)
        if abs(row["embedding"][0]) < 0.05
    ]
    combined = pa.concat_tables([table, pa.Table.from_pylist(near_dups, table.schema)])
    pq.write_table(combined, tmp_path / "embeddings.parquet")
    actual = queries.embedding_groups(spark, tmp_path).collect()
    assert len(actual) == len(combined) and sum(
        row.n_links for row in actual
    ) == 2 * len(near_dups)
    dropped = {row.vec_id: row.component_id for row in actual if not row.kept}
    assert dropped == {-1 - row["vec_id"]: row["vec_id"] for row in near_dups}
