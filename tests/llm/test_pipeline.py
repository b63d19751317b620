"""Test each pipeline stage on a synthetic corpus seeded with known cases."""

import random
from collections import Counter
from pathlib import Path

import pytest

import corpus_pipeline
from corpus_pipeline import DOCUMENT_COLUMNS, STAGES
from parcelproof.sources.folders import materialize
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_df,
    generate_text,
    with_conflicting_columns,
    words,
)
from tests.support.compare import assert_same_rows, run_concurrently

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
LABELS_SCHEMA = "doc_id bigint, quality int, toxic int"
CLEAN = range(300)
JUNK = range(300, 380)
RUDE = range(380, 440)
COPIED = range(440, 480)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rng = random.Random(1)
    texts = [generate_text(rng, 20) for _ in CLEAN] + [
        " | ".join(words(rng, 90)) for _ in JUNK
    ]
    texts += [
        f"{generate_text(rng, 10)} Ba fulch ke. {generate_text(rng, 10)}" for _ in RUDE
    ]
    texts += [texts[n % 10] + " Ba ke di." * (n % 3) for n in COPIED]
    rows = [(n, text, "xx", "abbbbc"[n % 6], len(text)) for n, text in enumerate(texts)]
    labels = [(n, int(n not in JUNK), int(n in RUDE)) for n in range(440) if n % 4]

    corpus_dir = tmp_path_factory.mktemp("corpus")
    make_df(spark, DOCUMENTS_SCHEMA, rows).write.parquet(
        f"{corpus_dir}/documents.parquet"
    )
    make_df(spark, LABELS_SCHEMA, labels).write.parquet(f"{corpus_dir}/labels.parquet")
    return str(corpus_dir)


def test_each_stage_processes_previous_stage_output(spark, folder):
    docs, id_counts = spark.read.parquet(f"{folder}/documents.parquet"), {}
    for name, stage in STAGES:
        assert docs.columns == DOCUMENT_COLUMNS
        docs = materialize(stage(spark, docs, folder))
        id_counts[name] = Counter(
            row.doc_id for row in docs.collect() if getattr(row, "start", 0) == 0
        )
    assert id_counts["quality"] == Counter([*CLEAN, *RUDE, *COPIED])
    assert id_counts["toxicity"] == Counter([*CLEAN, *COPIED])
    assert id_counts["near_duplicates"] == Counter(CLEAN)
    assert {id_counts["mixing"][n] for n in CLEAN[::6]} == {2}
    assert {id_counts["mixing"][n] for n in CLEAN[1::6]} == {1, 2}
    assert id_counts["packing"] == id_counts["mixing"]
    assert_same_rows(corpus_pipeline.run(spark, folder), docs)


def test_each_stage_handles_edge_case_rows(spark, folder):
    long_text = generate_text(random.Random(2), 5000)
    rows = [
        *enumerate([*EDGE_CASE_TEXTS[:3], long_text], 1000),
        (None, "Ba ke."),
        *[(2000, "Di lo.")] * 2,
    ]
    docs = with_conflicting_columns(
        make_df(spark, DOCUMENTS_SCHEMA, rows), "score row key copy size epoch"
    )
    futures = run_concurrently(
        lambda named_stage: named_stage[1](spark, docs, folder).collect(), STAGES
    )
    id_counts = {
        name: Counter(row.doc_id for row in future.result())
        for (name, _), future in futures.items()
    }
    input_counts = Counter(doc_id for doc_id, _ in rows)
    assert id_counts["quality"] == {1003: 1, None: 1, 2000: 2}
    assert id_counts["toxicity"] == input_counts
    assert id_counts["near_duplicates"] == Counter(set(input_counts))
    assert set(id_counts["mixing"]) == {1003, None, 2000}
    assert (
        set(id_counts["packing"]) == set(input_counts)
        and id_counts["packing"][2000] == 2
    )


def test_each_stage_handles_empty_input(spark, tmp_path):
    make_df(spark, DOCUMENTS_SCHEMA, []).write.parquet(f"{tmp_path}/documents.parquet")
    make_df(spark, LABELS_SCHEMA, []).write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_writes_stage_outputs_as_plain_parquet(spark, folder, monkeypatch):
    stages = [("first", lambda spark, docs, sf_dir: docs.filter("doc_id < 7"))]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    file, *_ = corpus_pipeline.run(spark, folder).inputFiles()
    stage_dir = Path(file.removeprefix("file:")).parent
    assert stage_dir.name == "first" and spark.read.parquet(str(stage_dir)).count() == 7


def test_resume_skips_completed_stages_and_reruns_stale_stages(
    spark, folder, tmp_path, monkeypatch, capsys
):
    started_stages = []
    failing_stages = set()
    temp_files = []

    def make_filter_stage(name, doc_id):
        def stage(spark, docs, sf_dir):
            started_stages.append(name)
            materialized = materialize(docs)
            temp_files.extend(materialized.inputFiles())
            if name in failing_stages:
                raise TimeoutError
            return materialized.filter(f"doc_id != {doc_id}")

        return name, stage

    def run_pipeline(input_dir, *options):
        started_stages.clear()
        corpus_pipeline.main([str(input_dir), str(tmp_path / "output"), *options])
        return started_stages

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [make_filter_stage("first", 0), make_filter_stage("second", 1)],
    )
    assert run_pipeline(folder, "--resume") == ["first", "second"]
    assert run_pipeline(folder, "--resume") == []
    assert capsys.readouterr().out.count("second: 478 rows") == 2

    failing_stages.add("second")
    with pytest.raises(TimeoutError):
        run_pipeline(folder)
    failing_stages.clear()
    assert run_pipeline(folder, "--resume") == ["second"]

    make_df(spark, DOCUMENTS_SCHEMA, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert run_pipeline(tmp_path, "--resume") == ["first", "second"]
    assert run_pipeline(folder, "--resume") == ["first", "second"]
    assert temp_files and not any(
        Path(file.removeprefix("file:")).exists() for file in temp_files
    )
