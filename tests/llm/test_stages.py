from collections import Counter

import pytest

import corpus_pipeline
from tests.llm import corpus
from threatsift.llm import packing, stages, tables
from threatsift.sources.scratch import materialize


def run_all_stages(spark, docs, data_dir):
    results = [docs]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], data_dir)))
    assert all(result.dtypes == docs.dtypes for result in results[:-1])
    return [result.collect() for result in results]


def test_each_stage_processes_previous_stage_output(spark, data_root, monkeypatch):
    # Simulate a corpus whose per-document tables are too large to broadcast.
    monkeypatch.setattr(tables, "MAX_BROADCAST_BYTES", -1)
    data_dir = f"{data_root}/sf0.01"
    docs = corpus.with_conflicting_columns(
        tables.read_table(spark, data_dir, "documents")
    )
    *upstream_results, mixed, packed = run_all_stages(spark, docs, data_dir)
    _, non_toxic, deduplicated, trimmed = (
        {row.doc_id: row.text for row in rows} for rows in upstream_results
    )

    labels = tables.read_table(spark, data_dir, "labels").collect()
    assert sum((row.doc_id in non_toxic) == row.toxic for row in labels) < 0.03 * len(
        labels
    )

    shingles = {doc_id: corpus.get_shingles(text) for doc_id, text in non_toxic.items()}
    components = corpus.find_connected_components(
        shingles, corpus.similar_pairs(shingles)
    )
    assert deduplicated == {
        first_id: non_toxic[first_id] for first_id, _ in components.values()
    }

    for doc_id, spans in corpus.find_repeated_spans(deduplicated).items():
        text_bytes, bounds = deduplicated[doc_id].encode(), [0, *sum(spans, ()), None]
        parts = (text_bytes[start:end] for start, end in zip(bounds[::2], bounds[1::2]))
        assert trimmed.get(doc_id, "") == "".join(
            part.decode(errors="ignore") for part in parts
        )

    copy_counts = Counter(row.doc_id for row in mixed)
    assert max(copy_counts.values()) in (2, 3) and len(copy_counts) < len(trimmed)
    assert all(
        (row.text, row.n_chars) == (trimmed[row.doc_id], len(row.text)) for row in mixed
    )
    assert Counter(row.doc_id for row in packed if row.start == 0) == copy_counts


def test_failed_run_resumes_and_saves_token_ids(
    spark, data_root, tmp_path, monkeypatch
):
    def failing_stage(spark, docs, data_dir):
        return docs.filter("raise_error('stopped midway') IS NULL")

    args = ["--data", f"{data_root}/sf0.001", "--output", str(tmp_path)]
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="stopped midway"
    ):
        patch.setattr(stages, "training_sequences", failing_stage)
        corpus_pipeline.main(args, spark)
    assert not (tmp_path / "sequences").exists()

    failing_stages = [(name, failing_stage) for name, _ in corpus_pipeline.STAGES]
    monkeypatch.setattr(corpus_pipeline, "STAGES", failing_stages)
    corpus_pipeline.main(args, spark)
    sequences = spark.read.parquet(f"{tmp_path}/sequences")
    first_pieces = packing.build_piece_manifest(sequences).filter("start = 0").collect()
    mixed = spark.read.parquet(f"{tmp_path}/mixing").collect()
    assert mixed and Counter(row.doc_id for row in first_pieces) == Counter(
        row.doc_id for row in mixed
    )
    saved_bytes = sum(len(row.token_ids) for row in sequences.collect())
    assert saved_bytes == 4 * sum(row.doc_tokens for row in first_pieces)


@pytest.mark.parametrize("texts", [[], corpus.EDGE_CASE_TEXTS])
def test_pipeline_handles_edge_cases_and_empty_tables(spark, tmp_path, texts):
    rows = [*enumerate(texts), *enumerate(texts), *((None, text) for text in texts)]
    corpus.documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    labels = spark.createDataFrame(
        [(1, None, None)], "doc_id long, quality int, toxic int"
    )
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    expected_ids = [
        i
        for i, text in enumerate(texts)
        if corpus.split_words(text) and text != "one  TWO"
    ]
    assert sorted(row.doc_id for row in packed) == expected_ids
