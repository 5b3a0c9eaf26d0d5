"""Tests for the corpus pipeline stages, individually and end to end."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark import TaskContext

import corpus_pipeline
from corpus_pipeline import DOCUMENT_COLUMNS, STAGES
from firmvalue.llm import frames, queries
from tests.compare import assert_same_rows
from tests.llm.corpus import table, with_clashing_columns

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def steps(spark, tiny):
    dfs = [queries.read_table(spark, tiny.path, "documents")]
    for _, stage in STAGES:
        dfs.append(frames.store(stage(spark, dfs[-1], tiny.path)))
    return dfs


def test_each_stage_applies_its_transformation(spark, tiny, steps):
    assert all(step.dtypes == steps[0].dtypes for step in steps[:-1])
    raw, filtered, cleaned, deduplicated, mixed, encoded = (
        step.collect() for step in steps
    )
    labels = dict(
        queries.read_table(spark, tiny.path, "labels")
        .select("doc_id", "quality")
        .collect()
    )
    assert {row.doc_id for row in filtered} & labels.keys() == {
        doc_id for doc_id in labels if labels[doc_id]
    }
    lines = [line for row in cleaned for line in row.text.split("\n") if line]
    assert len(lines) == len(set(lines)) and all(
        row.n_chars == len(row.text) > 0 for row in cleaned
    )
    assert set(mixed) < set(deduplicated) <= set(cleaned) and len(cleaned) < len(
        filtered
    ) < len(raw)
    assert set(Counter(mixed).values()) == {1, 2, 3}
    assert Counter(row.doc_id for row in encoded) == Counter(
        row.doc_id for row in mixed
    )
    assert all(
        row.round_trip and row.n_tokens == len(row.token_ids) > 0 for row in encoded
    )


def test_task_retries_do_not_change_output(spark, tiny, steps, monkeypatch):
    def fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == TaskContext.get().partitionId() == 0:
            raise ConnectionError("the executor was lost")

    original_materialize = frames.materialize
    monkeypatch.setattr(
        frames,
        "materialize",
        lambda df: original_materialize(df.mapInArrow(fail_once, df.schema)),
    )
    result = corpus_pipeline.run(spark, tiny.path)
    assert_same_rows(
        *(
            df.selectExpr("doc_id", "xxhash64(token_ids) AS ids")
            for df in (result, steps[-1])
        )
    )


@pytest.mark.parametrize(("name", "stage"), STAGES)
def test_stage_handles_edge_case_rows_clashing_columns_and_empty_input(
    spark, tiny, steps, name, stage
):
    clean_row = steps[1].orderBy("doc_id").first()
    long_text = " ".join(row.text for row in steps[1].collect())
    rows = [
        (None,) * 5,
        (-1, "", None, None, 0),
        tuple(clean_row),
        tuple(clean_row),
        (None, long_text, "en", "long", None),
    ]
    result = stage(spark, with_clashing_columns(table(spark, SCHEMA, rows)), tiny.path)
    copies = sum(row.doc_id == clean_row.doc_id for row in result.collect())
    assert copies == {"simhash_near_dedup": 1, "mix_sources": 6}.get(name, 2)
    assert result.columns == DOCUMENT_COLUMNS or stage is STAGES[-1][1]
    assert stage(spark, table(spark, SCHEMA, []), tiny.path).collect() == []


def test_restart_skips_completed_stages_unless_input_changed(
    spark, tmp_path, monkeypatch
):
    stage_calls = []

    def make_filter_stage(divisor):
        def stage(spark, docs, sf_dir):
            stage_calls.append(divisor)
            if stage_calls == [2, 3]:
                return docs.filter("raise_error('the application was stopped') IS NULL")
            return docs.filter(f"doc_id % {divisor} != 0")

        return f"drop_{divisor}", stage

    def run():
        return sorted(
            row.doc_id
            for row in corpus_pipeline.run_with_checkpoints(
                spark, str(tmp_path), f"{tmp_path}/run"
            ).collect()
        )

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [make_filter_stage(2), make_filter_stage(3)]
    )
    for name in ("documents", "labels"):
        spark.range(6).toDF("doc_id").write.parquet(f"{tmp_path}/{name}.parquet")
    with pytest.raises(Exception, match="was stopped"):
        run()
    assert run() == run() == [1, 5] and stage_calls == [2, 3, 3]
    spark.range(6, 9).toDF("doc_id").write.mode("append").parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert run() == [1, 5, 7] and stage_calls == [2, 3, 3, 2, 3]
