import inspect
import re
from pathlib import Path

import pytest

import corpus_pipeline
from insightmill.llm import jobs
from insightmill.llm.corpus import read_corpus
from insightmill.sources import materialize
from tests.llm.corpora import (
    with_conflicting_columns,
    with_edge_case_texts,
    write_corpus,
)
from tests.support import to_multiset

JOBS = [job for job in vars(jobs).values() if inspect.getmodule(job) is jobs]
MAP_ONLY_JOBS = [
    jobs.document_quality,
    jobs.document_languages,
    jobs.document_token_counts,
    jobs.page_texts,
    jobs.token_digests,
]


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_each_stage_drops_target_document_and_preserves_remaining_rows(
    spark, sample_dir, sample_docs, tmp_path, library_tokenizer
):
    labels = (
        read_corpus(spark, sample_dir, "labels").select("doc_id", "quality").collect()
    )
    high_quality_ids = {doc_id for doc_id, quality in labels if quality}
    texts = [
        doc["text"]
        for doc in sample_docs
        if doc["doc_id"] in high_quality_ids and len(doc["text"]) > 2000
    ]
    # Add one synthetic document for each filter stage to drop.
    benchmark_item = "which of these seven made up answers is the one that nobody was ever meant to see"
    target_doc_by_stage = {
        "quality_rules": (5000, texts[0].replace(" ", "### ")),
        "language_id": (5001, " ".join(map(str, range(1000, 1200)))),
        "simhash_near_dedup": (5002, texts[1].replace(" ", "  ")),
        "benchmark_decontamination": (
            5003,
            f"{texts[2][:900]} {benchmark_item} {texts[3][:900]}",
        ),
    }
    rows = with_edge_case_texts(sample_docs) + list(target_doc_by_stage.values())
    rows += [(None, f"{texts[4][:900]} {texts[5][:900]}")] * 2
    corpus_dir = write_corpus(
        tmp_path, documents=rows, labels=labels, benchmark=[(1, benchmark_item)]
    )

    docs_df = with_conflicting_columns(read_corpus(spark, corpus_dir, "documents"))
    *filter_stages, (_, tokenize) = corpus_pipeline.STAGES
    for name, stage in filter_stages:
        filtered_df = materialize(stage(spark, docs_df, corpus_dir), name)
        assert (
            filtered_df.dtypes == docs_df.dtypes
            and filtered_df.exceptAll(docs_df).isEmpty()
        )
        dropped_df = docs_df.exceptAll(filtered_df).filter("doc_id >= 5000")
        assert [row.doc_id for row in dropped_df.collect()] == [
            target_doc_by_stage[name][0]
        ]
        docs_df = filtered_df
    remaining_rows = docs_df.select("doc_id", "text").collect()
    assert set(texts) <= {text for _, text in remaining_rows}
    assert len({text for _, text in remaining_rows}) == len(remaining_rows)
    token_ids_by_doc = {
        row.doc_id: row.token_ids
        for row in tokenize(spark, docs_df, corpus_dir).collect()
    }
    assert token_ids_by_doc == {
        doc_id: library_tokenizer.encode(text).ids for doc_id, text in remaining_rows
    }
    assert None in token_ids_by_doc


@pytest.mark.parametrize(
    "job", [*JOBS, corpus_pipeline.run], ids=lambda job: job.__name__
)
def test_empty_tables_give_empty_results(spark, tmp_path, job):
    corpus_dir = write_corpus(tmp_path, documents=[], labels=[], benchmark=[], pages=[])
    assert job(spark, corpus_dir).collect() == []


@pytest.mark.parametrize("job", MAP_ONLY_JOBS, ids=lambda job: job.__name__)
def test_map_only_jobs_have_one_python_eval_and_no_shuffle(spark, sample_dir, job):
    plan = get_physical_plan(job(spark, sample_dir))
    assert (plan.count("EvalPython"), plan.count("Exchange")) == (1, 0)


@pytest.mark.parametrize("name", ["quality_rules", "language_id", "bpe_encoding"])
def test_map_only_stages_have_one_python_eval_and_no_shuffle(spark, sample_dir, name):
    docs_df = read_corpus(spark, sample_dir, "documents")
    plan = get_physical_plan(
        dict(corpus_pipeline.STAGES)[name](spark, docs_df, sample_dir)
    )
    assert (plan.count("EvalPython"), plan.count("Exchange")) == (1, 0)


def test_readme_example_matches_pipeline_output(spark, sample_dir, tmp_path):
    readme = (
        Path(corpus_pipeline.__file__)
        .with_name("README.md")
        .read_text(encoding="utf-8")
    )
    example = re.search(r"```python\n(from insightmill\.llm.*?)```", readme, re.DOTALL)[
        1
    ]
    tables = {"docs": "documents", "labels": "labels", "benchmark": "benchmark"}
    namespace = {
        name: read_corpus(spark, sample_dir, table) for name, table in tables.items()
    }
    exec(example, {**namespace, "path": None, "target": f"{tmp_path}/tokens"})
    expected_df = corpus_pipeline.run(spark, sample_dir).select("doc_id", "token_ids")
    assert to_multiset(
        spark.read.parquet(f"{tmp_path}/tokens").select(*expected_df.columns)
    ) == to_multiset(expected_df)
