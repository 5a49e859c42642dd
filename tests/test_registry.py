import inspect
import re
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from insightmill import jobs
from insightmill.operators.prompts import Prompt, resolve_prompt
from insightmill.registry import PromptRegistry, UnresolvedPromptError
from tests.support import to_multiset

ALIAS_JOBS = [
    name
    for name in jobs.__all__
    if {"model", "prompt_name"}
    <= set(inspect.signature(getattr(jobs, name)).parameters)
    and name != "prompt_version_sweep"
]


def test_new_registry_increments_versions_and_updates_aliases(spark, output):
    registry = PromptRegistry(spark, output=output)
    first = registry.register("greeting", "Hello {{review}}", "first draft")
    registry.register("other", "Unrelated")
    second = registry.register("greeting", "Hello {{review}}")
    assert (first.version, second.version) == (1, 2)
    for version in (2, 1):
        registry.set_alias("greeting", "production", version)
        loaded = PromptRegistry(spark, output=output).load(
            "prompts:/greeting@production"
        )
        assert loaded == Prompt("greeting", version, "Hello {{review}}", "production")
    assert registry.load("prompts:/greeting/2") == second
    with pytest.raises(UnresolvedPromptError, match="version 3"):
        registry.set_alias("greeting", "production", 3)


@pytest.mark.parametrize(
    "uri",
    [
        "prompts:/insight_extractor@Production",
        "prompts:/unregistered@production",
        "prompts:/digest@staging",
        "prompts:/digest/2",
        "digest@production",
    ],
)
def test_unresolved_prompt_error_includes_uri(spark, odd_dir, uri):
    with pytest.raises(UnresolvedPromptError, match=re.escape(uri)):
        PromptRegistry(spark, odd_dir).load(uri)


def test_resolves_prompt_uri_per_row(spark, odd_dir):
    aliases = PromptRegistry(spark, odd_dir).aliases()
    valid_uri_df = spark.sql("SELECT 'prompts:/bare@production' AS uri")
    assert tuple(resolve_prompt(valid_uri_df, aliases).first())[1:] == (
        1,
        "Review:\n{{review}}",
    )
    with pytest.raises(PySparkException, match="prompts:/digest@staging"):
        resolve_prompt(
            spark.sql("SELECT 'prompts:/digest@staging' AS uri"), aliases
        ).collect()


@pytest.mark.parametrize("name", ALIAS_JOBS)
def test_missing_alias_fails_job_before_any_model_call_or_write(
    spark, odd_dir, output, recorder, name
):
    job = getattr(jobs, name)
    with pytest.raises(UnresolvedPromptError):
        models = dict.fromkeys(job.stand_ins, recorder.model())
        job(spark, odd_dir, prompt_name="unregistered", output=output, **models)
    assert not recorder.take()
    assert not Path(output.root).exists()


def test_nearest_few_shot_prompts_requires_insertion_point_in_template(spark, odd_dir):
    with pytest.raises(ValueError, match="version 1 of digest does not contain"):
        jobs.nearest_few_shot_prompts(spark, odd_dir, prompt_name="digest")


def test_few_shot_versions_are_staged_without_changing_production(
    spark, odd_dir, output
):
    result = jobs.register_few_shot_version(spark, odd_dir, output=output)
    result = result.filter("status = 'registered'").collect()
    before = PromptRegistry(spark, odd_dir)
    after = PromptRegistry(spark, odd_dir, output)
    assert {row.prompt_name for row in result} == {"insight_extractor", "twice"}
    for row in result:
        staged = after.load_alias(row.prompt_name, "staging")
        assert (staged.version, staged.template) == (row.new_version, row.template_text)
    added_df = (
        after.versions()
        .drop("is_latest")
        .exceptAll(before.versions().drop("is_latest"))
    )
    assert sorted(row.commit_message for row in added_df.collect()) == [
        "Add 1 worked examples to version 1",
        "Add 4 worked examples to version 2",
    ]
    assert after.prompt_log.count() == before.prompt_log.count() + 2
    assert to_multiset(after.behind_alias("production")) == to_multiset(
        before.behind_alias("production")
    )
