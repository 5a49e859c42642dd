"""Check that every job with an exact result matches its reference SQL row for row."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from insightmill import jobs
from insightmill.crosscheck import has_sql
from tests.support import assert_matches_sql

EXACT_JOBS = [name for name in jobs.__all__ if has_sql(getattr(jobs, name))]
INEXACT_JOBS = [name for name in jobs.__all__ if name not in EXACT_JOBS]


@pytest.mark.parametrize("name", EXACT_JOBS)
def test_job_matches_reference_sql(spark, sample_dir, odd_dir, empty_dir, name):
    """Run on all three datasets concurrently, since jobs must also be able to share a session."""
    job = getattr(jobs, name)

    def check_dataset(folder):
        assert_matches_sql(job(spark, folder), job, folder)

    with ThreadPoolExecutor() as pool:
        list(pool.map(check_dataset, [sample_dir, odd_dir, empty_dir]))


@pytest.mark.parametrize("name", INEXACT_JOBS)
def test_job_handles_empty_input(spark, empty_dir, name):
    expected_counts = {
        "sampled_sentiment_estimate": 4,
        "prompt_strength_ranking": 4,
        "prompt_improvement_loop": 1,
    }
    assert len(getattr(jobs, name)(spark, empty_dir).collect()) == expected_counts.get(
        name, 0
    )
