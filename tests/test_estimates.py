"""Test approximate and iterative jobs against exact or brute-force results."""

import math
import random
from collections import Counter, defaultdict
from itertools import permutations

import pytest

from insightmill import jobs
from insightmill.crosscheck import load_job_sql
from insightmill.operators.statistics import fit_bradley_terry
from tests.odd_tables import START, reply
from tests.support import (
    HINT_COUNTS_SQL,
    to_multiset,
    connect_duckdb,
    query_duckdb,
    write_tables,
)


@pytest.fixture(params=["sample_dir", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_latency_percentiles_are_observed_values_within_rank_tolerance(spark, folder):
    groups = query_duckdb(
        folder,
        """SELECT model_name, prompt_version, list(latency_ms ORDER BY latency_ms) FROM traced_calls
           WHERE error_code IS NULL AND latency_ms IS NOT NULL GROUP BY ALL""",
    )
    result = {
        row[:2]: row for row in jobs.approx_latency_percentiles(spark, folder).collect()
    }
    assert len(result) == len(groups)
    for *group_key, latencies in groups:
        row, n = result[tuple(group_key)], len(latencies)
        assert row.calls == n
        for quantile, estimate in zip((0.5, 0.95, 0.99), row[3:]):
            ranks = [
                rank for rank, value in enumerate(latencies, 1) if value == estimate
            ]
            assert min(abs(rank - quantile * n) for rank in ranks) <= 0.002 * n + 1


def test_approx_distinct_counts_are_within_five_percent(spark, folder):
    weeks = query_duckdb(
        folder,
        """SELECT date_trunc('week', ingested_at)::DATE, list(review) FROM reviews
           WHERE review IS NOT NULL GROUP BY 1 ORDER BY 1""",
    )
    result = sorted(jobs.approx_distinct_prompts(spark, folder).collect())
    seen = set()
    for row, (week, texts) in zip(result, weeks, strict=True):
        seen.update(texts)
        assert (row.week_start, row.deliveries) == (week, len(texts))
        assert row.distinct_texts == pytest.approx(len(set(texts)), rel=0.05)
        assert row.distinct_to_date == pytest.approx(len(seen), rel=0.05)


@pytest.mark.parametrize("min_share", [0.01, 0.1])
def test_frequent_hints_include_all_heavy_hitters_and_exclude_rare_hints(
    spark, folder, min_share
):
    counts = dict(query_duckdb(folder, HINT_COUNTS_SQL))
    total = sum(counts.values())
    result = jobs.approx_frequent_hints(spark, folder, min_share=min_share).collect()
    heavy_hitters = {
        hint for hint, count in counts.items() if count >= min_share * total
    }
    assert heavy_hitters and heavy_hitters <= {row.hint for row in result}
    for row in result:
        assert row.total == total
        assert counts[row.hint] >= min_share / 2 * total
        assert abs(row.est_count - counts[row.hint]) <= min_share / 10 * total


def test_frequent_hints_are_found_when_long_tail_exceeds_sketch_capacity(
    spark, tmp_path
):
    hints = [
        *["common"] * 300,
        *["rare"] * 140,
        *(f"one-off {n}" for n in range(29_560)),
    ]
    random.Random(0).shuffle(hints)
    rows = [
        (n, 1, None, "", reply(summary=hint), 1, START) for n, hint in enumerate(hints)
    ]
    folder = write_tables(tmp_path, review_insights=rows)
    (row,) = jobs.approx_frequent_hints(spark, folder).collect()
    assert tuple(row) == ("common", pytest.approx(300, abs=30), 30_000)


def test_bootstrap_interval_is_deterministic_and_close_to_normal_approximation(
    spark, folder
):
    reference_rows = (
        connect_duckdb(folder).sql(load_job_sql(jobs.paired_significance)).fetchall()
    )
    exact = {row[:2]: row[2:6] for row in reference_rows}
    result = jobs.bootstrap_pass_rate_gain(spark, folder).collect()
    assert to_multiset(result) == to_multiset(
        jobs.bootstrap_pass_rate_gain(spark, folder)
    )
    assert {row[:2] for row in result} == {
        key for key, counts in exact.items() if counts[0]
    }
    for row in result:
        pairs, improved, regressed, gain = exact[row[:2]]
        std_error = math.sqrt(((improved + regressed) / pairs - gain**2) / pairs)
        assert (row.pairs, row.gain) == (pairs, pytest.approx(gain))
        bounds = (gain - 1.96 * std_error, gain + 1.96 * std_error)
        assert (row.ci_low, row.ci_high) == pytest.approx(
            bounds, abs=0.5 * std_error + 2 / pairs
        )


def test_sample_respects_size_limit_and_approximates_population(
    spark, folder, recorder
):
    label_counts = dict(
        query_duckdb(
            folder,
            """SELECT coalesce(answered_sentiment, 'unusable'), count(*) FROM newest_reviews
               JOIN dry_runs ON sent_review = review
               JOIN extractor_aliases ON sent_version = staging
               GROUP BY 1""",
        )
    )
    population = sum(label_counts.values())
    sample_size = min(population, 2000)
    result = jobs.sampled_sentiment_estimate(
        spark, folder, model=recorder.model()
    ).collect()
    assert len(recorder.take()) == sample_size
    assert to_multiset(result) == to_multiset(
        jobs.sampled_sentiment_estimate(spark, folder)
    )
    assert {row.label for row in result} == {
        "positive",
        "negative",
        "neutral",
        "unusable",
    }
    for row in result:
        assert (row.population, row.sampled) == (population, sample_size)
        tolerance = 0.05 if sample_size < population else 1e-12
        assert row.share == pytest.approx(
            label_counts.get(row.label, 0) / population, abs=tolerance
        )


def test_bradley_terry_strengths_solve_likelihood_equations(spark, folder):
    example_scores = query_duckdb(
        folder,
        """SELECT list((prompt_version, verdict = 'pass')) FROM (
               SELECT prompt_version, max(output_id) AS output_id
               FROM eval_outputs JOIN eval_runs USING (run_id) GROUP BY prompt_version, example_id)
           JOIN final_verdicts USING (output_id)
           WHERE judge = 'sentiment_correctness' AND verdict IS NOT NULL GROUP BY example_id""",
    )
    wins = Counter(
        (a, b)
        for (scores,) in example_scores
        for (a, a_passed), (b, b_passed) in permutations(scores, 2)
        if a_passed and not b_passed
    )
    ranking = jobs.prompt_strength_ranking(spark, folder).collect()
    strength = {row.prompt_version: row.strength for row in ranking}
    versions = query_duckdb(folder, "SELECT DISTINCT prompt_version FROM eval_runs")
    assert to_multiset(row[:1] for row in ranking) == to_multiset(versions)
    assert sum(strength.values()) == pytest.approx(1)
    for a, won, lost, _ in ranking:
        others = [b for b in strength if b != a]
        assert (won, lost) == (
            sum(wins[a, b] for b in others),
            sum(wins[b, a] for b in others),
        )
        comparisons = {b: wins[a, b] + wins[b, a] + 1 for b in others}
        expected_wins = sum(
            comparisons[b] * strength[a] / (strength[a] + strength[b]) for b in others
        )
        assert expected_wins == pytest.approx(won + len(others) / 2, abs=1e-8)


def test_bradley_terry_converges_when_one_version_always_wins(spark):
    pairwise_wins = spark.sql("SELECT 1 AS winner, 2 AS loser, 1000000000000 AS wins")
    ranking = (
        fit_bradley_terry(spark.range(1, 3), pairwise_wins)
        .orderBy("prompt_version")
        .collect()
    )
    assert ranking[0].strength / ranking[1].strength == pytest.approx(
        2e12 + 1, rel=1e-9
    )


def test_bradley_terry_ranks_many_versions_and_raises_on_non_convergence(
    spark, monkeypatch
):
    pairwise_wins = spark.sql("SELECT 1 AS winner, 2 AS loser, 500L AS wins")
    ranking = (
        fit_bradley_terry(spark.range(1200), pairwise_wins)
        .orderBy("strength")
        .collect()
    )
    assert (len(ranking), ranking[0].prompt_version, ranking[-1].prompt_version) == (
        1200,
        2,
        1,
    )
    monkeypatch.setattr("insightmill.operators.statistics._MOST_SOLVER_STEPS", 1)
    with pytest.raises(ArithmeticError, match="did not settle"):
        fit_bradley_terry(spark.range(3), pairwise_wins)


def test_judge_consensus_matches_reference_em_implementation(spark, folder, output):
    items = defaultdict(dict)
    votes_sql = (
        "SELECT * FROM verdicts WHERE verdict IN ('pass', 'fail') ORDER BY verdict_id"
    )
    for _, output_id, judge, model, verdict, *_ in query_duckdb(folder, votes_sql):
        items[output_id, judge][model] = verdict == "pass"
    accuracy = {model: 0.8 for votes in items.values() for model in votes}

    def compute_posterior(votes, outcome=True):
        likelihood, alt_likelihood = (
            math.prod(
                accuracy[m] if vote == truth else 1 - accuracy[m]
                for m, vote in votes.items()
            )
            for truth in (outcome, not outcome)
        )
        return likelihood / (likelihood + alt_likelihood)

    for _ in range(10):
        agreement = defaultdict(list)
        for votes in (votes for votes in items.values() if len(votes) > 1):
            for model, vote in votes.items():
                agreement[model].append(compute_posterior(votes, vote))
        accuracy |= {
            m: (1 + sum(probs)) / (2 + len(probs)) for m, probs in agreement.items()
        }

    result = jobs.judge_consensus(spark, folder, output=output).collect()
    assert {row[:2]: row.votes for row in result} == {
        key: len(votes) for key, votes in items.items()
    }
    assert [row.p_pass for row in result] == pytest.approx(
        [compute_posterior(items[r[:2]]) for r in result]
    )
    assert dict(output.table("judge_accuracies").read().collect()) == pytest.approx(
        accuracy
    )
