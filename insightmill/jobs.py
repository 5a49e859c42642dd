"""Re-export all jobs in a single namespace for the CLI and library callers."""

import inspect

from insightmill.plans.evaluation.accuracy import (
    production_accuracy,
    sentiment_confusion,
    topic_precision_recall,
)
from insightmill.plans.evaluation.comparison import (
    bootstrap_pass_rate_gain,
    compare_pass_rates,
    pair_runs,
    paired_significance,
    promote_prompt,
    prompt_strength_ranking,
    run_pass_rates,
)
from insightmill.plans.evaluation.exports import export_pass_rates, verdict_columns
from insightmill.plans.evaluation.golden import (
    golden_candidate_sample,
    golden_eval_records,
    golden_set_audit,
    hard_examples,
)
from insightmill.plans.evaluation.judging import (
    judge_consensus,
    judge_rule_agreement,
    model_judge,
    schema_compliance,
    sentiment_correctness,
    topics_relevance,
    topics_relevance_by_model,
)
from insightmill.plans.evaluation.logged import evaluate_logged_traces
from insightmill.plans.evaluation.runs import (
    evaluate_prompt_versions,
    evaluation_traces,
    prompt_version_sweep,
)
from insightmill.plans.inference.deployment import (
    batch_insights,
    cached_insights,
    incremental_insights,
)
from insightmill.plans.inference.development import (
    complete_prompts,
    extract_insights_traced,
    extract_with_alias,
    review_preview,
    sql_model_query,
)
from insightmill.plans.inference.repair import (
    insight_backlog,
    redeploy_backfill,
    retry_failed_insights,
)
from insightmill.plans.inference.trials import (
    batch_token_forecast,
    sampled_sentiment_estimate,
    shadow_compare_aliases,
)
from insightmill.plans.learning.classifiers import (
    sentiment_classifier,
    topic_classifier,
)
from insightmill.plans.learning.latency import latency_regression
from insightmill.plans.learning.themes import cluster_improvement_hints
from insightmill.plans.loops.end_to_end import review_loop_end_to_end
from insightmill.plans.loops.improvement import prompt_improvement_loop
from insightmill.plans.loops.lifecycle import insights_table_lifecycle
from insightmill.plans.loops.release import model_judged_comparison, release_gate
from insightmill.plans.monitoring.dashboard import (
    daily_metrics,
    merge_late_metrics,
    sentiment_distribution,
    topic_distribution,
    topic_sentiment_rollup,
)
from insightmill.plans.monitoring.quality import (
    detect_degradation,
    production_period_quality,
    version_flip_matrix,
    weekly_topic_drift,
)
from insightmill.plans.monitoring.replies import (
    export_insights_json,
    parse_insights,
    parse_json_strict,
    reply_defect_report,
)
from insightmill.plans.monitoring.shops import (
    approx_frequent_hints,
    franchise_negative_alerts,
    franchise_sentiment_shares,
    top_improvement_hints,
)
from insightmill.plans.prompts.rendering import (
    nearest_few_shot_examples,
    nearest_few_shot_prompts,
    render_prompts,
)
from insightmill.plans.prompts.versions import (
    prompt_versions,
    register_few_shot_version,
    resolve_prompt_aliases,
)
from insightmill.plans.traces.structure import (
    span_tree_paths,
    stale_prompt_calls,
    trace_summary,
)
from insightmill.plans.traces.usage import (
    approx_distinct_prompts,
    approx_latency_percentiles,
    daily_token_usage,
    peak_call_concurrency,
    peak_token_rate,
)
from insightmill.streaming.calls import stream_call_health, stream_rate_limit_bursts
from insightmill.streaming.inference import stream_insight_delay, stream_insights
from insightmill.streaming.replies import (
    stream_daily_sentiment,
    stream_latest_insights,
    stream_reply_validation,
)
from insightmill.streaming.verdicts import stream_pass_rates

__all__ = [name for name, value in list(globals().items()) if inspect.isfunction(value)]
