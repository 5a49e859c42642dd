import pytest

from insightmill import jobs
from insightmill.cli import UsageError, build_parser, get_job_arguments, run_job


def parse_command(command):
    return build_parser().parse_args(command.split())


def test_help_describes_every_job():
    help_text = build_parser().format_help()
    assert all(name in help_text for name in jobs.__all__)


def test_options_configure_model_and_judge_model():
    arguments = get_job_arguments(
        parse_command(
            "model_judged_comparison --endpoint https://models.example.com/chat --model small"
            " --judge-model large --max-in-flight 4 --set prompt_name=2025"
        )
    )
    model = arguments["model"]
    judge = arguments["judge_model"]
    assert (model.name, model.response_format, model.max_in_flight) == (
        "small",
        "json_object",
        4,
    )
    assert (judge.name, judge.response_format) == ("large", None)
    assert arguments["prompt_name"] == "2025"


def test_review_loop_uses_judge_model_only_when_specified():
    command = "review_loop_end_to_end --endpoint https://models.example.com/chat --model small"
    assert "judge_model" not in get_job_arguments(parse_command(command))
    assert (
        get_job_arguments(parse_command(f"{command} --judge-model large"))[
            "judge_model"
        ].name
        == "large"
    )


@pytest.mark.parametrize(
    ("line", "complaint"),
    [
        ("batch_insights", "calls a model"),
        ("review_preview --set cuont=3", "takes no cuont"),
        ("review_preview --set count=three", "must be JSON"),
        ("review_preview --output somewhere", "takes no output"),
        ("daily_metrics --schema reports", "needs --output"),
    ],
)
def test_invalid_job_options_raise_usage_error(line, complaint):
    with pytest.raises(UsageError, match=complaint):
        get_job_arguments(parse_command(line))


def test_downstream_job_reads_upstream_output(spark, odd_dir, tmp_path):
    deploy_command = f"batch_insights --source {odd_dir} --output {tmp_path} --dry-run --set max_rows=9"
    run_job(spark, parse_command(deploy_command))
    report_command = f"sentiment_distribution --from-warehouse {tmp_path}"
    assert (
        sum(row.cnt for row in run_job(spark, parse_command(report_command)).collect())
        == 9
    )
