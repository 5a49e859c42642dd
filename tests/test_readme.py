import re
from pathlib import Path

from insightmill import jobs
from tests.odd_tables import START
from tests.support import write_tables

README = (Path(__file__).parent.parent / "README.md").read_text(encoding="utf-8")


def test_first_example_promotes_and_deploys(spark, tmp_path):
    # The example's two input tables, with a synthetic review that only version 2 labels correctly.
    source = write_tables(
        tmp_path / "tables",
        reviews=[(1, 1, None, "rude", START)],
        golden_reviews=[(1, "rude", "negative", ["service"])],
    )
    example = re.search("```python\n(.*?)```", README, re.DOTALL)[1]
    exec(
        example, {"spark": spark, "source": source, "root": str(tmp_path / "warehouse")}
    )
    versions = spark.sql(
        "SELECT DISTINCT prompt_version FROM reviews_demo.review_insights"
    )
    assert [tuple(row) for row in versions.collect()] == [(2,)]


def test_every_job_is_listed():
    assert [name for name in jobs.__all__ if f"| `{name}`" not in README] == []
