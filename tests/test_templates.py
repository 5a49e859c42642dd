import re

from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from insightmill.functions.templates import concat_prompt, render_prompt

FRAGMENTS = [
    "{{a}}",
    "{{ b }}",
    "{{c}}",
    "{a}",
    "{",
    "}",
    " ",
    "%",
    "%1$s",
    "$1",
    "\\",
    "'",
    "é😀",
]
texts = st.lists(st.sampled_from(FRAGMENTS), max_size=8).map("".join)
values = st.none() | texts
hypothesis_settings = settings(
    max_examples=8, deadline=None, database=None, derandomize=True
)


def substitute(template, **variables):
    pattern = re.compile(r"\{\{ *(a|b) *\}\}")
    if any(variables[name] is None for name in pattern.findall(template)):
        return None
    return pattern.sub(lambda match: variables[match[1]], template)


@hypothesis_settings
@given(cases=st.lists(st.tuples(texts, values, values), min_size=30, max_size=60))
def test_template_column_is_rendered_in_one_pass(spark, cases):
    df = spark.createDataFrame(cases, "template string, a string, b string")
    rendered_rows = df.select(
        render_prompt(F.col("template"), b="b", a=F.col("a"))
    ).collect()
    assert [row[0] for row in rendered_rows] == [
        substitute(text, a=a, b=b) for text, a, b in cases
    ]


@hypothesis_settings
@given(template=texts, a=values, b=values)
@example(template="it's \\n ${env:HOME} :x {{a}} -- {{ b }}{{a}}", a="{{b}}", b="$1")
def test_literal_template_and_sql_expression_match_reference_substitution(
    spark, template, a, b
):
    df = spark.range(1).select(
        F.lit(a).cast("string").alias("a"), F.lit(b).cast("string").alias("b")
    )
    expression, arguments = concat_prompt(template, a="a", b="b")
    expected = substitute(template, a=a, b=b)
    assert df.select(render_prompt(template, a="a", b="b")).first()[0] == expected
    assert (
        spark.sql(f"SELECT {expression} FROM {{row}}", arguments, row=df).first()[0]
        == expected
    )


def test_numbers_and_dates_render_as_plain_strings(spark):
    df = spark.sql("SELECT -12L AS shop, DATE'2025-03-09' AS day")
    for template in ("{{shop}} on {{day}}", F.lit("{{shop}} on {{day}}")):
        rendered_df = df.select(render_prompt(template, shop="shop", day="day"))
        assert rendered_df.first()[0] == "-12 on 2025-03-09"
