"""Render templates with `{{name}}` placeholders.

Spaces inside the braces are allowed. Single braces and unknown names are left unchanged. Values are
substituted verbatim in a single pass, so a placeholder inside a value is never expanded. The result
is null if the template references a null value.
"""

import re
from collections.abc import Collection, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def placeholder_pattern(*names: str) -> str:
    """Build a regex, valid in both Python and Spark, matching a placeholder for any of `names`."""
    return r"\{\{ *(" + "|".join(map(re.escape, names)) + r") *\}\}"


def render_prompt(template: Column | str, /, **values: Column | str) -> Column:
    """Render a template, given as a string literal or a column, using the columns in `values`."""
    if isinstance(template, Column):
        return fill_template(prepare_template(template, values), **values)
    parts = _split_template(template, values)
    return F.concat(
        *(values[part] if is_variable else F.lit(part) for part, is_variable in parts)
    )


def concat_prompt(template: str, /, **values: str) -> tuple[str, dict[str, str]]:
    """Return a SQL expression that renders the template from `values`, and its `spark.sql` args.

    Literal text is bound as parameters, so quotes and backslashes do not need escaping.
    """
    terms, sql_args = [], {}
    for part, is_variable in _split_template(template, values):
        if is_variable:
            terms.append(values[part])
        else:
            parameter = f"template_{len(sql_args)}"
            terms.append(f":{parameter}")
            sql_args[parameter] = part
    return f"concat({', '.join(terms)})", sql_args


def prepare_template(template: Column | str, names: Iterable[str]) -> Column:
    """Compile a template column into a struct of a format string and a usage flag per variable.

    Apply this to the small template table before joining it to the data, so that rendering does
    not evaluate a regex for every row.
    """
    format_string = F.replace(template, F.lit("%"), F.lit("%%"))
    usage_flags = []
    for position, name in enumerate(sorted(names), start=1):
        pattern = placeholder_pattern(name)
        format_string = F.regexp_replace(format_string, pattern, rf"%{position}\$s")
        usage_flags.append(
            F.regexp_like(template, F.lit(pattern)).alias(f"uses_{name}")
        )
    return F.struct(format_string.alias("layout"), *usage_flags)


def fill_template(prepared: Column, /, **values: Column | str) -> Column:
    """Render a template that was prepared for exactly the variables in `values`."""
    has_required_values = F.lit(True)
    for name, value in values.items():
        has_required_values &= ~prepared[f"uses_{name}"] | F.isnotnull(value)
    args = [values[name] for name in sorted(values)]
    return F.when(
        has_required_values, F.printf(prepared["layout"], *map(_cast_to_string, args))
    )


def _split_template(template: str, names: Collection[str]) -> list[tuple[str, bool]]:
    """Split a template into literals and variable names, as ordered `(part, is_variable)` pairs."""
    parts = re.split(placeholder_pattern(*names), template) if names else [template]
    return [(part, index % 2 == 1) for index, part in enumerate(parts)]


def _cast_to_string(value: Column | str) -> Column:
    return (F.col(value) if isinstance(value, str) else value).cast("string")
