"""Summarize traces and resolve their span hierarchies."""

from pyspark.sql import DataFrame

from insightmill.operators.joins import salted_join
from insightmill.operators.relational import aggregate
from insightmill.sources.scratch import materialize

_MAX_COLLECTED_SPANS = 128


def summarize_traces(spans: DataFrame) -> DataFrame:
    """Return one row per trace with the root span's request and result, and totals over all spans.

    Roots and totals are aggregated separately, so large text columns are shuffled for roots only.
    """
    root_fields = ("span_type", "request", "response", "latency_ms", "error_code")
    roots = aggregate(
        spans.filter("parent_span_id IS NULL"),
        ["trace_id"],
        *(f"min_by({name}, span_id) AS {name}" for name in root_fields),
    )
    usage = spans.selectExpr(
        "trace_id",
        "span_id",
        "span_type = 'llm' AS is_call",
        "input_tokens",
        "output_tokens",
    )
    totals = aggregate(
        usage.distinct(),
        ["trace_id"],
        "count(*) AS span_count",
        "count_if(is_call) AS calls",
        "coalesce(sum(input_tokens) FILTER (WHERE is_call), 0) AS input_tokens",
        "coalesce(sum(output_tokens) FILTER (WHERE is_call), 0) AS output_tokens",
    )
    return totals.join(roots, "trace_id", "left").selectExpr(
        "trace_id",
        "request",
        "response",
        "latency_ms",
        "error_code",
        "sha2(request, 256) AS request_hash",
        "request IS NOT NULL AND span_type = 'chain' AS pairable",
        "span_count",
        "calls",
        "input_tokens",
        "output_tokens",
    )


def span_paths(
    spans: DataFrame, max_collected_spans: int = _MAX_COLLECTED_SPANS
) -> DataFrame:
    """Return each span's root, depth and name path; null on a missing ancestor or a cycle.

    Most traces have few spans and are collected into one row and resolved with a single shuffle.
    Traces with more than `max_collected_spans` spans are resolved with iterative joins instead.
    """
    edges = spans.select(
        "trace_id", "span_id", "parent_span_id", "span_name"
    ).distinct()
    trace_sizes = aggregate(
        spans, ["trace_id"], f"count(*) > {max_collected_spans} AS is_large"
    )
    large_traces = trace_sizes.filter("is_large")
    if large_traces.isEmpty():
        return _resolve_small_traces(edges)
    flagged_edges = materialize(
        salted_join(edges, large_traces, ["trace_id"], ["span_id"]), "spans"
    )
    return _resolve_small_traces(flagged_edges.filter("is_large IS NULL")).unionByName(
        _resolve_by_pointer_jumping(flagged_edges.filter("is_large"))
    )


def _resolve_small_traces(edges: DataFrame) -> DataFrame:
    """Collect each trace into a map and traverse parent links, bounded by its span count."""
    traces = aggregate(
        edges,
        ["trace_id"],
        "map_from_entries(collect_list((span_id, (parent_span_id, span_name)))) AS tree",
    )
    traversal_sql = """
        aggregate(
            map_keys(tree),
            named_struct('top', span_id, 'above', span.parent_span_id, 'depth', 0,
                         'path', span.span_name),
            (at, step) -> if(
                tree[at.above] IS NULL,
                at,
                named_struct('top', at.above, 'above', tree[at.above].parent_span_id,
                             'depth', at.depth + 1,
                             'path', concat(tree[at.above].span_name, '/', at.path))))"""
    paths = traces.selectExpr(
        "trace_id", "tree", "explode(tree) AS (span_id, span)"
    ).selectExpr("span_id", "trace_id", f"inline(array({traversal_sql}))")
    return _select_path_columns(paths)


def _resolve_by_pointer_jumping(edges: DataFrame) -> DataFrame:
    """Resolve paths by repeatedly joining each span's partial path to that of its next ancestor.

    Path lengths double each iteration, so depth n takes log2(n) iterations. Tree depths are
    contiguous: once an iteration resolves no new span, the rest have a cycle or a missing ancestor.
    """
    paths = edges.selectExpr(
        "trace_id",
        "span_id",
        "span_id AS top",
        "parent_span_id AS above",
        "0 AS depth",
        "span_name AS path",
    )
    prev_resolved_count = 0
    while True:
        resolved_count, unresolved_count = paths.selectExpr(
            "count_if(above IS NULL)", "count(above)"
        ).first()
        if not unresolved_count or resolved_count == prev_resolved_count:
            return _select_path_columns(paths)
        ancestors = paths.selectExpr(
            "trace_id", "span_id AS above", "struct(top, above, depth, path) AS upper"
        )
        extended = salted_join(
            paths, ancestors, ["trace_id", "above"], spread_by=["span_id"]
        ).selectExpr(
            "trace_id",
            "span_id",
            "coalesce(upper.top, top) AS top",
            "if(upper IS NULL, above, upper.above) AS above",
            "coalesce(depth + 1 + upper.depth, depth) AS depth",
            "concat_ws('/', upper.path, path) AS path",
        )
        paths = materialize(extended, "ancestors")
        prev_resolved_count = resolved_count


def _select_path_columns(paths: DataFrame) -> DataFrame:
    return paths.selectExpr(
        "span_id",
        "trace_id",
        "if(above IS NULL, top, NULL) AS root_span_id",
        "if(above IS NULL, depth, NULL) AS depth",
        "if(above IS NULL, path, NULL) AS span_path",
    )
