"""A two-level index from URLs to the records of a WARC archive.

Each capture is a CDXJ line that starts with its URL key. The host is reversed in the key, so a site
and its subdomains sort together. Lines are sorted across shards and gzipped in blocks, and each
shard has a sparse block index listing the first key and byte range of every block. A lookup
searches the shard manifest, then the block index, and reads only blocks that may contain the key.
"""

import gzip
from bisect import bisect_left
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import batched, chain, groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from insightmill.functions.binding import let
from insightmill.llm.batches import (
    rows_to_batches,
    as_bytes,
    map_slices,
    broadcast_value,
    batches_to_rows,
)
from insightmill.llm.storage import unique_attempt_filename, create_file, open_file
from insightmill.llm.warc import RESPONSE, REVISIT, read_records, target_uri
from insightmill.operators.joins import salted_join
from insightmill.sources import files, materialize

_DETAILS_SCHEMA = "url string, record_type string, digest string, filename string, offset long, length long"
_SHARD_SCHEMA = "first_key string, shard string"
_LINE_SCHEMA = pa.schema({"line": pa.string()})
_URL_PARTS_PATTERN = (
    r"(?s)^[^:/?#]*://(?:[^/?#]*@)?(?:www\.)?([^/?#]*?)\.?(?::80|:443|(:\d+))?"
    r"(/[^?#]*)?(?:\?([^#]*))?(?:#.*)?\z"
)
# Longer keys are truncated and suffixed with a digest to bound the size of the block indexes.
_MAX_KEY_CHARS = 512


def url_key(url: Column | str) -> Column:
    """Return the canonical sort key for a URL.

    For example, `https://www.Example.com/a?y=2&x=1#top` becomes `com,example)/a?x=1&y=2`. Case,
    scheme, user info, `www.`, default ports, query parameter order and the fragment are ignored.
    A string that does not parse as a URL is lowercased and used as its own key.
    """
    lower_url = F.lower(target_uri(url))
    host, port, path, query = (
        F.regexp_extract(lower_url, _URL_PARTS_PATTERN, n) for n in range(1, 5)
    )
    sorted_query = F.array_join(F.array_sort(F.split(query, "&")), "&")
    key = F.concat(
        _reversed_host(host),
        port,
        F.when(path == "", ")/").otherwise(")"),
        path,
        F.when(query == "", "").otherwise(F.concat(F.lit("?"), sorted_query)),
    )
    return F.when(host == "", lower_url).otherwise(key)


def build_index(captures: DataFrame, folder: str, lines_per_block: int = 1000) -> None:
    """Index the `captures` of the archive in `folder`.

    Range partitioning uses the whole line, so a heavily captured URL or site is spread over several
    shards. The shard manifest is committed last, and readers ignore files that it does not list.
    """
    folder = files.qualify_path(captures.sparkSession, folder)
    details = F.to_json(
        F.struct("url", "record_type", "digest", "filename", "offset", "length")
    )
    line = F.concat(
        _index_line_prefix("url"), F.translate("date", "-T:Z", ""), F.lit(" "), details
    )
    write_shard = partial(_write_shard, folder=folder, lines_per_block=lines_per_block)
    sorted_lines = captures.select(line.alias("line")).orderBy("line")
    sorted_lines.mapInArrow(write_shard, _SHARD_SCHEMA).write.parquet(
        f"{folder}/index/shards"
    )


def find_captures(urls: DataFrame, folder: str) -> DataFrame:
    """Return the captures matching the key of any `url`, once each even if keys are repeated."""
    return _find_lines_by_prefix(urls.select(_index_line_prefix("url")), folder)


def find_site_captures(hosts: DataFrame, folder: str) -> DataFrame:
    """Return the distinct captures for each `host` and its subdomains."""
    host_key = _reversed_host(F.regexp_replace(F.lower("host"), r"^www\.", ""))
    prefixes = F.array(*(F.concat(host_key, F.lit(delimiter)) for delimiter in "),:"))
    return _find_lines_by_prefix(
        hosts.select(F.explode(prefixes)).dropna(), folder
    ).distinct()


def read_pages(captures: DataFrame, folder: str) -> DataFrame:
    """Read `page_id`, `url` and `html` for captures, resolving revisits to the original payload."""
    records = materialize(read_records(captures, folder), "records")
    revisits = records.filter(F.col("record_type") == REVISIT).drop("payload")
    lookup_keys = (
        revisits.select("refers_to_url", "payload_digest")
        .toDF("url", "digest")
        .distinct()
    )
    responses = (
        find_captures(lookup_keys, folder)
        .filter(F.col("record_type") == RESPONSE)
        .join(lookup_keys, ["url", "digest"], "left_semi")
        .dropDuplicates(["digest"])
    )
    payloads = read_records(responses, folder).select("payload_digest", "payload")
    resolved_revisits = salted_join(revisits, payloads, ["payload_digest"], ["page_id"])
    pages = records.filter(F.col("record_type") == RESPONSE).unionByName(
        resolved_revisits
    )
    return pages.select("page_id", "url", F.col("payload").cast("string").alias("html"))


def _reversed_host(host: Column) -> Column:
    return F.array_join(F.reverse(F.split(host, r"\.")), ",")


def _index_line_prefix(url_col: str) -> Column:
    """Return the URL key plus a trailing space, which sorts before any character in a key."""

    def build_prefix(key: Column) -> Column:
        hash_suffix = F.when(
            F.length(key) > _MAX_KEY_CHARS, F.sha2(key, 256)
        ).otherwise("")
        return F.concat(F.substring(key, 1, _MAX_KEY_CHARS), hash_suffix, F.lit(" "))

    return let(url_key(url_col), build_prefix)


def _find_lines_by_prefix(prefixes: DataFrame, folder: str) -> DataFrame:
    """Look up captures by prefix, partitioning by shard so each task reads only its own shards."""
    spark = prefixes.sparkSession
    folder = files.qualify_path(spark, folder)
    manifest = sorted(
        spark.read.schema(_SHARD_SCHEMA).parquet(f"{folder}/index/shards").collect()
    )
    get_shards = broadcast_value(
        spark, ([key.encode() for key, _ in manifest], [name for _, name in manifest])
    )

    def find_candidate_shards(prefix_batch: pa.Array) -> pa.Array:
        first_keys, names = get_shards()
        candidates = [
            names[_find_candidate_range(first_keys, prefix)]
            for prefix in as_bytes(prefix_batch)
        ]
        return pa.array(candidates, pa.list_(pa.string()))

    candidate_shards = map_slices(
        F.col("prefix"), find_candidate_shards, "array<string>"
    )
    return (
        prefixes.toDF("prefix")
        .distinct()
        .select(F.explode(candidate_shards).alias("shard"), "prefix")
        .hint("rebalance", "shard")
        .sortWithinPartitions("shard", "prefix")
        .mapInArrow(partial(_search_shards, folder=folder), "line string")
        .select(
            F.from_json(F.split("line", " ", 3)[2], _DETAILS_SCHEMA).alias("capture")
        )
        .select("capture.*")
    )


def _write_shard(
    batches: Iterator[pa.RecordBatch], folder: str, lines_per_block: int
) -> Iterator[pa.RecordBatch]:
    blocks = batched(
        (line for batch in batches for line in as_bytes(batch[0])), lines_per_block
    )
    if not (first_block := next(blocks, None)):
        return
    name = f"index/{unique_attempt_filename()}"
    offset = 0
    with create_file(f"{folder}/{name}.cdxj.gz") as shard_file:
        with create_file(f"{folder}/{name}.idx") as index_file:
            for block in chain([first_block], blocks):
                length = shard_file.write(
                    gzip.compress(b"\n".join(block) + b"\n", compresslevel=6)
                )
                index_file.write(b"%b\t%d\t%d\n" % (_first_key(block), offset, length))
                offset += length
    yield pa.record_batch(
        {"first_key": [_first_key(first_block).decode()], "shard": [name]}
    )


def _search_shards(
    batches: Iterator[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    for name, rows in groupby(batches_to_rows(batches), key=lambda row: row[0]):
        lines = _search_shard(
            f"{folder}/{name}", (prefix.encode() for _, prefix in rows)
        )
        yield from rows_to_batches(zip(lines), _LINE_SCHEMA)


def _search_shard(uri: str, prefixes: Iterable[bytes]) -> Iterator[bytes]:
    """Yield the lines that start with each prefix. Sorted prefixes avoid rereading blocks."""
    with open_file(f"{uri}.idx") as index_file:
        entries = [entry.split(b"\t") for entry in index_file.read().splitlines()]
    first_keys = [entry[0] for entry in entries]
    cached_offset = None
    lines = []
    with open_file(f"{uri}.cdxj.gz") as shard_file:
        for prefix in prefixes:
            for _, offset, length in entries[_find_candidate_range(first_keys, prefix)]:
                if offset != cached_offset:
                    block = shard_file.read_at(int(length), int(offset))
                    cached_offset, lines = offset, gzip.decompress(block).splitlines()
                yield from lines[_find_prefix_range(lines, prefix)]


def _first_key(block: Sequence[bytes]) -> bytes:
    return block[0][: block[0].index(b" ") + 1]


def _find_prefix_range(sorted_entries: Sequence[bytes], prefix: bytes) -> slice:
    """Return the slice of entries starting with `prefix`. Relies on UTF-8 never containing 0xFF."""
    return slice(
        bisect_left(sorted_entries, prefix),
        bisect_left(sorted_entries, prefix + b"\xff"),
    )


def _find_candidate_range(first_keys: Sequence[bytes], prefix: bytes) -> slice:
    """Return the slice of shards or blocks that may contain `prefix`, given their first keys."""
    matches = _find_prefix_range(first_keys, prefix)
    return slice(max(matches.start - 1, 0), matches.stop)
