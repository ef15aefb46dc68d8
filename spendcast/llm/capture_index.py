"""A two-level capture index: sorted lines in compressed blocks, with a sparse block index on top.

Each line contains a URL key, a page id and a JSON object. Each index file holds one range of lines and stores its
block index as the last gzip member. A small manifest table lists the files. Lookups read only the blocks they need.
"""

import json
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from functools import lru_cache, partial
from itertools import batched
from operator import itemgetter

from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendcast.functions.columns import ColumnOrName, as_column
from spendcast.llm.batches import map_rows
from spendcast.llm.member_files import MemberReader, MemberWriter, qualify_path
from spendcast.session import get_shuffle_partitions

BLOCK_LINES = 1000

# Block index entries store truncated first and last lines, so long URLs do not inflate the index.
_BOUND_CHARS = 256
_FILES_SCHEMA = "first string, last string, file string, offset long, length long"
_BLOCKS_SCHEMA = "prefix string, file string, offset long, length long"
_MATCHES_SCHEMA = "prefix string, line string"


def url_key(url: ColumnOrName) -> Column:
    """A URL as a key that sorts by site: `https://www.Example.org:443/a?b=2&a=1#c` is `org,example)/a?a=1&b=2`.

    The scheme, user, `www.`, default ports and the fragment are dropped. A null or hostless URL gets an empty host.
    """
    normalized = F.regexp_replace(
        F.lower(F.trim(F.coalesce(url, F.lit("")))), r"[\x00-\x20]", "%20"
    )
    pattern = r"^(?:[a-z][a-z0-9+.-]*://(?:[^/?#]*@)?(?:www\d*\.)?(\[[^\]]*\]|[^/?#:]*)(:\d+)?)?([^?#]*)\??([^#]*)"
    host, port, path, query = (
        F.regexp_extract(normalized, pattern, group) for group in range(1, 5)
    )
    return F.concat(
        F.array_join(F.reverse(F.array_remove(F.split(host, r"\."), "")), ","),
        F.regexp_replace(port, "^:(80|443)$", ""),
        F.regexp_replace(path, "^/?", ")/"),
        F.regexp_replace(
            F.array_join(F.sort_array(F.split(query, "&")), "&"), "^(?=.)", "?"
        ),
    )


def url_prefix(url: ColumnOrName, page_id: ColumnOrName | None = None) -> Column:
    """Return the index line prefix that matches all captures of a URL, or only those of `page_id` if given."""
    return F.concat_ws(
        " ",
        url_key(url),
        *([] if page_id is None else [_format_page_id(page_id)]),
        F.lit(""),
    )


def write_index(
    captures_df: DataFrame, folder: str, block_lines: int = BLOCK_LINES
) -> None:
    """Write an index keyed by `url` and `page_id` to a new folder, storing all columns except `url` as the entry.

    The input is scanned twice. Range partitioning uses the full line, so a large site is spread across many tasks.
    """
    entry = F.to_json(F.struct(*captures_df.drop("url").columns))
    lines_df = captures_df.select(
        F.concat(url_prefix("url", "page_id"), entry).alias("line")
    )
    write_partition = partial(
        _write_blocks,
        qualify_path(captures_df.sparkSession, f"{folder}/blocks"),
        block_lines,
    )
    sorted_df = lines_df.repartitionByRange("line").sortWithinPartitions("line")
    map_rows(sorted_df, write_partition, _FILES_SCHEMA).write.parquet(f"{folder}/files")


def search_index(prefixes_df: DataFrame, folder: str, entry_schema: str) -> DataFrame:
    """Return the entries of all index lines that start with each distinct, non-null `prefix`.

    In addition to prefixes from `url_prefix`, `org,example)` matches a host and `org,example,` matches its subdomains.
    Lookups use binary search on the file manifest (one row per writer task), then on each file's block index, and
    finally on the lines within each block.
    """
    spark = prefixes_df.sparkSession
    files = sorted(
        map(
            tuple, spark.read.schema(_FILES_SCHEMA).parquet(f"{folder}/files").collect()
        )
    )
    blocks_folder = qualify_path(spark, f"{folder}/blocks")
    num_partitions = get_shuffle_partitions(spark)

    lookup_df = (
        prefixes_df.select("prefix")
        .dropna()
        .distinct()
        .repartitionByRange("prefix")
        .sortWithinPartitions("prefix")
    )
    blocks_df = map_rows(
        lookup_df,
        partial(_find_blocks, blocks_folder, spark.sparkContext.broadcast(files)),
        _BLOCKS_SCHEMA,
    )
    sorted_blocks_df = blocks_df.repartition(
        num_partitions, "file", "offset"
    ).sortWithinPartitions("file", "offset")
    matches_df = map_rows(
        sorted_blocks_df, partial(_find_lines, blocks_folder), _MATCHES_SCHEMA
    )
    entry = F.from_json(F.split("line", " ", 3)[2], entry_schema)
    return matches_df.select("prefix", F.inline(F.array(entry)))


def _format_page_id(page_id: ColumnOrName) -> Column:
    return F.coalesce(as_column(page_id).cast("string"), F.lit("-"))


def _write_blocks(
    folder: str, block_lines: int, rows: Iterator[tuple]
) -> Iterator[tuple]:
    writer, block_index = None, []
    for lines in batched((line for (line,) in rows), block_lines):
        writer = writer or MemberWriter(folder, ".cdx.gz")
        byte_range = writer.append("".join(f"{line}\n" for line in lines).encode())
        block_index.append(
            (lines[0][:_BOUND_CHARS], lines[-1][:_BOUND_CHARS], *byte_range)
        )
    if writer:
        byte_range = writer.append(json.dumps(block_index).encode())
        yield block_index[0][0], block_index[-1][1], writer.finish(), *byte_range


def _find_overlapping_ranges(
    ranges: Sequence[Sequence], prefix: str
) -> Iterator[Sequence]:
    """Yield the location fields of each sorted (first, last, *location) range that may contain the prefix."""
    prefix = prefix[:_BOUND_CHARS]
    idx = bisect_left(ranges, prefix, key=itemgetter(1))
    while idx < len(ranges) and ranges[idx][0][: len(prefix)] <= prefix:
        yield ranges[idx][2:]
        idx += 1


def _find_blocks(
    folder: str, files: Broadcast, rows: Iterator[tuple]
) -> Iterator[tuple]:
    with MemberReader(folder) as reader:
        read_block_index = lru_cache(2)(
            lambda *location: json.loads(reader.read(*location))
        )
        for (prefix,) in rows:
            for filename, *byte_range in _find_overlapping_ranges(files.value, prefix):
                for offset, length in _find_overlapping_ranges(
                    read_block_index(filename, *byte_range), prefix
                ):
                    yield prefix, filename, offset, length


def _find_lines(folder: str, rows: Iterator[tuple]) -> Iterator[tuple]:
    with MemberReader(folder) as reader:
        read_block = lru_cache(1)(
            lambda *location: reader.read(*location).decode().split("\n")[:-1]
        )
        for prefix, *location in rows:
            lines = read_block(*location)
            idx = bisect_left(lines, prefix)
            while idx < len(lines) and lines[idx].startswith(prefix):
                yield prefix, lines[idx]
                idx += 1
