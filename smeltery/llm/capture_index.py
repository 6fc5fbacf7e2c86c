"""A two-level index that finds the captures of a URL with a few range reads.

The lower level is a sorted list of CDXJ lines, ``<url key> <timestamp> <json>``, in independently
readable gzip blocks. The upper level is a sparse index with the first line, offset and length of
each block. Both are split into parts that tasks write in parallel, so a lookup searches the first
lines of the parts, then one part's sparse index, then one block.
"""

import gzip
import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence
from itertools import batched, chain, groupby, islice
from operator import itemgetter
from typing import Literal

import pyarrow as pa
from pyspark.sql import DataFrame

from smeltery.llm.files import SharedFolder
from smeltery.llm.tasks import Columns, map_partitions
from smeltery.llm.warc_records import encode_target_uri
from smeltery.runtime.paths import Path

MatchType = Literal["exact", "prefix", "domain"]

_URL_PATTERN = re.compile(
    r"(?:([a-z][a-z0-9+.-]*)://)?(?:[^/?#]*@)?([^/?#]*?)(?::(\d*))?(/[^?#]*)?(?:\?([^#]*))?(?:#.*)?"
)
_DEFAULT_PORTS = {"http": "80", "https": "443"}
_MAX_KEY_SENTINEL = "\x7f"
_LINES_PER_BATCH = 2**12


def url_key(url: str | None) -> str:
    """Build a SURT key that sorts a site's pages together: ``com,example,blog)/path?a=1&b=2``.

    Ignores case, scheme, user info, default port, a leading ``www``, query parameter order and
    the fragment.
    """
    scheme, host, port, path, query = _URL_PATTERN.fullmatch(
        encode_target_uri(url).lower()
    ).groups()
    host = host.strip(".").removeprefix("www.")
    is_ip_address = host.startswith("[") or host.replace(".", "").isdigit()
    host_key = host if is_ip_address else ",".join(reversed(host.split(".")))
    port = f":{port}" if port and port != _DEFAULT_PORTS.get(scheme) else ""
    query = "?" + "&".join(sorted(query.split("&"))) if query else ""
    return f"{host_key}{port}){path or '/'}{query}"


def write_index(lines_df: DataFrame, index_dir: Path, lines_per_block: int) -> None:
    """Sort and write the ``line`` column. The parts manifest is written last to commit the index.

    Range partitioning uses the whole line, so a URL with very many captures spans many parts.
    """
    uri = index_dir.uri()

    def write_part(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        sorted_lines = chain.from_iterable(
            batch["line"].to_pylist() for batch in batches
        )
        if (first_line := next(sorted_lines, None)) is None:
            return
        folder = SharedFolder(uri)
        name = SharedFolder.new_name()
        with folder.create(f"{name}.cdx.gz") as cdx_file, folder.create(
            f"{name}.idx"
        ) as idx_file:
            for block in batched(chain([first_line], sorted_lines), lines_per_block):
                member = gzip.compress(
                    "".join(f"{line}\n" for line in block).encode(), 6, mtime=0
                )
                idx_file.write(
                    f"{block[0]}\t{cdx_file.tell()}\t{len(member)}\n".encode()
                )
                cdx_file.write(member)
        yield {"first_line": [first_line], "name": [name]}

    sorted_df = lines_df.repartitionByRange("line").sortWithinPartitions("line")
    manifest_df = map_partitions(
        sorted_df, write_part, "first_line string, name string"
    )
    manifest_df.write.parquet(str(index_dir / "parts"))


def find_lines(urls_df: DataFrame, index_dir: Path, match_type: MatchType) -> DataFrame:
    """Return the index lines matching each distinct lookup in the ``url`` column."""
    spark, uri = urls_df.sparkSession, index_dir.uri()
    # Safe to collect: one row per writer task, regardless of the number of captures.
    manifest_df = spark.read.schema("first_line string, name string").parquet(
        str(index_dir / "parts")
    )
    parts = spark.sparkContext.broadcast(sorted(map(tuple, manifest_df.collect())))

    def route_to_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        first_lines = [first_line for first_line, _ in parts.value]
        for batch in batches:
            prefixes = {
                key
                for url in batch["url"].to_pylist()
                for key in _build_search_prefixes(url, match_type)
            }
            routes = [
                (part, key)
                for key in prefixes
                for part in _find_prefix_range(first_lines, key)
            ]
            yield {
                "part": [part for part, _ in routes],
                "prefix": [key for _, key in routes],
            }

    def search_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        requests = chain.from_iterable(batch.to_pylist() for batch in batches)
        for part_number, part_requests in groupby(requests, itemgetter("part")):
            reader = _IndexPartReader(SharedFolder(uri), parts.value[part_number][1])
            matches = chain.from_iterable(
                reader.lines(request["prefix"]) for request in part_requests
            )
            while lines := list(islice(matches, _LINES_PER_BATCH)):
                yield {"line": lines}

    utf8_urls_df = urls_df.selectExpr("make_valid_utf8(url) AS url")
    requests_df = map_partitions(
        utf8_urls_df, route_to_parts, "part int, prefix string"
    ).distinct()
    partitioned_df = requests_df.repartition("part").sortWithinPartitions(
        "part", "prefix"
    )
    return map_partitions(partitioned_df, search_parts, "line string")


class _IndexPartReader:
    """Reader for one index part. Caches the last block, so sorted requests read each block once."""

    def __init__(self, folder: SharedFolder, name: str):
        entries = [
            line.rsplit("\t", 2) for line in _decode_lines(folder.read(f"{name}.idx"))
        ]
        self._files, self._name = folder, f"{name}.cdx.gz"
        self._first_lines = [first_line for first_line, _, _ in entries]
        self._extents = [(int(offset), int(length)) for _, offset, length in entries]
        self._block_number, self._block = None, []

    def lines(self, prefix: str) -> Iterator[str]:
        for block_number in _find_prefix_range(self._first_lines, prefix):
            if block_number != self._block_number:
                self._block = _decode_lines(
                    self._files.read_member(self._name, *self._extents[block_number])
                )
                self._block_number = block_number
            start = bisect_left(self._block, prefix)
            yield from self._block[
                start : bisect_left(self._block, prefix + _MAX_KEY_SENTINEL)
            ]


def _find_prefix_range(first_lines: Sequence[str], prefix: str) -> range:
    """Return the indices of the sorted parts or blocks that may contain a line with this prefix."""
    start = max(bisect_left(first_lines, prefix) - 1, 0)
    return range(start, bisect_right(first_lines, prefix + _MAX_KEY_SENTINEL))


def _build_search_prefixes(url: str | None, match_type: MatchType) -> list[str]:
    key = url_key(url)
    if match_type == "domain":
        host_key = re.sub(r"(:\d+)?\).*", "", key)
        return [f"{host_key})", f"{host_key},", f"{host_key}:"]
    return [{"exact": f"{key} ", "prefix": key}[match_type]]


def _decode_lines(content: bytes) -> list[str]:
    return content.decode().split("\n")[:-1]
