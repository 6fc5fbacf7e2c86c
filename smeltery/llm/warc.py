"""Write web pages to an indexed WARC archive, look up URLs, and read their records back.

An archive is a directory shared by all executors. ``records/`` contains WARC files with one gzip
member per record, and ``index/`` contains the index built by :mod:`smeltery.llm.capture_index`.
Reads go through the index, which only references the output of successful tasks, so orphaned
files from a lost executor are harmless.
"""

import functools
import gzip
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, from_json, length, split

from smeltery.llm.capture_index import MatchType, find_lines, url_key, write_index
from smeltery.llm.files import SharedFolder
from smeltery.llm.tasks import Columns, map_partitions, iter_text_blocks
from smeltery.llm.warc_records import PageMetadata, Record, payload_digest
from smeltery.operators.frames import with_columns, aggregate_by_key
from smeltery.operators.joins import lookup_join
from smeltery.runtime.paths import Path
from smeltery.runtime.scratch import materialise, scratch_space
from smeltery.runtime.session import get_shuffle_partitions

_EXTENT_SCHEMA = "struct<file: string, offset: long, length: long>"
_CAPTURE_SCHEMA = (
    f"page_id long, url string, record {_EXTENT_SCHEMA}, original {_EXTENT_SCHEMA}"
)
_FILE_BYTES = 2**30
_READ_COALESCE_BYTES = 2**20
_BATCH_BYTES = 2**22


def write_archive(
    pages: DataFrame,
    archive_dir: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 1000,
    lines_per_block: int = 1024,
) -> None:
    """Write a record for each row of ``page_id``, ``url`` and ``html`` to a new archive.

    The payload is the UTF-8 encoded HTML, or empty if it is null. Identical payloads of at least
    ``min_revisit_bytes`` are deduplicated: the row with the largest id is written as a response
    record and the others as revisit records. Rows tied for that id are all responses, and null ids
    sort lowest. A null or empty URL is archived as ``about:blank``. Other columns are ignored.
    """
    archive = Path(pages.sparkSession, archive_dir)
    if (archive / "index/parts").exists():
        raise FileExistsError(f"{archive_dir} already holds an archive")
    capture_time = (captured_at or datetime.now(UTC)).astimezone(UTC)
    payloads = pages.selectExpr(
        "bigint(page_id) AS page_id",
        "make_valid_utf8(url) AS url",
        "binary(coalesce(html, '')) AS payload",
        "sha2(coalesce(html, ''), 256) AS content",
    )
    with scratch_space(pages.sparkSession):
        content_groups = aggregate_by_key(
            payloads.filter(length("payload") >= min_revisit_bytes),
            ["content"],
            response="max(struct(page_id, url))",
            pages="count(*)",
        )
        duplicates = materialise(content_groups.filter("pages > 1").drop("pages"))
        write_plan = with_columns(
            lookup_join(payloads, duplicates, "content", "content", "left"),
            response="if(page_id <=> response.page_id, NULL, response)",
            is_revisited="response <=> struct(page_id, url)",
        )
        written = materialise(
            _write_records(write_plan, archive / "records", capture_time)
        )
        originals = aggregate_by_key(
            written.filter("is_revisited"), ["content"], original="min(record)"
        )
        capture_expr = (
            "struct(page_id, url, record, if(is_revisit, original, NULL) AS original)"
        )
        index_lines = lookup_join(
            written, originals, "content", "content", "left"
        ).selectExpr(
            f"concat_ws(' ', url_key, '{capture_time:%Y%m%d%H%M%S}', to_json({capture_expr})) AS line"
        )
        write_index(materialise(index_lines), archive / "index", lines_per_block)


def find_captures(
    urls: DataFrame, archive_dir: str, match: MatchType = "exact"
) -> DataFrame:
    """Look up the captures of each distinct ``url`` by exact, prefix or domain match.

    Returns ``page_id``, the ``url`` as written, the byte range of the ``record`` and, for a
    revisit, the byte range of its ``original``. Unmatched URLs are omitted. Only the index is read.
    """
    index_lines = find_lines(
        urls, Path(urls.sparkSession, archive_dir) / "index", match
    )
    capture = from_json(split("line", " ", 3)[2], _CAPTURE_SCHEMA)
    return index_lines.select(capture.alias("capture")).select("capture.*")


def read_captures(captures: DataFrame, archive_dir: str) -> DataFrame:
    """Fetch the records located by :func:`find_captures` using range reads, in file order.

    Returns ``page_id``, ``url``, ``record_type``, the full ``payload`` (even for a revisit), and
    the page id that a revisit ``refers_to``. Fails if a payload does not match its digest.
    """
    uri = (Path(captures.sparkSession, archive_dir) / "records").uri()

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        record_reader = SharedFolder(uri)
        original_reader = SharedFolder(uri)
        read_original = functools.lru_cache(maxsize=16)(original_reader.read_member)
        for capture in chain.from_iterable(batch.to_pylist() for batch in batches):
            record = response = Record.parse(
                record_reader.read_member(*capture["record"].values())
            )
            if capture["original"]:
                response = Record.parse(read_original(*capture["original"].values()))
            if (
                payload_digest(payload := response.payload)
                != record.fields["WARC-Payload-Digest"]
            ):
                raise ValueError(
                    f"the payload of {capture['record']} does not match its digest"
                )
            yield {
                "page_id": record.page_id,
                "url": capture["url"],
                "record_type": record.fields["WARC-Type"],
                "payload": payload,
                "refers_to": None if response is record else response.page_id,
            }

    offset_bucket = expr(f"record.offset div {_READ_COALESCE_BYTES}")
    # Capture rows are far smaller than their records, so Spark must not coalesce partitions by size.
    partitioned = captures.repartition(
        get_shuffle_partitions(captures.sparkSession), "record.file", offset_bucket
    )
    return map_partitions(
        partitioned.sortWithinPartitions("record.file", "record.offset"),
        lambda batches: _batch_records(read_partition(batches)),
        "page_id long, url string, record_type string, payload binary, refers_to long",
    )


def _write_records(
    write_plan: DataFrame, output_dir: Path, capture_time: datetime
) -> DataFrame:
    uri = output_dir.uri()
    date = f"{capture_time:%Y-%m-%dT%H:%M:%SZ}"

    def append_block(
        block: pa.RecordBatch, file_name: str, file: pa.NativeFile
    ) -> Columns:
        extents = []
        for row in block.select(["page_id", "url", "payload", "response"]).to_pylist():
            original = PageMetadata(**row["response"]) if row["response"] else None
            record = Record.of(
                PageMetadata(row["page_id"], row["url"]), row["payload"], date, original
            )
            member = gzip.compress(bytes(record), 4, mtime=0)
            extents.append((file_name, file.tell(), len(member)))
            file.write(member)
        return dict(
            zip(block.column_names, block.columns),
            url_key=list(map(url_key, block["url"].to_pylist())),
            is_revisit=block["response"].is_valid(),
            record=extents,
        )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        blocks = iter_text_blocks(batches, "payload")
        for first_block in blocks:
            file_name = f"{SharedFolder.new_name()}.warc.gz"
            with SharedFolder(uri).create(file_name) as file:
                for block in chain([first_block], blocks):
                    yield append_block(block, file_name, file)
                    if file.tell() >= _FILE_BYTES:
                        break

    schema = f"""page_id long, url string, url_key string, content string, is_revisit boolean,
        is_revisited boolean, record {_EXTENT_SCHEMA}"""
    return map_partitions(write_plan, write_partition, schema)


def _batch_records(records: Iterable[dict]) -> Iterator[Columns]:
    columns, batch_bytes = {}, 0
    for record in records:
        for name, value in record.items():
            columns.setdefault(name, []).append(value)
        batch_bytes += len(record["payload"]) + 256
        if batch_bytes >= _BATCH_BYTES:
            yield columns
            columns, batch_bytes = {}, 0
    if columns:
        yield columns
