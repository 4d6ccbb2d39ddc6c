"""WARC archives: a writer that deduplicates payloads, and a reader that splits files by byte range.

Tasks open files through pyarrow, so a folder may be on any file system that both pyarrow and Spark support.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from arrival_stability.llm.arrays import iter_row_slices
from arrival_stability.llm.corpus import stored, text_bytes
from arrival_stability.llm.warc_records import (
    HEADER_TERMINATOR,
    WarcReader,
    WarcRecord,
    encode_record,
)
from arrival_stability.operators.joins import broadcast_if_small
from arrival_stability.sources.files import SharedPath
from arrival_stability.sources.listing import resolve_uri

MIN_REVISIT_BYTES = 1000
BATCH_BYTES = 4 << 20

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
URI_SAFE_CHARS = "%:/?#[]@!$&'()*+,;="

RECORD_SCHEMA = """
    path string, offset long, member_bytes long, record_type string, record_id string, date string,
    target_uri string, page_id long, refers_to_record string, payload_digest string, payload binary
"""


def write_warc(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    compression_level: int = 3,
) -> DataFrame:
    """Write one record per row of `pages` (`page_id`, `url`, `html`) to an empty folder and return the files written.

    The payload is the UTF-8 encoded HTML, or empty for null. Identical payloads of at least `min_revisit_bytes` are
    deduplicated: the highest id gets a response record and the others get revisit records. A null id sorts lowest
    and is omitted from the header; rows tied for the highest id are all responses. A null URL becomes `about:blank`.
    Other columns are ignored. Each task writes to a temporary file and renames it, so a failed or retried task
    leaves no partial or duplicate archive.
    """
    target = SharedPath(pages.sparkSession, folder)
    if target.children():
        raise FileExistsError(f"{folder} is not empty.")
    target.make_folder()
    folder_uri = target.uri
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, (fs, root) = TaskContext.get(), resolve_uri(folder_uri)
        file_name = f"part-{task.partitionId():05d}.warc.gz"
        temp_path = f"{root}/_attempt-{task.taskAttemptId()}"
        record_count = 0
        with fs.open_output_stream(
            temp_path, compression=None, buffer_size=BATCH_BYTES
        ) as file:
            for batch in batches:
                record_count += len(batch)
                for row_slice in iter_row_slices(batch["payload"]):
                    for page in batch[row_slice].to_pylist():
                        file.write(_encode_page_record(page, date, compression_level))
        fs.move(temp_path, f"{root}/{file_name}")
        yield pa.record_batch(
            {"path": [f"{folder_uri}/{file_name}"], "records": [record_count]}
        )

    files = _with_originals(pages, min_revisit_bytes).mapInArrow(
        write_partition, "path string, records long"
    )
    return stored(files, "archives")


def _with_originals(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add each page's payload digest and, for revisits, replace the payload with a reference to the `original` page."""
    rows = pages.select(
        F.col("page_id").cast("long"),
        F.col("url").cast("string"),
        text_bytes("html").alias("payload"),
    ).withColumns({"size": F.octet_length("payload"), "digest": F.sha1("payload")})
    by_digest = rows.where(F.col("size") >= min_revisit_bytes).groupBy("digest")
    originals = by_digest.agg(
        F.max(F.struct("page_id", "url")).alias("original"),
        F.count("*").alias("copies"),
    )
    rows = rows.join(
        broadcast_if_small(originals.where("copies > 1").drop("copies")),
        "digest",
        "left",
    )
    is_revisit = F.isnotnull("original") & ~F.col("original.page_id").eqNullSafe(
        F.col("page_id")
    )
    return rows.withColumns(
        {
            "original": F.when(is_revisit, F.col("original")),
            "payload": F.when(~is_revisit, F.col("payload")),
        }
    )


def _encode_page_record(page: dict, date: str, compression_level: int) -> bytes:
    original = page["original"]
    digest = page["digest"]
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page, digest),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(page),
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
    }
    if original:
        fields |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(original, digest),
            "WARC-Refers-To-Target-URI": _target_uri(original),
            "WARC-Refers-To-Date": date,
        }
    return encode_record(
        fields,
        HTTP_HEADER_TEMPLATE.format(page["size"]).encode() + (page["payload"] or b""),
        compression_level,
    )


def _record_id(page: dict, digest: str) -> str:
    name = f"{page['page_id']} {page['url']} {digest}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _target_uri(page: dict) -> str:
    return quote(page["url"] or "about:blank", safe=URI_SAFE_CHARS)


def read_warc(
    spark: SparkSession, folder: str, split_bytes: int | None = None
) -> DataFrame:
    """Read the `*.warc.gz` files under a folder recursively, one row per record. Each record must be a gzip member.

    Files are divided into splits of `split_bytes`, by default `spark.sql.files.maxPartitionBytes`. A task scans its
    split for the gzip magic bytes, validates candidates by decoding them, and reads the records that start within it.
    The `payload` is the record block without its HTTP headers. Empty files yield no rows. A corrupt file fails the job.
    """
    split_bytes = (
        split_bytes
        or spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )
    files = spark.read.load(
        folder, "binaryFile", pathGlobFilter="*.warc.gz", recursiveFileLookup=True
    )
    split_starts = F.sequence(
        F.lit(0).cast("long"), F.col("length") - 1, F.lit(split_bytes)
    )
    splits = files.where("length > 0").select(
        "path", F.explode(split_starts).alias("start")
    )
    schema = StructType.fromDDL(RECORD_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def read_splits(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for split in (split for batch in batches for split in batch.to_pylist()):
            fs, file_path = resolve_uri(split["path"])
            rows, buffered_bytes = [], 0
            with fs.open_input_file(file_path) as file:
                for record in WarcReader(file, split["path"]).records(
                    split["start"], split["start"] + split_bytes
                ):
                    rows.append(_record_to_row(split["path"], record))
                    buffered_bytes += len(record.block) + record.end - record.offset
                    if buffered_bytes >= BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, arrow_schema)
                        rows, buffered_bytes = [], 0
            yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    return splits.repartition(max(splits.count(), 1)).mapInArrow(read_splits, schema)


def _record_to_row(path: str, record: WarcRecord) -> dict:
    fields = record.fields
    is_http = fields.get("content-type", "").startswith("application/http")
    return {
        "path": path,
        "offset": record.offset,
        "member_bytes": record.end - record.offset,
        "record_type": fields["warc-type"],
        "record_id": fields["warc-record-id"],
        "date": fields["warc-date"],
        "target_uri": fields.get("warc-target-uri"),
        "page_id": int(fields["warc-page-id"]) if "warc-page-id" in fields else None,
        "refers_to_record": fields.get("warc-refers-to"),
        "payload_digest": fields.get("warc-payload-digest"),
        "payload": (
            record.block.partition(HEADER_TERMINATOR)[2] if is_http else record.block
        ),
    }


def resolve_revisits(
    records: DataFrame, columns: Iterable[str] = ("payload",)
) -> DataFrame:
    """Fill each revisit's `columns` from the response it refers to, and add that response's page id as `refers_to`.

    These columns are null if the response is missing from `records`. Other records are unchanged.
    """
    columns = list(columns)
    responses = records.where("record_type = 'response'").groupBy(
        F.col("record_id").alias("original_id")
    )
    originals = stored(
        responses.agg(F.first(F.struct("page_id", *columns)).alias("original")),
        "responses",
    )
    revisits = records.where("record_type = 'revisit'")
    resolved = revisits.join(
        originals, F.col("refers_to_record") == F.col("original_id"), "left"
    ).withColumns(
        {
            "refers_to": F.col("original.page_id"),
            **{name: F.col("original")[name] for name in columns},
        }
    )
    non_revisits = records.where("record_type <> 'revisit'")
    return non_revisits.unionByName(
        resolved.drop("original", "original_id"), allowMissingColumns=True
    )
