"""Read and write WARC files, and assemble their records into captures.

A crawler writes each fetch as response, request and metadata records, which are linked by ``WARC-Concurrent-To``
and may end up in different files. Captures are assembled by joining on those identifiers, so the result does not
depend on record order within or across files.
"""

import hashlib
import io
import uuid
from collections.abc import Iterator
from functools import partial, reduce
from itertools import chain
from typing import NamedTuple
from urllib.parse import quote

from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm import task_files
from tallyhouse.llm.documents import materialize_intermediate, encode_utf8
from tallyhouse.llm.warc_records import format_record, parse_fields, parse_records
from tallyhouse.llm.workers import map_partitions
from tallyhouse.operators.dedupe import top_per_group
from tallyhouse.operators.joins import lookup_join, sparse_left_join, split_by_keys

CAPTURE_TYPES = ("response", "revisit", "resource")
# Maximum number of records nested in one capture row. Any overflow is returned in ``loose``.
NESTED_RECORDS = 64

_IDENTICAL_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_FIELDS = "array<struct<name: string, value: string>>"
_RECORD = f"""file string, record_no bigint, record_id string, record_type string, target_uri string, date string,
    concurrent_to array<string>, refers_to string, declared_digest string, start_line string, fields {_FIELDS},
    payload_bytes bigint, payload_digest string, payload binary"""


class AssembledCaptures(NamedTuple):
    """One row per capture in ``captures``, and the records not included in any capture in ``loose``."""

    captures: DataFrame
    loose: DataFrame


def write_archives(
    pages: DataFrame,
    path: str,
    fetched_at: Column,
    min_revisit_bytes: int = 1000,
    gzip_level: int = 3,
) -> DataFrame:
    """Write ``page_id``, ``url`` and ``html`` to the new directory ``path``, one WARC per task. Return the manifest.

    Each page becomes a response, a request, and a metadata record with its ``page-id``. Identical payloads of at
    least ``min_revisit_bytes`` are deduplicated: the page with the highest id (then URL) is the response, and the
    others are revisits without a payload. Only those pages are shuffled. ``<path>/manifest`` is written last.

    Null html defaults to an empty payload, a null URL to ``about:blank`` and a null time to the Unix epoch. A null id
    is omitted and ranks lowest. Duplicate rows are written with the same record ids. Payloads are never split across
    records. Other columns are ignored, and empty input produces a directory without archives.
    """
    spark = pages.sparkSession
    folder = task_files.create_output_dir(spark, path)
    payload = encode_utf8(F.col("html"))
    fetched_utc = F.convert_timezone(
        None, F.lit("UTC"), fetched_at.cast("timestamp").cast("timestamp_ntz")
    )
    date = F.coalesce(
        F.date_format(fetched_utc, "yyyy-MM-dd'T'HH:mm:ss'Z'"),
        F.lit("1970-01-01T00:00:00Z"),
    )
    page = F.struct("page_id", "url", date.alias("date")).alias("page")
    rows = pages.select(page, F.sha1(payload).alias("digest"), payload.alias("payload"))

    by_digest = rows.filter(F.length("payload") >= min_revisit_bytes).groupBy("digest")
    duplicates = (
        by_digest.agg(F.max("page").alias("original"), F.count("*").alias("n"))
        .filter("n > 1")
        .drop("n")
    )
    joined = sparse_left_join(
        rows, materialize_intermediate(duplicates), ["digest"], spread_by="page"
    )
    write = partial(_write_archive, folder=folder, level=gzip_level)
    manifest = map_partitions(
        joined.select(*rows.columns, "original"),
        write,
        "file string, n_pages long, size long",
    )
    manifest.write.parquet(f"{path}/manifest")
    return spark.read.parquet(f"{path}/manifest")


def read_records(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """Stream every record of the ``.warc`` and ``.warc.gz`` files under ``path``. A corrupt file raises an error.

    ``start_line`` and ``fields`` hold the HTTP start line and headers, or the fields of a metadata block. ``payload``
    is the body as transferred, with its size and SHA-1. If ``payloads`` is false, only the size and SHA-1 are kept.
    """
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter="*.{warc,warc.gz}", recursiveFileLookup=True
    )
    read = partial(_read_archives, payloads=payloads)
    records = map_partitions(
        reader.load(path).select("_metadata.file_path"), read, _RECORD
    )
    return records.withColumn("date", F.col("date").try_cast("timestamp"))


def assemble_captures(records: DataFrame) -> AssembledCaptures:
    """Build one nested row for each response, revisit or resource record from ``read_records``.

    Each row has the record as ``response``, plus its ``requests`` and ``metadata`` in file order. ``original`` is the
    record that holds the payload: the record itself, the target of a revisit, or null if that target is missing.
    Links are undirected and transitive. A record linked to several captures is assigned to the nearest, with ties
    broken by lowest id. Duplicate captures each get a row, within which requests and metadata are deduplicated.
    Non-capture records of other types, without an id or not linked to a capture are returned in ``loose``.
    """
    records = materialize_intermediate(records)
    is_capture = F.col("record_type").isin(*CAPTURE_TYPES).eqNullSafe(True)
    record = F.struct(*(F.col(f"`{name}`") for name in records.columns))
    captures = records.filter(is_capture).select(
        F.col("record_id").alias("capture_id"), record.alias("response")
    )
    position = F.struct("file", "record_no")
    aux_records = records.filter(
        F.col("record_type").isin("request", "metadata")
        & F.col("record_id").isNotNull()
    )
    deduplicated = aux_records.groupBy("record_id").agg(
        F.min_by(record, position).alias("record")
    )

    assigned = deduplicated.join(
        _resolve_capture_ids(records, captures, aux_records), "record_id"
    )
    nested = top_per_group(
        assigned, ["capture_id"], ["record.file", "record.record_no"], NESTED_RECORDS
    )
    sorted_parts = F.array_sort(
        F.collect_list(F.struct("place", "record")),
        lambda a, b: a["place"] - b["place"],
    )
    parts = nested.groupBy("capture_id").agg(sorted_parts["record"].alias("parts"))

    is_revisit = F.col("response.record_type") == "revisit"
    with_target = captures.withColumn("target", F.col("response.refers_to"))
    target_ids = records.filter("record_type = 'revisit'").select(
        F.col("refers_to").alias("record_id")
    )
    targets, _ = split_by_keys(
        records.filter("record_type != 'revisit'"), target_ids, ["record_id"]
    )
    originals = targets.groupBy(F.col("record_id").alias("target")).agg(
        F.min_by(record, position).alias("original")
    )
    resolved = sparse_left_join(
        with_target,
        materialize_intermediate(originals),
        ["target"],
        spread_by="capture_id",
    )

    def filter_parts(record_type: str) -> Column:
        return F.filter(
            F.coalesce("parts", F.array()),
            lambda part: part["record_type"] == record_type,
        )

    assembled = resolved.join(parts, "capture_id", "left").select(
        "capture_id",
        "response",
        filter_parts("request").alias("requests"),
        filter_parts("metadata").alias("metadata"),
        F.when(is_revisit, F.col("original"))
        .otherwise(F.col("response"))
        .alias("original"),
    )
    return AssembledCaptures(
        assembled, records.filter(~is_capture).join(nested, "record_id", "anti")
    )


def get_field_value(records: Column, name: str) -> Column:
    """Return the first value of the lowercase field ``name`` in an array of records, or null if it is absent."""
    return F.get(
        F.filter(F.flatten(records["fields"]), lambda field: field["name"] == name), 0
    )["value"]


def _resolve_capture_ids(
    records: DataFrame, captures: DataFrame, aux_records: DataFrame
) -> DataFrame:
    """Map each reachable ``record_id`` to a ``capture_id`` by breadth-first search from the captures."""
    directed = records.select("record_id", F.explode("concurrent_to").alias("via"))
    undirected = directed.union(directed.select("via", "record_id"))
    edges = materialize_intermediate(
        lookup_join(
            undirected,
            aux_records.select("record_id").distinct(),
            ["record_id"],
            spread_by="via",
        )
    )
    frontier = captures.select(
        F.col("capture_id").alias("via"), "capture_id"
    ).distinct()
    visited = []
    while True:
        neighbors = lookup_join(edges, frontier, ["via"], spread_by="record_id")
        visited.append(
            materialize_intermediate(
                neighbors.groupBy("record_id").agg(
                    F.min("capture_id").alias("capture_id")
                )
            )
        )
        edges = materialize_intermediate(
            lookup_join(edges, visited[-1], ["record_id"], "anti", spread_by="via")
        )
        if edges.isEmpty() or visited[-1].isEmpty():
            return reduce(DataFrame.union, visited)
        frontier = visited[-1].toDF("via", "capture_id")


def _write_archive(rows: Iterator[tuple], folder: str, level: int) -> Iterator[tuple]:
    first = next(rows, None)
    if first is None:
        return
    name = f"captures-{TaskContext.get().partitionId():06d}.warc.gz"
    n_pages = 0
    warcinfo = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _make_record_id(folder, name),
        "WARC-Date": first[0]["date"],
    }
    warcinfo |= {"WARC-Filename": name, "Content-Type": "application/warc-fields"}
    with task_files.publish(f"{folder}/{name}") as file:
        size = file.write(
            format_record(
                warcinfo,
                b"software: tallyhouse\r\nformat: WARC File Format 1.1\r\n",
                level,
            )
        )
        for n_pages, row in enumerate(chain([first], rows), 1):
            size += sum(
                file.write(format_record(fields, block, level))
                for fields, block in _build_page_records(*row)
            )
    yield name, n_pages, size


def _build_page_records(
    page: dict, digest: str, payload: bytes, original: dict | None
) -> Iterator[tuple[dict, bytes]]:
    uri = _target_uri(page)
    response_id = _make_record_id(page, digest)

    def build_header(record_type: str, record_id: str, content_type: str) -> dict:
        base_fields = {
            "WARC-Type": record_type,
            "WARC-Record-ID": record_id,
            "WARC-Date": page["date"],
        }
        return base_fields | {"WARC-Target-URI": uri, "Content-Type": content_type}

    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    response = build_header(
        "response", response_id, "application/http; msgtype=response"
    )
    response["WARC-Payload-Digest"] = f"sha1:{digest}"
    if original in (None, page):
        yield response, http_header.encode() + payload
    else:
        response |= {"WARC-Type": "revisit", "WARC-Profile": _IDENTICAL_PAYLOAD}
        response |= {
            "WARC-Refers-To": _make_record_id(original, digest),
            "WARC-Refers-To-Date": original["date"],
        }
        yield response | {
            "WARC-Refers-To-Target-URI": _target_uri(original)
        }, http_header.encode()

    host, _, resource = uri.partition("#")[0].partition("://")[2].partition("/")
    request = f"GET /{resource} HTTP/1.1\r\nHost: {host.rpartition('@')[2]}\r\n\r\n"
    metadata = "" if page["page_id"] is None else f"page-id: {page['page_id']}\r\n"
    for record_type, content_type, block in (
        ("request", "application/http; msgtype=request", request),
        ("metadata", "application/warc-fields", metadata),
    ):
        header = build_header(
            record_type, _make_record_id(response_id, record_type), content_type
        )
        yield header | {"WARC-Concurrent-To": response_id}, block.encode()


def _target_uri(page: dict) -> str:
    return quote(page["url"] or "about:blank", safe="%:/?#[]@!$&'()*+,;=")


def _make_record_id(*parts: object) -> str:
    # Ids are deterministic so that a revisit can reference its response and a retried task writes the same ids.
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, repr(parts))}>"


def _read_archives(paths: Iterator[tuple], payloads: bool) -> Iterator[tuple]:
    for (path,) in paths:
        with task_files.open_stream(path) as stream:
            try:
                for record_no, (header, block) in enumerate(
                    parse_records(io.BufferedReader(stream, 1 << 20))
                ):
                    *record_fields, payload = _extract_record_fields(header, block)
                    yield path, record_no, *record_fields, payload if payloads else None
            except (OSError, ValueError) as error:
                raise ValueError(f"{path} is damaged: {error}") from error


def _extract_record_fields(header: list[tuple[str, str]], block: bytes) -> tuple:
    header_map = dict(header)
    start_line = None
    fields = []
    payload = block
    content_type = header_map.get("content-type", "").lower()
    if content_type.startswith("application/http"):
        first_line = block[: block.find(b"\n") + 1]
        http_header, _, payload = block.partition(
            b"\r\n\r\n" if first_line.endswith(b"\r\n") else b"\n\n"
        )
        start_line = first_line.decode(errors="replace").strip()
        fields = parse_fields(http_header[len(first_line) :])
    elif content_type.startswith("application/warc-fields"):
        fields = parse_fields(block)
    return (
        *(
            header_map.get(f"warc-{name}")
            for name in ("record-id", "type", "target-uri", "date")
        ),
        [value for name, value in header if name == "warc-concurrent-to"],
        header_map.get("warc-refers-to"),
        header_map.get("warc-payload-digest"),
        start_line,
        fields,
        len(payload),
        hashlib.sha1(payload).hexdigest(),
        payload,
    )
