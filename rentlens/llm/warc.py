"""Write web pages as WARC archives, and give whole-file archives one gzip member per record.

Many crawlers compress an archive as a single gzip stream.  To reach one record, a
reader must then inflate everything before it, and no two tasks can share a file.
``normalise`` inflates each such file once, writes every record as a gzip member of
its own, and returns an index with the place of each record, so that ``read_records``
can spread one archive over many tasks.

Pages with equal payloads of at least ``LEAST_BYTES`` are stored once: the page with
the largest id is a ``response``, the others are ``revisit`` records that refer to it.
Smaller pages are all responses.  A NULL payload is an empty page.  A NULL id ranks
below all others; rows that share both id and payload are all responses.  An empty
table gives an archive without records.

A task writes new files and names them in the index only when it succeeds.  Files of
tasks that were lost with their executor are in no index and never read.
"""

from __future__ import annotations

import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlens.llm.bloom import build_filter, tester
from rentlens.llm.tables import stored

LEAST_BYTES = 1000
ARCHIVE_BYTES = 1 << 30
_CHUNK_BYTES = 32 << 20
#: A record ends with two line breaks; the next one starts with the format's name and version.
_END, _NEXT = "\r\n\r\n", "WARC/1."
_PROFILE = "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"
INDEX = "archive string, offset long, length long, record_id string, record_type string, target_uri string, payload_digest string"
RECORD = "record_id string, record_type string, refers_to string, payload_digest string, payload_bytes long"


def _urn(page_id: Column) -> Column:
    return F.coalesce(F.concat(F.lit("<urn:page:"), F.url_encode(page_id.cast("string")), F.lit(">")), F.lit("<urn:page>"))


def page_of(record_id: str) -> Column:
    """The page id in a column of record ids, as text; NULL if there is none."""
    return F.when(F.col(record_id).startswith("<urn:page:"), F.url_decode(F.regexp_extract(record_id, r"^<urn:page:(.*)>$", 1)))


def page_records(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html") -> DataFrame:
    """Each page as the text of a WARC record (``record``), without its final line breaks."""
    payload = F.coalesce(F.col(payload_col).cast("string"), F.lit(""))
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), payload.alias("payload")).withColumns(
        {"size": F.octet_length("payload"), "digest": F.sha1("payload")}
    )
    large = F.col("size") >= LEAST_BYTES
    copied = rows.where(large).groupBy("digest").agg(F.max("id").alias("first_id"), F.count("*").alias("n")).where("n > 1").drop("n")
    copied = stored(copied, "copied-payloads")
    # Only pages whose payload may be a copy are shuffled.
    listed = tester(pages.sparkSession, build_filter(copied.select(F.xxhash64("digest")), copied.count()))
    marked = rows.withColumn("maybe", large & listed(F.xxhash64("digest")))
    single = marked.where("NOT maybe").withColumn("first_id", F.lit(None).cast(rows.schema["id"].dataType))
    decided = single.unionByName(marked.where("maybe").join(copied, "digest", "left"))

    revisit = F.col("first_id").isNotNull() & ~F.col("id").eqNullSafe(F.col("first_id"))
    http = F.format_string("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d" + _END, "size")
    one_line = F.regexp_replace(F.coalesce("url", F.lit("")), r"\s+", "%20")
    header = F.concat_ws(
        "\r\n",
        F.lit("WARC/1.0"),
        F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: "), _urn(F.col("id"))),
        F.concat(F.lit("WARC-Date: "), F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        F.concat(F.lit("WARC-Target-URI: "), one_line),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("digest")),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To: "), _urn(F.col("first_id")), F.lit("\r\nWARC-Profile: " + _PROFILE))),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.octet_length(http) + F.when(revisit, 0).otherwise(F.col("size"))),
    )
    return decided.select(F.concat(header, F.lit(_END), http, F.when(revisit, "").otherwise(F.col("payload"))).alias("record"))


def write_archives(records: DataFrame, folder: str) -> None:
    """Write records to a new folder, each file one gzip stream."""
    records.write.option("lineSep", _END).option("compression", "gzip").option("zlib.compress.level", "BEST_SPEED").text(folder)


def _fields(header: bytes) -> dict[str, str]:
    lines = header.decode("utf-8", "replace").split("\r\n")
    return {name.lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}


def _whole_records(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and bytes of each record, from pieces cut wherever a new record seems to start.

    A page may quote another archive, so pieces are joined until the stated length is reached.
    """
    end, start = _END.encode(), _NEXT.encode()
    path, record, fields, need = None, b"", {}, 0
    for batch in batches:
        for file, piece in zip(batch.column(0), batch.column(1)):
            file, piece = file.as_py(), piece.as_py()
            if file == path and len(record) < need:
                record += end + start + piece
            else:
                path, record = file, piece if piece.startswith(start) else start + piece
                head = record.find(end)
                fields = _fields(record[:head])
                need = head + len(end) + int(fields.get("content-length", 0))
            if len(record) >= need:
                yield fields, record[:need] + end


def normalise(spark: SparkSession, source: str, folder: str, archive_bytes: int = ARCHIVE_BYTES) -> DataFrame:
    """Rewrite the archives under ``source`` in ``folder``, one gzip member per record, and return their index.

    The index gives each record's ``archive``, ``offset`` and ``length`` in bytes.  It is
    kept as a table of its own in the same folder.
    """
    pieces = spark.read.option("lineSep", _END + _NEXT).text(source)
    shape = pa.schema([(f.split()[0], pa.int64() if f.endswith("long") else pa.string()) for f in INDEX.split(", ")])

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = _file_system(folder)
        files.create_dir(root)
        archive, out, offset, rows = None, None, 0, []
        for fields, record in _whole_records(batches):
            if out is None or offset >= archive_bytes:
                if out is not None:
                    out.close()
                archive, offset = f"{uuid.uuid4().hex}.warc.gz", 0
                out = files.open_output_stream(f"{root}/{archive}", compression=None)
            member = gzip.compress(record, compresslevel=1, mtime=0)
            out.write(member)
            digest = fields.get("warc-payload-digest")
            rows.append((f"{folder}/{archive}", offset, len(member), *map(fields.get, ("warc-record-id", "warc-type", "warc-target-uri")), digest))
            offset += len(member)
            if len(rows) == 10_000:
                yield pa.record_batch(list(map(list, zip(*rows))), schema=shape)
                rows = []
        if out is not None:
            out.close()
        if rows:
            yield pa.record_batch(list(map(list, zip(*rows))), schema=shape)

    index = f"{folder}/index"
    pieces.select("_metadata.file_path", F.col("value").cast("binary")).mapInArrow(rewrite, INDEX).write.parquet(index)
    return spark.read.schema(INDEX).parquet(index)


def _file_system(path: str) -> tuple[FileSystem, str]:
    """The file system of a path, as tasks see it, and the path within."""
    if "://" not in path:
        return LocalFileSystem(), re.sub("^file:", "", path)
    return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", path))


def read_records(index: DataFrame) -> DataFrame:
    """The records that an index lists: ids, type, and the digest and length of the full payload.

    Each task reads a stretch of an archive.  Digest and length of a response are taken
    from its payload; a revisit record states those of the response it refers to.
    """
    size = index.agg(F.sum("length")).first()[0] or 0
    stretch = F.floor(F.col("offset") / _CHUNK_BYTES)
    places = index.select("archive", "offset", "length").repartition(size // _CHUNK_BYTES + 1, "archive", stretch).sortWithinPartitions("archive", "offset")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, file = None, None
        for batch in batches:
            rows = []
            for archive, offset, length in zip(*(column.to_pylist() for column in batch.columns)):
                if archive != path:
                    files, inner = _file_system(archive)
                    path, file = archive, files.open_input_file(inner)
                file.seek(offset)
                header, _, block = zlib.decompress(file.read(length), wbits=31).partition(_END.encode())
                fields = _fields(header)
                http, _, payload = block[: int(fields["content-length"])].partition(_END.encode())
                digest, size = hashlib.sha1(payload).hexdigest(), len(payload)
                if fields["warc-type"] == "revisit":
                    digest, size = fields["warc-payload-digest"].removeprefix("sha1:"), int(_fields(http)["content-length"])
                rows.append((fields["warc-record-id"], fields["warc-type"], fields.get("warc-refers-to"), digest, size))
            if rows:
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), [pa.string()] * 4 + [pa.int64()])], names=[f.split()[0] for f in RECORD.split(", ")])

    return places.mapInArrow(read, RECORD)
