"""WARC archives of web pages: whole-file gzip streams, normalised to one member a record with an index."""

from __future__ import annotations

import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linepulse.llm.files import open_input, open_output
from linepulse.llm.storage import stored

#: Equal payloads from this size on are stored once; later records refer to the first.
REVISIT_BYTES = 1000
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
RECORD_END = b"\r\n\r\n"


def warc_records(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html",
                 date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """`record`: each page as the text of a WARC record, without its closing blank lines.

    Of pages with equal payloads of at least REVISIT_BYTES, the one with the largest id is stored in full
    and the others become revisit records that refer to it. A null payload counts as empty, a null URL
    has no target line, and pages with a null id are stored in full.
    """
    rows = pages.select(F.col(id_col).cast("string").alias("id"), F.col(id_col).alias("number"), F.col(url_col).alias("url"),
                        F.coalesce(F.col(payload_col), F.lit("")).alias("payload"))
    rows = rows.withColumn("digest", F.sha1("payload")).withColumn("bytes", F.octet_length("payload"))
    stored = rows.filter(F.col("bytes") >= REVISIT_BYTES).groupBy("digest").agg(F.max("number").cast("string").alias("stored"))
    rows = rows.join(stored, "digest", "left")
    revisit: Column = F.coalesce((F.col("bytes") >= REVISIT_BYTES) & (F.col("id") != F.col("stored")), F.lit(False))
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))
    head = F.concat(
        F.lit("WARC/1.1\r\n"),
        line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID", F.concat(F.lit("<urn:page:"), F.coalesce("id", F.lit("")), F.lit(">"))),
        line("WARC-Date", F.lit(date)),
        F.coalesce(line("WARC-Target-URI", F.regexp_replace("url", r"[\x00-\x20\x7F]", "%20")), F.lit("")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        line("WARC-Payload-Length", F.col("bytes").cast("string")),
        F.when(revisit, F.concat(line("WARC-Refers-To", F.concat(F.lit("<urn:page:"), "stored", F.lit(">"))),
                                 line("WARC-Profile", F.lit(REVISIT_PROFILE)))).otherwise(""),
        line("Content-Type", F.lit("application/http; msgtype=response")),
        line("Content-Length", (F.when(revisit, 0).otherwise(F.col("bytes")) + len(HTTP_HEAD)).cast("string")),
        F.lit("\r\n" + HTTP_HEAD))
    return rows.select(F.concat(head, F.when(revisit, "").otherwise(F.col("payload"))).alias("record"))


def write_monolithic(records: DataFrame, folder: str) -> None:
    """Write records as archives whose whole content is one gzip stream."""
    records.write.option("compression", "gzip").option("lineSep", RECORD_END.decode()).text(folder)


def raw_records(pieces: Iterator[bytes]) -> Iterator[tuple[dict[str, str], bytes, bytes]]:
    """Records of an uncompressed archive: fields, head bytes and block."""
    held = bytearray()

    def more(size: int) -> bool:
        while len(held) < size:
            piece = next(pieces, None)
            if piece is None:
                return False
            held.extend(piece)
        return True

    while True:
        searched = 0
        while (end := held.find(RECORD_END, searched)) < 0:
            searched = max(0, len(held) - 3)
            if not more(len(held) + 1):
                if held.strip():
                    raise ValueError("the archive ends within a record's head")
                return
        head = bytes(held[:end + 4])
        fields = dict(x.split(": ", 1) for x in head.decode().split("\r\n")[1:] if ": " in x)
        size = end + 4 + int(fields["Content-Length"])
        if not more(size + 4):
            raise ValueError("the archive ends within a record")
        yield fields, head, bytes(held[end + 4:size])
        del held[:size + 4]


def inflated(content: bytes, step: int = 1 << 18) -> Iterator[bytes]:
    """A gzip file of one or more members, decompressed piece by piece."""
    member = zlib.decompressobj(31)
    for at in range(0, len(content), step):
        rest = content[at:at + step]
        while rest:
            if member.eof:
                member = zlib.decompressobj(31)
            yield member.decompress(rest)
            rest = member.unused_data


def normalise_archives(source: str, folder: str, spark) -> DataFrame:
    """Rewrite each archive below `source` with a gzip member for every record, and index the members.

    Each archive is inflated once as a stream. Beside it lies a text index, `<archive>.idx`, with offset,
    length and record id. Returns (path, offset, length, record_id). Archives get fresh names and only
    those of finished tasks are listed.
    """
    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch["content"]:
                path, rows, at = f"{folder}/{uuid.uuid4().hex}.warc.gz", [], 0
                with open_output(path) as out:
                    for fields, head, block in raw_records(inflated(content.as_py())):
                        packer = zlib.compressobj(3, zlib.DEFLATED, 31)
                        member = packer.compress(head + block + RECORD_END) + packer.flush()
                        out.write(member)
                        rows.append((at, len(member), fields["WARC-Record-ID"]))
                        at += len(member)
                with open_output(f"{path}.idx") as out:
                    out.write("".join(f"{a} {n} {i}\n" for a, n, i in rows).encode())
                if rows:
                    offsets, lengths, names = zip(*rows)
                    yield pa.RecordBatch.from_pydict({
                        "path": [path] * len(rows), "offset": offsets, "length": lengths, "record_id": names})

    archives = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(source).select("content")
    return stored(archives.mapInArrow(rewrite, "path string, offset long, length long, record_id string"))


def _page(uri: str | None) -> int | None:
    number = (uri or "").removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def read_archives(index: DataFrame) -> DataFrame:
    """What the indexed records say: page_id, payload_bytes, payload_digest, record_type, refers_to.

    Size and digest of a stored payload are computed from its bytes; a revisit record names those of the
    payload that it refers to.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, source = None, None
        for batch in batches:
            rows = []
            for path, offset, length in zip(*(batch[c].to_pylist() for c in ("path", "offset", "length"))):
                if path != name:
                    if source:
                        source.close()
                    name, source = path, open_input(path)
                source.seek(offset)
                (fields, _, block), = raw_records(iter([zlib.decompress(source.read(length), 31)]))
                size, digest = int(fields["WARC-Payload-Length"]), fields["WARC-Payload-Digest"].removeprefix("sha1:")
                if fields["WARC-Type"] == "response":
                    payload = block[block.index(RECORD_END) + 4:]
                    size, digest = len(payload), hashlib.sha1(payload).hexdigest()
                rows.append((_page(fields["WARC-Record-ID"]), size, digest, fields["WARC-Type"], _page(fields.get("WARC-Refers-To"))))
            if rows:
                columns = [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()))]
                yield pa.RecordBatch.from_arrays(columns, names=["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"])

    return index.mapInArrow(
        read, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long")
