"""Writing pages as WARC archives and reading archives back, both in parallel.

Writing uses Spark's text writer: a record is its header block, a blank line
and the payload, and the writer's line separator is the blank pair of line
ends that closes a record. Of pages with equal payloads, that with the largest
id is stored in full; the others become revisit records that point to it.

Reading verifies boundaries. The archive is cut at every occurrence of the
version line, also inside payloads, so large files are read in splits. Each
piece that parses as a header is a candidate that names its successor by
length. Only candidates that the chain from the file's start reaches are
records. Chains are followed by pointer jumping: candidates that directly
follow each other first merge into runs, then links between runs double in
length each step.

Defined cases: a page without an id is stored in full as ``urn:page:none``; a
null payload is empty; a null URL gives no target field; line
ends in a URL are percent-encoded; rows that repeat a page give a record each;
other columns are not stored; what follows a damaged record is not reached.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chatledger.llm.staging import staged

VERSION_LINE = "WARC/1.1\r\n"
BLANK_LINE = "\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
ID_PREFIX = "urn:page:"
NO_ID = "none"
DEFAULT_DATE = "1970-01-01T00:00:00Z"

HEX_BASE32 = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def sha1_base32(data: Column) -> Column:
    """SHA-1 of binary data in upper-case base 32, as WARC digests are written."""
    digest = F.sha1(data)
    # 5 hexadecimal digits are 20 bits, which are 4 digits in base 32.
    parts = [F.lpad(F.conv(F.substring(digest, 5 * i + 1, 5), 16, 32), 4, "0") for i in range(8)]
    return F.translate(F.concat(*parts), HEX_BASE32, BASE32)


def revisits(pages: DataFrame, page_id: str, payload: str) -> DataFrame:
    """Pages whose payload another page of a larger id has too: page_id, refers_to."""
    content = F.coalesce(F.col(payload), F.lit("")).cast("binary")
    digests = staged(pages.select(F.col(page_id).alias("revisiting"), F.sha1(content).alias("digest")), "digests")
    shared = (
        digests.groupBy("digest")
        .agg(F.max("revisiting").alias("refers_to"), F.min("revisiting").alias("least"))
        .where("least < refers_to")
        .drop("least")
    )
    found = digests.join(shared, "digest").where("revisiting < refers_to").select("revisiting", "refers_to").distinct()
    return staged(found, "revisits")


def write_warc(pages: DataFrame, path: str, page_id: str = "page_id", url: str = "url", payload: str = "html",
               date: str = DEFAULT_DATE) -> None:
    """Write one record per row of ``pages`` into WARC files in the new folder ``path``."""
    repeats = revisits(pages, page_id, payload)
    content = F.coalesce(F.col("payload"), F.lit(""))
    again = F.col("refers_to").isNotNull()

    def field(name: str, value: Column) -> Column:
        return F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))

    target = F.replace(F.replace(F.col("url"), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    record = F.concat(
        F.lit(VERSION_LINE),
        field("WARC-Type", F.when(again, "revisit").otherwise("response")),
        field("WARC-Record-ID", F.concat(F.lit(f"<{ID_PREFIX}"), F.coalesce(F.col("id").cast("string"), F.lit(NO_ID)), F.lit(">"))),
        field("WARC-Date", F.lit(date)),
        F.coalesce(field("WARC-Target-URI", target), F.lit("")),
        field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), sha1_base32(content.cast("binary")))),
        F.when(
            again,
            F.concat(
                field("WARC-Refers-To", F.concat(F.lit(f"<{ID_PREFIX}"), F.col("refers_to"), F.lit(">"))),
                field("WARC-Profile", F.lit(REVISIT_PROFILE)),
                # An own field: the length of the payload that is not repeated here.
                field("X-Payload-Length", F.octet_length(content)),
            ),
        ).otherwise(""),
        field("Content-Type", F.lit("text/html; charset=utf-8")),
        F.lit("Content-Length: "),
        F.when(again, 0).otherwise(F.octet_length(content)),
        F.lit(BLANK_LINE),
        F.when(again, "").otherwise(content),
    )
    (
        pages.select(F.col(page_id).alias("id"), F.col(url).alias("url"), F.col(payload).alias("payload"))
        .join(repeats, F.col("id") == F.col("revisiting"), "left")
        .select(record.alias("value"))
        .write.option("lineSep", BLANK_LINE)
        .text(path)
    )


def _header_field(header: Column, name: str) -> Column:
    return F.nullif(F.regexp_extract(header, rf"(?im)^{name}:[ \t]*([^\r\n]*?)[ \t]*\r?$", 1), F.lit(""))


def _pieces(spark: SparkSession, path: str) -> DataFrame:
    """The archives cut at every version line, in file order within each split."""
    return spark.read.option("lineSep", VERSION_LINE).text(path).select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("place"),
        F.col("value"),
    )


def _indexed(pieces: DataFrame) -> DataFrame:
    """Every piece with its offset in the file; those that parse as a header also have a successor."""
    header = F.substring_index("value", BLANK_LINE, 1)
    headed = pieces.withColumn("piece_bytes", F.octet_length("value").cast("bigint")).withColumn("header", header)
    headed = headed.withColumn("head_bytes", F.octet_length("header").cast("bigint")).withColumn(
        "header", F.when(F.col("head_bytes") < F.col("piece_bytes"), F.col("header"))
    )
    headed = headed.withColumn("length", _header_field(F.col("header"), "Content-Length").try_cast("bigint"))
    complete = F.col("piece_bytes") == F.col("head_bytes") + F.col("length") + 2 * len(BLANK_LINE)
    index = staged(
        headed.withColumn("complete", F.coalesce(complete, F.lit(False)))
        .withColumn("digest", F.when(F.col("complete"), sha1_base32(_body(F.col("value")))))
        .drop("value"),
        "pieces",
    )
    step = F.col("piece_bytes") + len(VERSION_LINE)
    splits = index.groupBy("file", "split").agg(F.sum(step).alias("split_bytes"))
    before = F.sum("split_bytes").over(Window.partitionBy("file").orderBy("split")) - F.col("split_bytes")
    inside = F.sum(step).over(Window.partitionBy("file", "split").orderBy("place")) - step
    # A piece starts after its version line; a file's first piece comes before any.
    offset = F.col("before") + F.col("inside") - len(VERSION_LINE)
    end = F.col("offset") + len(VERSION_LINE) + F.col("head_bytes") + F.col("length") + 2 * len(BLANK_LINE)
    return (
        index.withColumn("inside", inside)
        .join(splits.select("file", "split", before.alias("before")), ["file", "split"])
        .withColumn("offset", offset)
        .withColumn("successor", F.when((F.col("length") >= 0) & (F.col("offset") >= 0), end))
        .drop("inside", "before", "piece_bytes")
    )


def _body(value: Column) -> Column:
    return F.substring(
        value.cast("binary"), (F.col("head_bytes") + len(BLANK_LINE) + 1).cast("int"), F.col("length").cast("int")
    )


def _reached(candidates: DataFrame) -> DataFrame:
    """Places of the candidates that the chain from their file's start reaches."""
    order = Window.partitionBy("file", "split").orderBy("offset")
    breaks = F.coalesce((F.lag("successor").over(order) != F.col("offset")).cast("int"), F.lit(1))
    chained = candidates.select("file", "split", "place", "offset", "successor", breaks.alias("breaks"))
    chained = staged(chained.withColumn("run", F.sum("breaks").over(order)).drop("breaks"), "candidates")
    node = ["file", "split", "run"]
    exits = chained.groupBy(*node).agg(F.max("successor").alias("entry"))
    landing = chained.select("file", F.col("offset").alias("entry"), F.col("split").alias("to_split"), F.col("run").alias("to_run"))
    links = staged(exits.join(landing, ["file", "entry"]), "links")
    reached = staged(chained.where("offset = 0").select(*node, F.col("offset").alias("entry")), "reached")
    count, now = 0, reached.count()
    while count < now:
        ahead = links.join(reached.drop("entry"), node).select(
            "file", F.col("to_split").alias("split"), F.col("to_run").alias("run"), "entry"
        )
        reached = staged(reached.unionByName(ahead).distinct(), "reached")
        count, now = now, reached.count()
        if count < now:
            further = links.select(
                "file", F.col("split").alias("to_split"), F.col("run").alias("to_run"),
                F.col("entry").alias("end"), F.col("to_split").alias("end_split"), F.col("to_run").alias("end_run"),
            )
            twice = links.join(further, ["file", "to_split", "to_run"])
            links = staged(
                twice.select(*node, F.col("end").alias("entry"), F.col("end_split").alias("to_split"), F.col("end_run").alias("to_run")),
                "links",
            )
    return chained.join(reached, node).where(F.col("offset") >= F.col("entry")).select("place")


def _joined_digests(pieces: DataFrame, records: DataFrame) -> DataFrame:
    """Digests of records whose payload holds version lines, put together from their pieces.

    Every piece belongs to the last record that starts at or before it.
    """
    order = Window.partitionBy("file", "split").orderBy("place")
    start = F.when(F.col("is_record"), F.struct("offset", "complete", "head_bytes", "length"))
    own = records.withColumn("start", start).withColumn("owner", F.last("start", ignorenulls=True).over(order))
    carried = (
        records.groupBy("file", "split")
        .agg(F.max(start).alias("last_start"))
        .withColumn("carried", F.last("last_start", ignorenulls=True).over(
            Window.partitionBy("file").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)))
        .drop("last_start")
    )
    needed = staged(
        own.join(carried, ["file", "split"])
        .select("place", "file", F.col("offset").alias("at"), F.coalesce("owner", "carried").alias("owner"))
        .where("not owner.complete")
        .select("place", "file", "at", "owner.*")
        .drop("complete"),
        "needed",
    )
    together = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("at", "value"))), lambda x: x["value"]), VERSION_LINE)
    return (
        pieces.select("place", "value")
        .join(needed, "place")
        .groupBy("file", "offset", "head_bytes", "length")
        .agg(together.alias("value"))
        .select("file", "offset", sha1_base32(_body(F.col("value"))).alias("joined_digest"))
    )


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """The records of the WARC files in ``path``: where they stand, header fields, payload size and digest.

    Sizes and digests are taken from the payload read. A revisit record holds
    none, so its size and digest are those its header gives.
    """
    pieces = _pieces(spark, path)
    index = staged(_indexed(pieces), "index")
    reached = _reached(index.where("successor is not null")).withColumn("is_record", F.lit(True))
    records = staged(index.join(reached, "place", "left").fillna(False, "is_record"), "records")
    found = records.where("is_record")
    digest = F.col("digest")
    if not found.where("not complete").isEmpty():
        found = found.join(_joined_digests(pieces, records), ["file", "offset"], "left")
        digest = F.coalesce("digest", "joined_digest")
    header = F.col("header")
    revisit = _header_field(header, "WARC-Type") == "revisit"
    declared = F.regexp_replace(_header_field(header, "WARC-Payload-Digest"), "^sha1:", "")
    return found.select(
        "file",
        "offset",
        _header_field(header, "WARC-Type").alias("record_type"),
        _header_field(header, "WARC-Record-ID").alias("record_id"),
        _header_field(header, "WARC-Target-URI").alias("target"),
        _header_field(header, "WARC-Refers-To").alias("refers_to"),
        F.when(revisit, _header_field(header, "X-Payload-Length").cast("bigint")).otherwise(F.col("length")).alias("payload_bytes"),
        F.when(revisit, declared).otherwise(digest).alias("payload_digest"),
    )
