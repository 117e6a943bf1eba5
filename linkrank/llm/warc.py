"""Writes web pages as WARC archives, and reads WARC archives in parallel.

Archives are written and read by Spark's text source, so they can lie in any
store that Spark reads.  The reader splits files at each occurrence of the
version line that starts a record.  Such a line can also stand inside a page, so
an occurrence is only a candidate.  Each candidate names its successor: the
offset where its record must end by its own ``Content-Length``.  Only what the
chain from the start of the file reaches is a record; pieces between two
records belong to the payload of the first.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.llm.storage import keep
from linkrank.session import fresh_dir

VERSION = "WARC/1.1\r\n"
#: The line that starts every record of an older archive; as long as ``VERSION``.
OLD_VERSION = "WARC/1.0\r\n"
BLANK = "\r\n\r\n"
HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8"


def payload_digest(payload: Column) -> Column:
    """SHA-1 in base32, computed 40 bits at a time."""
    sha = F.sha1(payload)
    parts = [F.lpad(F.conv(F.substring(sha, i, 10), 16, 32), 8, "0") for i in range(1, 41, 10)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def revisits(pages: DataFrame, min_bytes: int = 0) -> DataFrame:
    """``page_id`` and ``first``: pages whose payload another page with a smaller id already holds."""
    payload = F.coalesce("html", F.lit(""))
    digests = keep(pages.where(F.octet_length(payload) >= min_bytes)
                   .select("page_id", payload_digest(payload).alias("digest")), "payload-digests")
    firsts = (digests.groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n"))
              .where("n > 1").drop("n"))
    return digests.join(firsts, "digest").where("page_id > first").select("page_id", "first")


def write_archives(pages: DataFrame, path: str, min_bytes: int = 0) -> None:
    """Write one record per page below ``path``, in compressed WARC files.

    ``pages`` has ``page_id``, ``url`` and ``html``; other columns are ignored.
    A null ``html`` is an empty payload.  Of pages with equal payloads of at
    least ``min_bytes`` bytes, the one with the smallest id is a ``response``
    and the others are ``revisit`` records that refer to it.
    """
    pages = pages.select("page_id", "url", "html")
    seen = keep(revisits(pages, min_bytes).distinct(), "revisits").withColumnRenamed("page_id", "again")
    payload = F.coalesce("html", F.lit(""))
    full = F.col("first").isNull()
    block = F.when(full, F.concat(F.lit(f"{HTTP}{BLANK}"), payload)).otherwise(F.lit(f"{HTTP}{BLANK}"))
    header = F.concat(
        F.lit(f"{VERSION}WARC-Type: "), F.when(full, "response").otherwise("revisit"),
        F.lit("\r\nWARC-Record-ID: <urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")),
        F.lit(">\r\nWARC-Target-URI: "), F.regexp_replace(F.coalesce("url", F.lit("")), r"[\r\n]+", " "),
        F.lit("\r\nWARC-Payload-Digest: sha1:"), payload_digest(payload),
        F.coalesce(F.concat(F.lit("\r\nWARC-Refers-To: <urn:page:"), F.col("first").cast("string"), F.lit(">")),
                   F.lit("")),
        F.lit("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "),
        F.octet_length(block).cast("string"), F.lit(BLANK))
    records = pages.join(seen, pages["page_id"] == seen["again"], "left").select(F.concat(header, block))
    records.write.option("lineSep", BLANK).option("compression", "gzip").text(path)


def reachable(offsets: np.ndarray, successors: np.ndarray) -> np.ndarray:
    """Which candidates the chain from offset 0 visits, by pointer jumping.

    ``offsets`` ascend.  A successor that is no candidate's offset ends the chain.
    """
    n = len(offsets)
    jump = np.searchsorted(offsets, successors)
    jump[(jump == n) | (offsets[np.minimum(jump, n - 1)] != successors)] = n
    jump = np.append(jump, n)
    reached = np.zeros(n + 1, dtype=bool)
    reached[0] = n > 0 and offsets[0] == 0
    for _ in range(n.bit_length()):
        reached[jump[reached]] = True
        jump = jump[jump]
    return reached[:n]


def _verify_file(pieces: pd.DataFrame) -> pd.DataFrame:
    """The pieces of one file that are not a whole record by themselves.

    ``record`` is the first piece of the record that a piece belongs to, or
    null for pieces that no record holds.
    """
    pieces = pieces.sort_values("at", ignore_index=True)
    size = pieces["size"].to_numpy()
    ends = np.cumsum(size) + len(VERSION) * np.arange(len(size))
    offsets = ends[:-1]  # each piece but the first follows a version line
    at, span = pieces["at"].to_numpy()[1:], pieces["span"].to_numpy()[1:]
    real = reachable(offsets, np.where(span < 0, -1, offsets + len(VERSION) + span))
    owner = np.maximum.accumulate(np.where(real, np.arange(len(real)), -1))
    within = (owner >= 0) & (offsets < np.where(owner >= 0, offsets[owner] + len(VERSION) + span[owner], 0))
    parts = np.bincount(owner[within], minlength=len(real))
    odd = ~within | (parts[np.maximum(owner, 0)] > 1)
    return pd.DataFrame({"odd_file": pieces["file"].iloc[0], "odd_at": at[odd],
                         "record": pd.array(np.where(within, at[owner], 0)[odd], dtype="Int64").copy()
                         if within[odd].all() else pd.array([int(at[o]) if w else None for o, w in
                                                             zip(owner[odd], within[odd], strict=True)], dtype="Int64")})


def read_archives(spark: SparkSession, path: str, version: str = VERSION) -> DataFrame:
    """``header`` and ``payload`` (both text) of every record in the archives below ``path``.

    All files must have the same ``version``, ``VERSION`` or ``OLD_VERSION``.

    Each file is read from its start until its chain of records ends; what
    follows a damaged record is left out.  Only offsets are gathered per file,
    and only payloads that hold a version line themselves are put together
    from several pieces.
    """
    pieces = spark.read.option("lineSep", version).text(path).select(
        F.col("_metadata.file_path").alias("file"), F.monotonically_increasing_id().alias("at"), "value")
    head = F.substring_index("value", BLANK, 1)
    length = F.regexp_extract(head, r"(?im)^Content-Length:[ \t]*(\d{1,18})[ \t]*\r?$", 1).try_cast("long")
    span = F.octet_length(head) + length + 2 * len(BLANK)
    chain = pieces.select("file", "at", F.octet_length("value").cast("long").alias("size"),
                          F.coalesce(span, F.lit(-1)).alias("span"))
    odd = keep(chain.groupBy("file").applyInPandas(_verify_file, "odd_file string, odd_at long, record long"),
               "split-records")
    same = (pieces["file"] == odd["odd_file"]) & (pieces["at"] == odd["odd_at"])
    first = pieces.groupBy("file").agg(F.min("at").alias("first_at")).withColumnRenamed("file", "first_file")
    starts = keep(first, "file-starts")
    whole = (pieces.join(odd, same, "left_anti")
             .join(starts, (F.col("file") == F.col("first_file")) & (F.col("at") == F.col("first_at")), "left_anti")
             .select("value"))
    parts = F.array_sort(F.collect_list(F.struct("at", "value")))
    joined = (pieces.join(odd.where("record is not null"), same).groupBy("file", "record")
              .agg(F.array_join(F.transform(parts, lambda p: p["value"]), version).alias("value")).select("value"))
    records = whole.unionByName(joined)
    block = F.expr(f"substring(value, length(substring_index(value, '{_sql(BLANK)}', 1)) + {len(BLANK) + 1})")
    body = F.expr(f"substring(block, length(substring_index(block, '{_sql(BLANK)}', 1)) + {len(BLANK) + 1})")
    return (records.select(head.alias("header"), block.alias("block"))
            .select("header", F.regexp_replace(body, r"\r\n\r\n\z", "").alias("payload")))


def _sql(text: str) -> str:
    return text.replace("\r", "\\r").replace("\n", "\\n")


def archive_summary(pages: DataFrame, min_bytes: int = 0) -> DataFrame:
    """Archive all pages, read the archives back, and describe each page's record.

    The payload of a revisit is that of the response it refers to.
    """
    path = fresh_dir(pages.sparkSession, "warc")
    write_archives(pages, path, min_bytes)

    def field(name: str, pattern: str) -> Column:
        return F.regexp_extract("header", rf"(?m)^{name}: {pattern}\r?$", 1)

    found = keep(read_archives(pages.sparkSession, path).select(
        field("WARC-Record-ID", "<urn:page:(-?\\d+)>").try_cast("long").alias("page_id"),
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        payload_digest(F.col("payload")).alias("payload_digest"),
        field("WARC-Type", "(\\w+)").alias("record_type"),
        field("WARC-Refers-To", "<urn:page:(-?\\d+)>").try_cast("long").alias("refers_to")), "warc-records")
    originals = found.where("record_type = 'response'").select(
        F.col("page_id").alias("refers_to"), "payload_bytes", "payload_digest").dropDuplicates(["refers_to"])
    again = found.where("record_type = 'revisit'").select("page_id", "record_type", "refers_to").join(
        originals, "refers_to")
    return found.where("record_type = 'response'").unionByName(again)
