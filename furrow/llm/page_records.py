"""Convert web pages to and from WARC response and revisit records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    equal_null,
    length,
    lit,
    octet_length,
    regexp_extract,
    regexp_replace,
    sha2,
    substr,
    substring_index,
    try_element_at,
    when,
)

from furrow.llm.columns import sanitize_text
from furrow.operators.joins import join_salted
from furrow.runtime import materialize

# Below this payload size, a revisit record's header overhead outweighs the space saved.
MIN_REVISIT_BYTES = 100

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEAD = (
    "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
)
_BLANK_LINE = "\r\n\r\n"


def _record_id(id_col: str) -> Column:
    return concat(
        lit("<urn:page:"), sanitize_text(id_col), lit(":"), "digest", lit(">")
    )


def build_page_records(
    pages: DataFrame,
    date: str = "1970-01-01T00:00:00Z",
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
) -> DataFrame:
    """Serialize each row of ``page_id``, ``url`` and ``html`` to a binary WARC ``record``.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: among pages with the same payload,
    all rows with the smallest id become responses, and the rest, including null ids, become
    revisits. Null html becomes an empty payload, a null url becomes ``about:blank``, and control
    characters are stripped from urls. Grouping uses only digests, and a salted join spreads copies
    of a frequent payload across tasks.
    """
    html = sanitize_text("html")
    hashed_pages = pages.select(
        "page_id",
        "url",
        html.alias("html"),
        octet_length(html).alias("size"),
        sha2(html, 256).alias("digest"),
    )
    originals = materialize(
        hashed_pages.filter(col("size") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.min("page_id").alias("original"), count("*").alias("copies"))
        .filter("copies > 1 AND original IS NOT NULL")
    )
    joined = join_salted(hashed_pages, originals, "digest", "copies", "page_id", "left")

    is_revisit = col("original").isNotNull() & ~equal_null("page_id", "original")
    body = when(is_revisit, "").otherwise(col("html"))
    block = concat(lit(_HTTP_HEAD), col("size").cast("string"), lit(_BLANK_LINE), body)
    url = coalesce(regexp_replace("url", r"\p{Cntrl}", ""), lit("about:blank"))
    fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id("page_id"),
        "WARC-Date": lit(date),
        "WARC-Target-URI": url,
        "WARC-Payload-Digest": concat(lit("sha256:"), "digest"),
        "WARC-Profile": when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": when(is_revisit, _record_id("original")),
        "Content-Type": lit("application/http; msgtype=response"),
        "Content-Length": octet_length(block).cast("string"),
    }
    lines = (concat(lit(f"{name}: "), value) for name, value in fields.items())
    header = concat_ws("\r\n", lit("WARC/1.1"), *lines)
    record = concat(header, lit(_BLANK_LINE), block, lit(_BLANK_LINE))
    return joined.select(record.cast("binary").alias("record"))


def read_pages(records: DataFrame) -> DataFrame:
    """Parse pages from response and revisit records with ``headers`` and ``block`` columns.

    Returns ``page_id``, ``url``, ``record_type``, ``payload`` and ``refers_to``, the id of a
    revisit's original page. ``payload_bytes`` and ``payload_digest`` describe the full payload.
    They are computed for responses and read from the headers for revisits, whose payload is null.
    Records not written by :func:`build_page_records` have null ids.
    """

    def get_header(name: str) -> Column:
        return try_element_at("headers", lit(name))

    def parse_page_id(name: str) -> Column:
        return regexp_extract(get_header(name), r"^<urn:page:(-?\d+):", 1).try_cast(
            "long"
        )

    # An HTTP message is text up to the first blank line, even if its body is binary.
    http_head = substring_index(col("block").cast("string"), _BLANK_LINE, 1)
    http_records = records.filter(
        get_header("warc-type").isin("response", "revisit")
    ).select("headers", "block", http_head.alias("head"))
    body = substr(col("block"), octet_length("head") + len(_BLANK_LINE) + 1)
    payload = when(get_header("warc-type") == "response", body)
    declared_bytes = regexp_extract(
        "head", r"(?im)^content-length: *(\d+)", 1
    ).try_cast("long")
    declared_digest = substring_index(get_header("warc-payload-digest"), "sha256:", -1)
    return http_records.select(
        parse_page_id("warc-record-id").alias("page_id"),
        coalesce(length(payload).cast("long"), declared_bytes).alias("payload_bytes"),
        coalesce(sha2(payload, 256), declared_digest).alias("payload_digest"),
        get_header("warc-type").alias("record_type"),
        parse_page_id("warc-refers-to").alias("refers_to"),
        get_header("warc-target-uri").alias("url"),
        payload.alias("payload"),
    )
