"""Parse web archive records (WARC 1.1, ISO 28500) into columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    btrim,
    coalesce,
    col,
    concat,
    concat_ws,
    decode,
    get,
    inline_outer,
    length,
    lit,
    lower,
    make_valid_utf8,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    split,
    struct,
    substr,
    substring,
    substring_index,
    transform,
    trim,
    when,
)

_BLANK_LINE = "\r\n\r\n"
# Captures scheme, user info, host with port, path and query. Based on RFC 3986, appendix B.
_URL_PATTERN = r"^([A-Za-z][A-Za-z0-9+.-]*://)([^/?#]*@)?([^/?#]*)([^?#]*)\??([^#]*)"
# Query parameters used only for referral tracking.
_TRACKING_PARAM_PATTERN = r"^(utm_[a-z]+|gclid|fbclid)(=|$)"


def canonical_url(url: Column) -> Column:
    """Normalize a URL to its canonical form, or return null if it is blank.

    Lowercases the scheme and host, replaces an empty path with ``/`` and sorts query parameters.
    Removes angle brackets, default ports, tracking parameters and the fragment. A URI without a
    host, such as ``dns:example.org``, only has its brackets stripped.
    """
    url = btrim(url, lit(" \t<>"))
    scheme, user, host, path, query = (
        regexp_extract(url, _URL_PATTERN, group) for group in range(1, 6)
    )
    scheme = lower(scheme)
    default_port = when(scheme == "http://", ":(80)?$").when(
        scheme == "https://", ":(443)?$"
    )
    params = F.filter(
        split(query, "&"),
        lambda param: (param != "") & ~param.rlike(_TRACKING_PARAM_PATTERN),
    )
    query = nullif(array_join(sort_array(params), "&"), lit(""))
    base_url = concat(
        scheme,
        user,
        regexp_replace(lower(host), default_port.otherwise(":$"), lit("")),
        when(path == "", "/").otherwise(path),
    )
    return when(scheme != "", concat_ws("?", base_url, query)).when(url != "", url)


def header_value(headers: Column, name: str) -> Column:
    """Return the first value for a lowercase ``name`` in an array of (name, value) structs."""
    return get(F.filter(headers, lambda header: lower(header["name"]) == name), 0)[
        "value"
    ]


def _extract_header_block(message: Column) -> Column:
    """Return the bytes before the first blank line."""
    return substring_index(message.cast("string"), _BLANK_LINE, 1).cast("binary")


def _extract_body(message: Column, header_block: Column) -> Column:
    return substring(
        message, length(header_block) + len(_BLANK_LINE) + 1, length(message)
    )


def _parse_headers(header_block: Column) -> Column:
    """Parse the header fields after the start line, preserving order and joining folded lines."""
    unfolded = regexp_replace(header_block, r"\r\n[ \t]+", " ")
    lines = regexp_extract_all(unfolded, lit(r"\r\n([^:\r\n]+:[^\r\n]*)"))

    def parse_field(line: Column) -> Column:
        name = substring_index(line, ":", 1)
        value = btrim(substr(line, length(name) + 2), lit(" \t"))
        return struct(trim(name).alias("name"), value.alias("value"))

    return transform(lines, parse_field)


def parse_records(raw_df: DataFrame) -> DataFrame:
    """Parse the uncompressed bytes in ``record`` into the columns needed for revisit resolution.

    The output has ``record_id``, ``warc_type``, ``target_uri``, ``warc_date``, ``profile``,
    ``is_truncated``, ``http_status``, ``http_headers`` and ``payload``. Each input row produces one
    output row, with nulls for missing or malformed fields. A record is truncated if it has a
    ``WARC-Truncated`` header or is shorter than its ``Content-Length``.
    """
    record, block = col("record"), col("block")

    def get_field(name: str) -> Column:
        return header_value(col("fields"), name)

    content_length = get_field("content-length").try_cast("int")
    http_header_text = when(
        col("status").isNotNull(), decode("http_head", "ISO-8859-1")
    )
    status = regexp_extract(
        decode("http_head", "ISO-8859-1"), r"^HTTP/[0-9.]+ ([0-9]{3})", 1
    )
    return (
        raw_df.select(record.cast("binary"))
        .withColumn("head", _extract_header_block(record))
        .withColumn(
            "fields", _parse_headers(make_valid_utf8(col("head").cast("string")))
        )
        .withColumns(
            {"block": _extract_body(record, col("head")), "declared": content_length}
        )
        .withColumn("block", substring(block, 1, coalesce("declared", length(block))))
        .withColumn("http_head", _extract_header_block(block))
        .withColumn("status", status.try_cast("int"))
        .select(
            get_field("warc-record-id").alias("record_id"),
            lower(get_field("warc-type")).alias("warc_type"),
            get_field("warc-target-uri").alias("target_uri"),
            get_field("warc-date").try_cast("timestamp").alias("warc_date"),
            get_field("warc-profile").alias("profile"),
            (
                get_field("warc-truncated").isNotNull()
                | (length(block) < col("declared"))
            )
            .eqNullSafe(True)
            .alias("is_truncated"),
            col("status").alias("http_status"),
            _parse_headers(http_header_text).alias("http_headers"),
            when(col("status").isNull(), block)
            .otherwise(_extract_body(block, col("http_head")))
            .alias("payload"),
        )
        # The generator blocks predicate pushdown, which would repeat the parsing in each filter.
        .select(inline_outer(array(struct("*"))))
    )
