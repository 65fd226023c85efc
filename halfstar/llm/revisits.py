"""Restore the content of crawl revisits that the server answered with "304 Not Modified".

Each revisit refers to the latest earlier full response for its URL. The as-of join assigns version
numbers to each URL's responses with a running sum, split into ranges for skewed URLs, and then
equi-joins on the version. This avoids a many-to-many join of revisits and responses.

Resolution uses headers only. Payloads are joined last, by record id, from a second scan that is
pruned by a Bloom filter. Only the required payloads are shuffled, once, and none are materialized.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    concat,
    concat_ws,
    exists,
    lit,
    lower,
    lpad,
    regexp_extract,
    split,
    when,
    xxhash64,
)

from halfstar.llm.bloom import FILTER_BYTES, may_match
from halfstar.llm.scratch import stored_result
from halfstar.llm.warc import canonical_url, header_value
from halfstar.operators.joins import lookup
from halfstar.operators.ordering import get_latest_per_key, with_running_sums
from halfstar.operators.skew import (
    SALT_COLUMN,
    compute_skew_threshold,
    compute_salt_counts,
    salt_rows,
    replicate_for_salts,
)
from halfstar.workspace import materialize

# Header fields that a 304 response may not update (RFC 9111, sections 3.1 and 3.2): hop-by-hop
# headers and headers that describe the stored payload.
PROTECTED_HEADERS = (
    "connection",
    "content-encoding",
    "content-length",
    "content-md5",
    "content-range",
    "content-type",
    "keep-alive",
    "proxy-authenticate",
    "proxy-authentication-info",
    "proxy-authorization",
    "proxy-connection",
    "te",
    "trailer",
    "transfer-encoding",
    "upgrade",
)

_ORIGINAL = ["url", "original_date"]


def _is_full_response() -> Column:
    is_response = col("warc_type").eqNullSafe("response") & col(
        "http_status"
    ).eqNullSafe(200)
    return is_response & ~col("is_truncated").eqNullSafe(True)


def _is_not_modified() -> Column:
    by_profile = col("profile").contains("/revisit/server-not-modified")
    by_status = col("warc_type").isin("revisit", "response") & (
        col("http_status") == 304
    )
    return (col("warc_type") == "revisit") & by_profile | by_status


def _normalize_http_date(value: Column) -> Column:
    """Normalize an HTTP date string, ignoring the weekday. Other values are returned unchanged."""
    day_and_time = regexp_extract(
        value, r"^\w+, (\d\d? \w{3} \d{4} [\d:]{8}) (GMT|UTC)$", 1
    )
    return when(day_and_time != "", lpad(lower(day_and_time), 20, "0")).otherwise(value)


def validators_match(stored: Column, fresh: Column) -> Column:
    """Return whether a 304's validators match the stored response, or null if none are shared.

    ETags take precedence if both responses have one. A strong ETag in the 304 matches only the same
    strong ETag, while a weak one matches either kind (RFC 9111, section 4.3.4). Otherwise
    ``Last-Modified`` is compared.
    """
    old_etag, new_etag = (header_value(headers, "etag") for headers in (stored, fresh))
    old_date, new_date = (
        _normalize_http_date(header_value(h, "last-modified")) for h in (stored, fresh)
    )
    etags_match = (new_etag == old_etag) | (new_etag == concat(lit("W/"), old_etag))
    return coalesce(etags_match, old_date == new_date)


def _filter_updatable_headers(headers: Column, connection: Column) -> Column:
    """Drop protected headers and the hop-by-hop headers listed in ``connection``."""

    def is_updatable(header: Column) -> Column:
        name = lower(header["name"])
        return ~name.isin(*PROTECTED_HEADERS) & ~array_contains(
            connection, name
        ).eqNullSafe(True)

    return F.filter(headers, is_updatable)


def _merge_headers(stored: Column, updates: Column) -> Column:
    """Return the stored headers that are not overridden, followed by the updates."""

    def has_no_update(header: Column) -> Column:
        return ~exists(updates, lambda new: lower(new["name"]) == lower(header["name"]))

    return concat(F.filter(stored, has_no_update), updates)


def _record_key() -> Column:
    """Build the payload join key: the record id plus a hash to distinguish null or duplicate ids."""
    return concat_ws(" ", "record_id", xxhash64("target_uri", "payload")).alias(
        "address"
    )


def _select_captures(records: DataFrame) -> DataFrame:
    """Select revisits and dated full responses, replacing response payloads with ``address`` keys."""
    is_original = _is_full_response() & col("warc_date").isNotNull()
    return records.filter(is_original | _is_not_modified()).select(
        "record_id",
        canonical_url(col("target_uri")).alias("url"),
        "warc_date",
        coalesce("http_headers", array()).alias("headers"),
        when(is_original, _record_key()).alias("address"),
    )


def _deduplicate_originals(captures: DataFrame) -> DataFrame:
    """Deduplicate full responses by URL and timestamp."""
    renames = {
        "record_id": "original_id",
        "warc_date": "original_date",
        "headers": "stored",
    }
    responses = captures.dropna(subset="address").withColumnsRenamed(renames)
    return materialize(get_latest_per_key(responses, _ORIGINAL, ["original_id"]))


@stored_result
def _with_original_dates(
    revisits: DataFrame, originals: DataFrame, share: int
) -> DataFrame:
    """Add the ``original_date`` of the latest original of the same URL before each revisit."""
    events = materialize(
        revisits.select("url", "warc_date", lit(0).alias("responses"))
        .distinct()
        .union(originals.select(*_ORIGINAL, lit(1)))
        .dropna()
    )
    # Revisits sort first on timestamp ties, so they only match strictly earlier responses.
    running_counts = with_running_sums(
        events, ["url"], ["warc_date", "responses"], ["responses"], share
    )
    version = (col("responses_before") + col("responses")).alias("version")
    timeline = materialize(running_counts.select(*events.columns, version))

    is_response = col("responses") == 1
    versions = timeline.filter(is_response).select(
        "url", "version", col("warc_date").alias("original_date")
    )
    as_of = lookup(
        timeline.filter(~is_response), versions, ["url", "version"], least_rows=share
    )
    as_of = as_of.select("warc_date", *_ORIGINAL)
    return lookup(revisits, as_of, ["url", "warc_date"], least_rows=share)


@stored_result
def _resolve_on_headers(records: DataFrame, require_validator: bool) -> DataFrame:
    """Compute the :func:`resolve_revisits` result with ``address`` keys instead of payloads."""
    captures = materialize(_select_captures(records))
    originals = _deduplicate_originals(captures)
    revisits = captures.filter("address IS NULL").drop("address")
    skew_threshold = compute_skew_threshold(revisits)
    dated_revisits = _with_original_dates(revisits, originals, skew_threshold)

    stored = col("stored")
    fresh = col("headers")
    is_match = col("agrees")
    resolution = (
        when(col("original_date").isNull(), "no_original")
        .when(is_match, "validated")
        .when(~is_match, "mismatch")
        .otherwise("unvalidated")
    )
    is_restored = coalesce(is_match, lit(not require_validator))
    return (
        lookup(dated_revisits, originals, _ORIGINAL, least_rows=skew_threshold)
        .withColumn("agrees", validators_match(stored, fresh))
        .withColumn(
            "connection", split(lower(header_value(fresh, "connection")), r"\s*,\s*")
        )
        .withColumn("updates", _filter_updatable_headers(fresh, col("connection")))
        .select(
            "record_id",
            "url",
            "warc_date",
            "original_id",
            "original_date",
            resolution.alias("resolution"),
            when(is_restored, _merge_headers(stored, col("updates"))).alias(
                "http_headers"
            ),
            when(is_restored, col("address")).alias("address"),
        )
    )


def _join_payloads(
    resolved: DataFrame, records: DataFrame, filter_bytes: int
) -> DataFrame:
    """Replace each ``address`` with the matching ``payload`` from ``records``."""
    restored = resolved.dropna(subset="address")
    join_keys = ["address", SALT_COLUMN]
    salt_counts = compute_salt_counts(
        restored, ["address"], least_rows=compute_skew_threshold(restored)
    )
    salt_counts = lit(1) if salt_counts is None else salt_counts
    responses = records.filter(_is_full_response()).select(_record_key(), "payload")
    candidates = may_match(responses, restored, "address", filter_bytes)
    # Deduplicate after repartitioning so that the join reuses the same shuffle.
    payloads = (
        replicate_for_salts(candidates, salt_counts)
        .repartition(*join_keys)
        .dropDuplicates(join_keys)
    )
    joined = salt_rows(restored, salt_counts).join(payloads, join_keys)
    result = joined.unionByName(
        resolved.filter("address IS NULL"), allowMissingColumns=True
    )
    return result.select(*resolved.drop("address").columns, "payload")


def resolve_revisits(
    records: DataFrame,
    require_validator: bool = False,
    filter_bytes: int = FILTER_BYTES,
) -> DataFrame:
    """Resolve each not-modified revisit in the output of :func:`~halfstar.llm.warc.parse_records`.

    Returns one row per revisit with its ``record_id``, canonical ``url`` and ``warc_date``; the
    ``original_id`` and ``original_date`` of the latest strictly earlier, untruncated response with
    status 200; and a ``resolution``:

    - ``validated``: the validators match;
    - ``unvalidated``: the revisit and the response have no validator in common;
    - ``mismatch``: the validators differ, so the server was referring to another version;
    - ``no_original``: there is no such response, or the revisit has no URL or no date.

    ``validated`` rows get the original's ``payload`` and its ``http_headers`` merged with the
    revisit's, as do ``unvalidated`` rows unless ``require_validator`` is set. Other rows get nulls.
    Timestamp ties between responses are broken by the greatest record id. Duplicate revisits are
    preserved. Null headers are treated as empty, other records and extra columns are ignored, and
    empty input gives empty output. Payloads are restored in full, including empty or large ones.

    ``records`` is scanned twice. ``filter_bytes`` should allow at least two bytes per restored
    revisit. A smaller Bloom filter is still correct, but lets more unneeded payloads be shuffled.
    """
    return _join_payloads(
        _resolve_on_headers(records, require_validator), records, filter_bytes
    )
