"""Reconstruct full responses from WARC "not modified" revisit records.

A crawler stores no payload for an HTTP 304. The payload is taken from the latest earlier full
response for the same URL, provided the validators match, and its headers are updated using HTTP
caching rules (RFC 9111, sections 3.2 and 4.3.4). The as-of join uses headers only, so payloads
are shuffled just once.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    ceil,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    exists,
    explode,
    expr,
    get,
    isnull,
    lit,
    lower,
    monotonically_increasing_id,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sequence,
    sort_array,
    split,
    struct,
    substring,
    trim,
    when,
)

from tickfold.functions.columns import all_not_null
from tickfold.llm.corpus import build_lookup
from tickfold.llm.warc import parse_heads, record_key
from tickfold.operators.series import Series, preceding_max
from tickfold.workspace import materialize

FULL_STATUSES = (200, 203)

# Headers a 304 must not update: hop-by-hop headers and those that describe the stored payload.
FIXED_HEADERS = (
    "connection",
    "keep-alive",
    "proxy-authenticate",
    "proxy-authentication-info",
    "proxy-authorization",
    "proxy-connection",
    "te",
    "transfer-encoding",
    "upgrade",
    "content-encoding",
    "content-length",
    "content-md5",
    "content-range",
    "content-type",
)

_REVISITS_PER_SALT = 200
_URL_PARTS = r"^([A-Za-z][\w+.-]*://[^/?#]*)([^?#]*)\??([^#]*)"


def canonical_url(url: Column) -> Column:
    """Normalize a URL to its canonical form. Strings that are not URLs are only trimmed.

    Lowercases the scheme and host and replaces an empty path with a slash. Removes the default
    port, the fragment and ``utm_`` parameters, and sorts the remaining query parameters.
    """
    url = trim(url)
    raw_origin, path, query = (regexp_extract(url, _URL_PARTS, n) for n in (1, 2, 3))
    origin = regexp_replace(
        lower(raw_origin), r"^(http://.*):80$|^(https://.*):443$", "$1$2"
    )
    parameters = regexp_extract_all(query, lit(r"(?:^|&)(?!utm_)([^&]+)"))
    sorted_query = nullif(array_join(sort_array(parameters), "&"), lit(""))
    base_url = concat(origin, when(path == "", "/").otherwise(path))
    return when(raw_origin == "", url).when(
        raw_origin != "", concat_ws("?", base_url, sorted_query)
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Resolve each revisit in ``records``, whose ``record`` column holds raw WARC records.

    Returns one row per revisit with record_id, url (canonical), date, outcome, and the original_id
    and original_date of the latest strictly earlier full response. If that response is reusable,
    the row also includes its status, the merged headers and the payload. The outcomes are:

    - ``resolved``: the ETags match or, if either is missing, the Last-Modified dates match;
    - ``unvalidated``: the revisit has no validator, so the response is reused without validation;
    - ``validator_mismatch``: the page has changed, or the response has no comparable validator;
    - ``no_original``: no earlier full response exists (error, partial and truncated responses are
      excluded);
    - ``other_profile``: the revisit does not use the server-not-modified profile;
    - ``malformed``: the revisit has no URL or no parseable date.

    Null, empty and unparseable records are skipped. Timestamp ties between responses are broken by
    the highest record ID. Revisits are not deduplicated, and payloads are never truncated. Other
    columns are ignored, and empty input produces an empty result.
    """
    records = records.select("record")
    metadata = materialize(
        parse_heads(records).withColumn("url", canonical_url(col("url")))
    )
    matched = _with_originals(metadata).withColumn("outcome", _outcome())
    is_reusable = col("outcome").isin("resolved", "unvalidated")
    original = when(is_reusable, col("original"))
    revisits = matched.select(
        "record_id",
        "url",
        "date",
        "outcome",
        col("original.record_id").alias("original_id"),
        col("original.date").alias("original_date"),
        original["status"].alias("status"),
        when(is_reusable, _merged_headers()).alias("headers"),
        coalesce(original["record_key"], col("record_key")).alias("record_key"),
        monotonically_increasing_id().alias("draw"),
        col("original.payload_start"),
        col("original.payload_size"),
    )
    return _with_payloads(materialize(revisits), records)


def _with_originals(metadata: DataFrame) -> DataFrame:
    """As-of join revisits to responses with a running max per URL, slicing hot URLs for skew."""
    is_full = expr("type = 'response' AND is_whole") & col("status").isin(
        *FULL_STATUSES
    )
    is_revisit = col("type") == "revisit"
    has_join_keys = all_not_null("url", "date")
    response = struct(
        "date",
        "record_id",
        "record_key",
        "status",
        "payload_start",
        "payload_size",
        "headers",
    )
    # Sort revisits first on timestamp ties so they only match strictly earlier responses.
    events = metadata.filter(has_join_keys & (is_full | is_revisit))
    events = events.withColumn("rank", (~is_revisit).cast("int"))
    joined = Series.by_quantiles(events, ["url"], ["date", "rank"]).with_running(
        events, original=preceding_max(when(~is_revisit, response))
    )
    malformed = metadata.filter(~has_join_keys)
    return joined.unionByName(malformed, allowMissingColumns=True).filter(is_revisit)


def _header(headers_col: str, name: str) -> Column:
    return get(F.filter(headers_col, lambda header: lower(header["name"]) == name), 0)[
        "value"
    ]


def _outcome() -> Column:
    """Classify a revisit. Strong ETags must match exactly; weak ones may add a ``W/`` prefix."""
    etag = _header("headers", "etag")
    stored_etag = _header("original.headers", "etag")
    last_modified = _header("headers", "last-modified")
    etags_match = (etag == stored_etag) | (etag == concat(lit("W/"), stored_etag))
    is_valid = coalesce(
        etags_match, last_modified == _header("original.headers", "last-modified")
    )
    is_not_modified = coalesce(
        col("profile").endswith("/server-not-modified"),
        col("status") == 304,
        lit(False),
    )
    return (
        when(~all_not_null("url", "date"), "malformed")
        .when(~is_not_modified, "other_profile")
        .when(isnull("original"), "no_original")
        .when(etag.isNull() & last_modified.isNull(), "unvalidated")
        .when(is_valid, "resolved")
        .otherwise("validator_mismatch")
    )


def _merged_headers() -> Column:
    """Return stored headers that are not overridden, followed by the revisit's updatable ones."""
    hop_by_hop = split(lower(_header("headers", "connection")), r"\s*,\s*")

    def is_updatable(header: Column) -> Column:
        name = lower(header["name"])
        return ~name.isin(*FIXED_HEADERS) & ~array_contains(
            hop_by_hop, name
        ).eqNullSafe(True)

    def should_keep(header: Column) -> Column:
        in_revisit = exists(
            "headers", lambda h: lower(h["name"]) == lower(header["name"])
        )
        return ~(in_revisit & is_updatable(header)).eqNullSafe(True)

    updates = coalesce(F.filter("headers", is_updatable), array())
    return concat(F.filter("original.headers", should_keep), updates)


def _with_payloads(revisits: DataFrame, records: DataFrame) -> DataFrame:
    """Join payloads to revisits, salting the join key of heavily referenced responses."""
    by_original = revisits.filter("status IS NOT NULL").groupBy("record_key")
    salt_counts = build_lookup(
        by_original.agg(ceil(count("*") / _REVISITS_PER_SALT).alias("n")), "record_key"
    )
    join_keys = ["record_key", "salt"]
    salts = sequence(lit(0), col("n") - 1)
    originals = (
        salt_counts.join(records.select(record_key(), "record"))
        .select("record_key", explode(salts).alias("salt"), "record")
        .dropDuplicates(join_keys)
    )
    salted = salt_counts.join(revisits, "left").withColumn(
        "salt", expr("coalesce(draw % n, draw)")
    )
    payload = substring("record", col("payload_start") + 1, col("payload_size"))
    joined = salted.join(originals, join_keys, "left").withColumn("payload", payload)
    return joined.drop(
        *join_keys, "n", "draw", "record", "payload_start", "payload_size"
    )
