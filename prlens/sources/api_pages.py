"""Paginated REST responses: stop rules, page outcomes and object validation.

A fetch run of one repository requests pages 1, 2, ... while the page number
is within the run's budget. It stops at the first page that is not a
non-empty JSON array (a 403/429 quota answer, any other non-200 status, an
unparseable body or an empty array) and when the next page has no answer. A
short page does not stop it. Pages after a stop are never requested.

The decisions are a per-run prefix scan: one shuffle clusters the pages of a
run, duplicates are dropped inside it, and a window ordered by page number
marks the requested prefix. Response bodies are parsed once, by Spark's JSON
reader, into the raw text of each object.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

KEPT = "kept"
RATE_LIMITED_STATUSES = (403, 429)

# Fields of a PR object that the raw schema reads. Instants stay text here so
# that validation can tell an absent or null value from a malformed one.
OBJECT_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("number", T.LongType()),
    T.StructField("state", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("user", T.StructType([
        T.StructField("login", T.StringType()),
        T.StructField("id", T.LongType()),
    ])),
    T.StructField("created_at", T.StringType()),
    T.StructField("updated_at", T.StringType()),
    T.StructField("closed_at", T.StringType()),
    T.StructField("merged_at", T.StringType()),
])

INSTANT_FIELDS = ("created_at", "updated_at", "closed_at", "merged_at")

# ISO-8601 date-time with seconds (optional fraction) and 'Z' or a +-HH:MM offset.
ISO_INSTANT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})\z"


def body_array(body: Column | str = "body") -> Column:
    """The body as an array of element texts; NULL unless the whole body is one strict JSON array.

    Spark's JSON reader ignores what follows the first value, so the body is
    parsed as the only element of an array: anything after it breaks that array.
    """
    wrapped = F.from_json(F.concat(F.lit("["), F.col(body) if isinstance(body, str) else body, F.lit("]")),
                          T.ArrayType(T.ArrayType(T.StringType())), {"allowSingleQuotes": "false"})
    return F.when(F.size(wrapped) == 1, F.get(wrapped, F.lit(0)))


def page_outcomes(pages: DataFrame) -> DataFrame:
    """Every replayed page with its array length, outcome and record count,
    clustered by run with duplicate rows dropped.

    The array length is taken before the shuffle, so jobs that only need the
    decisions never move response bodies across the network; bodies are
    parsed into objects only for kept pages (:func:`kept_objects`).
    """
    status = F.col("status")
    outcome = (F.when(status.isin(*RATE_LIMITED_STATUSES), F.lit("rate_limited"))
               .when(status != 200, F.lit("http_error"))
               .when(F.col("n").isNull(), F.lit("invalid"))
               .when(F.col("n") == 0, F.lit("empty"))
               .otherwise(F.lit(KEPT)))
    return (pages.withColumn("n", F.when(status == 200, F.size(body_array())))
            .repartition("fetch_id")
            .dropDuplicates(["fetch_id", "page"])
            .withColumn("outcome", outcome)
            .withColumn("n_records",
                        F.when(F.col("outcome").isin(KEPT, "empty"), F.col("n")).cast("int")))


def requested_pages(pages: DataFrame) -> DataFrame:
    """The pages each run requests, the stopping page included, with outcome.

    A page is requested when it is within the budget and pages 1 .. p-1 all
    exist and were kept: numbered rows must match their position, and no
    earlier page may have stopped the run.
    """
    w = Window.partitionBy("fetch_id").orderBy("page")
    earlier = w.rowsBetween(Window.unboundedPreceding, -1)
    stops_before = F.coalesce(
        F.sum(F.when(F.col("outcome") != KEPT, 1).otherwise(0)).over(earlier), F.lit(0))
    return (page_outcomes(pages.where(F.col("page") >= 1))
            .withColumn("rn", F.row_number().over(w))
            .withColumn("stops_before", stops_before)
            .where((F.col("page") == F.col("rn")) & (F.col("stops_before") == 0)
                   & (F.col("page") <= F.col("max_pages")))
            .drop("rn", "stops_before"))


def fetch_pages(pages: DataFrame) -> DataFrame:
    """One row per requested page: status, record count, quota and outcome."""
    return requested_pages(pages).select(
        "fetch_id", "repository_name", "page", "status", "n_records",
        "rate_remaining", "rate_reset", "outcome")


def fetch_run_telemetry(pages: DataFrame) -> DataFrame:
    """Per run: pages requested and kept, records, why it stopped, quota left."""
    req = requested_pages(pages)
    last = F.max_by(F.struct("page", "outcome", "status"), "page")
    per_run = req.groupBy("fetch_id").agg(
        F.count(F.lit(1)).alias("pages_requested"),
        F.count_if(F.col("outcome") == KEPT).alias("pages_kept"),
        F.sum(F.when(F.col("outcome") == KEPT, F.col("n_records"))).alias("records"),
        last.alias("last"),
        F.min("rate_remaining").alias("min_rate_remaining"),
        F.min("requested_at").alias("started_at"),
        F.max("requested_at").alias("ended_at"),
    )
    runs = pages.groupBy("fetch_id").agg(F.first("repository_name", ignorenulls=True).alias("repository_name"),
                                         F.max("max_pages").alias("max_pages"))
    stop = (F.when(F.col("last").isNull(), F.lit("missing_page"))
            .when(F.col("last.outcome") != KEPT, F.col("last.outcome"))
            .when(F.col("last.page") >= F.col("max_pages"), F.lit("budget"))
            .otherwise(F.lit("missing_page")))
    return runs.join(per_run, "fetch_id", "left").select(
        "fetch_id",
        "repository_name",
        F.coalesce("pages_requested", F.lit(0)).cast("int").alias("pages_requested"),
        F.coalesce("pages_kept", F.lit(0)).cast("int").alias("pages_kept"),
        F.coalesce("records", F.lit(0)).cast("long").alias("records"),
        stop.alias("stop_reason"),
        F.col("last.status").cast("int").alias("last_status"),
        "min_rate_remaining",
        "started_at",
        "ended_at",
    )


def kept_objects(pages: DataFrame) -> DataFrame:
    """Objects of kept pages: run, page, 0-based position and the object text."""
    return (requested_pages(pages).where(F.col("outcome") == KEPT)
            .select("fetch_id", "repository_name", "page", "requested_at",
                    F.posexplode(body_array()).alias("position", "record"))
            .withColumn("position", F.col("position").cast("int")))


def valid_instant(text: Column) -> Column:
    """Absent or null, or ISO-8601 text naming a real instant."""
    return text.isNull() | (text.rlike(ISO_INSTANT) & F.try_to_timestamp(text).isNotNull())


def validate_objects(objects: DataFrame, record: str = "record") -> DataFrame:
    """Parse object texts and tag each with its first failing field and reason.

    Fields are checked in the order id, created_at, updated_at, closed_at,
    merged_at; ``field`` and ``reason`` are NULL for a valid object.
    """
    o = F.from_json(F.col(record), OBJECT_SCHEMA)
    parsed = objects.withColumn("o", o)
    field = F.when(F.col("o.id").isNull(), F.lit("id"))
    for name in INSTANT_FIELDS:
        field = field.when(~valid_instant(F.col(f"o.{name}")), F.lit(name))
    return (parsed.withColumn("field", field)
            .withColumn("reason", F.when(F.col("field") == "id", F.lit("bad_id"))
                        .when(F.col("field").isNotNull(), F.lit("bad_timestamp"))))


def typed_objects(validated: DataFrame) -> DataFrame:
    """Valid objects in the typed raw schema, instants converted to UTC."""
    return validated.where(F.col("field").isNull()).select(
        "fetch_id", "page", "position", "repository_name",
        F.col("o.id").alias("id"),
        F.col("o.number").alias("number"),
        F.col("o.state").alias("state"),
        F.col("o.title").alias("title"),
        F.col("o.user.login").alias("user_login"),
        F.col("o.user.id").alias("user_id"),
        *[F.try_to_timestamp(F.col(f"o.{n}")).alias(n) for n in INSTANT_FIELDS],
    )


def rejected_objects(validated: DataFrame) -> DataFrame:
    """Quarantine rows: the object's position, id if an integer, field and reason."""
    return validated.where(F.col("field").isNotNull()).select(
        "fetch_id", "page", "position", F.col("o.id").alias("pr_id"), "field", "reason")


def parse_page_records(pages: DataFrame) -> DataFrame:
    return typed_objects(validate_objects(kept_objects(pages)))


def rejected_page_records(pages: DataFrame) -> DataFrame:
    return rejected_objects(validate_objects(kept_objects(pages)))


def as_raw_prs(typed: DataFrame) -> DataFrame:
    """Typed objects in the raw-zone layout read by staging."""
    user = F.when(F.col("user_login").isNotNull() | F.col("user_id").isNotNull(),
                  F.struct(F.col("user_login").alias("login"), F.col("user_id").alias("id")))
    return typed.select("id", "number", "repository_name", "state", "title", user.alias("user"),
                        *INSTANT_FIELDS)


# Reference SQL (DuckDB) of the page decisions over the table ``api_pages``:
# copies dropped, each page classified, and the requested prefix of each run.
FETCH_DECISIONS_CTES_SQL = r"""
WITH pages AS (
    SELECT * EXCLUDE (dup) FROM (
        SELECT *, row_number() OVER (PARTITION BY fetch_id, page ORDER BY requested_at) AS dup
        FROM api_pages WHERE page >= 1)
    WHERE dup = 1
), classified AS (
    SELECT *, CASE WHEN status IN (403, 429) THEN 'rate_limited'
                   WHEN status <> 200 THEN 'http_error'
                   WHEN NOT coalesce(json_valid(body), false) THEN 'invalid'
                   WHEN json_type(body) <> 'ARRAY' THEN 'invalid'
                   WHEN json_array_length(body) = 0 THEN 'empty'
                   ELSE 'kept' END AS outcome
    FROM pages
), ordered AS (
    SELECT *, row_number() OVER (PARTITION BY fetch_id ORDER BY page) AS rn,
           coalesce(sum(CASE WHEN outcome <> 'kept' THEN 1 ELSE 0 END) OVER (
               PARTITION BY fetch_id ORDER BY page ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
               AS stops_before
    FROM classified
), requested AS (
    SELECT *, CASE WHEN outcome IN ('kept', 'empty') THEN CAST(json_array_length(body) AS INTEGER) END
               AS n_records
    FROM ordered WHERE page = rn AND stops_before = 0 AND page <= max_pages
)
"""

FETCH_PAGES_SQL = FETCH_DECISIONS_CTES_SQL + """
SELECT fetch_id, repository_name, page, status, n_records, rate_remaining, rate_reset, outcome FROM requested
"""

FETCH_RUN_TELEMETRY_SQL = FETCH_DECISIONS_CTES_SQL + """
, per_run AS (
    SELECT fetch_id, count(*) AS pages_requested, count(*) FILTER (WHERE outcome = 'kept') AS pages_kept,
           sum(n_records) FILTER (WHERE outcome = 'kept') AS records,
           arg_max(outcome, page) AS last_outcome, arg_max(status, page) AS last_status,
           max(page) AS last_page, min(rate_remaining) AS min_rate_remaining,
           min(requested_at) AS started_at, max(requested_at) AS ended_at
    FROM requested GROUP BY fetch_id)
, runs AS (SELECT fetch_id, min(repository_name) AS repository_name, max(max_pages) AS max_pages
           FROM api_pages GROUP BY fetch_id)
SELECT r.fetch_id, r.repository_name,
       CAST(coalesce(p.pages_requested, 0) AS INTEGER) AS pages_requested,
       CAST(coalesce(p.pages_kept, 0) AS INTEGER) AS pages_kept,
       CAST(coalesce(p.records, 0) AS BIGINT) AS records,
       CASE WHEN p.fetch_id IS NULL THEN 'missing_page'
            WHEN p.last_outcome <> 'kept' THEN p.last_outcome
            WHEN p.last_page >= r.max_pages THEN 'budget'
            ELSE 'missing_page' END AS stop_reason,
       CAST(p.last_status AS INTEGER) AS last_status, p.min_rate_remaining, p.started_at, p.ended_at
FROM runs r LEFT JOIN per_run p ON r.fetch_id = p.fetch_id
"""

# Objects of kept pages, each field's validity, and the typed values.
PAGE_OBJECTS_CTES_SQL = FETCH_DECISIONS_CTES_SQL + r"""
, objects AS (
    SELECT fetch_id, page, repository_name, requested_at,
           unnest(json_extract(body, '$[*]')) AS obj,
           CAST(unnest(range(CAST(json_array_length(body) AS BIGINT))) AS INTEGER) AS position
    FROM requested WHERE outcome = 'kept'
), checked AS (
    SELECT *,
        json_type(json_extract(obj, '$.id')) IN ('UBIGINT', 'BIGINT')
            AND try_cast(json_extract_string(obj, '$.id') AS BIGINT) IS NOT NULL AS id_ok,
        json_extract_string(obj, '$.created_at') AS c_at, json_extract_string(obj, '$.updated_at') AS u_at,
        json_extract_string(obj, '$.closed_at') AS x_at, json_extract_string(obj, '$.merged_at') AS m_at
    FROM objects
), classified_objects AS (
    SELECT *, CASE
        WHEN NOT id_ok THEN 'id'
        WHEN c_at IS NOT NULL AND NOT (regexp_matches(c_at, '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})$') AND try_cast(c_at AS TIMESTAMPTZ) IS NOT NULL) THEN 'created_at'
        WHEN u_at IS NOT NULL AND NOT (regexp_matches(u_at, '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})$') AND try_cast(u_at AS TIMESTAMPTZ) IS NOT NULL) THEN 'updated_at'
        WHEN x_at IS NOT NULL AND NOT (regexp_matches(x_at, '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})$') AND try_cast(x_at AS TIMESTAMPTZ) IS NOT NULL) THEN 'closed_at'
        WHEN m_at IS NOT NULL AND NOT (regexp_matches(m_at, '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})$') AND try_cast(m_at AS TIMESTAMPTZ) IS NOT NULL) THEN 'merged_at'
        END AS field
    FROM checked
)
"""

PARSE_PAGE_RECORDS_SQL = PAGE_OBJECTS_CTES_SQL + """
SELECT fetch_id, page, position, repository_name,
       CAST(json_extract_string(obj, '$.id') AS BIGINT) AS id,
       CASE WHEN json_type(json_extract(obj, '$.number')) IN ('UBIGINT', 'BIGINT')
            THEN try_cast(json_extract_string(obj, '$.number') AS BIGINT) END AS number,
       json_extract_string(obj, '$.state') AS state,
       json_extract_string(obj, '$.title') AS title,
       json_extract_string(obj, '$.user.login') AS user_login,
       CASE WHEN json_type(json_extract(obj, '$.user.id')) IN ('UBIGINT', 'BIGINT')
            THEN try_cast(json_extract_string(obj, '$.user.id') AS BIGINT) END AS user_id,
       CAST(c_at AS TIMESTAMPTZ) AS created_at, CAST(u_at AS TIMESTAMPTZ) AS updated_at,
       CAST(x_at AS TIMESTAMPTZ) AS closed_at, CAST(m_at AS TIMESTAMPTZ) AS merged_at
FROM classified_objects WHERE field IS NULL
"""

REJECTED_PAGE_RECORDS_SQL = PAGE_OBJECTS_CTES_SQL + """
SELECT fetch_id, page, position,
       CASE WHEN id_ok THEN CAST(json_extract_string(obj, '$.id') AS BIGINT) END AS pr_id,
       field, CASE WHEN field = 'id' THEN 'bad_id' ELSE 'bad_timestamp' END AS reason
FROM classified_objects WHERE field IS NOT NULL
"""
