"""Streaming monitors with daily counts of missing values and of requests for unknown applicants."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from riskloom.functions.dates import utc_day
from riskloom.operators.cleaning import count_missing
from riskloom.operators.frames import aggregate, with_columns, project
from riskloom.sources.inputs import Inputs
from riskloom.sources.requests import parse_requests
from riskloom.sources.schemas import APPLICATION_KEY, RECEIVED_AT
from riskloom.storage.table_store import TableStore
from riskloom.storage.workspace import checkpointed, resolve_output_dir
from riskloom.streaming.feeds import replay_as_stream, start_foreach_batch_query

_REQUEST_GROUP_COLUMNS = ["request_day", "mode"]


def start_missing_value_monitor(
    df: DataFrame, store: TableStore, trigger_interval: str | None = None
) -> StreamingQuery:
    """Start a query that upserts missing-value counts per arrival day and column into ``daily_counts``."""
    counts = count_missing(
        with_columns(df, load_day=utc_day(RECEIVED_AT)).drop(RECEIVED_AT), ["load_day"]
    )
    return start_foreach_batch_query(
        counts,
        store,
        lambda batch_df: store.upsert(
            "daily_counts", batch_df, ["load_day", "column_name"]
        ),
        trigger_interval,
    )


def _count_requests(requests: DataFrame, applicants: DataFrame) -> DataFrame:
    totals = aggregate(
        requests,
        _REQUEST_GROUP_COLUMNS,
        requests="count(*)",
        ids="sum(size(ids))",
        bad_entries="sum(bad_entries)",
    )
    requested_ids = project(
        requests, [*_REQUEST_GROUP_COLUMNS, "population"], sk_id_curr="explode(ids)"
    )
    # Pre-aggregate to avoid join skew: a frequently requested applicant is reduced to one row per day and mode.
    per_applicant = aggregate(
        requested_ids, [*_REQUEST_GROUP_COLUMNS, *APPLICATION_KEY], times="count(*)"
    )
    unknown = per_applicant.join(applicants, list(APPLICATION_KEY), "left_anti")
    counts = totals.join(
        aggregate(unknown, _REQUEST_GROUP_COLUMNS, unknown_ids="sum(times)"),
        _REQUEST_GROUP_COLUMNS,
        "left",
    )
    return counts.fillna(0, ["unknown_ids"]).select(
        *_REQUEST_GROUP_COLUMNS, "requests", "ids", "unknown_ids", "bad_entries"
    )


def start_request_monitor(
    requests: DataFrame,
    applications: DataFrame,
    store: TableStore,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a query that upserts counts of requests, ids and unknown ids per day and mode into ``daily_counts``.

    Requests are deduplicated against the ``requests`` table, so a retry is never double-counted, however late it arrives.
    An id is unknown if it is missing from ``applications`` when the request is processed.
    """
    applicants = applications.select(*APPLICATION_KEY)

    def process_batch(batch_df: DataFrame) -> None:
        parsed = project(
            parse_requests(batch_df),
            ["request_id", "population", "ids"],
            request_day=utc_day("requested_at"),
            mode="IF(population IS NULL, 'invalid', score_type)",
            bad_entries="size(bad_entries)",
        )
        if store.has_table("requests"):
            already_processed = store.read(
                "requests", only=batch_df.select("request_id").distinct()
            )
            parsed = parsed.join(already_processed, "request_id", "left_anti")
        counts = checkpointed(
            _count_requests(
                store.upsert("requests", parsed, ["request_id"]), applicants
            )
        )
        store.upsert(
            "daily_counts",
            store.plus_stored("daily_counts", counts, _REQUEST_GROUP_COLUMNS),
            _REQUEST_GROUP_COLUMNS,
        )

    return start_foreach_batch_query(requests, store, process_batch, trigger_interval)


def stream_null_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count missing values per column in the nightly card balance loads."""
    store = TableStore(
        spark, f"{resolve_output_dir(spark, output_dir)}/card_gap_stream"
    )
    start_missing_value_monitor(
        replay_as_stream(Inputs(spark, data_dir), "credit_card_balance", store), store
    ).awaitTermination()
    return store.read("daily_counts")


def stream_request_coverage(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count streamed score requests and unknown applicant ids per day and mode."""
    inputs = Inputs(spark, data_dir)
    store = TableStore(spark, f"{resolve_output_dir(spark, output_dir)}/request_stream")
    start_request_monitor(
        replay_as_stream(inputs, "score_requests", store), inputs.applications(), store
    ).awaitTermination()
    return store.read("daily_counts")
