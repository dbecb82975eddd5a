"""Streaming jobs that score incoming applications and match them with their bureau reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from riskloom.concurrency import map_concurrently
from riskloom.models.search import QUICK_SEARCH, SearchBudget
from riskloom.operators.frames import aggregate, project, union_tagged
from riskloom.operators.joins import lookup_join
from riskloom.plans.run import Run
from riskloom.scoring.ensemble import Ensemble
from riskloom.sources.inputs import Inputs
from riskloom.sources.schemas import APPLICANT_ID, RECEIVED_AT, CREDIT_ID
from riskloom.storage.table_store import TableStore
from riskloom.storage.workspace import resolve_output_dir
from riskloom.streaming.feeds import replay_as_stream, start_foreach_batch_query

JOIN_WINDOW = "INTERVAL 168 HOURS"


def start_application_scoring_query(
    applications_df: DataFrame,
    ensemble: Ensemble,
    store: TableStore,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Append each application's scores to the ``scores`` table. The blend is unscaled, so it is batch-independent."""

    def write_batch(batch_df: DataFrame) -> None:
        store.append(
            "scores",
            ensemble.narrowed_to(batch_df.select(APPLICANT_ID)).score(
                batch_df, [APPLICANT_ID, RECEIVED_AT]
            ),
        )

    return start_foreach_batch_query(
        applications_df, store, write_batch, trigger_interval
    )


def match_bureau_reports(
    applications_df: DataFrame, reports_df: DataFrame
) -> DataFrame:
    """Return each application's distinct ``credits`` count and ``first_report_at`` within ``JOIN_WINDOW`` after it."""
    applied_df = project(applications_df, [APPLICANT_ID], applied_at=RECEIVED_AT)
    joined_df = lookup_join(reports_df, applied_df, [APPLICANT_ID], "inner")
    in_window_df = joined_df.where(
        f"{RECEIVED_AT} BETWEEN applied_at AND applied_at + {JOIN_WINDOW}"
    )
    matches_df = aggregate(
        in_window_df,
        [APPLICANT_ID],
        credits=f"count(DISTINCT {CREDIT_ID})",
        first_report_at=f"min({RECEIVED_AT})",
    )
    return (
        applied_df.select(APPLICANT_ID)
        .join(matches_df, APPLICANT_ID, "left")
        .fillna(0, ["credits"])
    )


def start_bureau_match_query(
    applications_df: DataFrame,
    reports_df: DataFrame,
    store: TableStore,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Upsert :func:`match_bureau_reports` results for two streams into ``matches``, regardless of arrival order.

    Without a watermark, a stream-stream join would keep both sides in executor state indefinitely and send
    all of an applicant's reports to one task. The keys are persisted in the store instead, and each micro-batch
    reads only the events received since ``JOIN_WINDOW`` before its earliest row.
    """
    events_df = union_tagged(
        "side",
        {
            "application": project(
                applications_df,
                [APPLICANT_ID, RECEIVED_AT],
                **{CREDIT_ID: "bigint(NULL)"},
            ),
            "report": reports_df.where(f"{APPLICANT_ID} IS NOT NULL").select(
                APPLICANT_ID, RECEIVED_AT, CREDIT_ID
            ),
        },
    )

    def write_batch(batch_df: DataFrame) -> None:
        new_events_df = store.append("arrivals", batch_df.distinct())
        earliest_micros = (
            aggregate(
                new_events_df,
                [],
                micros=f"coalesce(unix_micros(min({RECEIVED_AT})), 0)",
            )
            .first()
            .micros
        )
        lookback_df = store.read("arrivals").where(
            f"{RECEIVED_AT} >= timestamp_micros({earliest_micros}) - {JOIN_WINDOW}"
        )
        applicant_ids_df = new_events_df.select(APPLICANT_ID).distinct()
        affected_df = lookback_df.where("side = 'application'").join(
            applicant_ids_df, APPLICANT_ID, "left_semi"
        )
        store.upsert(
            "matches",
            match_bureau_reports(affected_df, lookback_df.where("side = 'report'")),
            [APPLICANT_ID],
        )

    return start_foreach_batch_query(events_df, store, write_batch, trigger_interval)


def stream_application_scoring(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    output_dir: str | None = None,
    budget: SearchBudget = QUICK_SEARCH,
) -> DataFrame:
    """Score incoming applications using the saved scorers, stored applicant histories and the saved blender."""
    run = Run.for_scoring(spark, data_dir, model_dir, output_dir, budget)
    store = TableStore(spark, f"{run.output_dir}/application_stream")
    applications_df = replay_as_stream(run.inputs, "application_test", store)
    start_application_scoring_query(
        applications_df, run.ensemble(), store
    ).awaitTermination()
    return store.read("scores")


def stream_application_bureau_match(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Match incoming applications with bureau reports received within a week, keeping unmatched applications."""
    inputs = Inputs(spark, data_dir)
    store = TableStore(
        spark, f"{resolve_output_dir(spark, output_dir)}/bureau_match_stream"
    )
    streams = map_concurrently(
        spark,
        lambda table: replay_as_stream(inputs, table, store),
        ["application_test", "bureau"],
    )
    start_bureau_match_query(*streams, store).awaitTermination()
    return store.read("matches")
