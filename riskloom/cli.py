"""Score loan applicants for default risk on Spark."""

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Sequence
from contextlib import nullcontext
from inspect import signature

from pyspark.sql import DataFrame

from riskloom.incremental.restatement import HistoryFeatureStore
from riskloom.incremental.submission import refresh_submission
from riskloom.jobs import find_jobs, get_job_summary
from riskloom.models.search import FULL_SEARCH, NO_SEARCH, QUICK_SEARCH
from riskloom.plans.production import default_risk_end_to_end
from riskloom.plans.run import Run
from riskloom.scoring.ensemble import BLEND_METHODS, STANDARD_SCORERS
from riskloom.scoring.matrix import audit_matrix
from riskloom.session import build_session
from riskloom.sources.deliveries import load_delivery
from riskloom.sources.inputs import Inputs
from riskloom.sources.requests import MODE_POPULATIONS
from riskloom.storage.sinks import write_table
from riskloom.storage.workspace import scratch_scope

SEARCH_BUDGETS = {"full": FULL_SEARCH, "quick": QUICK_SEARCH, "none": NO_SEARCH}
SCORERS = {scorer.name: scorer for scorer in STANDARD_SCORERS}
MAX_DISPLAY_ROWS = 1_000

_ARGUMENTS = {
    "--input": dict(
        required=True, help="folder with the input tables, as Parquet or CSV"
    ),
    "--models": dict(required=True, help="folder of the saved models"),
    "--output": dict(required=True, help="folder to write to"),
    "--mode": dict(
        choices=MODE_POPULATIONS, default="actual", help="which applications to score"
    ),
    "--blend": dict(
        choices=BLEND_METHODS, default="kernel", help="how the scores are blended"
    ),
    "--search": dict(
        choices=SEARCH_BUDGETS,
        default="full",
        help="how many settings and folds a forest is tuned with",
    ),
    "--single-file": dict(
        action="store_true", help="write the submission as one CSV file"
    ),
    "scorer": dict(choices=SCORERS),
    "ids": dict(
        nargs="*",
        type=int,
        help="applicant ids; without any, everyone in the mode's applications",
    ),
    "path": dict(help="CSV file or folder"),
    "job": dict(help="a name from the command 'jobs'"),
}


def _show(report_df: DataFrame) -> None:
    report_df.show(MAX_DISPLAY_ROWS, truncate=False)


def _run(given: Namespace) -> None:
    """train missing or stale models, fit the blender and write the submission"""
    default_risk_end_to_end(
        build_session(),
        given.input,
        given.models,
        given.output,
        given.mode,
        SEARCH_BUDGETS[given.search],
    )


def _train(given: Namespace) -> None:
    """train and save one scorer"""
    Run.at(
        build_session(), given.input, given.models, budget=SEARCH_BUDGETS[given.search]
    ).train_scorer(SCORERS[given.scorer])


def _fit(given: Namespace) -> None:
    """write the score matrix of the saved scorers, and fit and save a blender"""
    Run.at(
        build_session(),
        given.input,
        given.models,
        given.output,
        SEARCH_BUDGETS[given.search],
    ).fit_ensemble(given.blend)


def _score(given: Namespace) -> None:
    """write the submission with the saved models, without training"""
    run = Run.at(build_session(), given.input, given.models, given.output)
    result = run.score(given.mode, given.blend, given.single_file)
    if result.mse is not None:
        print(f"mean squared error: {result.mse}")


def _refresh(given: Namespace) -> None:
    """rescore the applicants whose rows have changed and replace the submission, without retraining"""
    refresh_submission(
        Run.at(
            build_session(),
            given.input,
            given.models,
            given.output,
            SEARCH_BUDGETS[given.search],
        )
    )


def _restate(given: Namespace) -> None:
    """apply added, corrected and withdrawn monthly loads to the stored history features, and count the changes"""
    store = HistoryFeatureStore(build_session(), f"{given.output}/history_features")
    store.apply(Inputs(build_session(), given.input))
    _show(
        store.last_changes()
        .groupBy("source", "action")
        .count()
        .orderBy("source", "action")
    )


def _score_ids(given: Namespace) -> None:
    """show one saved scorer's scores for the selected applicants, or write them to a Parquet table"""
    run = Run.at(build_session(), given.input, given.models)
    scores_df = run.score_ids(SCORERS[given.scorer], given.ids or None, given.mode)
    if given.output:
        write_table(scores_df, given.output)
    else:
        scores_df.show(len(given.ids) or MAX_DISPLAY_ROWS)


def _load_csv(given: Namespace) -> None:
    """load the eight CSV inputs into typed tables, and show their control totals"""
    _show(load_delivery(build_session(), given.input, given.output))


def _audit_matrix(given: Namespace) -> None:
    """show the missing values, defaults and extreme values of a stored score matrix"""
    _show(audit_matrix(build_session(), given.path))


def _jobs(given: Namespace) -> None:
    """list all jobs"""
    for name, job in find_jobs().items():
        print(f"{name}: {get_job_summary(job)}")


def _job(given: Namespace) -> None:
    """run a job by name and write its result to the Parquet table results/<job>"""
    job = find_jobs().get(given.job)
    if job is None:
        raise SystemExit(
            f"there is no job named {given.job}; the command 'jobs' lists them"
        )
    available_kwargs = {
        "model_dir": given.models,
        "output_dir": given.output,
        "budget": SEARCH_BUDGETS[given.search],
    }
    job_kwargs = {
        name: value
        for name, value in available_kwargs.items()
        if name in signature(job).parameters
    }
    write_table(
        job(build_session(), given.input, **job_kwargs),
        f"{given.output}/results/{given.job}",
    )


_COMMANDS = {
    "run": (_run, ["--input", "--models", "--output", "--mode", "--search"]),
    "train": (_train, ["scorer", "--input", "--models", "--search"]),
    "fit": (_fit, ["--input", "--models", "--output", "--blend", "--search"]),
    "score": (
        _score,
        ["--input", "--models", "--output", "--mode", "--blend", "--single-file"],
    ),
    "refresh": (_refresh, ["--input", "--models", "--output", "--search"]),
    "restate": (_restate, ["--input", "--output"]),
    "score-ids": (_score_ids, ["scorer", "ids", "--input", "--models", "--mode"]),
    "load-csv": (_load_csv, ["--input", "--output"]),
    "audit-matrix": (_audit_matrix, ["path"]),
    "jobs": (_jobs, []),
    "job": (_job, ["job", "--input", "--output", "--search"]),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    parser = ArgumentParser(prog="riskloom", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, arg_names) in _COMMANDS.items():
        subparser = subparsers.add_parser(name, help=handler.__doc__)
        subparser.set_defaults(action=handler)
        for arg_name in arg_names:
            subparser.add_argument(arg_name, **_ARGUMENTS[arg_name])
    subparsers.choices["job"].add_argument(
        "--models", help="folder of the saved models, for jobs that use any"
    )
    subparsers.choices["score-ids"].add_argument(
        "--output", help="folder to write all the scores to"
    )

    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("riskloom").setLevel(logging.INFO)
    with nullcontext() if args.action is _jobs else scratch_scope(build_session()):
        args.action(args)
