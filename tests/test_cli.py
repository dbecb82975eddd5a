"""Tests for the command-line interface."""

import pytest

from riskloom.cli import main
from riskloom.scoring.submission import read_submission
from riskloom.sources.inputs import Inputs
from riskloom.sources.schemas import MODEL_INPUTS
from riskloom.storage.sinks import write_csv


def test_scores_csv_inputs_end_to_end(spark, odd_dir, tmp_path, capsys):
    tables = Inputs(spark, odd_dir).tables(MODEL_INPUTS)
    tables["application_test"] = tables["application_test"].selectExpr(
        "*", "int(sk_id_curr % 2) AS target"
    )
    for name, df in tables.items():
        write_csv(
            df.drop("received_at").selectExpr("*", "1.5 AS `extra.figure`"),
            f"{tmp_path}/csv/{name}.csv",
        )
    common_args = ["--input", f"{tmp_path}/csv", "--models", f"{tmp_path}/models"]

    main(["run", *common_args, "--output", f"{tmp_path}/out", "--search", "none"])
    assert (
        read_submission(spark, f"{tmp_path}/out/submission").count()
        == tables["application_test"].count()
    )

    main(
        [
            "score",
            *common_args,
            "--output",
            f"{tmp_path}/out",
            "--mode",
            "test",
            "--single-file",
        ]
    )
    assert "mean squared error" in capsys.readouterr().out
    labelled_df = read_submission(spark, f"{tmp_path}/out/submission", labelled=True)
    assert (
        labelled_df.where("target = sk_id_curr % 2").count()
        == tables["application_test"].count()
    )

    main(["score-ids", "bureau", "123456", *common_args])
    assert "123456|   0.5" in capsys.readouterr().out

    main(["audit-matrix", f"{tmp_path}/out/score_matrix"])
    assert "ins_pmt" in capsys.readouterr().out


def test_lists_jobs_and_runs_job_by_name(spark, odd_dir, tmp_path, capsys):
    main(["jobs"])
    assert "card_features: Roll monthly card balances up" in capsys.readouterr().out

    main(["job", "mean_squared_error", "--input", odd_dir, "--output", str(tmp_path)])
    assert spark.read.parquet(f"{tmp_path}/results/mean_squared_error").count() == 3
    with pytest.raises(SystemExit, match="no job named"):
        main(["job", "nothing", "--input", odd_dir, "--output", str(tmp_path)])
