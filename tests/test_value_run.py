"""The value chain from tables to submission, and its second run."""

from tallyframe.plans import value_jobs


def test_second_run_reuses_every_stage(spark, data_root):
    folder = f"{data_root}/sf0.001"
    first, second = (value_jobs.value_full_run(spark, folder).collect() for _ in range(2))
    assert [r["reused"] for r in second] == [True] * 5
    assert [r["rows_written"] for r in first] == [r["rows_written"] for r in second]
    both, test = first[0]["rows_written"], first[-1]["rows_written"]
    assert [r["rows_written"] for r in first] == [both, both, len(value_jobs.DEFAULT_GRID), test, test]
    path = value_jobs.leak_stage(spark, folder, value_jobs.best_spec(spark, value_jobs.grid_stage(spark, folder).path)).path
    assert spark.read.csv(f"{path}/submission_csv", header=True).count() == test
