import os
import tempfile

from tourlens import __main__ as cli
from tourlens import jobs


def test_every_job_is_listed():
    names = set(cli.available())
    assert {"preference_summary", "clean_orders", "booking_model_train"} <= names
    assert all(callable(getattr(jobs, n)) for n in names)


def test_runs_a_job_into_a_folder(spark, sf001):
    out = os.path.join(tempfile.mkdtemp(prefix="tourlens-cli-"), "grades")
    cli.main(["level_grade_decode", sf001, out])
    rows = spark.read.parquet(out).collect()
    assert {r.productlevel for r in rows} >= {"0", "1", "2", "4", "8", "16", "32", "64"}


def test_stream_needs_its_folders(capsys):
    import pytest

    with pytest.raises(SystemExit):
        cli.main(["--stream", "enrich", "/landing", "/out", "/checkpoint"])
    assert "--tables" in capsys.readouterr().err
