import os

from cadence.__main__ import available, main
from cadence.plans import incidents

from .compare import rows_of, same_rows


def test_cli_runs_a_query_and_writes_it(spark, data_dir, scratch_dir, capsys):
    assert main(["--list"]) == 0
    listed = capsys.readouterr().out.split()
    assert "top_blocks" in listed and "run_key" not in listed and set(listed) == set(available())
    folder = os.path.join(data_dir, "sf0.001")
    out = os.path.join(scratch_dir, "top")
    assert main(["top_blocks", folder, out]) == 0
    written = spark.read.parquet(out)
    assert same_rows(rows_of(written.toPandas()), rows_of(incidents.top_blocks(spark, folder).toPandas())) is None
