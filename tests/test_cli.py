import json
import os

from salescope.__main__ import main
from tests.conftest import data_root


def test_load_repair_resync_and_publish_from_the_command_line(spark, scratch, capsys):
    data = os.path.join(data_root(), "sf0.001")
    paths = {n: os.path.join(scratch, n) for n in ("dev", "prod", "out")}

    def run(command, *options):
        known = {**paths, "source": f"{data}/sale.parquet", "data": data}
        assert main([command, *[x for o in options for x in (f"--{o}", known[o])]]) == 0
        return [json.loads(line) for line in capsys.readouterr().out.splitlines() if line.startswith("{")]

    rows = run("backfill", "source", "dev", "prod")
    assert rows[0]["Staged_Year"] == 2024 and rows[-1]["Status"] == "GATE_FAILED"
    assert run("stopped", "dev", "prod") == [{paths["dev"]: [], paths["prod"]: []}]
    assert run("repair", "prod") == [{"moved": 0}]
    assert {r["Status"] for r in run("resync", "source", "prod")} == {"CURRENT"}
    assert len(run("refresh", "data", "out")) == 16
