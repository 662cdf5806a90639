import pytest

from skyledger.cli import main
from tests.building import make_snapshot_json, make_state_vector, write_files


@pytest.mark.usefixtures("spark")
def test_end_to_end_from_landing_files_to_report(tmp_path, capsys):
    state_vectors = [
        make_state_vector("C06A69", origin_country="Canada", on_ground=n == 0)
        for n in range(5)
    ]
    snapshots = {
        f"etats_{n}.json": make_snapshot_json(n, state_vector)
        for n, state_vector in enumerate(state_vectors)
    }
    landing_dir = write_files(tmp_path / "landing", snapshots)
    extract_path = (
        write_files(tmp_path / "registry", {"extract.txt": '"GOHS"\n"FAAA"\n'})
        + "/extract.txt"
    )
    cleaned_dir = str(tmp_path / "cleaned")
    warehouse_dir = str(tmp_path / "warehouse")

    def run_cli(*args: str) -> str:
        main(args)
        return capsys.readouterr().out.replace(" ", "")

    run_cli("clean", landing_dir, cleaned_dir)
    run_cli("load", cleaned_dir, warehouse_dir)
    assert "|2|1|1|" in run_cli("load-registry", extract_path, warehouse_dir)
    assert "|Canada|5|4|80.0|" in run_cli(
        "query", "utilization_by_country", warehouse_dir
    )
    assert "|ok|5|" in run_cli(
        "reconcile", landing_dir, warehouse_dir, str(tmp_path / "reconciled")
    )
    assert "|2025-11-01|5|0|0|1|5|4|1|80.0|" in run_cli(
        "expire", warehouse_dir, str(tmp_path / "expired"), "--keep", "1"
    )


def test_rejects_unknown_query_before_starting_spark(capsys):
    with pytest.raises(SystemExit):
        main(["query", "no_such_query", "anywhere"])
    assert "invalid choice" in capsys.readouterr().err
