from dataclasses import replace
from pathlib import Path

import pandas as pd
import pytest

from shelfcast.cli import main
from shelfcast.learning.settings import QUICK_SETTINGS
from shelfcast.sources.table import Table
from tests.support import collect_sorted_rows

pytestmark = pytest.mark.usefixtures("spark")


def test_ingests_price_files_from_folder(tmp_path, capsys):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.csv").write_text(
        "store_id,item_id,wm_yr_wk,sell_price\nS,A,1,2.5\n\nS,A,2,3\n"
    )
    main(["ingest-prices", f"{tmp_path}/in", f"{tmp_path}/out"])
    assert capsys.readouterr().out == "2 rows loaded, 1 lines quarantined\n"


def test_applies_training_options_and_exports_plain_csv(spark, chain, tmp_path, capsys):
    main(["recursive", chain.folder, str(tmp_path), "--quick", "--rounds", "1"])
    export_folder = Path(capsys.readouterr().out.removeprefix("exported to ").strip())
    run_folder = export_folder.parent
    assert (
        run_folder.name
        == replace(QUICK_SETTINGS, rounds=1).fingerprint
        != QUICK_SETTINGS.fingerprint
    )
    assert set(
        collect_sorted_rows(Table(spark, f"{run_folder}/models").read(), "tree_no")
    ) == {(1,)}
    export_pdf = pd.concat(pd.read_csv(path) for path in export_folder.glob("*.csv"))
    template_pdf = pd.read_parquet(f"{chain.folder}/forecast_template.parquet")
    assert list(export_pdf.columns) == list(template_pdf.columns)
    assert sorted(export_pdf["id"]) == sorted(template_pdf["id"])
