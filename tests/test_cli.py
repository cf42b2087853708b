"""End-to-end CLI tests, from a client's CSV export to published tables."""

from campaignmart.cli import main
from campaignmart.sources.warehouse import Warehouse
from campaignmart.streaming.gift_table import get_donor_totals_table
from tests.support import rows, make_client_config, write_tables

# Synthetic gift export.
EXPORT_CSV = '''GiftID,DonorID,GiftDate,GiftAmount,Gift Note,_update_ts,Designation
1,10.0,01/31/2024,25,"two
""lines""",2024-02-01 02:00:00,Wells
2,10,2024-02-10,15,,2024-02-11 02:00:00,Schools
'''
TABLE_SCHEMAS_JSON = '{"gift": {"fund": "StringType"}, "donor": {"join_fund": "StringType"}, "join_columns": ["fund"]}'


def test_import_load_stream_and_job_commands_end_to_end(
    spark, tmp_path, capsys, monkeypatch
):
    monkeypatch.setattr("campaignmart.cli.build_session", lambda: spark)
    raw_dir = write_tables(
        tmp_path / "raw", client_config=[make_client_config("acorn")]
    )
    warehouse_dir = str(tmp_path / "warehouse")
    (tmp_path / "gifts.csv").write_text(EXPORT_CSV)
    (tmp_path / "columns.json").write_text(TABLE_SCHEMAS_JSON)

    import_args = [
        "gift_bronze",
        "acorn",
        str(tmp_path / "gifts.csv"),
        raw_dir,
        warehouse_dir,
    ]
    assert (
        main(
            [
                "import",
                *import_args,
                "--first-line",
                "1",
                "--rename",
                "designation",
                "fund",
            ]
        )
        == 0
    )
    assert (
        main(
            [
                "load",
                raw_dir,
                warehouse_dir,
                "--declarations",
                str(tmp_path / "columns.json"),
            ]
        )
        == 0
    )
    assert capsys.readouterr().out == "acorn: published\n"
    assert main(["stream", raw_dir, warehouse_dir]) == 0
    assert main(["job", "top_donors", raw_dir, "--output", str(tmp_path / "top")]) == 0

    warehouse = Warehouse(spark, warehouse_dir)
    assert rows(warehouse.transactions.read(), "gift_note") == [
        (None,),
        ('two\n"lines"',),
    ]
    assert rows(warehouse.published_gift.read(), "gift_id", "fund") == [
        ("1", "Wells"),
        ("2", "Schools"),
    ]
    assert rows(warehouse.published_donor.read(), "join_fund") == [("Wells",)]
    top_donors_df = spark.read.parquet(str(tmp_path / "top"))
    for donors_df in (
        warehouse.published_donor.read(),
        get_donor_totals_table(warehouse).read(),
        top_donors_df,
    ):
        assert rows(donors_df, "client", "donor_id", "gift_total") == [
            ("acorn", "10", 40)
        ]


def test_jobs_command_lists_job_descriptions(capsys):
    assert main(["jobs"]) == 0
    assert "largest donors of every fiscal year" in capsys.readouterr().out
