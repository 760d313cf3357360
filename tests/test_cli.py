"""The command line lists the jobs and writes a report as Parquet."""

from __future__ import annotations

from eventhouse.__main__ import main


def test_list_names_jobs(capsys):
    assert main(["list"]) == 0
    names = capsys.readouterr().out.split()
    assert {"build_warehouse", "daily_revenue", "similar_products", "period_reconciliation"} <= set(names)


def test_report_writes_parquet(spark, sf_small, scratch):
    out = f"{scratch}/daily_revenue"
    assert main(["report", "daily_revenue", "--landing", sf_small, "--out", out]) == 0
    df = spark.read.parquet(out)
    assert df.columns == ["day", "purchases", "revenue", "buyers"] and df.count() > 0


def test_load_appends_a_folder_of_csv_files_each_time(spark, scratch, capsys):
    # Made-up event files: one good, one with a broken record, one with a header only.
    line = '2022-10-01 09:00:00 UTC,view,1,2.50,10,"s,\n1"\n'
    for name, lines in {"data_x.csv": [line, line], "data_x.2.csv": [line, "oops,view\n"], "Data_Y.csv": []}.items():
        with open(f"{scratch}/{name}", "w") as f:
            f.write("a,b,c,d,e,f\n" + "".join(lines))
    for times in (1, 2):
        assert main(["load", "--events", scratch, "--namespace", "cli_load", "--multi-line"]) == 0
        assert spark.table("cli_load.data_x").count() == 2 * times and spark.table("cli_load.data_y").count() == 0
    assert "data_x.2.csv\tdata_x\trejected\t0\t3" in capsys.readouterr().out
