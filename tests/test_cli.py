"""The command line lists and runs queries."""

from ledgerlens.__main__ import job_names, main


def test_list_and_query(spark, root, capsys):
    main(["list"])
    names = capsys.readouterr().out.split()
    assert names == job_names() and "daily_sales" in names and len(names) == 107
    main(["query", "kpi_sales_core", f"{root}/sf0.001", "--rows", "1"])
    assert "gross" in capsys.readouterr().out
