from tickerlake import __main__ as cli


def test_cli_runs_a_window_upsert(spark, tables_dir, scratch, capsys):
    out = f"{scratch}/out"
    cli.main(["silver_market_upsert", tables_dir, "--start", "2026-04-06", "--end", "2026-04-07",
              "--lake", f"{scratch}/lake", "--output", out])
    assert "wrote" in capsys.readouterr().out
    assert spark.read.parquet(out).count() > 0


def test_cli_rejects_unknown_jobs():
    import pytest

    with pytest.raises(SystemExit):
        cli.parse(["no_such_job", "/x"])
