"""The command-line job registry."""

from orderlens.__main__ import jobs


def test_registry_finds_jobs():
    found = jobs()
    for name in ("promo_points", "delivery_speed", "column_audit", "customer_reorder_interval", "loyalty_report_run"):
        assert name in found
    assert all(callable(f) for f in found.values())


def test_cli_runs_a_job(spark, data_root, capsys):
    from orderlens.__main__ import main

    main(["weekly_signups", f"{data_root}/sf0.001", "--show", "2"])
    assert "registration_week" in capsys.readouterr().out
