from tidewater.__main__ import find_job, main


def test_show_runs_a_job_by_name(spark, odd, capsys):
    main(["show", "recount_state", odd, "--rows", "2"])
    out = capsys.readouterr().out
    assert "customer_count" in out
    assert find_job("demographics_changelog").__name__ == "demographics_changelog"
