"""Tests for the CLI commands, chained as a scheduler would run them."""

import pytest

from jobmart import cli
from jobmart.sources.files import read_published
from tests.support import make_api_page, api_posting, rows, write_tables


@pytest.fixture
def run(spark, monkeypatch, capsys):
    monkeypatch.setattr(cli, "build_session", lambda: spark)

    def run_command(command_line: str, *extra_args: str) -> str:
        cli.main([*command_line.split(), *extra_args])
        return capsys.readouterr().out.strip()

    return run_command


@pytest.fixture
def data(tmp_path):
    return write_tables(
        tmp_path / "data",
        api_pages=[
            make_api_page(1, 0, [api_posting("first", keyword="a,b", read_cnt="3")])
        ],
        user_profiles=[{"user_id": 1, "skills": "java"}],
        term_vectors=[{"term": "java", "embedding": [1.0, 0.0]}],
    )


def test_each_job_prints_output_path_for_downstream_job(spark, run, data, tmp_path):
    lake, mart, out = (tmp_path / name for name in ("lake", "mart", "out"))
    raw_path = run(
        f"collect --pages {data}/api_pages.parquet --run-time 2025-03-19T10:00+09:00 --raw {tmp_path}/raw"
    )
    snapshot_path = run(
        f"lake --raw-path {raw_path} --lines --run-stamp 2025031901 --lake {lake}"
    )
    partition_path = run(
        f"mart --lake-folder {snapshot_path.rpartition('/')[0]} --mart {mart}"
    )
    assert rows(spark.read.parquet(partition_path), "id", "keyword") == [
        ("first", "a"),
        ("first", "b"),
    ]

    assert "|       2|" in run(
        f"sql --lake {lake} --mart {mart}", "SELECT count(*) FROM mart"
    )
    assert "built" in run(
        f"backfill --lake {lake} --mart {mart} --first-day 2025-03-19"
    )
    panels_path = run(f"dashboard --lake {lake} --to {out}/panels --day 2025-03-19")
    assert ("most_viewed", 3) in rows(
        read_published(spark, panels_path), "panel", "amount"
    )
    input_args = f"--profiles {data}/user_profiles.parquet --term-vectors {data}/term_vectors.parquet"
    recommendations_path = run(
        f"recommend --lake {lake} {input_args} --to {out}/lists --run-stamp 2025031901"
    )
    assert rows(read_published(spark, recommendations_path)) == [(1, 1, "first", 1.0)]


def test_follow_output_supports_compaction_profile_repair_search_and_recommendations(
    spark, run, data, tmp_path
):
    lake_arg = f"--lake {tmp_path}/lake"
    out = tmp_path / "out"
    mart_path = run(f"follow --pages {data}/api_pages.parquet --root {tmp_path}")
    assert rows(spark.read.parquet(mart_path), "id", "keyword") == [
        ("first", "a"),
        ("first", "b"),
    ]
    assert "2025-03-19" in run(f"compact {lake_arg} --first-day 2025-03-19")

    profiles_path = run(
        f"repair {lake_arg} --profiles {data}/user_profiles.parquet --to {out}"
    )
    term_vectors_path = run(
        f"train {lake_arg} --to {out}/learned --min-postings 1 --passes 1"
    )
    vector_args = f"--term-vectors {term_vectors_path} --vector-store {out}/vectors"
    run(
        f"recommend {lake_arg} --profiles {profiles_path} {vector_args} --to {out}/lists --changes {out}/changes"
    )
    assert rows(read_published(spark, f"{out}/changes"), "user_id", "id", "change") == [
        (1, "first", "entered")
    ]
    assert "first" in run(f"search {vector_args}", "JAVA, Go")
    approx_path = run(
        f"recommend {lake_arg} --profiles {profiles_path} {vector_args} --to {out}/nearly --recall 0.9"
    )
    assert rows(read_published(spark, approx_path), "user_id", "id") == [(1, "first")]


def test_live_run_uses_access_key_from_environment(spark, run, tmp_path, monkeypatch):
    body = make_api_page(1, 0, [api_posting("fetched")], total=0)["body"]
    # Dummy access key for testing.
    monkeypatch.setenv(cli.ACCESS_KEY_VARIABLE, "not-a-real-key")
    monkeypatch.setattr(
        cli,
        "HttpSender",
        lambda url, key: lambda _: (200 if key == "not-a-real-key" else 401, body),
    )
    for _ in range(2):
        path = run(
            f"run --api-url https://api.example.com --delay 0 --run-time 2025-03-19T01:00Z --root {tmp_path}"
        )
        assert rows(spark.read.parquet(path), "id") == [("fetched",)]


@pytest.mark.parametrize(
    ("line", "error"),
    [
        ("dashboard --lake {root}/typo --to {root}/out", FileNotFoundError),
        (
            "backfill --lake {root}/typo --mart {root}/out --first-day 2025-03-19",
            FileNotFoundError,
        ),
        ("recommend --lake {root}/typo {inputs} --to {root}/out", FileNotFoundError),
        (
            "recommend --lake {root} {inputs} --to {root}/out --run-stamp 2025031901",
            LookupError,
        ),
        ("sql --lake {root} --mart {root}/typo VALUES(1)", FileNotFoundError),
    ],
)
def test_missing_input_raises_without_publishing(run, data, tmp_path, line, error):
    input_args = f"--profiles {data}/user_profiles.parquet --term-vectors {data}/term_vectors.parquet"
    with pytest.raises(error):
        run(line.format(root=tmp_path, inputs=input_args))
    assert not (tmp_path / "out").exists()
