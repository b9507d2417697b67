"""Tests for the physical plan properties that the jobs rely on at scale."""

import pytest
from pyspark.sql import functions as F

from jobmart import runtime
from jobmart.functions.times import Snapshot
from jobmart.operators.flatten import build_lake
from jobmart.operators.mart import build_mart
from jobmart.operators.matching import profile_matches, skill_gaps
from jobmart.operators.pages import plan_remaining_pages
from jobmart.operators.snapshots import get_open_postings
from jobmart.operators.tiling import TILE_KEY, JoinSide, tile_by_key
from jobmart.plans.registry import get_all_queries
from jobmart.sources.lake import Lake
from jobmart.sources.raw import export_documents
from jobmart.sources.tables import read_lake, read_table
from tests.support import api_posting, data_dir, make_lake_row, march_date, rows, table

DATA_DIR = data_dir("sf0.001")


def get_query_plan(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def test_lake_and_mart_plans_have_no_shuffle_or_python_udf(spark, capsys):
    for df in (
        build_lake(read_table(spark, DATA_DIR, "raw_snapshots")),
        build_mart(read_lake(spark, DATA_DIR)),
    ):
        plan = get_query_plan(df, capsys)
        assert "Exchange" not in plan and "Python" not in plan


def test_snapshot_read_prunes_partitions_and_columns(spark, tmp_path, capsys):
    lake = Lake(spark, str(tmp_path))
    snapshots = [Snapshot(march_date(11), 10), Snapshot(march_date(12), 10)]
    postings_df = table(
        spark, "lake_postings", [make_lake_row("a", 11), make_lake_row("b", 12)]
    )
    lake.publish(postings_df.withColumnRenamed("file_path", "source"), snapshots)
    plan = get_query_plan(get_open_postings(lake.read(), "title"), capsys)
    (partition_filters,) = (
        line for line in plan.splitlines() if line.startswith("PartitionFilters")
    )
    assert (
        "2025-03-12" in partition_filters
        and "ReadSchema: struct<id:string,title:string>" in plan
    )


@pytest.mark.parametrize(
    "name", ["most_viewed", "top_viewed_by_job", "trending_postings"]
)
def test_top_k_applies_partial_limit_before_shuffle(spark, capsys, name):
    plan = get_query_plan(get_all_queries()[name](spark, DATA_DIR), capsys)
    assert any(line.endswith("10, Partial") for line in plan.splitlines())


@pytest.mark.parametrize("name", ["most_viewed", "closing_soon"])
def test_daily_top_k_ranks_without_text_columns(spark, capsys, name):
    get_all_queries()[name](spark, DATA_DIR).explain()
    plan = capsys.readouterr().out
    ranking_plan = plan[plan.index("WindowGroupLimit") :]
    assert (
        "HashAggregate" in ranking_plan
        and "SortAggregate" not in ranking_plan
        and "title" not in ranking_plan
    )


@pytest.mark.parametrize("name", ["postings_by_education", "benefits_by_job"])
def test_counts_and_shares_use_single_scan(spark, capsys, name):
    assert (
        get_query_plan(get_all_queries()[name](spark, DATA_DIR), capsys).count(
            "ReadSchema"
        )
        == 1
    )


def test_pages_of_large_search_are_distributed_across_partitions(spark):
    pages_df = plan_remaining_pages(spark.sql("SELECT 110L * 400000 AS total"))
    sizes = [
        size for _, size in pages_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(sizes) == 400_000 and max(sizes) < sum(sizes) / 4


def test_export_starts_new_file_at_size_limit(spark, tmp_path):
    def count_exported_files(num_postings: int) -> int:
        jobs = {
            "total": str(num_postings),
            "job": [api_posting(str(i)) for i in range(num_postings)],
        }
        uploads_df = table(
            spark,
            "raw_snapshots",
            [{"path": f"search-{n}", "jobs": jobs} for n in range(20)],
        )
        documents_df = uploads_df.selectExpr(
            "path AS source",
            "jobs",
            "DATE '2025-03-11' AS snapshot_date",
            "10 AS snapshot_hour",
        )
        exported_df = export_documents(
            documents_df,
            [Snapshot(march_date(11), 10)],
            str(tmp_path / str(num_postings)),
            50,
        )
        assert (
            rows(exported_df.select(F.array_size("jobs.job"))) == [(num_postings,)] * 20
        )
        return len(exported_df.inputFiles())

    assert count_exported_files(1) == 1 and count_exported_files(50) == 20


def test_skill_gaps_handles_seeker_with_many_skills(spark):
    skills = [f"skill{i:04}" for i in range(1_203)]
    postings = [
        make_lake_row("a", job_name=",".join(["java", *skills])),
        make_lake_row("b", job_name="java,skill1202"),
    ]
    profiles = [
        {"user_id": 1, "desired_job": "java", "skills": ",".join(skills[:1_200])},
        {"user_id": 2, "desired_job": "java"},
    ]
    gaps_df = skill_gaps(
        table(spark, "lake_postings", postings),
        table(spark, "user_profiles", profiles),
        k=2,
    )
    assert rows(gaps_df) == [
        (1, 1, "skill1202", 2, 1.0),
        (1, 2, "skill1200", 1, 0.5),
        (2, 1, "skill1202", 2, 1.0),
        (2, 2, "skill0000", 1, 0.5),
    ]


def test_input_repartition_is_opt_in_and_balanced_despite_key_skew(spark):
    skewed_df = read_lake(spark, DATA_DIR).withColumn("id", F.lit("hot"))
    assert runtime.maybe_repartition(skewed_df) is skewed_df
    with runtime.session_defaults(spark, {runtime.REPARTITION_INPUT_CONF: "true"}):
        sizes = [
            size
            for _, size in runtime.maybe_repartition(skewed_df)
            .groupBy(F.spark_partition_id())
            .count()
            .collect()
        ]
    assert (
        len(sizes) == runtime.get_shuffle_partitions(spark)
        and max(sizes) - min(sizes) <= 1
    )


def test_matches_for_skewed_job_are_distributed_across_partitions(spark):
    lake_df = table(
        spark, "lake_postings", [make_lake_row(str(i)) for i in range(6_000)]
    )
    profiles_df = table(
        spark,
        "user_profiles",
        [{"user_id": user_id, "desired_job": "java"} for user_id in range(6_000)],
    )
    sizes = [
        size
        for _, size in profile_matches(lake_df, profiles_df)
        .groupBy(F.spark_partition_id())
        .count()
        .collect()
    ]
    assert sum(sizes) == 6_000**2 and max(sizes) < sum(sizes) / 4


def test_tiled_join_on_skewed_key_bounds_tile_size_and_matches_plain_join(spark):
    def make_join_side(id_col: str, num_rows: int) -> JoinSide:
        join_key = F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id") % 50)
        return JoinSide(
            spark.range(num_rows).select(
                F.col("id").alias(id_col), join_key.alias("key")
            ),
            id_col,
            100,
        )

    sides = make_join_side("a", 3_000), make_join_side("b", 1_500)
    left_df, right_df = tile_by_key(*sides, ["key"])

    for tiled_df in (left_df, right_df):
        assert (
            tiled_df.groupBy("key", *TILE_KEY).count().agg(F.max("count")).first()[0]
            < 150
        )
    checksum_exprs = ("count(*)", "bit_xor(xxhash64(a, b))")
    expected_df = sides[0].rows.join(sides[1].rows, "key")
    assert rows(
        left_df.join(right_df, ["key", *TILE_KEY]).selectExpr(*checksum_exprs)
    ) == rows(expected_df.selectExpr(*checksum_exprs))


@pytest.mark.parametrize(
    ("prepare", "is_split"), [(runtime.splittable, True), (lambda df: df, False)]
)
def test_aqe_skew_join_with_aggregate_requires_splittable(
    spark, capsys, prepare, is_split
):
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    skewed_df = spark.range(0, 20_000, numPartitions=4).withColumn(
        "key", F.expr("IF(id % 10 > 0, 0, id)")
    )
    with runtime.session_defaults(spark, skew_join_conf):
        joined_df = skewed_df.join(prepare(skewed_df.groupBy("key").count()), "key")
        assert len(joined_df.collect()) == 20_000
        assert ("skew=true" in get_query_plan(joined_df, capsys)) == is_split
