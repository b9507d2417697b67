"""Match job seekers to open postings that fit their preferences and qualifications.

Both sides are reduced to a ``term``, a ``region``, and experience and education levels. A posting
has one row per province and one for ``ANY_REGION``, so matching is an equi-join with two residual
predicates. Reports that do not list every match first reduce each side to its distinct
combinations, whose number does not grow with the popularity of a job.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobmart.functions.locations import extract_provinces
from jobmart.functions.text import (
    parse_integer,
    normalize_term,
    to_term_set,
    terms,
    trim,
)
from jobmart.functions.times import Snapshot, day_of_text
from jobmart.operators.ranking import rank_by_count, top_k
from jobmart.operators.shortlists import CLOSING_DAYS
from jobmart.operators.snapshots import get_open_postings
from jobmart.operators.tiling import TILE_KEY, JoinSide, tile_by_key
from jobmart.runtime import materialize, splittable

ANY_REGION = ""
MARKET_KEY = ["term", "region"]
REQUIREMENT_COLUMNS = ["min_years", "min_education"]
QUALIFICATION_COLUMNS = ["years", "education"]

# Sentinels so that a null level never blocks a match: postings default to the minimum, seekers to the maximum.
_LEAST, _MOST = -(2**63), 2**63 - 1
ELIGIBILITY_CONDITION = "years >= min_years AND education >= min_education"
_ROWS_PER_TILE = 1_000


def prepare_seekers(profiles: DataFrame) -> DataFrame:
    """Normalize profiles to the matching columns ``term``, ``region``, ``years`` and ``education``."""
    return profiles.select(
        "user_id",
        "skills",
        normalize_term("desired_job").alias("term"),
        F.coalesce(trim("region"), F.lit(ANY_REGION)).alias("region"),
        F.coalesce("years_experience", F.lit(_MOST)).alias("years"),
        F.coalesce("education_level", F.lit(_MOST)).alias("education"),
    )


def get_vacancies(
    lake: DataFrame, snapshot: Snapshot | None = None, *columns: str
) -> DataFrame:
    """Return one row per open posting and ``region``, with its requirements and any extra ``columns``.

    Reads from the lake because the mart has neither years of experience nor the education code.
    """
    postings = get_open_postings(
        lake,
        "job_name",
        "location_name",
        "experience_level_min",
        "required_education_level_code",
        "posting_date",
        "expiration_date",
        *columns,
        snapshot=snapshot,
    )
    education = parse_integer("required_education_level_code")
    regions = F.array_append(
        extract_provinces(F.coalesce("location_name", F.lit(""))), ANY_REGION
    )
    return postings.select(
        "id",
        "snapshot_date",
        "job_name",
        F.coalesce("experience_level_min", F.lit(_LEAST)).alias("min_years"),
        F.coalesce(education, F.lit(_LEAST)).alias("min_education"),
        day_of_text("posting_date").alias("posted"),
        day_of_text("expiration_date").alias("deadline"),
        "location_name",
        *columns,
    ).withColumn("region", F.explode(regions))


def _get_vacancies_by_term(lake: DataFrame) -> DataFrame:
    return get_vacancies(lake).withColumn("term", F.explode(terms("job_name")))


def _closes_soon() -> Column:
    return F.datediff("deadline", "snapshot_date").between(0, CLOSING_DAYS)


def profile_matches(lake: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return every matching pair of ``user_id`` and posting ``id``.

    A popular job yields far more matches than input rows, so its join key is split into tiles to limit skew.
    """
    vacancies = materialize(
        _get_vacancies_by_term(lake).select("id", *MARKET_KEY, *REQUIREMENT_COLUMNS)
    )
    seekers = prepare_seekers(profiles).select(
        "user_id", *MARKET_KEY, *QUALIFICATION_COLUMNS
    )
    seekers, vacancies = tile_by_key(
        JoinSide(seekers, "user_id", _ROWS_PER_TILE),
        JoinSide(vacancies, "id", _ROWS_PER_TILE),
        MARKET_KEY,
    )
    return (
        seekers.join(vacancies.hint("shuffle_hash"), MARKET_KEY + TILE_KEY)
        .where(ELIGIBILITY_CONDITION)
        .select("user_id", "id")
    )


def personal_feed(lake: DataFrame, profiles: DataFrame, k: int = 5) -> DataFrame:
    """Return each seeker's top ``k`` matches in each of the ``newest`` and ``closing_soon`` feeds."""
    feed_entries = (
        _get_vacancies_by_term(lake)
        .withColumn("closes_soon", _closes_soon())
        .selectExpr(
            "id",
            *MARKET_KEY,
            *REQUIREMENT_COLUMNS,
            """stack(2, 'newest', posted, -unix_date(posted),
                    'closing_soon', IF(closes_soon, deadline, NULL), unix_date(deadline)
           ) AS (feed, feed_date, priority)""",
        )
    )
    order_by = ["priority", "id"]
    # Postings with the same requirements have the same eligible seekers, so only the top k per group are needed.
    candidates = top_k(
        feed_entries.where("feed_date IS NOT NULL"),
        [*MARKET_KEY, *REQUIREMENT_COLUMNS, "feed"],
        order_by,
        k,
    )
    seekers = prepare_seekers(profiles)
    segments = seekers.select(*MARKET_KEY, *QUALIFICATION_COLUMNS).distinct()
    matches = segments.join(candidates, MARKET_KEY).where(ELIGIBILITY_CONDITION)
    feeds = top_k(matches, [*MARKET_KEY, *QUALIFICATION_COLUMNS, "feed"], order_by, k)
    return seekers.join(feeds, [*MARKET_KEY, *QUALIFICATION_COLUMNS]).select(
        "user_id", "feed", "rank", "id", "feed_date"
    )


def personal_dashboard(lake: DataFrame, profiles: DataFrame) -> DataFrame:
    """Count the postings for each seeker's desired job, and their eligible, new and closing-soon matches."""
    vacancy_counts = materialize(
        _get_vacancies_by_term(lake)
        .groupBy(*MARKET_KEY, *REQUIREMENT_COLUMNS)
        .agg(
            F.count("*").alias("eligible"),
            F.expr("count_if(posted = snapshot_date) AS new_today"),
            F.count_if(_closes_soon()).alias("closing_soon"),
        )
    )
    metric_columns = ("eligible", "new_today", "closing_soon")
    seekers = prepare_seekers(profiles)
    job_counts = (
        vacancy_counts.where(F.col("region") == ANY_REGION)
        .groupBy("term")
        .agg(F.sum("eligible").alias("wanted"))
    )
    segment_counts = (
        seekers.select(*MARKET_KEY, *QUALIFICATION_COLUMNS)
        .distinct()
        .join(vacancy_counts, MARKET_KEY)
        .where(ELIGIBILITY_CONDITION)
        .groupBy(*MARKET_KEY, *QUALIFICATION_COLUMNS)
        .agg(*(F.sum(name).alias(name) for name in metric_columns))
    )
    return (
        seekers.join(splittable(job_counts), "term", "left")
        .join(splittable(segment_counts), [*MARKET_KEY, *QUALIFICATION_COLUMNS], "left")
        .selectExpr(
            "user_id",
            *(f"coalesce({name}, 0) AS {name}" for name in ("wanted", *metric_columns)),
        )
    )


def skill_gaps(lake: DataFrame, profiles: DataFrame, k: int = 5) -> DataFrame:
    """Return the top ``k`` terms that co-occur with each seeker's desired job but are missing from their skills.

    The gaps of a seeker with n skills are among the job's top n + k terms, so the join covers only
    those positions rather than the job's whole vocabulary. Before any sorting, each job's terms are
    pruned by count to the ``depth`` that its seekers need.
    """
    seekers = profiles.select(
        "user_id",
        normalize_term("desired_job").alias("job"),
        to_term_set("skills").alias("known"),
    )
    depths = seekers.groupBy("job").agg(
        F.expr(f"1 + max(array_size(known)) + {k} AS depth")
    )
    cooccurrences = materialize(
        get_open_postings(lake, "job_name")
        .select(terms("job_name").alias("terms"))
        .select("terms", F.explode_outer("terms").alias("job"))
        .select("job", F.explode("terms").alias("term"))
        .groupBy("job", "term")
        .agg(F.count("*").alias("postings"))
        .join(splittable(depths), "job")
    )
    # The self-pair (term = job) holds the job's total posting count and is sorted first.
    tiebreak_window = Window.partitionBy("job", "postings").orderBy(
        F.expr("term = job").desc(), "term"
    )
    ranked_terms = (
        rank_by_count(cooccurrences, ["job"], "postings")
        .where("rank <= depth")
        .withColumn(
            "position", F.col("rank") - 1 + F.row_number().over(tiebreak_window)
        )
        .where("position <= depth")
        .withColumn("share", F.expr("postings / max(postings) OVER (PARTITION BY job)"))
    )
    gaps = (
        seekers.withColumn(
            "position", F.expr(f"explode(sequence(2, 1 + array_size(known) + {k}))")
        )
        .join(ranked_terms, ["job", "position"])
        .where("NOT array_contains(known, term)")
    )
    return top_k(gaps, ["user_id"], ["position"], k).select(
        "user_id", "rank", "term", "postings", "share"
    )


def skill_supply_demand(lake: DataFrame, profiles: DataFrame) -> DataFrame:
    """For each term, count the open postings that list it and the seekers with it as a skill or desired job."""
    mentions = (
        get_open_postings(lake, "job_name")
        .select(
            F.explode(terms("job_name")).alias("term"), F.lit("posting").alias("by")
        )
        .union(profiles.select(F.explode(terms("skills")), F.lit("holder")))
        .union(profiles.select(normalize_term("desired_job"), F.lit("seeker")))
    )
    return (
        mentions.groupBy("term")
        .agg(
            *(
                F.expr(f"count_if(`by` = '{source}') AS {source}s")
                for source in ("posting", "holder", "seeker")
            )
        )
        .where("postings + holders > 0")
        .withColumn("holders_per_posting", F.try_divide("holders", "postings"))
    )
