"""Small input tables in which nearly every row covers an edge case.

All data is synthetic, including the malformed API responses.
"""

import json
import random
from datetime import timedelta

from tests.support import api_posting, make_lake_row, march_utc

SKILLS = [
    "Python",
    "Spark",
    "SQL",
    "Java",
    "Kafka",
    "C++",
    "데이터엔지니어",
    "React",
    "Go",
    "Rust",
]
PADDING = ["", "", "", " ", "\t", "　", " "]
LOCATIONS = [
    "서울 &gt; 강남구",
    "서울 > 중구",
    "경기 > 성남시 > 분당구",
    "서울시 > 중구",
    "> 부산 >> 서울 >",
    "　서울\t> 중구",
    "서울전체",
    "&gt;",
    " ",
    "",
    "R&amp;D 단지",
]
TIMESTAMP_STRINGS = [
    *(f"2025-03-{day:02}T08:30:00+0900" for day in range(9, 22)),
    "2025-03-16T15:00:00Z",
    "2025-03-17T23:59:59-03:30",
    "2035-02-28T23:59:59+09:00",
    "2025-02-30T10:00:00Z",
    "2025-03-17T10:00:00",
    "2025-03-17",
    "soon",
    "",
    None,
]
NUMERIC_STRINGS = [
    "7",
    " 12 ",
    "+3",
    "-4",
    "1,204",
    "12.0",
    "",
    "99999999999",
    "9" * 30,
    None,
]
SALARIES = [
    "3,000~3,200만원",
    "2800만원 이상",
    "4,500만원 이상",
    "1억원 이상",
    "월 300만원",
    "30,00만원 이상",
    None,
]
SNAPSHOTS = [
    (3, 14),
    (10, 10),
    (10, 20),
    (11, 10),
    (11, 12),
    (13, 9),
    (16, 20),
    (17, 10),
    (17, 20),
]
RESPONSE_BODIES = [
    "",
    None,
    "null",
    "[]",
    "{}",
    '{"jobs": {}}',
    '{"jobs": []}',
    '{"jobs": "none"}',
    '{"jobs": {"count": 0}}',
    '{"jobs": {"total": 12.0, "job": {"id": 1}}}',
    '{"jobs": {"total": -5, "job": [null, 3, "x", {}]}}',
    '{"jobs": {"total": "5", "job": [{"id": "1"',
    '{"jobs": {"total": 1}} trailing',
    "{'jobs': {'total': 1}}",
    '{"code": 4, "message": "quota"}',
]


def _generate_delimited_list(
    rng: random.Random, entries: list[str], max_entries: int = 5
) -> str | None:
    if rng.random() < 0.08:
        return rng.choice([None, "", " ", ",", " , "])
    sampled_entries = rng.choices(entries, k=rng.randint(1, max_entries))
    return ",".join(
        rng.choice(PADDING)
        + rng.choice([entry, entry, entry.upper()])
        + rng.choice(PADDING)
        for entry in sampled_entries
    )


def _columns(rng: random.Random) -> dict:
    return {
        "title": rng.choice(
            ["Engineer 😀", "Engineer", "개발자", "C++ 개발자", "ｚ", "", None]
        ),
        "company_name": rng.choice(
            ["Acme", " Acme", "acme", "(주)가람", "", " ", None]
        ),
        "url": rng.choice(["https://jobs.example.com/1", None]),
        "keyword": _generate_delimited_list(rng, ["bonus", "재택근무", "lunch", ""], 3),
        "job_name": _generate_delimited_list(rng, SKILLS),
        "job_code": _generate_delimited_list(rng, ["1", "2", "3"]),
        "location_name": _generate_delimited_list(rng, LOCATIONS, 2),
        "location_code": _generate_delimited_list(rng, ["101", "102"], 2),
        "industry_name": rng.choice(["software", "games", None]),
        "job_type_name": rng.choice(["정규직", "정규직,계약직", None]),
        "posting_date": rng.choice(TIMESTAMP_STRINGS),
        "expiration_date": rng.choice(TIMESTAMP_STRINGS),
        "salary_name": rng.choice(SALARIES),
        "experience_level_code": rng.choice(["1", "2", None]),
        "experience_level_name": rng.choice(["신입", "경력", None]),
        "required_education_level_code": rng.choice(["0", "2", " 4 ", "x", None]),
        "required_education_level_name": rng.choice(["학사", "학사 ", None]),
    }


def _lake(rng: random.Random) -> list[dict]:
    rows = []
    for i in range(90):
        columns = _columns(rng) | {
            "opening_date": rng.choice(TIMESTAMP_STRINGS),
            "experience_level_min": rng.choice([None, -1, 0, 1, 3, 4]),
        }
        for day, hour in SNAPSHOTS:
            if rng.random() < 0.1:
                columns |= dict(rng.sample(sorted(_columns(rng).items()), 4))
            for _ in range(rng.choice([0, 1, 1, 1, 1, 2])):
                counters = {
                    name: rng.choice([None, 0, *range(day, day + 9)])
                    for name in ("read_cnt", "apply_cnt")
                }
                conflicting_values = _columns(rng) if rng.random() < 0.05 else {}
                rows.append(
                    make_lake_row(
                        str(i * 7),
                        day,
                        hour,
                        **(columns | counters | conflicting_values),
                    )
                )
    return rows + rows[:20]


def _generate_postings(rng: random.Random) -> list[dict | None]:
    def generate_posting() -> dict | None:
        numeric_fields = {
            name: rng.choice(NUMERIC_STRINGS)
            for name in ("read_cnt", "apply_cnt", "experience_level_min")
        }
        codes = {
            "job_mid_code": rng.choice(["2", "2", "22", "16, 2", "5", None]),
            "industry_code": rng.choice(["301", "301", "1001,301", " 302", None]),
            "opening_date": rng.choice(["1741649400", "-1", "soon", None]),
        }
        posting_id = rng.choice([None, *map(str, range(600, 660, 2))])
        return rng.choice(
            [
                None,
                *[api_posting(posting_id, **(_columns(rng) | numeric_fields | codes))]
                * 9,
            ]
        )

    return [generate_posting() for _ in range(rng.choice([0, 3, 8]))]


def _generate_api_pages(rng: random.Random) -> list[dict]:
    def generate_body(total) -> str:
        postings = _generate_postings(rng) + [
            {
                "id": 77,
                "extra": {"deep": {"deeper": [1], "flag": True}},
                "position": "x",
            }
        ]
        return json.dumps(
            {"jobs": {"total": total, "job": postings}}, ensure_ascii=rng.random() < 0.5
        )

    pages = []
    edge_case_responses = [(200, body) for body in RESPONSE_BODIES] + [
        (500, "<html>"),
        (None, None),
    ]
    for run_id in range(3 * len(edge_case_responses)):
        total = rng.choice([0, 110, "111", 221, "many"])
        responses_by_page = {
            page: (200, generate_body(total)) for page in range(rng.randint(1, 4))
        }
        if run_id % 3 < 2:
            responses_by_page[run_id % 3] = edge_case_responses[run_id // 3]
        elif run_id % 5 == 0:
            responses_by_page[1] = responses_by_page.pop(0)
        scheduled_at = rng.choice(
            [march_utc(19, 9), march_utc(19, 11), march_utc(19, 15), march_utc(20, 1)]
        )
        for page, (status, body) in responses_by_page.items():
            fetched_at = scheduled_at + timedelta(seconds=rng.choice([5, 59, 60, 200]))
            pages.append(
                {
                    "run_id": run_id,
                    "snapshot_ts": scheduled_at + timedelta(hours=page // 3),
                    "page": page,
                    "status": status,
                    "body": body,
                    "fetched_at": fetched_at,
                }
            )
    return pages + pages[::4]


def _generate_uploads(rng: random.Random) -> list[dict]:
    run_stamps = [
        "2025031801",
        "2025031801",
        "2025031816",
        "2025031601",
        "2025031824",
        "2025-03-18",
        None,
    ]
    uploads = [
        {
            "path": f"raw/search {i % 25}/문서.json",
            "run_stamp": rng.choice(run_stamps),
            "uploaded_at": march_utc(18, 1, i),
            "jobs": rng.choice(
                [
                    None,
                    {"job": None},
                    *[{"total": "3", "job": _generate_postings(rng)}] * 6,
                ]
            ),
        }
        for i in range(45)
    ]
    return uploads + uploads[::5]


def _generate_file_listing() -> list[dict]:
    modified_at_by_path = {
        make_lake_row("", day, hour)["file_path"]: march_utc(day, hour)
        for day, hour in SNAPSHOTS
    }
    modified_at_by_path |= {
        make_lake_row("", 11, 10)["file_path"]: march_utc(12),
        make_lake_row("", 17, 10)["file_path"]: march_utc(17, 20),
        make_lake_row("", 15, 10)["file_path"]: march_utc(15),
        "lake/2025/03/12/_SUCCESS": march_utc(12),
        "lake/2025/03/16/temp/part-0.parquet": march_utc(15),
        "lake/2025/03/16/copy.PARQUET": march_utc(18),
        "lake/2025/02/30/2025/03/01/a.parquet": march_utc(1),
        "lake/manual/export.parquet": march_utc(1),
    }
    return [
        {"path": path, "modified_at": modified_at}
        for path, modified_at in modified_at_by_path.items()
    ]


def _text(rng: random.Random) -> str | None:
    words = rng.choices(
        [*SKILLS, "and", "C#", "<b>3년</b>", "ＳＱＬ", "경험"], k=rng.randint(0, 12)
    )
    return rng.choice([None, *[" ".join(words)] * 7])


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate the records of every input table, keyed by table name."""
    rng = random.Random(seed)
    profiles = [
        {
            "user_id": user_id,
            "desired_job": rng.choice(
                [None, " ", "cobol", *(f" {skill}　" for skill in SKILLS)]
            ),
            "skills": _generate_delimited_list(rng, [*SKILLS, "cobol"], 7),
            "region": rng.choice(
                [None, " ", " 서울", "서울시", "경기", "부산", "전국"]
            ),
            "years_experience": rng.choice([None, -2, 0, 3, 10]),
            "education_level": rng.choice([None, 0, 2, 5]),
        }
        for user_id in range(60)
    ]
    vectors = {
        skill.lower(): [rng.gauss(0, 1) for _ in range(32)] for skill in SKILLS[:-1]
    } | {"go": [0.0] * 32}
    return {
        "lake_postings": _lake(rng),
        "lake_files": _generate_file_listing(),
        "api_pages": _generate_api_pages(rng),
        "raw_snapshots": _generate_uploads(rng),
        "user_profiles": profiles,
        "term_vectors": [
            {"term": term, "embedding": vector} for term, vector in vectors.items()
        ],
        "posting_details": [
            {
                "id": str(rng.randrange(100) * 7),
                "fetched_at": march_utc(10, 0, minute),
                "description": _text(rng),
            }
            for minute in range(60)
        ],
        "resumes": [
            {
                "resume_id": resume_id,
                "user_id": rng.choice([None, 1]),
                "submitted_at": march_utc(1),
                "resume_text": _text(rng),
            }
            for resume_id in range(25)
        ],
    }
