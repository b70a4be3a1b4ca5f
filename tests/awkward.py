"""Small input tables sampled from a few edge-case values, so that ties and collisions are common.

All data is synthetic, including the corrupt payloads and the malicious document numbers.
"""

import json
import math
import random
from datetime import date, datetime, timedelta

from rulescope.storage import tables
from rulescope.taxonomy import TOPICS
from tests.support import make_document, make_landing_row

TOPIC_TERMS = [
    ("emissions", "environment"),
    ("capital", "finance"),
    ("capital", "finance"),
    ("lending", "finance"),
    ("patient", "healthcare"),
    ("privacy", "healthcare"),
    ("privacy", "technology"),
    ("spectrum", "technology"),
    ("runway", "transportation"),
    ("wage", "labor"),
    ("meeting", "no such topic"),
]
QUESTION_TERMS = [
    ("financial", "topics", "finance"),
    ("health care", "topics", "healthcare"),
    ("proposed rules", "types", "Proposed Rule"),
    ("final rules", "types", "Rule"),
    ("8-k", "forms", "8-K"),
    ("10-q", "forms", "10-Q"),
    ("after", "intents", "after"),
    ("help me", "intents", "help"),
    *[(f"by {name}", "intents", name) for name in ("month", "agency", "topic", "type")],
    *[
        (word, "filler", "")
        for word in "how many which companies filings rules in air 7".split()
    ],
    (" ", "topics", "labor"),
    ("§", "no such slot", "x"),
]
NUMBERS = [f"{2023 + n % 2}-{40000 + n}" for n in range(90)]
NUMBERS += [
    "",
    "2023-40000 ",
    "C1-2024-40001",
    "2024-4'; --",
    "../2023-40000",
    "é-1",
    "📎-1",
]

_WORDS = [term for term, _ in TOPIC_TERMS] + [
    "the",
    "Zéphirane",
    "m³",
    "通知",
    "CAPITAL",
    "17.4",
]
_SAMPLE_PHRASES = [
    "New requirements for plan sponsors in the retail banking sector.",
    "Within the air sector, reports are REQUIRED\n BY March 5, 2025!",
    "A plan is required by 2024-02-30, and another is required by 2024-03-01.",
    "Filing is required by 2025-03-31.",
    "The deadline is february 29, 2024?!",
    "... . Odd\f\tspacing\xa0here",
]
# Month-end dates that get clamped when shifted by three months, and days around those boundaries.
_PUBLICATION_DATES = [
    "2024-05-31",
    "2024-05-30",
    "2024-05-29",
    "2023-11-30",
    "2024-02-29",
    "2024-08-31",
]
_FILING_DATES = [
    date.fromisoformat(day) + timedelta(days=offset)
    for day in [
        "2023-08-30",
        "2023-11-29",
        "2024-02-29",
        "2024-05-30",
        "2024-08-30",
        "2024-11-30",
    ]
    for offset in (-1, 0, 1, 2)
]
_INDUSTRY_GROUPS = [
    "Banking",
    "banking ",
    "Insurance",
    "Hospitality",
    "Software",
    "Chemicals",
    "Airlines",
]
_INDUSTRY_GROUPS += ["Retail Food", "Utilities", "", None]
_AGENCIES = [
    [{"name": "Ledger Bureau"}],
    [{"name": "Air Board"}, {"name": "Ledger Bureau"}, {"name": "Air Board"}],
    [{"raw_name": "NAMELESS"}, {"name": "air board"}],
    [None, {"name": 7}],
    [],
    {"name": "Not A List"},
    "unlisted",
    None,
]
_BAD_PAYLOADS = [
    None,
    "",
    "<html>",
    '{"results":[{"title":"Cut',
    "[]",
    "null",
    '{"results":{}}',
]
_BAD_PAYLOADS += ['{"results":[]}', '{"Results":[{}]}', '{"results":[null,3,"x",[]]}']


def generate_edge_case_tables(seed: int = 7) -> dict[tables.Table, list[tuple]]:
    """Generate rows for every input table."""
    rng = random.Random(seed)
    company_ids = [f"c{n}" for n in range(16)]
    timestamps = [datetime(2024, 6, 1) + timedelta(hours=30 * n) for n in range(4)]
    changes = [
        (
            n,
            rng.choice(timestamps),
            rng.choice([*company_ids[:8], "stranger"]),
            change_type,
            value,
        )
        for n in range(60)
        for change_type in [
            rng.choice(["add_industry", "drop_industry", "set_ticker", "rename"])
        ]
        for value in [
            rng.choice(
                ["NEW", "AA", None] if change_type == "set_ticker" else _INDUSTRY_GROUPS
            )
        ]
    ]
    return {
        tables.LANDING: _generate_landing_rows(rng, timestamps),
        tables.TOPIC_TERMS: TOPIC_TERMS,
        tables.COMPANY_INDEX: [
            (
                company_id,
                rng.choice(["Acme", "Acme - East", "Éclair", "zeta", None]),
                rng.choice(
                    ["AA", "AA", "", "aa", None, *[f"T{n}{k}" for k in "ABCDEFG"]]
                ),
                rng.choice(["NYSE", None]),
                rng.choice([f"{n % 6:010d}"] * 5 + [str(n % 6), None]),
            )
            for n, company_id in enumerate(company_ids)
        ],
        tables.COMPANY_CHARACTERISTICS: [
            (
                rng.choice([*company_ids, "stranger", None]),
                rng.choice(["sec_industry_group"] * 6 + ["SEC_industry_group", None]),
                rng.choice(_INDUSTRY_GROUPS),
            )
            for _ in range(130)
        ],
        tables.REPORT_INDEX: [
            (
                rng.choice(
                    ["", "1", "2", "3", "4", "0000000001", "00000000029", " 3", None]
                ),
                rng.choice(["Filer", "filer", None]),
                rng.choice(["8-K", "8-K", "10-K", "10-Q", "10-K/A", "8-k", None]),
                rng.choice([*_FILING_DATES, None]),
                rng.choice([2024, None]),
                rng.choice(["Q1", None]),
            )
            for _ in range(250)
        ],
        tables.COMPANY_CHANGES: changes + changes[:9],
        tables.REGULATION_FILES: _generate_files(rng),
        tables.USER_QUESTIONS: _generate_questions(rng, timestamps),
        tables.ABSTRACT_VECTORS: [
            (number, _generate_vector(rng)) for number in [*NUMBERS[3:], "unknown"]
        ],
        tables.TOPIC_LABELS: [
            (rng.choice(NUMBERS), rng.choice([*TOPICS, "Finance", None]))
            for _ in range(90)
        ],
        tables.SEARCH_REQUESTS: [_request(rng, n) for n in range(30)],
        tables.QUESTION_TERMS: QUESTION_TERMS,
        tables.ANALYST_QUESTIONS: _generate_analyst_questions(rng, timestamps),
        tables.QUESTION_VECTORS: [(n, _generate_vector(rng)) for n in range(100, 600)],
    }


def _generate_text(rng: random.Random) -> str:
    return " ".join(
        rng.choices(_WORDS, k=rng.randint(0, 5)) + rng.sample(_SAMPLE_PHRASES, 2)
    )


def _generate_landing_rows(
    rng: random.Random, timestamps: list[datetime]
) -> list[tuple]:
    abstracts = [_generate_text(rng) for _ in range(40)] + [
        None,
        None,
        None,
        "",
        " ",
        "?!",
    ]

    def generate_document() -> dict:
        return make_document(
            rng.choice([*NUMBERS, None, None]),
            title=rng.choice(
                ["Shared title", "shared title", "Tab\there", "", None, 4471]
            ),
            abstract=rng.choice(abstracts),
            type=rng.choice(
                ["Rule", "Rule", "Proposed Rule", "Notice", "RULE", "All", "", None]
            ),
            publication_date=rng.choice(
                _PUBLICATION_DATES * 3 + ["2024-02-30", "2024-5-1", "2024", None]
            ),
            agencies=rng.choice(_AGENCIES),
            pdf_url=rng.choice(["https://files.example/a.pdf", "", None]),
        )

    urls = [f"u{n}" for n in range(50)]
    rows = [
        make_landing_row(
            *[generate_document() for _ in range(rng.randint(1, 9))],
            at=rng.choice(timestamps),
            url=rng.choice([*urls, None]),
            link=rng.choice([*urls, None, None, None, 5]),
        )
        for _ in range(70)
    ]
    edge_case_payloads = _BAD_PAYLOADS + [
        json.dumps(generate_document(), indent=2) for _ in range(3)
    ]
    return (
        rows
        + rows[:4]
        + [
            (text, rng.choice(timestamps), rng.choice(urls))
            for text in edge_case_payloads
        ]
    )


def _generate_files(rng: random.Random) -> list[tuple]:
    def generate_sections() -> bytes:
        return "\n".join(
            [
                _generate_text(rng),
                *[f"§ {n} Part.\n{_generate_text(rng)}" for n in (1, 12)],
            ]
        ).encode()

    contents = [b"", b"\xff\xfe not text", b" \n ", b"..."] + [
        generate_sections() for _ in range(6)
    ]
    content_by_name = {
        f"{number}.pdf": content
        for number, content in zip(NUMBERS, contents, strict=False)
    }
    content_by_name |= {
        f"{NUMBERS[10]}{suffix}": generate_sections()
        for suffix in (".PDF", ".pdf.tmp", " (1).pdf")
    }
    return [
        (name, content, datetime(2024, 1, 1))
        for name, content in content_by_name.items()
    ]


def _generate_questions(rng: random.Random, timestamps: list[datetime]) -> list[tuple]:
    prefixes = [
        "How\n many",
        "Which companies",
        "Any 8-K",
        "County 18-K",
        "WHO IS AFFECTED",
    ]
    prefixes += ["", ""]

    def generate_question() -> str | None:
        long_question = f"{rng.choice(prefixes)} {_generate_text(rng)}"
        document_question = (
            f"{rng.choice(prefixes)} {rng.choice(_WORDS)} in #{rng.choice(NUMBERS[:9])}"
        )
        return rng.choice([None, "", "???", *[long_question, document_question] * 6])

    questions = [
        (
            n,
            rng.choice(timestamps),
            rng.choice([*NUMBERS[:12], *NUMBERS[-7:], "1999-00000", *[None] * 12]),
            generate_question(),
        )
        for n in range(160)
    ]
    return questions + questions[:10]


def _generate_analyst_questions(
    rng: random.Random, timestamps: list[datetime]
) -> list[tuple]:
    phrases = [term for term, _, _ in QUESTION_TERMS] + [
        "AIR\n board",
        "Ledger Bureau",
    ] * 2
    phrases += [
        "ticker aa",
        "ticker T1A.b",
        "ticker AA.",
        "in 2024",
        "since 2024",
        "after 2023",
    ]
    phrases += ["before 2024", "last year", "in 2023-40002", "in 20245", "before 0000"]
    phrases += ["after 9999"]
    phrases += [
        "capital",
        "privacy",
        "sector wage",
        "éfinancialé",
        "air boards",
        "after",
        "8-k",
    ]

    def generate_question() -> str:
        prefix = rng.choice(
            ["How many", "Which companies", "Filings", "Filings", "", ""]
        )
        return " ".join([prefix, *rng.choices(phrases, k=rng.randint(0, 3))])

    questions = [
        (n, rng.choice(timestamps), None, generate_question()) for n in range(150, 650)
    ]
    return questions + questions[-10:]


def _generate_vector(rng: random.Random) -> list[float] | None:
    invalid_vectors = [
        None,
        [0.0] * 32,
        [1.0] * 31,
        [math.nan] * 32,
        [math.inf] * 32,
        [None] + [1.0] * 31,
    ]
    shared_vectors = [[1.0] * 32, [2.0] * 32]
    return rng.choice(
        invalid_vectors
        + shared_vectors * 4
        + [[rng.gauss(0, 1) for _ in range(32)]] * 24
    )


def _request(rng: random.Random, request_id: int) -> tuple:
    def sample_optional_filter(*values):
        return rng.choice(values) if rng.random() < 0.2 else None

    query_text = " ".join(rng.choices(_WORDS, k=rng.randint(1, 3)))
    return (
        request_id,
        rng.choice([query_text] * 9 + [None, "?!", "zzz"]),
        _generate_vector(rng),
        sample_optional_filter("Ledger Bureau", "air board"),
        sample_optional_filter("Rule", ""),
        sample_optional_filter("finance", "other"),
        sample_optional_filter(date(2024, 5, 30)),
        sample_optional_filter(date(2024, 5, 30)),
    )
