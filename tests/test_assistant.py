"""Test extractive and model-based question answering over files, and the assistant's replies.

All questions and file contents are synthetic test data.
"""

import re
from dataclasses import replace
from datetime import datetime

import pytest
from rulescope.assistant.file_model import answer_with_model
from rulescope.enrichment.dry_run import quoting_model
from rulescope.plans.build import build_all
from rulescope.sources.document_store import TableStore
from rulescope.storage import tables
from tests.awkward import TOPIC_TERMS
from tests.support import (
    CallLog,
    make_df,
    collect_sorted_rows,
)

FULL_TEXT = "Head. § 1 Scope. This is for banks. § 2 Dates. The deadline is May 1, 2026.".encode()
EXTRA_DEADLINE_SECTION = " § 3 Reports. A report is required by 2027-01-31.".encode()


def make_table_store(spark, **contents: bytes) -> TableStore:
    rows = [
        (f"{document_number}.pdf", content, None)
        for document_number, content in contents.items()
    ]
    return TableStore(make_df(spark, tables.REGULATION_FILES, rows))


def make_questions_df(spark, *questions: tuple):
    rows = [
        (question_id, datetime(2025, 3, 1), *pair)
        for question_id, pair in enumerate(questions)
    ]
    return make_df(spark, tables.USER_QUESTIONS, rows)


def collect_ordered_answers(answers_df, *columns):
    return [
        row[1:]
        for row in sorted(collect_sorted_rows(answers_df, "question_id", *columns))
    ]


def test_model_receives_full_file_and_deduplicated_questions(spark, tmp_path):
    calls = CallLog(tmp_path / "calls")

    def fake_model(content, prompts):
        questions = [prompt.rpartition(": ")[2] for prompt in prompts]
        if "refuse" in questions:
            raise ValueError("refused")
        calls.add(questions)
        return [f"{question}/{len(content)}" for question in questions]

    valid_questions = [("a", f"q{n}") for n in range(60)]
    questions_df = make_questions_df(
        spark,
        ("a", "refuse"),
        ("b", "q"),
        ("a", None),
        ("a", "?"),
        *valid_questions,
        *valid_questions,
    )
    answers_df = answer_with_model(
        questions_df,
        make_table_store(spark, a=b"x" * 500_000),
        fake_model,
        prompts_per_call=5,
    )
    assert answers_df.count() == 124
    assert collect_ordered_answers(answers_df, "status", "answer") == [
        ("failed", None),
        ("missing_file", None),
        *[("no_question", None)] * 2,
        *[("answered", f"q{n}/500000") for n in range(60)] * 2,
    ]
    assert sum(map(len, calls.values())) == 60
    assert max(map(len, calls.values())) <= 15


def test_dry_run_model_cites_section_and_highlights_deadline(spark):
    questions_df = make_questions_df(spark, ("a", "When is the deadline?"))
    answers_df = answer_with_model(
        questions_df, make_table_store(spark, a=FULL_TEXT), quoting_model
    )
    assert answers_df.first().answer == "See § 2: The deadline is **May 1, 2026**."
