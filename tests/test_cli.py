"""The command line, from an empty deployment to answers."""

import json

import pytest

from rulescope.cli import main
from rulescope.sources.fetching import Response
from rulescope.sources.inputs import Inputs
from rulescope.storage import tables
from tests.support import (
    make_document,
    make_landing_row,
    collect_sorted_rows,
    write_inputs,
)

MODEL = "rulescope.enrichment.dry_run:extractive_model"


def publisher(url):
    """A publisher made up for the tests, with one document."""
    listing = json.dumps({"total_pages": 1, "results": [make_document("2024-10001")]})
    yield Response(200, b"Full text." if url.endswith(".pdf") else listing.encode())


def test_a_new_deployment(spark, tmp_path, capsys):
    inputs = ["--inputs", str(tmp_path / "in")]
    warehouse = ["--warehouse", str(tmp_path / "out")]
    fetcher = ["--fetcher", f"{__name__}:publisher"]
    responses = tmp_path / "responses"
    responses.mkdir()
    (responses / "one.json").write_text(
        json.dumps({"results": [make_document("2024-10002")]})
    )

    main(["seed", *inputs])
    main(["land", str(responses), *inputs])
    main(["fetch", "https://api.example/documents.json", *inputs, *fetcher])
    main(["build", *inputs, *warehouse, "--model", MODEL])
    main(["seed", *inputs])
    with pytest.raises(SystemExit, match="Layers differ"):
        main(["verify", *inputs, *warehouse])
    main(["catch-up", *inputs, *warehouse, "--model", MODEL])
    main(["verify", *inputs, *warehouse, "--output", str(tmp_path / "checks")])
    layers = spark.read.parquet(str(tmp_path / "checks" / "layers.parquet"))
    assert collect_sorted_rows(layers, "document_count") == [(22,)] * 4

    main(["sync-files", str(tmp_path / "store"), *warehouse, *fetcher])
    assert (tmp_path / "store" / "2024-10001.pdf").read_bytes() == b"Full text."

    capsys.readouterr()
    main(["search", "capital", "--date-to", "2024-12-31", *warehouse])
    assert "2024-10002" in capsys.readouterr().out


def test_watching_a_folder_lands_each_response_once(spark, tmp_path):
    responses = tmp_path / "responses"
    inputs = tmp_path / "in"
    responses.mkdir()
    for name, text in (
        ("a b.json", "[\n1]"),
        ("none", ""),
        ("more.bundle", "[2]\x1e[3]\x1e"),
    ):
        (responses / name).write_text(text)
        main(["watch", str(responses), "--inputs", str(inputs)])
    landed = Inputs(spark, str(inputs)).read(tables.LANDING).dropna()
    assert collect_sorted_rows(landed, "raw_json", "_source_file") == [
        ("[2]", "more.bundle"),
        ("[3]", "more.bundle"),
        ("[\n1]", "a b.json"),
    ]
    set_aside = Inputs(spark, str(inputs)).read(tables.QUARANTINE)
    assert collect_sorted_rows(set_aside, "raw_json", "_source_file") == [("", "none")]


def test_learned_models_stand_in_for_outside_services(spark, warehouse, tmp_path):
    abstracts = {
        "1": "bank loan",
        "2": "loan credit",
        "3": "wage pay",
        "4": "pay",
        "6": None,
    }
    contents = {
        tables.LANDING: [
            make_landing_row(
                *[make_document(n, abstract=text) for n, text in abstracts.items()]
            )
        ],
        tables.TOPIC_TERMS: [],
        tables.TOPIC_LABELS: [("1", "finance"), ("3", "labor")],
    }
    stored = ["--warehouse", warehouse.root]
    both = ["--inputs", write_inputs(tmp_path / "in", contents), *stored]
    main(["build", *both])
    main(["learn-topics", *both])
    main(["build", *both, "--learned-topics"])
    topics = collect_sorted_rows(
        warehouse.read(tables.DOCUMENTS), "document_number", "primary_topic"
    )
    assert [topic for _, topic in topics] == [
        "finance",
        "finance",
        "labor",
        "labor",
        "other",
    ]

    main(["learn-vectors", *stored])
    main(["search", "bank", *stored, "--output", str(tmp_path / "out")])
    hits = spark.read.parquet(str(tmp_path / "out" / "hits.parquet")).orderBy("rank")
    assert hits.count() == 4
    assert hits.select("document_number", "score").first() == (
        "1",
        pytest.approx(2 / 61),
    )

    write_inputs(
        tmp_path / "in",
        {tables.LANDING: [make_landing_row(make_document("7", abstract="credit"))]},
    )
    main(["catch-up", *both])
    assert ("7",) in collect_sorted_rows(
        warehouse.read(tables.LEARNED_VECTORS), "document_number"
    )


@pytest.mark.parametrize(
    ("arguments", "shown"),
    [
        (
            "metrics regulations --by agency_name --only regulation_type=Rule",
            "Ledger Bureau",
        ),
        (
            "metrics exposure --by primary_ticker --metrics regulation_count",
            "regulation_count",
        ),
        (
            "metrics filings --by form_type --only filed_date=2024-01-01..2024-12-31",
            "10-Q",
        ),
        ("overview --category Healthcare", "total_exposure"),
        ("regulation 2023-40002", "2023-40002"),
        ("company", "most_exposed"),
    ],
)
def test_reports(built, capsys, arguments, shown):
    main([*arguments.split(), "--warehouse", built.root])
    assert shown in capsys.readouterr().out


def test_a_named_query_and_a_missing_table(spark, awkward, tmp_path, capsys):
    main(["query", "industry_reference", "--inputs", awkward])
    assert "Hospitality" in capsys.readouterr().out
    with pytest.raises(SystemExit, match="company_characteristics is missing"):
        main(["query", "industry_reference", "--inputs", str(tmp_path)])
