"""Queries that ingest source data or audit what was ingested."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rulescope.functions.payloads import get_field_text
from rulescope.operators.bronze import parse_documents, with_lead_agency
from rulescope.operators.joins import union_by_name
from rulescope.plans.lineage import Lineage
from rulescope.reports import audits, page_chains
from rulescope.sources.inputs import Inputs
from rulescope.sources.landing import (
    generate_load_id,
    generate_sample_pages,
    split_documents,
)
from rulescope.storage import tables
from rulescope.storage.warehouse import Warehouse


def load_single_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest one page per document, including standalone ones, and return the parsed bronze rows."""
    pages = split_documents(Lineage(spark, folder).landing)
    ingested = Warehouse.scratch(spark).append(
        tables.LANDING, pages, generate_load_id("documents")
    )
    with_origin = ingested.withColumn("origin", get_field_text("raw_json", "origin"))
    return parse_documents(with_origin, keep=["origin"]).select(
        "origin",
        "document_number",
        "title",
        "regulation_type",
        "publication_date",
        "pdf_url",
        "_ingested_at",
    )


def load_sample_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Seed a landing table with samples backdated from the latest ingestion, and parse them."""
    landing = Inputs(spark, folder).read(tables.LANDING)
    (latest_ingestion_date,) = landing.agg(F.max("_ingested_at").cast("date")).first()
    samples = generate_sample_pages(spark, latest_ingestion_date)
    ingested = Warehouse.scratch(spark).append(
        tables.LANDING, samples, generate_load_id("sample")
    )
    return with_lead_agency(parse_documents(ingested)).select(
        "document_number",
        "title",
        "abstract",
        "regulation_type",
        "publication_date",
        "agency_name",
        "html_url",
        "pdf_url",
    )


def load_company_data(spark: SparkSession, folder: str) -> DataFrame:
    """Validate the three company tables against their schemas and profile every column."""
    inputs = Inputs(spark, folder)
    return union_by_name(
        *[audits.profile_columns(t.name, inputs.read(t)) for t in tables.COMPANY_INPUTS]
    )


def validate_landing(spark: SparkSession, folder: str) -> DataFrame:
    """Report daily ingestion counts, including data that bronze will drop or leave null."""
    return audits.landing_quality(Lineage(spark, folder).landing)


def document_landing_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ingestion delay, ingestion count and version count for each document."""
    return audits.landing_history(Lineage(spark, folder).bronze)


def page_chain_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report which pagination chains are complete and where to resume the incomplete ones."""
    return page_chains.audit_page_chains(
        page_chains.extract_page_links(Lineage(spark, folder).landing)
    )
