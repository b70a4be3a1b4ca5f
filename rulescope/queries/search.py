"""Queries that index the abstracts and run the saved searches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rulescope.learning.embedding import learn_embeddings
from rulescope.learning.labels import with_labels
from rulescope.operators.documents import to_document_schema
from rulescope.plans.lineage import Lineage
from rulescope.reports.company_pages import aggregate_hits_by_ticker
from rulescope.search import hybrid, vector
from rulescope.search.cells import CellIndex
from rulescope.search.filters import without_filters
from rulescope.search.index import SearchIndex, with_vectors
from rulescope.search.keyword import search_by_words
from rulescope.search.similar import similar_documents
from rulescope.search.typed import search_typed_text
from rulescope.storage import tables
from rulescope.storage.warehouse import Warehouse


def search_index(spark: SparkSession, folder: str) -> DataFrame:
    """Build the inverted index of current abstracts, with the term statistics used for ranking."""
    return SearchIndex.write(
        Warehouse.scratch(spark), Lineage(spark, folder).documents
    ).entries()


def keyword_search(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 10 keyword matches for each saved search, ignoring its filters."""
    lineage = Lineage(spark, folder)
    index = SearchIndex.transient(lineage.current.select("document_number", "abstract"))
    return search_by_words(index, without_filters(_read_requests(lineage)))


def filtered_search(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 10 keyword matches for each saved search after applying its filters."""
    lineage = Lineage(spark, folder)
    index = SearchIndex.transient(
        lineage.documents.drop("ai_summary", "html_url", "pdf_url")
    )
    return search_by_words(index, _read_requests(lineage))


def vector_search(spark: SparkSession, folder: str) -> DataFrame:
    """Return each saved search's exact top 10 documents by cosine similarity, ignoring filters."""
    lineage = Lineage(spark, folder)
    return vector.search_by_meaning(
        _read_corpus_vectors(lineage), without_filters(_read_requests(lineage))
    )


def approx_vector_search(spark: SparkSession, folder: str) -> DataFrame:
    """Return 10 approximate nearest neighbors per saved search, using a stored vector index."""
    lineage = Lineage(spark, folder)
    index = CellIndex.write(Warehouse.scratch(spark), _read_corpus_vectors(lineage))
    return index.search(without_filters(_read_requests(lineage)))


def similar_regulations(spark: SparkSession, folder: str) -> DataFrame:
    """Return 10 approximate nearest neighbors per regulation, excluding self-matches."""
    return similar_documents(_read_corpus_vectors(Lineage(spark, folder)))


def search_regulations(spark: SparkSession, folder: str) -> DataFrame:
    """Return each saved search's top 10 hybrid (keyword and vector) matches, with filters applied."""
    return _run_hybrid_search(Lineage(spark, folder))


def search_by_meaning(spark: SparkSession, folder: str) -> DataFrame:
    """Return each saved search's 10 nearest documents by text alone, using a corpus-trained model."""
    lineage = Lineage(spark, folder)
    warehouse = Warehouse.scratch(spark)
    learn_embeddings(warehouse, lineage.abstracts)
    hits = search_typed_text(warehouse, lineage.abstracts, _read_requests(lineage))
    labeled_hits = with_labels(hits, lineage.inputs.read(tables.TOPIC_LABELS))
    return labeled_hits.select(*hits.columns, "label")


def search_company_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Return the tickers exposed to each saved search's hits, with related filing counts."""
    lineage = Lineage(spark, folder)
    return aggregate_hits_by_ticker(
        to_document_schema(_run_hybrid_search(lineage)), lineage.market
    )


def _read_requests(lineage: Lineage) -> DataFrame:
    return lineage.inputs.read(tables.SEARCH_REQUESTS)


def _read_corpus_vectors(lineage: Lineage) -> DataFrame:
    corpus = lineage.current.filter(F.isnotnull("abstract")).select("document_number")
    return with_vectors(corpus, lineage.inputs.read(tables.ABSTRACT_VECTORS))


def _run_hybrid_search(lineage: Lineage) -> DataFrame:
    vectors = lineage.inputs.read(tables.ABSTRACT_VECTORS)
    index = SearchIndex.write(
        Warehouse.scratch(vectors.sparkSession), lineage.documents, vectors
    )
    return hybrid.search(index, _read_requests(lineage))
