"""Embeddings for semantic search, trained with latent semantic analysis (LSA) on the abstracts.

The top singular vectors of the TF-IDF matrix are computed by subspace iteration (Halko, Martinsson
and Tropp, 2011). The matrix stays on the executors; each pass collects one short row per term.
Terms are feature-hashed tokens, which bounds the model size without dropping any tokens.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rulescope.functions import text
from rulescope.functions.vectors import DIMENSIONS
from rulescope.learning.matrices import to_column, to_matrix, unit_rows
from rulescope.storage.scratch import materialize_with_metrics
from rulescope.storage.tables import LEARNED_VECTORS, TERM_VECTORS
from rulescope.storage.warehouse import Warehouse

PASSES = 3
_OVERSAMPLING_DIMENSIONS = 16


@dataclass(frozen=True)
class TextEmbedder:
    """A model that embeds text as the L2-normalized sum of its tokens' term vectors."""

    terms: pa.Array
    vectors: np.ndarray

    @classmethod
    def learn(
        cls, warehouse: Warehouse, documents: DataFrame, dimensions: int = DIMENSIONS
    ) -> "TextEmbedder":
        """Fit on all abstracts with at least one token, then save and reload the model."""
        abstracts = documents.filter(text.has_token("abstract"))
        corpus, metrics = materialize_with_metrics(
            abstracts.select(text.hashed_tokens("abstract").alias("tokens")),
            size=F.count("*"),
        )
        terms, idf = _build_vocabulary(corpus, metrics["size"])
        basis = np.random.default_rng(0).normal(
            size=(len(terms), dimensions + _OVERSAMPLING_DIMENSIONS)
        )
        for _ in range(PASSES if len(terms) else 0):
            basis = np.linalg.svd(
                _multiply_gram_matrix(corpus, terms, idf, basis), full_matrices=False
            ).U
        components = basis[:, :dimensions]
        vectors = (
            np.pad(components, [(0, 0), (0, dimensions - components.shape[1])])
            * idf[:, None]
        )

        model = pa.table({"term": terms, "vector": to_column(vectors)})
        warehouse.replace(TERM_VECTORS, warehouse.spark.createDataFrame(model))
        return cls.load(warehouse, dimensions)

    @classmethod
    def load(cls, warehouse: Warehouse, dimensions: int = DIMENSIONS) -> "TextEmbedder":
        """Load the model that ``learn`` saved to the warehouse."""
        model = warehouse.read(TERM_VECTORS).toArrow().sort_by("term")
        vectors = to_matrix(model["vector"]).reshape(len(model), dimensions)
        return cls(model["term"].combine_chunks(), vectors)

    def embed(self, column: Column | str) -> Column:
        """Embed a query or abstract, returning a zero vector if all terms are out of vocabulary."""

        @F.arrow_udf("array<float>")
        def embedding(tokens: pa.Array) -> pa.Array:
            sums = _SparseRows.of(tokens, self.terms).times(self.vectors)
            return to_column(unit_rows(sums).astype(np.float32))

        return embedding(text.hashed_tokens(column))

    def embed_abstracts(self, documents: DataFrame) -> DataFrame:
        """Return the embedding and SHA-256 digest of each abstract with at least one token."""
        return documents.filter(text.has_token("abstract")).select(
            "document_number",
            F.sha2("abstract", 256).alias("abstract_sha256"),
            self.embed("abstract").alias("embedding"),
        )


def learn_embeddings(
    warehouse: Warehouse, documents: DataFrame, dimensions: int = DIMENSIONS
) -> DataFrame:
    """Fit and save a model on the stored abstracts, then store and return their embeddings."""
    embedder = TextEmbedder.learn(warehouse, documents, dimensions)
    return warehouse.replace(LEARNED_VECTORS, embedder.embed_abstracts(documents))


def _build_vocabulary(
    corpus: DataFrame, corpus_size: int
) -> tuple[pa.Array, np.ndarray]:
    """Return the distinct terms in the corpus (at most ``TOKEN_FEATURES``) and their IDFs."""
    doc_terms = corpus.select(F.explode(F.array_distinct("tokens")).alias("term"))
    doc_freqs = doc_terms.groupBy("term").count().toArrow().sort_by("term")
    return doc_freqs["term"].combine_chunks(), np.log(
        (corpus_size + 1) / doc_freqs["count"].to_numpy()
    )


def _multiply_gram_matrix(
    corpus: DataFrame, terms: pa.Array, idf: np.ndarray, basis: np.ndarray
) -> np.ndarray:
    """Compute ``A.T @ A @ basis``, where the rows of ``A`` are L2-normalized TF-IDF vectors."""
    partial_products = corpus.select("tokens").mapInArrow(
        partial(_compute_partial_gram_product, terms, idf, basis),
        "term long, share array<double>",
    )
    vector_sum = F.array(*[F.sum(F.col("share")[i]) for i in range(basis.shape[1])])
    product = partial_products.groupBy("term").agg(vector_sum.alias("row")).toArrow()
    return to_matrix(product.sort_by("term")["row"])


def _compute_partial_gram_product(
    terms: pa.Array,
    idf: np.ndarray,
    basis: np.ndarray,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    product = np.zeros_like(basis)
    seen = np.zeros(len(basis), dtype=bool)
    for batch in batches:
        tfidf = _SparseRows.of(batch["tokens"], terms).weighted(idf)
        product += tfidf.transposed().times(tfidf.times(basis))
        seen[tfidf.column] = True
    yield pa.record_batch(
        {"term": np.flatnonzero(seen), "share": to_column(product[seen])}
    )


@dataclass(frozen=True)
class _SparseRows:
    """One batch of the document-term matrix in sparse coordinate (COO) format."""

    shape: tuple[int, int]
    row: np.ndarray
    column: np.ndarray
    value: np.ndarray

    @classmethod
    def of(cls, tokens: pa.Array, terms: pa.Array) -> "_SparseRows":
        column = pc.index_in(pc.list_flatten(tokens), terms)
        row = pc.list_parent_indices(tokens).filter(column.is_valid())
        flat_indices = row.to_numpy() * len(terms) + column.drop_null().to_numpy()
        flat_indices, counts = np.unique(flat_indices, return_counts=True)
        return cls(
            (len(tokens), len(terms)), *np.divmod(flat_indices, len(terms)), counts
        )

    def weighted(self, idf: np.ndarray) -> "_SparseRows":
        tfidf = self.value * idf[self.column]
        norms = np.sqrt(np.bincount(self.row, tfidf**2))
        return _SparseRows(self.shape, self.row, self.column, tfidf / norms[self.row])

    def transposed(self) -> "_SparseRows":
        return _SparseRows(self.shape[::-1], self.column, self.row, self.value)

    def times(self, dense: np.ndarray) -> np.ndarray:
        products = [
            np.bincount(self.row, self.value * vector[self.column], self.shape[0])
            for vector in dense.T
        ]
        return np.stack(products, axis=1)
