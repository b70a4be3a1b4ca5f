"""Answer logged questions with the assistant, using warehouse data."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame

from rulescope.assistant import routing
from rulescope.assistant.file_model import DocumentModel, answer_with_model
from rulescope.assistant.replies import Assistant
from rulescope.learning.embedding import TextEmbedder
from rulescope.search.cells import CellIndex
from rulescope.search.hybrid import FUSION_DEPTH
from rulescope.sources.document_store import DocumentStore
from rulescope.sources.inputs import Inputs
from rulescope.storage import tables
from rulescope.storage.warehouse import Warehouse


def answer_logged_questions(
    inputs: Inputs,
    warehouse: Warehouse,
    store: DocumentStore,
    model: DocumentModel | None = None,
) -> DataFrame:
    """Answer the logged user questions and any analyst questions.

    Semantic search uses the input question vectors if available, and otherwise falls back to the
    warehouse's embedder if one has been trained.
    """
    questions = inputs.read(tables.USER_QUESTIONS)
    if inputs.has(tables.ANALYST_QUESTIONS):
        questions = routing.merge_logs(questions, inputs.read(tables.ANALYST_QUESTIONS))
    assistant = Assistant.of_warehouse(warehouse, store)
    assistant = replace(assistant, terms=inputs.read_optional(tables.QUESTION_TERMS))
    if model is not None:
        assistant = replace(
            assistant, read_files=partial(answer_with_model, model=model)
        )

    if inputs.has(tables.QUESTION_VECTORS):
        question_vectors = inputs.read(tables.QUESTION_VECTORS)
        doc_vectors = assistant.index.documents
    elif warehouse.has(tables.LEARNED_VECTORS):
        embedding = TextEmbedder.load(warehouse).embed("question")
        question_vectors = questions.distinct().withColumn("embedding", embedding)
        doc_vectors = warehouse.read(tables.LEARNED_VECTORS)
    else:
        return assistant.answer(questions)
    cell_index = CellIndex.write(
        Warehouse.scratch(inputs.spark), doc_vectors, depth=FUSION_DEPTH
    )
    return replace(assistant, cells=cell_index).answer(questions, question_vectors)
