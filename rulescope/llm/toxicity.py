"""Toxicity scoring based on clauses matched by a weighted grammar (see ``abuse_grammar``).

Labels are used to learn a weighted insult lexicon for the grammar (see ``insults``) and a logistic
regression that maps the total weight of a text's matched clauses to a probability.
"""

import re
from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rulescope.llm import abuse_grammar
from rulescope.llm.abuse_grammar import BOUNDARY_SYMBOLS, INSULT, LINE_END, MATCH, OTHER
from rulescope.llm.arrays import lengths_to_offsets
from rulescope.llm.checkpoints import checkpoint_with_metrics
from rulescope.llm.insults import SEED_INSULTS, induce_lexicon, lookup_insult_weights
from rulescope.llm.texts import Words, map_texts
from rulescope.llm.training import (
    MAX_TRAINING_ROWS,
    fit_logistic,
    sigmoid,
    sample_labels,
    attach_texts,
)
from rulescope.llm.transducers import Transducer

TOXICITY_THRESHOLD = 0.7

_TOKEN = re.compile(r"""[^\W\d_]+(?:'[^\W\d_]+)*|[.!?;\n"“”„«»]""")
_SLICE_BYTES = 4 << 20
_SKETCH_WORDS = 8
# Smoothing term added to the token count, so one insult does not inflate a short text's density.
_DENSITY_TOKENS = 50
_RIDGE = 1.0


@dataclass(frozen=True)
class ToxicityModel:
    """A toxicity classifier defined by an insult lexicon and logistic regression coefficients.

    The default, unfitted model detects common English insults and threats.
    """

    insults: Mapping[str, float] = field(default_factory=SEED_INSULTS.copy)
    curve: tuple[float, ...] = (-4.0, 3.0, 4.0)

    @classmethod
    def fit(
        cls, docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS
    ) -> "ToxicityModel":
        """Fit a model on at most ``max_rows`` of ``labels`` (``doc_id``; ``label`` 1 for toxic).

        Null and conflicting labels are ignored, and texts are deduplicated. Returns the unfitted
        model if there are no usable labels.
        """
        sample = _deduplicate_sample(
            attach_texts(docs, sample_labels(docs, labels, max_rows))
        )
        model = cls(induce_lexicon(sample))
        training_data = sample.select("label", *model._features("text")).toArrow()
        rows = np.column_stack([column.to_numpy() for column in training_data.columns])
        rows = rows[np.lexsort(rows.T)]
        coefficients = fit_logistic(
            rows[:, 1:], rows[:, 0], np.array(model.curve), _RIDGE
        )
        return replace(model, curve=tuple(coefficients.tolist()))

    def score(self, text: Column | str) -> Column:
        """Return the probability that a whole text of any length is toxic; null counts as empty.

        The score depends only on the text, and is the same for all texts with no matched clause.
        """
        return sigmoid(
            sum(w * feature for w, feature in zip(self.curve, self._features(text)))
        )

    def matches(self, text: Column | str) -> Column:
        """Return a struct of ``tokens`` and matched ``clauses`` counts, and total ``weight``."""
        match = partial(
            self._match_texts,
            abuse_grammar.compose(),
            abuse_grammar.build_word_classes(),
        )
        return map_texts(
            text, match, "tokens bigint, clauses bigint, weight double", _SLICE_BYTES
        )

    def _features(self, text: Column | str) -> list[Column]:
        match_stats = self.matches(text)
        density_pct = (
            100 * match_stats["weight"] / (match_stats["tokens"] + _DENSITY_TOKENS)
        )
        return [F.lit(1.0), F.log1p(match_stats["weight"]), F.log1p(density_pct)]

    def _match_texts(
        self, grammar: Transducer, word_classes: dict[str, str], texts: pa.Array
    ) -> pa.Array:
        tokens = Words.cut_by(texts, _tokens)
        insult_weights = lookup_insult_weights(tokens.vocabulary, self.insults)
        class_indices = pc.index_in(tokens.vocabulary, pa.array(word_classes.keys()))
        class_symbols = pa.array(word_classes.values()).take(class_indices)
        symbols = pc.coalesce(
            class_symbols, pc.if_else(insult_weights > 0, INSULT, OTHER)
        )
        factors = pc.if_else(pc.equal(symbols, INSULT), insult_weights, 1.0).to_numpy()
        triggers = {
            symbol
            for arcs in grammar.arcs
            for symbol, arc in arcs.items()
            if arc.output == MATCH
        }
        is_trigger = pc.is_in(symbols, pa.array(triggers)).to_numpy(
            zero_copy_only=False
        )
        symbols = symbols.to_numpy(zero_copy_only=False)

        clause_counts = np.zeros(len(texts), np.int64)
        weights = np.zeros(len(texts))
        offsets = lengths_to_offsets(tokens.counts)
        for row in np.flatnonzero(tokens.total(is_trigger)):
            ids = tokens.ids[offsets[row] : offsets[row + 1]]
            clause_weights = _score_clauses(
                grammar, symbols[ids].tolist(), factors[ids].tolist()
            )
            clause_counts[row], weights[row] = len(clause_weights), sum(clause_weights)
        arrays = [tokens.counts.astype(np.int64), clause_counts, weights]
        return pa.StructArray.from_arrays(arrays, ["tokens", "clauses", "weight"])


def _tokens(text: str) -> list[str]:
    return _TOKEN.findall(text.lower().replace("’", "'"))


def _score_clauses(
    grammar: Transducer, symbols: list[str], factors: list[float]
) -> list[float]:
    """Run the grammar over one text and return the weight of each matched clause."""
    weights, state, clause_weight = [], 0, 0.0
    for symbol, factor in zip([*symbols, LINE_END], [*factors, 1.0]):
        state, output, weight = grammar.arcs[state][symbol]
        if output == MATCH:
            clause_weight += weight * factor
        elif clause_weight and output in BOUNDARY_SYMBOLS:
            weights.append(clause_weight * weight)
            clause_weight = 0.0
    return weights


def _deduplicate_sample(sample: DataFrame) -> DataFrame:
    """Add each text's distinct open-class ``words`` and keep one document per label and bottom-k
    MinHash sketch of those words. This removes exact duplicates and most near-duplicates.
    """
    closed_class_words = set(abuse_grammar.build_word_classes())

    def extract_distinct_words(texts: pa.Array) -> pa.Array:
        words = [
            list(set(_tokens(text)) - closed_class_words) for text in texts.to_pylist()
        ]
        return pa.array(words, pa.list_(pa.string()))

    tokenized = sample.withColumn(
        "words", map_texts("text", extract_distinct_words, "array<string>")
    )
    hashes = F.sort_array(F.transform("words", lambda word: F.xxhash64(word)))
    sketch = F.xxhash64(F.slice(hashes, 1, _SKETCH_WORDS))
    tokenized, _ = checkpoint_with_metrics(tokenized.withColumn("sketch", sketch))
    canonical_ids = tokenized.groupBy("sketch", "label").agg(
        F.min("doc_id").alias("doc_id")
    )
    return tokenized.join(
        F.broadcast(checkpoint_with_metrics(canonical_ids)[0]),
        ["doc_id", "sketch"],
        "left_semi",
    )
