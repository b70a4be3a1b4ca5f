"""Insult lexicon induction for the languages of a corpus, from texts labelled toxic or non-toxic.

A lexicon entry is either a word or a stem ending in ``*``, which matches every word with that
prefix. Its weight is the fraction of its occurrences that are insults.
"""

import math
from collections.abc import Mapping

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rulescope.llm.checkpoints import checkpoint_with_metrics
from rulescope.operators.joins import join_lookup

# Common English insults. Training on labels adds entries and can lower any of these weights.
SEED_INSULTS = dict.fromkeys(
    (
        "asshole bastard bitch cretin dimwit dumb dumbass fool idiot idiots imbecile jerk loser "
        "losers moron morons scum scumbag stupid vermin"
    ).split(),
    1.0,
)

_STEM_LENGTHS = (6, 5, 4)
_STEM_WILDCARD = "*"
_MIN_WORDS_PER_STEM = 3
_SIGNIFICANCE_LEVEL = 0.05
_EM_ITERATIONS = 100
_MIN_ACTIVATION_PROBABILITY = 0.05
_LEAK_PROBABILITY = 0.01


def lookup_insult_weights(words: pa.Array, lexicon: Mapping[str, float]) -> np.ndarray:
    """Return the weight of each word's most specific matching entry, or 0 if none matches."""
    entries = pa.array(list(lexicon), pa.string())
    stems = [
        pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(words, 0, length), _STEM_WILDCARD, ""
        )
        for length in _STEM_LENGTHS
    ]
    indices = pc.coalesce(
        *[pc.index_in(candidates, entries) for candidates in (words, *stems)]
    )
    return (
        pa.array(list(lexicon.values()), pa.float64())
        .take(indices)
        .fill_null(0)
        .to_numpy()
    )


def induce_lexicon(sample_df: DataFrame) -> dict[str, float]:
    """Learn a lexicon from a bounded sample of ``doc_id``, ``label`` and distinct ``words`` per text.

    A learned entry must be significantly associated with toxic texts and needed to explain their
    labels.
    """
    occurrences_df = sample_df.select(
        "doc_id", "label", F.explode("words").alias("word")
    )
    word_counts_df, metrics = checkpoint_with_metrics(
        occurrences_df.groupBy("word").agg(
            F.count("*").alias("uses"), F.sum("label").alias("toxic")
        ),
        base_rate=F.try_divide(F.sum("toxic"), F.sum("uses")),
    )
    base_rate = metrics["base_rate"]
    if base_rate in (None, 0, 1):
        return dict(SEED_INSULTS)

    word_entries_df = word_counts_df.withColumn(
        "entry", F.explode(_candidate_entries(F.col("word")))
    )
    entry_counts_df = word_entries_df.groupBy("entry").agg(
        F.count("*").alias("words"),
        F.sum("uses").alias("uses"),
        F.sum("toxic").alias("toxic"),
    )
    has_support = ~F.col("entry").endswith(_STEM_WILDCARD) | (
        F.col("words") >= _MIN_WORDS_PER_STEM
    )
    is_seed = F.col("entry").isin(*SEED_INSULTS)
    candidates_df = entry_counts_df.where(
        is_seed | has_support & _is_significant(base_rate, metrics["count"])
    )
    candidate_words_df = join_lookup(
        word_entries_df, candidates_df, ["entry"], "left_semi"
    ).select("word", "entry")
    matches = (
        join_lookup(occurrences_df, candidate_words_df, ["word"]).toArrow().to_pandas()
    )
    return SEED_INSULTS | _estimate_weights(
        matches.sort_values(list(matches)), base_rate
    )


def _candidate_entries(word: Column) -> Column:
    stems = [
        F.when(
            F.length(word) >= length,
            F.concat(word.substr(1, length), F.lit(_STEM_WILDCARD)),
        )
        for length in _STEM_LENGTHS
    ]
    return F.array_compact(F.array(word, *stems))


def _is_significant(base_rate: float, num_tests: int) -> Column:
    """Return whether an entry is mostly toxic and statistically significant by a Chernoff bound."""
    toxic_count = F.col("toxic")
    clean_count = F.col("uses") - F.col("toxic")
    log_likelihood_ratio = sum(
        F.zeroifnull(count * F.log(count / (F.col("uses") * expected_rate)))
        for count, expected_rate in (
            (toxic_count, base_rate),
            (clean_count, 1 - base_rate),
        )
    )
    is_mostly_toxic = toxic_count / F.col("uses") > (1 + base_rate) / 2
    return is_mostly_toxic & (
        log_likelihood_ratio > math.log(num_tests / _SIGNIFICANCE_LEVEL)
    )


def _estimate_weights(matches: pd.DataFrame, base_rate: float) -> dict[str, float]:
    """Estimate weights for the seeds, the selected entries and the words matching a selected stem.

    A stem's toxic rate is the mean over its words, which is the best estimate for an unseen word.
    Each word's rate is smoothed towards that prior with a pseudo-count of one, so a harmless word
    that matches a toxic stem still gets a low weight.
    """
    selected = _select_noisy_or_entries(matches)
    # A stem may have been explained away by its own words and by longer stems.
    is_covered = matches["word"].isin(matches["word"][matches["entry"].isin(selected)])
    covered_counts = matches[is_covered].groupby("entry")["word"].nunique()
    entries = {*selected, *covered_counts.index[covered_counts > 1], *SEED_INSULTS}
    selected_matches = matches[matches["entry"].isin(entries)]
    word_stats = selected_matches.groupby(["entry", "word"])["label"].agg(
        ["sum", "count", "mean"]
    )
    rates = word_stats["mean"].groupby("entry").mean().to_dict() | SEED_INSULTS
    priors = dict(rates)
    # Entries are sorted, so a word's most specific entry comes last and sets its final rate.
    for (entry, word), toxic_count, total_count, _ in word_stats.itertuples():
        rates[word] = (toxic_count + priors[entry]) / (total_count + 1)
    return {
        entry: max(rate - base_rate, 0) / (1 - base_rate)
        for entry, rate in rates.items()
    }


def _select_noisy_or_entries(matches: pd.DataFrame) -> list[str]:
    """Fit a noisy-OR model by EM and return the entries with a high enough activation probability.

    A harmless word that merely co-occurs with insults, as in many duplicates of one toxic text, is
    explained away, and its probability decays towards zero.
    """
    (entry_idx, entries), (doc_idx, doc_ids) = (
        pd.factorize(matches[c]) for c in ("entry", "doc_id")
    )
    counts = np.bincount(entry_idx)
    is_toxic = matches["label"].to_numpy() == 1
    entry_idx = entry_idx[is_toxic]
    doc_idx = doc_idx[is_toxic]
    probs = np.bincount(entry_idx, minlength=len(entries)) / counts
    for _ in range(_EM_ITERATIONS):
        clean_probs = np.full(len(doc_ids), 1 - _LEAK_PROBABILITY)
        np.multiply.at(clean_probs, doc_idx, 1 - probs[entry_idx])
        expected_activations = np.bincount(
            entry_idx, probs[entry_idx] / (1 - clean_probs[doc_idx]), len(entries)
        )
        probs = np.minimum(expected_activations / counts, 1)
    return list(entries[probs >= _MIN_ACTIVATION_PROBABILITY])
