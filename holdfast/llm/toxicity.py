"""A toxicity classifier: calibrated boosted trees over a few dozen dense text features.

The features are the densities of lexicon words, how often those words occur near a second-person
pronoun, and the rates of capitals, punctuation and obfuscated spelling. A short list of English
insults is built in. The other lexicons, of whole words and of prefixes, are learnt from the labels,
so they cover every language in the training data.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.execution import stored
from holdfast.llm.boosting import CalibratedTrees, fit_calibrated_trees
from holdfast.llm.columns import sanitize_text
from holdfast.llm.examples import (
    MAX_EXAMPLES,
    collect_feature_matrix,
    sample_labelled_texts,
)
from holdfast.llm.words import Words, lookup_indices, to_byte_buffers, segment_sums
from holdfast.llm.workers import iter_chunks, map_batches, map_texts

# Common English insults and profanities.
INSULTS = """asshole bastard bitch clown cretin cunt dickhead disgusting dumb dumbass filth fool freak fuck fucker
fucking garbage idiot idiotic idiots imbecile jerk loser losers moron morons pathetic prick scum scumbag shit slut
stupid trash twat wanker whore worthless""".split()
# Second-person pronouns in English, French, German and Spanish.
SECOND_PERSON_WORDS = """you your you're yours yourself u ur tu toi ton ta tes vous votre du dich dir dein deine euch
tú te ti tus usted ustedes vosotros""".split()
# Maps leetspeak digits and symbols to the letters they replace.
LEETSPEAK_TABLE = str.maketrans("013457@$!", "oieastasi")
OBFUSCATION_PATTERN = r"\pL[013457@$!*]+\pL|^[$@013457]\pL{3}|^(\pL[.\-_]){3}"
EDGE_PUNCTUATION = string.punctuation.replace("$", "").replace("@", "") + "«»“”„‘’¡¿…"
PROXIMITY_WINDOW = 4

# Learnt terms are whole words (width 0) and word prefixes. A term is counted once per distinct matching
# word in a text, so a stem with many inflections reaches the thresholds after only a few texts.
PREFIX_WIDTHS = (0, 4, 5, 6)
# Each lexicon is defined by a minimum toxic count and a maximum ratio of clean to toxic counts.
MIN_TOXIC, MAX_CLEAN_SHARE = 2, 0.25
LEXICON_THRESHOLDS = (
    (MIN_TOXIC, 0.0),
    (4, 0.0),
    (8, 0.0),
    (32, 0.0),
    (8, MAX_CLEAN_SHARE),
    (32, MAX_CLEAN_SHARE),
)
N_FEATURES = len(PREFIX_WIDTHS) * (len(LEXICON_THRESHOLDS) + 1) + 12


@dataclass(frozen=True)
class ToxicityFeaturizer:
    """Extracts text features using ``terms``, a ``(width, term, toxic, clean)`` table of term counts per class."""

    terms: pa.Table

    def __call__(self, texts: pa.Array, labels: np.ndarray | None = None) -> np.ndarray:
        """Return a feature matrix with one row per text.

        Pass ``labels`` for the texts that the lexicons were learnt from. Their features then use leave-one-out
        counts to avoid target leakage, so the trees learn how reliable the lexicons are on unseen texts.
        """
        words = Words.of(texts)
        text_idx = words.owners()
        n_words = np.maximum(words.lengths, 1)
        normalized, is_obfuscated = normalize_words(words.distinct)

        def density(positions: np.ndarray) -> np.ndarray:
            return np.bincount(text_idx[positions], minlength=len(texts)) / n_words

        insult_hits = np.flatnonzero(
            (lookup_indices(normalized, pa.array(INSULTS)) >= 0)[words.codes]
        )
        is_first = None if labels is None else _first_occurrence_mask(words, normalized)
        features, offensive_hits = [], [insult_hits]
        for width in PREFIX_WIDTHS:
            terms = self.terms.filter(pc.field("width") == width)
            term_idx = lookup_indices(
                _extract_terms(normalized, width), terms["term"].combine_chunks()
            )[words.codes]
            hits = np.flatnonzero(term_idx >= 0)
            toxic, clean = (
                terms[name].to_numpy()[term_idx[hits]] for name in ("toxic", "clean")
            )
            if labels is not None:
                _, pair_idx = np.unique(
                    text_idx[hits] * len(terms) + term_idx[hits], return_inverse=True
                )
                own_counts = np.bincount(pair_idx, is_first[hits])[pair_idx]
                is_toxic = labels[text_idx[hits]]
                toxic, clean = toxic - own_counts * is_toxic, clean - own_counts * (
                    1 - is_toxic
                )
            in_lexicon = (toxic >= MIN_TOXIC) & (clean <= MAX_CLEAN_SHARE * toxic)
            hits, toxic, clean = hits[in_lexicon], toxic[in_lexicon], clean[in_lexicon]
            features += [
                density(hits[(toxic >= min_count) & (clean <= max_ratio * toxic)])
                for min_count, max_ratio in LEXICON_THRESHOLDS
            ]
            max_toxic_odds = np.zeros(len(texts))
            np.maximum.at(max_toxic_odds, text_idx[hits], toxic / (clean + 1))
            features.append(max_toxic_odds)
            offensive_hits.append(hits[toxic >= 8 * (clean + 1)])

        offensive_hits = np.unique(np.concatenate(offensive_hits))
        pronoun_hits = np.flatnonzero(
            (lookup_indices(normalized, pa.array(SECOND_PERSON_WORDS)) >= 0)[
                words.codes
            ]
        )
        window_start = np.maximum(
            offensive_hits - PROXIMITY_WINDOW, words.offsets[text_idx[offensive_hits]]
        )
        window_end = np.minimum(
            offensive_hits + PROXIMITY_WINDOW + 1,
            words.offsets[text_idx[offensive_hits] + 1],
        )
        targeted_hits = offensive_hits[
            np.searchsorted(pronoun_hits, window_start)
            < np.searchsorted(pronoun_hits, window_end)
        ]
        features += [
            density(insult_hits),
            density(offensive_hits),
            density(pronoun_hits),
            density(targeted_hits),
        ]
        features += [
            density(offensive_hits) * n_words,
            density(offensive_hits[is_obfuscated[words.codes[offensive_hits]]]),
        ]

        is_all_caps = pc.and_(
            pc.utf8_is_upper(words.distinct),
            pc.greater(pc.utf8_length(words.distinct), 1),
        )
        features += [
            words.totals(flags) / n_words
            for flags in (is_obfuscated, is_all_caps.to_numpy(False))
        ]
        data, offsets = to_byte_buffers(words.distinct)
        n_bytes = np.maximum(words.totals(np.diff(offsets)), 1)
        for charset in (string.ascii_uppercase, string.punctuation, "!?"):
            in_charset = np.isin(np.arange(256), list(charset.encode()))
            features.append(
                words.totals(segment_sums(in_charset[data], offsets)) / n_bytes
            )
        return np.column_stack([*features, words.lengths]).astype(np.float32)


@dataclass(frozen=True)
class ToxicityClassifier:
    features: ToxicityFeaturizer
    trees: CalibratedTrees

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        return self.trees.probabilities(self.features(texts))

    def score(self, docs: DataFrame, text_col: str = "text") -> Column:
        """Return a column for ``docs`` with the probability of label 1, computed from the text without a shuffle.

        Null and blank texts are scored as having no words, and identical texts get identical scores. Long
        texts are not truncated, an empty DataFrame stays empty, and no other column is read or modified.
        """
        return map_texts(
            docs.sparkSession, sanitize_text(text_col), self.probabilities, "double"
        )


def train_toxicity_classifier(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    max_examples: int = MAX_EXAMPLES,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> ToxicityClassifier:
    """Fit the lexicons and the trees on at most ``max_examples`` labelled texts.

    Lexicon size has no separate limit: every term that indicates toxicity in the sample is kept. See
    ``sample_labelled_texts`` for how null, duplicate and conflicting labels are handled. Unless both
    classes are present, every text scores the smoothed positive rate, which is 0.5 for empty input.
    """
    with stored(
        sample_labelled_texts(docs, labels, label_col, max_examples, id_col, text_col)
    ) as examples_df:
        featurizer = ToxicityFeaturizer(_build_term_table(examples_df))
        feature_matrix, targets = collect_feature_matrix(
            examples_df, featurizer, N_FEATURES, max_examples
        )
    return ToxicityClassifier(featurizer, fit_calibrated_trees(feature_matrix, targets))


def normalize_words(words: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the words lowercased, trimmed of punctuation and deobfuscated, and a mask of the obfuscated ones."""
    trimmed = pc.utf8_trim(pc.utf8_lower(words), EDGE_PUNCTUATION).cast(pa.string())
    is_non_alpha = pc.invert(pc.utf8_is_alpha(trimmed))
    matches = pc.match_substring_regex(
        trimmed.filter(is_non_alpha), OBFUSCATION_PATTERN
    )
    is_obfuscated = pc.replace_with_mask(is_non_alpha, is_non_alpha, matches)
    obfuscated = trimmed.filter(is_obfuscated).to_pylist()
    decoded = [
        "".join(filter(str.isalpha, word.translate(LEETSPEAK_TABLE)))
        for word in obfuscated
    ]
    return pc.replace_with_mask(
        trimmed, is_obfuscated, pa.array(decoded, pa.string())
    ), is_obfuscated.to_numpy(False)


def _extract_terms(normalized: pa.Array, width: int) -> pa.Array:
    return pc.utf8_slice_codeunits(normalized, 0, width) if width else normalized


def _first_occurrence_mask(words: Words, normalized: pa.Array) -> np.ndarray:
    """Flag the first occurrence of each normalized word within its text."""
    normalized_codes = normalized.dictionary_encode().indices.to_numpy()[words.codes]
    is_first = np.zeros(len(normalized_codes), bool)
    is_first[
        np.unique(
            words.owners() * len(normalized) + normalized_codes, return_index=True
        )[1]
    ] = True
    return is_first


def _build_term_table(examples_df: DataFrame) -> pa.Table:
    """Collect the terms that qualify for a lexicon, or would if the clean text using them most were left out."""
    counts_df = map_batches(
        examples_df,
        _count_terms,
        "width int, term string, toxic long, clean long, most long",
    )
    totals_df = counts_df.groupBy("width", "term").agg(
        F.sum("toxic").alias("toxic"),
        F.sum("clean").alias("clean"),
        F.max("most").alias("most"),
    )
    is_eligible = (F.col("toxic") >= MIN_TOXIC) & (
        F.col("clean") - F.col("most") <= MAX_CLEAN_SHARE * F.col("toxic")
    )
    return totals_df.where(is_eligible).drop("most").toArrow()


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches, "text"):
        words = Words.of(chunk["text"])
        labels = chunk["label"].to_numpy()
        normalized, _ = normalize_words(words.distinct)
        is_first = _first_occurrence_mask(words, normalized)
        word_text_idx = words.owners()[is_first]
        codes = words.codes[is_first]
        for width in PREFIX_WIDTHS:
            encoded = _extract_terms(normalized, width).dictionary_encode()
            n_terms = len(encoded.dictionary)
            pair_keys, counts = np.unique(
                word_text_idx * n_terms + encoded.indices.to_numpy()[codes],
                return_counts=True,
            )
            text_idx, term_idx = np.divmod(pair_keys, max(n_terms, 1))
            toxic, clean, max_clean = np.zeros((3, n_terms), np.int64)
            np.add.at(toxic, term_idx, counts * labels[text_idx])
            np.add.at(clean, term_idx, counts * (1 - labels[text_idx]))
            np.maximum.at(max_clean, term_idx, counts * (1 - labels[text_idx]))
            key_columns = {
                "width": np.full(n_terms, width, np.int32),
                "term": encoded.dictionary,
            }
            yield pa.record_batch(
                key_columns | {"toxic": toxic, "clean": clean, "most": max_clean}
            )
