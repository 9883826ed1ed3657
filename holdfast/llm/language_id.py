"""Hierarchical language identification: predict the language family, then the language within that family.

Texts are represented as hashed character n-grams. One-vs-rest linear SVMs select the family, and
one-vs-one SVMs then vote on the language within it. Each pairwise SVM is trained on only its two
languages, so its weights concentrate on the few features that distinguish them. The family-level SVMs
and each family's pairwise SVMs are trained as separate groups on the executors.
"""

import re
import string
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from holdfast.llm.columns import sanitize_text
from holdfast.llm.svm import SparseRows, apply_platt_scaling, fit_svm
from holdfast.llm.words import to_binary_array, to_byte_buffers, segment_sums
from holdfast.llm.workers import iter_chunks, map_batches
from holdfast.sources.local import create_local_df

UNDETERMINED = "und"
# ISO 639-1 codes of easily confused languages. Any other label forms its own family.
LANGUAGE_FAMILIES = {
    "Baltic": "lt lv".split(),
    "Celtic": "br cy ga gd".split(),
    "Finnic": "et fi".split(),
    "Germanic": "af da de en fo fy is lb nb nl nn no sv".split(),
    "Indo-Aryan": "as bn hi mr ne sa".split(),
    "Iranian": "fa ku ps tg".split(),
    "Malayo-Polynesian": "id jv ms su tl".split(),
    "Romance": "ca es fr gl it oc pt ro".split(),
    "Slavic": "be bg bs cs hr mk pl ru sk sl sr uk".split(),
    "Turkic": "az kk ky tk tr tt uz".split(),
}
MAX_NGRAM_LENGTH = 3
HASH_BITS = 15
HASH_MULTIPLIER = np.uint32(0x9E3779B1)
CHUNK_BYTES = 2**19
SPARSE_ENTRY_DTYPE = np.dtype([("column", "<u2"), ("value", "<f2")])
# Problem id of the family-level classifier. Within-family problems use the family index as their id.
CROSS_FAMILY_PROBLEM = -1
MAX_EXAMPLES = 12_000
# Oversample each language's quota by this factor, because its distinct text count is approximate.
OVERSAMPLING_FACTOR = 1.25
# Each SVM uses 128 KB of memory in every task.
MAX_SVMS = 1024

_ASCII_LETTER_TABLE = np.array(
    [code if chr(code) in string.ascii_letters else ord(" ") for code in range(128)],
    np.uint8,
)
_BYTE_NORMALIZATION_TABLE = np.concatenate(
    [_ASCII_LETTER_TABLE, np.arange(128, 256, dtype=np.uint8)]
)


def has_letter(texts: pa.Array) -> np.ndarray:
    return pc.match_substring_regex(texts, r"\pL").to_numpy(zero_copy_only=False)


def hashed_ngram_features(texts: pa.Array) -> SparseRows:
    """Return a unit-norm sparse row per text, holding the square roots of its hashed n-gram relative frequencies.

    Texts are lowercased and padded with spaces, and each run of non-letter ASCII characters collapses to
    one space. The square root keeps a frequently repeated line from dominating the features.
    """
    lowered = pc.utf8_lower(texts)
    space, separator = (pa.scalar(text, lowered.type) for text in (" ", ""))
    padded = pc.binary_join_element_wise(space, lowered, space, separator)
    code_points = np.frombuffer(
        _BYTE_NORMALIZATION_TABLE[to_byte_buffers(padded)[0]]
        .tobytes()
        .decode()
        .encode("utf-32-le"),
        np.uint32,
    )
    text_indices = np.repeat(
        np.arange(len(texts), dtype=np.int64), pc.utf8_length(padded).to_numpy()
    )
    keep_mask = code_points != ord(" ")
    keep_mask[1:] |= keep_mask[:-1].copy() | (text_indices[1:] != text_indices[:-1])
    keep_mask[:1] = True
    code_points = code_points[keep_mask]
    row_bases = text_indices[keep_mask] << HASH_BITS
    row_bases = row_bases.astype(np.min_scalar_type((len(texts) + 2) << HASH_BITS))

    hashes = np.zeros(len(code_points), np.uint32)
    flat_indices = []
    for shift in range(MAX_NGRAM_LENGTH):
        n = max(len(code_points) - shift, 0)
        hashes = (
            hashes[:n] ^ (hashes[:n] >> 15) ^ code_points[shift:]
        ) * HASH_MULTIPLIER
        flat_indices.append(
            (row_bases[:n] | hashes >> (32 - HASH_BITS))[
                row_bases[:n] == row_bases[shift:]
            ]
        )
    flat_indices, counts = np.unique(np.concatenate(flat_indices), return_counts=True)
    offsets = np.searchsorted(
        flat_indices >> HASH_BITS, np.arange(len(texts) + 1, dtype=flat_indices.dtype)
    )
    sqrt_frequencies = np.sqrt(
        counts / np.repeat(segment_sums(counts, offsets), np.diff(offsets)),
        dtype=np.float32,
    )
    return SparseRows(
        (flat_indices % 2**HASH_BITS).astype(np.uint16),
        sqrt_frequencies,
        offsets,
        2**HASH_BITS,
    )


@dataclass(frozen=True)
class LanguageIdentifier:
    """``families`` lists each family's languages. ``machines`` maps problem ids to SVM weights calibrated to log-odds."""

    families: Sequence[Sequence[str]]
    machines: Mapping[int, np.ndarray]

    @classmethod
    def from_rows(cls, df: DataFrame) -> "LanguageIdentifier":
        """Load a model from a DataFrame produced by ``as_rows``."""
        families, svms = [], {}
        for row in df.orderBy("problem", "machine").collect():
            if row.machine is None:
                families.append(row.languages)
            else:
                svms.setdefault(row.problem, []).append(
                    np.frombuffer(row.weights, np.float32)
                )
        return cls(
            families, {problem: np.stack(weights) for problem, weights in svms.items()}
        )

    def as_rows(self, spark: SparkSession) -> DataFrame:
        """Serialize the model as one ``languages`` row per family and one ``weights`` row per SVM."""
        rows = [
            (family, None, names, None) for family, names in enumerate(self.families)
        ]
        for problem, svms in self.machines.items():
            rows += [
                (problem, svm_index, None, weights.tobytes())
                for svm_index, weights in enumerate(svms)
            ]
        return create_local_df(
            spark,
            rows,
            "problem int, machine int, languages array<string>, weights binary",
        )

    def identify(
        self,
        docs: DataFrame,
        keep_cols: Sequence[str] = ("doc_id",),
        text_col: str = "text",
    ) -> DataFrame:
        """Return ``keep_cols``, the predicted ``language`` of each full text and a confidence ``score`` from 0 to 1.

        Only the text is used for prediction, so other columns cannot collide, and there is no shuffle. Texts
        that are null or have no letters get ``und`` with score 0, as do all texts if the model has no languages.
        Duplicate rows are all classified, and an empty input yields no rows. Memory usage scales with the longest
        text. Tied votes are broken by probability, then alphabetically.
        """
        texts = docs.select(
            F.struct(*keep_cols).alias("kept"), sanitize_text(text_col).alias("text")
        )
        schema = f"kept {texts.schema['kept'].dataType.simpleString()}, language string, score double"
        return map_batches(texts, self._identify_batches, schema).select(
            "kept.*", "language", "score"
        )

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's predicted language and its score, P(family) * P(language | family)."""
        languages = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        valid_indices = np.flatnonzero(has_letter(texts))
        if len(valid_indices) and self.families:
            features = hashed_ngram_features(texts.take(valid_indices))
            families, family_probs = self._pick_family(features)
            for family in np.unique(families):
                in_family = families == family
                predictions, language_probs = self._vote(
                    family, features.where(in_family)
                )
                languages[valid_indices[in_family]] = np.array(
                    self.families[family], object
                )[predictions]
                scores[valid_indices[in_family]] = (
                    family_probs[in_family] * language_probs
                )
        return languages, scores

    def _pick_family(self, features: SparseRows) -> tuple[np.ndarray, np.ndarray]:
        logits = np.zeros((len(self.families), len(features)))
        for family, weights in enumerate(self.machines.get(CROSS_FAMILY_PROBLEM, ())):
            logits[family] = features.dot(weights)
        log_probs = -np.logaddexp(0, -logits)
        return logits.argmax(axis=0), np.exp(
            log_probs.max(axis=0) - np.logaddexp.reduce(log_probs)
        )

    def _vote(self, family: int, features: SparseRows) -> tuple[np.ndarray, np.ndarray]:
        """Predict the language by one-vs-one voting. Its probability is 1 / (1 + sum of the pairwise odds against it)."""
        n_languages = len(self.families[family])
        votes, neg_log_probs = np.zeros((2, n_languages, len(features)))
        for (first, second), weights in zip(
            combinations(range(n_languages), 2), self.machines.get(family, ())
        ):
            logits = features.dot(weights)
            for language, language_logits in ((first, logits), (second, -logits)):
                votes[language] += language_logits > 0
                neg_log_probs[language] = np.logaddexp(
                    neg_log_probs[language], -language_logits
                )
        probs = np.exp(-neg_log_probs)
        predictions = (2 * votes + probs).argmax(axis=0)
        return predictions, probs[predictions, np.arange(len(features))]

    def _identify_batches(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, "text", CHUNK_BYTES):
            languages, scores = self.predict(chunk["text"])
            yield pa.record_batch(
                {
                    "kept": chunk["kept"],
                    "language": pa.array(languages, pa.string()),
                    "score": scores,
                }
            )


def train_language_identifier(
    docs: DataFrame,
    families: Mapping[str, Sequence[str]] = LANGUAGE_FAMILIES,
    max_examples: int = MAX_EXAMPLES,
    cost: float = 1.0,
    text_col: str = "text",
    language_col: str = "lang",
) -> LanguageIdentifier:
    """Train the SVMs on a stratified sample of at most ``max_examples`` full texts, with an equal quota per language.

    Rows with a null language, or a text that is null or has no letters, are ignored. An empty input yields
    a model with no languages. Sampling is by text hash, so it is independent of partitioning and duplicates:
    each distinct (text, language) pair counts once. Every language gets at least one example. A label such
    as ``pt-BR`` belongs to the family of ``pt``. No other column is read. Raises ``ValueError`` if the labels
    would require more than ``MAX_SVMS`` SVMs.
    """
    text = sanitize_text(text_col)
    language = F.col(language_col).cast("string")
    labelled = docs.select(
        language.alias("language"), text.alias("text"), F.xxhash64(text).alias("draw")
    )
    labelled = labelled.where(
        F.col("language").isNotNull() & F.col("text").rlike(r"\p{L}")
    )
    stats_df = labelled.groupBy("language").agg(
        F.approx_count_distinct("draw"), F.min("draw")
    )
    language_stats = stats_df.limit(MAX_SVMS + 1).collect()
    family_groups = group_into_families(
        [row.language for row in language_stats], families
    )
    if (
        len(language_stats) > MAX_SVMS
        or sum(1 + len(group) * (len(group) - 1) // 2 for group in family_groups)
        > MAX_SVMS
    ):
        raise ValueError(
            f"The labels in {language_col} would take over {MAX_SVMS} machines."
        )
    if len(language_stats) < 2:
        return LanguageIdentifier(family_groups, {})

    def fit_group(examples: pa.Table) -> pa.Table:
        return _fit_svms(examples, cost)

    sample = _stratified_sample(
        labelled,
        language_stats,
        family_groups,
        quota=max(1, max_examples // len(language_stats)),
    )
    features = map_batches(
        sample, _featurize_batches, "family int, member int, draw long, cells binary"
    )
    training_df = features.withColumn(
        "problem", F.explode(F.array(F.lit(CROSS_FAMILY_PROBLEM), "family"))
    )
    grouped_by_problem = training_df.repartition(
        4 * len(family_groups), "problem"
    ).groupBy("problem")
    fitted = grouped_by_problem.applyInArrow(
        fit_group, "problem int, weights binary"
    ).collect()
    svms = {
        problem: np.frombuffer(weights, np.float32).reshape(-1, 2**HASH_BITS)
        for problem, weights in fitted
    }
    return LanguageIdentifier(family_groups, svms)


def group_into_families(
    languages: Sequence[str], families: Mapping[str, Sequence[str]]
) -> list[list[str]]:
    """Group languages by family, sorted alphabetically within each group and by first language across groups."""
    language_to_family = {
        language: family for family, members in families.items() for language in members
    }
    grouped = {}
    for language in sorted(languages):
        family = language_to_family.get(language) or language_to_family.get(
            re.split("[-_]", language)[0].lower()
        )
        grouped.setdefault(family or (language,), []).append(language)
    return list(grouped.values())


def _stratified_sample(
    labelled: DataFrame,
    language_stats: Sequence[tuple],
    families: Sequence[Sequence[str]],
    quota: int,
) -> DataFrame:
    """Sample the ``quota`` distinct texts with the lowest hashes (``draw``) for each language.

    A hash threshold first filters each language to roughly its quota, so the remaining rows are never shuffled.
    Duplicates share a hash and are removed map-side before the shuffle.
    """
    language_indices = {
        name: (family, member)
        for family, names in enumerate(families)
        for member, name in enumerate(names)
    }
    thresholds = [
        (
            name,
            *language_indices[name],
            max(
                min_hash,
                min(
                    int(2**64 * OVERSAMPLING_FACTOR * quota / n_texts) - 2**63,
                    2**63 - 1,
                ),
            ),
        )
        for name, n_texts, min_hash in language_stats
    ]
    thresholds_df = create_local_df(
        labelled.sparkSession,
        thresholds,
        "language string, family int, member int, last_draw long",
    )
    candidates_df = labelled.join(F.broadcast(thresholds_df), "language").where(
        F.col("draw") <= F.col("last_draw")
    )
    distinct_df = candidates_df.select("family", "member", "draw", "text").distinct()
    rank = F.row_number().over(Window.partitionBy("family", "member").orderBy("draw"))
    return distinct_df.withColumn("place", rank).where(F.col("place") <= quota)


def _featurize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack each text's sparse features into at most four bytes per hash bucket, regardless of text length."""
    for chunk in iter_chunks(batches, "text", CHUNK_BYTES):
        features = hashed_ngram_features(chunk["text"])
        entries = np.empty(len(features.columns), SPARSE_ENTRY_DTYPE)
        entries["column"], entries["value"] = features.columns, features.values
        packed = to_binary_array(
            entries.view(np.uint8), features.offsets * SPARSE_ENTRY_DTYPE.itemsize
        )
        yield chunk.select(["family", "member", "draw"]).append_column("cells", packed)


def _fit_svms(examples: pa.Table, cost: float) -> pa.Table:
    """Fit the SVMs for one problem: one-vs-rest across families, or one-vs-one within a family."""
    examples = examples.sort_by(
        [("draw", "ascending"), ("family", "ascending"), ("member", "ascending")]
    )
    data, offsets = to_byte_buffers(examples["cells"].combine_chunks())
    entries = data.view(SPARSE_ENTRY_DTYPE)
    problem = examples["problem"][0].as_py()
    features = SparseRows(
        entries["column"].copy(),
        entries["value"].astype(np.float32),
        offsets // SPARSE_ENTRY_DTYPE.itemsize,
        2**HASH_BITS,
    )
    classes = examples[
        "family" if problem == CROSS_FAMILY_PROBLEM else "member"
    ].to_numpy()
    n_classes = classes.max() + 1

    def fit_calibrated_svm(features: SparseRows, is_positive: np.ndarray) -> bytes:
        return apply_platt_scaling(
            fit_svm(features, is_positive, cost), features, is_positive
        ).tobytes()

    if problem == CROSS_FAMILY_PROBLEM:
        weights = [
            fit_calibrated_svm(features, classes == family)
            for family in range(n_classes)
            if n_classes > 1
        ]
    else:
        pairs = (
            (first, np.isin(classes, (first, second)))
            for first, second in combinations(range(n_classes), 2)
        )
        weights = [
            fit_calibrated_svm(features.where(in_pair), classes[in_pair] == first)
            for first, in_pair in pairs
        ]
    return pa.table(
        {"problem": pa.array([problem], pa.int32()), "weights": [b"".join(weights)]}
    )
