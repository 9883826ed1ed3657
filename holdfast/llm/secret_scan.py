"""Secret detection and redaction using only column expressions: no shuffle and no Python on the executors.

Three regex rules match common credential formats. Any other long run of key characters is a candidate
for three randomness tests over the alphabet of its inferred encoding: chi-squared uniformity, a runs
test on letter case or another binary split, and serial correlation. For random strings the combined
statistic follows a chi-squared distribution, while for words, paths and counters it grows with length.
Under the null hypothesis of ordinary text, a longer candidate with a low statistic therefore gets a
smaller p-value. The Benjamini-Hochberg procedure controls the false discovery rate within each text.
"""

import string
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.llm.columns import let, prefix_scan, sanitize_text


class SecretRule(NamedTuple):
    """A regex rule. Capture ``group`` is the secret; it must end the match and have at least ``min_length`` characters."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


class Encoding(NamedTuple):
    """An encoding's alphabet, ordered by symbol value, and its parameters for the randomness tests.

    The chi-squared test counts the symbols in each of the ``cells``, and the runs test counts transitions
    between ``marked`` and unmarked symbols. ``departure`` is the per-symbol non-centrality: how much each
    symbol adds to the combined statistic in the most random-looking ordinary strings.
    """

    pattern: str
    alphabet: str
    cells: Sequence[str]
    marked: str
    departure: float


ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
SECRET_RULES = (
    SecretRule("assign", ASSIGNMENT_PATTERN, group=2, min_length=6),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)
RANDOM_KIND = "random"
SECRET_KINDS = (*(rule.kind for rule in SECRET_RULES), RANDOM_KIND)

_LOWER = string.ascii_lowercase
_UPPER = string.ascii_uppercase
_DIGITS = string.digits
# Letters with high, medium and low frequency in words. Capitals start words, so they are more evenly distributed.
_LOWERCASE_CELLS = ("aeinorst", "cdghlmpu", "bfjkqvwxyz")
_UPPERCASE_CELLS = tuple(cell.upper() for cell in _LOWERCASE_CELLS)
_MIXED_CELLS = (*_LOWERCASE_CELLS, "ACDEILMNOPRSTU", "BFGHJKQVWXYZ", _DIGITS)
_TWO_DIGITS_LOOKAHEAD = r"(?=\D*+\d\D*+\d)"
# The first matching encoding is used. Single-case letters without digits count as a word, not base32 or base36. The
# mixed-case departure is tuned for a false positive rate below 0.1% on identifiers, paths and addresses in source code.
ENCODINGS = (
    Encoding(
        r"^[0-9a-f]++$",
        _DIGITS + "abcdef",
        "01 23 45 67 89 ab cd ef".split(),
        "89abcdef",
        1.0,
    ),
    Encoding(
        r"^[0-9A-F]++$",
        _DIGITS + "ABCDEF",
        "01 23 45 67 89 AB CD EF".split(),
        "89ABCDEF",
        1.0,
    ),
    Encoding(
        rf"^{_TWO_DIGITS_LOOKAHEAD}[A-Z2-7]++$",
        _UPPER + "234567",
        (*_UPPERCASE_CELLS, "234567"),
        _UPPER[:16],
        0.7,
    ),
    Encoding(
        rf"^{_TWO_DIGITS_LOOKAHEAD}[A-Z0-9]++$",
        _DIGITS + _UPPER,
        (*_UPPERCASE_CELLS, _DIGITS),
        _DIGITS,
        0.7,
    ),
    Encoding(
        rf"^{_TWO_DIGITS_LOOKAHEAD}[a-z0-9]++$",
        _DIGITS + _LOWER,
        (*_LOWERCASE_CELLS, _DIGITS),
        _DIGITS,
        0.7,
    ),
    Encoding(r"^[A-Za-z0-9]++$", _UPPER + _LOWER + _DIGITS, _MIXED_CELLS, _LOWER, 1.2),
    Encoding(r"", _UPPER + _LOWER + _DIGITS + "+/", (*_MIXED_CELLS, "+/"), _LOWER, 1.2),
)
KEY_CHARACTER_PATTERN = "[A-Za-z0-9+/_-]"
# Long candidates are split into symbols one window at a time to bound memory usage.
WINDOW = 4096
MASKING_BLOCK_SIZE = 256
SPANS_TYPE = "array<struct<kind: string, start: int, end: int>>"


def find_secret_spans(
    text: Column,
    false_discovery_rate: float = 0.05,
    min_length: int = 20,
    whole_matches: bool = False,
) -> Column:
    """Return the ``(kind, start, end)`` of each secret, sorted by start and then in ``SECRET_KINDS`` order.

    Offsets are zero-based code point indices with exclusive ends. Spans of the same kind never overlap, but
    spans of different kinds may. The randomness tests apply to non-numeric candidates of at least ``min_length``
    characters. An assignment's span covers only its value, or starts at its name if ``whole_matches`` is set.
    """

    def find_sorted_spans(bound_text: Column) -> Column:
        by_kind = [
            _find_rule_spans(bound_text, rule, whole_matches) for rule in SECRET_RULES
        ]
        by_kind.append(_find_random_spans(bound_text, false_discovery_rate, min_length))
        return F.array_sort(
            F.concat(
                *(
                    F.transform(spans, _make_span_builder(rank))
                    for rank, spans in enumerate(by_kind)
                )
            )
        )

    kinds = F.array(*map(F.lit, SECRET_KINDS))
    return F.transform(
        let(text, find_sorted_spans),
        lambda span: F.struct(kinds[span.rank], span.start, span.end),
    ).cast(SPANS_TYPE)


def scan_secrets(
    docs: DataFrame,
    false_discovery_rate: float = 0.05,
    id_col: str = "doc_id",
    text_col: str = "text",
    whole_matches: bool = False,
) -> DataFrame:
    """Return ``(id, spans)`` for every row, including duplicates. Null and empty texts have no spans.

    Texts and candidates are never truncated. An empty input gives no rows, and other columns are not
    read, regardless of their names.
    """
    spans = find_secret_spans(
        sanitize_text(text_col), false_discovery_rate, whole_matches=whole_matches
    )
    return docs.select(id_col, spans.alias("spans"))


def redact_secrets(
    docs: DataFrame,
    mask: str = "[SECRET]",
    false_discovery_rate: float = 0.05,
    text_col: str = "text",
) -> DataFrame:
    """Replace each group of overlapping or adjacent secret spans with ``mask``.

    Null texts and texts without secrets are unchanged. Duplicate rows are kept and long texts are not
    truncated. Other columns pass through regardless of their names, and an empty input stays empty.
    """
    text = sanitize_text(text_col)
    secret_spans = find_secret_spans(text, false_discovery_rate)
    masked = let(
        secret_spans,
        lambda spans: F.when(
            F.size(spans) > 0, _mask_spans(text, spans, mask)
        ).otherwise(F.col(text_col)),
    )
    return docs.withColumn(text_col, masked)


def run_randomness_tests(candidate: Column) -> Column:
    """Return ``(chi_squared, runs, serial, p_value)`` for a string; ``runs`` and ``serial`` are z-scores."""

    def run_tests(encoding: Column, symbols: Column) -> Column:
        def add_p_value(stats: Column) -> Column:
            noncentrality = F.length(symbols) * encoding.departure
            dof = (F.size(encoding.cells) - 1) + 1 + 1
            return stats.withField("p_value", _p_value(stats, noncentrality, dof))

        def compute_statistics(products: Column) -> Column:
            # A transition between marked and unmarked symbols starts a new run and has a negative product.
            stddev = F.sqrt(F.greatest(F.length(symbols) - 1, F.lit(1)))
            runs = -products.sides / stddev
            serial = products.values / stddev
            chi_squared = _chi_squared(symbols, encoding)
            return F.struct(
                chi_squared.alias("chi_squared"),
                runs.alias("runs"),
                serial.alias("serial"),
            )

        return let(
            let(_neighbour_products(symbols, encoding), compute_statistics), add_p_value
        )

    def to_struct(encoding: Encoding) -> Column:
        fields = encoding._asdict() | {"cells": list(encoding.cells)}
        return F.struct(*(F.lit(value).alias(name) for name, value in fields.items()))

    inferred = F.coalesce(
        *(
            F.when(candidate.rlike(encoding.pattern), to_struct(encoding))
            for encoding in ENCODINGS
        )
    )
    # URL-safe base64 differs from standard base64 only in its last two symbols.
    inputs = F.struct(
        inferred.alias("encoding"), F.translate(candidate, "-_", "+/").alias("symbols")
    )
    return let(inputs, lambda bound: run_tests(bound.encoding, bound.symbols))


def _chi_squared(symbols: Column, encoding: Column) -> Column:
    def add_cell(total: Column, cell: Column) -> Column:
        n = F.octet_length(symbols)
        observed = n - F.octet_length(
            F.call_function("translate", symbols, cell, F.lit(""))
        )
        expected = n * (F.length(cell) / F.length(encoding.alphabet))
        return total + F.pow(observed - expected, 2) / expected

    return F.aggregate(encoding.cells, F.lit(0.0), add_cell)


def _neighbour_products(symbols: Column, encoding: Column) -> Column:
    """Sum the lag-1 products of the standardised marked indicators (``sides``) and symbol values (``values``)."""
    alphabet_size = F.octet_length(encoding.alphabet)
    p_marked = F.octet_length(encoding.marked) / alphabet_size

    def make_accumulator(*fields: Column) -> Column:
        return F.struct(
            *(
                field.alias(name)
                for field, name in zip(fields, ("side", "value", "sides", "values"))
            )
        )

    def add_symbol(acc: Column, symbol: Column) -> Column:
        side = (F.contains(encoding.marked, symbol).cast("int") - p_marked) / F.sqrt(
            p_marked * (1 - p_marked)
        )
        value = (
            F.call_function("instr", encoding.alphabet, symbol)
            - (alphabet_size + 1) / 2
        ) / F.sqrt((alphabet_size * alphabet_size - 1) / 12)
        return make_accumulator(
            side, value, acc.sides + acc.side * side, acc.values + acc.value * value
        )

    windows = F.regexp_extract_all(symbols, F.lit(f".{{1,{WINDOW}}}+"), 0)
    initial = make_accumulator(*[F.lit(0.0)] * 4)
    return F.aggregate(
        windows,
        initial,
        lambda acc, window: F.aggregate(F.split(window, ""), acc, add_symbol),
    )


def _p_value(stats: Column, noncentrality: Column, dof: Column) -> Column:
    """Approximate the probability that ordinary text gives a combined statistic this low.

    This is the lower tail of a non-central chi-squared distribution. The statistic's square root is
    approximately normal, and the normal CDF is approximated by a logistic function of a cubic.
    """
    statistic = stats.chi_squared + F.pow(stats.runs, 2) + F.pow(stats.serial, 2)
    mean = noncentrality + dof
    variance = (noncentrality + dof / 2) / mean
    z = (F.sqrt(statistic) - F.sqrt(mean - variance)) / F.sqrt(variance)
    return 1 / (1 + F.exp(-1.5976 * z - 0.070566 * F.pow(z, 3)))


def _find_matches(text: Column, pattern: str) -> Column:
    """Return ``(end, value)`` for the leftmost matches. End offsets are a prefix sum of gap and match lengths."""

    def add_end_offsets(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        ends = prefix_scan(
            F.zip_with(
                gaps, matches, lambda gap, value: F.length(gap) + F.length(value)
            )
        )
        ends = F.when(F.size(matches) > 0, ends).otherwise(F.array().cast("array<int>"))
        return F.zip_with(
            ends,
            matches,
            lambda end, value: F.struct(end.alias("end"), value.alias("value")),
        )

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), add_end_offsets)


def _find_rule_spans(text: Column, rule: SecretRule, whole_matches: bool) -> Column:
    def extract_secret(match: Column) -> Column:
        return F.regexp_extract(match.value, rule.pattern, rule.group)

    matches = F.filter(
        _find_matches(text, rule.pattern),
        lambda match: F.length(extract_secret(match)) >= rule.min_length,
    )
    return (
        matches
        if whole_matches
        else F.transform(
            matches, lambda match: match.withField("value", extract_secret(match))
        )
    )


def _find_random_spans(text: Column, fdr: float, min_length: int) -> Column:
    matches = _find_matches(
        text, f"(?<!{KEY_CHARACTER_PATTERN}){KEY_CHARACTER_PATTERN}{{{min_length},}}+"
    )
    candidates = F.filter(matches, lambda match: match.value.rlike(r"\D"))

    def add_p_value(match: Column) -> Column:
        return F.struct(
            run_randomness_tests(match.value).p_value.alias("p"), match.alias("match")
        )

    def apply_benjamini_hochberg(ranked: Column) -> Column:
        passing_ranks = F.transform(
            ranked,
            lambda result, i: F.when(result.p <= fdr * (i + 1) / F.size(ranked), i + 1),
        )
        return F.transform(
            F.slice(ranked, 1, F.coalesce(F.array_max(passing_ranks), F.lit(0))),
            lambda result: result.match,
        )

    return let(
        F.array_sort(F.transform(candidates, add_p_value)), apply_benjamini_hochberg
    )


def _make_span_builder(rank: int):
    def build_span(match: Column) -> Column:
        start = match.end - F.length(match.value)
        return F.struct(
            start.alias("start"), F.lit(rank).alias("rank"), match.end.alias("end")
        )

    return build_span


def _mask_spans(text: Column, spans: Column, mask: str) -> Column:
    """Replace spans with ``mask``. The text is split into blocks once, because ``substring`` scans from the start."""

    def build_masked_text(bound: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            block_indices = F.sequence(
                F.floor(start / MASKING_BLOCK_SIZE),
                F.floor((end - 1) / MASKING_BLOCK_SIZE),
            )
            block_text = F.array_join(
                F.transform(block_indices, lambda index: bound.blocks[index]), ""
            )
            return F.when(
                start < end,
                F.substr(block_text, start % MASKING_BLOCK_SIZE + 1, end - start),
            ).otherwise("")

        def render_gap_and_mask(span: Column, i: Column) -> Column:
            previous_end = F.coalesce(F.get(bound.covered, i - 1), F.lit(0))
            starts_new_group = (i == 0) | (span.start > previous_end)
            return F.when(
                starts_new_group,
                F.concat(slice_text(previous_end, span.start), F.lit(mask)),
            ).otherwise("")

        suffix = slice_text(F.element_at(bound.covered, -1), F.length(text))
        return F.concat(
            F.array_join(F.transform(spans, render_gap_and_mask), ""), suffix
        )

    blocks = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{MASKING_BLOCK_SIZE}}}+"), 0)
    running_max_ends = prefix_scan(
        F.transform(spans, lambda span: span.end), F.greatest
    )
    return let(
        F.struct(blocks.alias("blocks"), running_max_ends.alias("covered")),
        build_masked_text,
    )
