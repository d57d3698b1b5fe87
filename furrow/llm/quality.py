"""Quality filtering with thresholds that adapt to each language and source.

Two base rules apply everywhere and reject texts that are too short or too repetitive. All other
thresholds are learned from the corpus: each signal gets a quantile sketch per language and source,
outlier fences are derived from its quartiles, and documents are joined to their group's fences. A
symbol ratio that is normal for code is therefore still flagged in prose.

Only built-in DataFrame functions are used.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_remove,
    col,
    collect_list,
    concat_ws,
    expr,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    map_from_entries,
    regexp_count,
    regexp_extract_all,
    sequence,
    shiftleft,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from furrow.llm.columns import (
    ID_COLUMNS,
    let,
    pack_rows,
    array_sum,
    passthrough_columns,
    sanitize_text,
)
from furrow.llm.quantiles import build_sketches, merge_sketches, estimate_quantiles
from furrow.operators.joins import join_salted
from furrow.runtime import materialize

# Whitespace follows Java regex semantics: the space character and U+0009 to U+000D.
_WORD = r"\S+"
_COUNTED_CHARACTERS = {
    "n_symbols": r"[#*$%&|<>]",
    "n_capitals": r"\p{Lu}",
    "n_non_letters": f"[{re.escape(string.digits + string.punctuation)}]",
}


@dataclass(frozen=True)
class QualitySignal:
    """A ratio of two counts. High outliers are flagged, as are low outliers if ``two_sided``.

    ``sample`` names the count used as the sample size. ``burst`` is the overdispersion factor: how
    many occurrences tend to cluster together, like digits in a number or capitals in a title.
    """

    name: str
    count: str
    per: str
    two_sided: bool = False
    sample: str = "n_words"
    burst: float = 1.0

    def value(self) -> Column:
        """Compute the signal from the ``counts`` struct column."""
        return try_divide(f"counts.{self.count}", f"counts.{self.per}")


SIGNALS = (
    QualitySignal("word_length", "word_chars", "n_words", two_sided=True),
    QualitySignal("symbols", "n_symbols", "n_words", burst=4.0),
    QualitySignal("non_letters", "n_non_letters", "word_chars", burst=4.0),
    QualitySignal("capitals", "n_capitals", "word_chars", burst=4.0),
    QualitySignal("echoes", "n_echoes", "n_words"),
    QualitySignal("duplicate_lines", "n_dup_lines", "n_lines", sample="n_lines"),
)


@dataclass(frozen=True)
class QualityRules:
    """Settings for the base rules and outlier fences.

    Each fence lies ``reach`` effective IQRs beyond its quartile. A group's quartiles are shrunk
    towards its parent group's, which act as a prior worth ``prior_docs`` documents. Ratios in short
    texts are noisy, so they are shrunk towards the median with a prior worth ``prior_words`` words.
    """

    min_words: int = 10
    repeat_window: int = 5
    max_repeat_percent: int = 20
    signals: Sequence[QualitySignal] = SIGNALS
    reach: float = 3.0
    prior_docs: float = 5.0
    prior_words: int = 20

    def __post_init__(self) -> None:
        if self.repeat_window < 2 or not self.signals:
            raise ValueError("a window needs two words, and the rules need a signal")


def _count_repeated_ngram_words(words: Column, width: int) -> Column:
    """Count the words covered by n-grams of length ``width`` that occur more than once."""

    def ngram_at(start: Column) -> Column:
        return concat_ws(" ", *(words[start + offset] for offset in range(width)))

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, index: Column) -> Column:
            before, after = (
                get(sorted_ngrams, index + offset)["window"] for offset in (-1, 1)
            )
            return (before == ngram["window"]) | (after == ngram["window"])

        return sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        def non_overlapping_length(start: Column, index: Column) -> Column:
            return least(get(starts, index + 1) - start, lit(width))

        return array_sum(transform(starts, non_overlapping_length))

    starts = sequence(lit(0), F.size(words) - width)
    ngrams = transform(
        starts, lambda i: struct(ngram_at(i).alias("window"), i.alias("start"))
    )
    return let(let(sort_array(ngrams), find_duplicate_starts), count_covered_words)


def _combine_hashes(hashes_col: str, offset: int, shift: int) -> Column:
    """Left-shift each hash in an array and XOR it with the hash ``offset`` positions later."""
    size = greatest(F.size(hashes_col) - offset, lit(0))
    left = F.slice(hashes_col, 1, size)
    right = F.slice(hashes_col, 1 + offset, size)
    return zip_with(left, right, lambda a, b: shiftleft(a, shift).bitwiseXOR(b))


def _with_counts(df: DataFrame, width: int) -> DataFrame:
    """Replace ``text`` with a ``counts`` struct. ``n_echoes`` counts immediately repeated words."""
    other_cols = [name for name in df.columns if name != "text"]
    df = (
        df.withColumn("words", regexp_extract_all("text", lit(_WORD), 0))
        .withColumn(
            "lines", F.filter(split("text", "\n"), lambda line: line.rlike(_WORD))
        )
        .withColumn("hashes", transform("words", lambda word: xxhash64(word)))
        .withColumn("steps", _combine_hashes("hashes", 1, 0))
        .withColumn("windows", col("steps"))
    )
    # Equal n-grams have equal XORs of adjacent word hashes. Combining these cheaply rules out
    # duplicates in most texts, so only the rest need their n-grams built and sorted.
    hashed_width = 2
    while hashed_width < width:
        offset = min(hashed_width - 1, width - hashed_width)
        df = df.withColumn(
            "windows", _combine_hashes("windows", offset, hashed_width - 1)
        )
        hashed_width += offset
    may_repeat = F.size(array_distinct("windows")) < F.size("windows")
    count_exprs = {
        "n_words": F.size("words"),
        "word_chars": length(concat_ws("", "words")),
        **{
            name: regexp_count("text", lit(p))
            for name, p in _COUNTED_CHARACTERS.items()
        },
        "n_lines": F.size("lines"),
        "n_dup_lines": F.size("lines") - F.size(array_distinct("lines")),
        "n_repeat_words": when(
            may_repeat, _count_repeated_ngram_words(col("words"), width)
        ).otherwise(0),
        "n_echoes": F.size("steps") - F.size(array_remove("steps", 0)),
    }
    counts = struct(
        *(count.cast("long").alias(name) for name, count in count_exprs.items())
    )
    return df.select(*other_cols, counts.alias("counts"))


def _fails_base_rules(rules: QualityRules) -> Column:
    n_words = col("counts.n_words")
    n_repeated = col("counts.n_repeat_words")
    return (n_words < rules.min_words) | (
        100 * n_repeated > rules.max_repeat_percent * n_words
    )


def _blend_group_estimates(
    levels: Column, names: Iterable[str], prior_docs: float
) -> Column:
    """Blend estimates from the coarsest level to the finest, weighting each by its sample size."""

    def blend(prior: Column, level: Column) -> Column:
        weight = level["n"] / (level["n"] + prior_docs)
        return struct(
            *((prior[q] + weight * (level[q] - prior[q])).alias(q) for q in names)
        )

    return aggregate(
        levels, struct(*(levels[0][name].alias(name) for name in names)), blend
    )


def _fit_outlier_fences(counts_df: DataFrame, rules: QualityRules) -> DataFrame:
    """Return each ``peers`` group's size (``members``) and quartiles by signal (``fences``)."""
    # Estimate the rate of events not observed in a text with Laplace's rule of succession.
    unseen_rates = {
        f"unseen_in_{s.sample}": 1 / (col("counts")[s.sample] + 2)
        for s in rules.signals
    }
    metrics = {s.name: s.value() for s in rules.signals} | unseen_rates
    values = (
        struct(lit(name).alias("signal"), x.alias("x")) for name, x in metrics.items()
    )
    signals_df = counts_df.filter(~_fails_base_rules(rules)).select(
        "peers", inline(array(*values))
    )
    # Roll each group up to every prefix of its key; the empty prefix covers the whole corpus.
    rollup_keys = expr(
        "explode(transform(sequence(0, size(peers)), n -> slice(peers, 1, n)))"
    )
    sketches_df = build_sketches(signals_df, "x", ["peers", "signal"]).withColumn(
        "pool", rollup_keys
    )
    ranks = {"lower": 0.25, "median": 0.5, "upper": 0.75}
    group_cols = ["pool", "signal"]
    quartiles_df = estimate_quantiles(
        merge_sketches(sketches_df, group_cols), group_cols, ranks
    )

    levels = sort_array(collect_list(struct(F.size("pool"), "n", *ranks)))
    fence_entry = struct(
        "signal", _blend_group_estimates(col("levels"), ranks, rules.prior_docs)
    )
    group_sizes_df = counts_df.groupBy("peers").agg(F.count("*").alias("members"))
    return (
        group_sizes_df.withColumn("pool", rollup_keys)
        .join(quartiles_df, "pool")
        .groupBy("peers", "members", "signal")
        .agg(levels.alias("levels"))
        .groupBy("peers", "members")
        .agg(map_from_entries(collect_list(fence_entry)).alias("fences"))
    )


def _effective_iqr(
    signal: QualitySignal, quartiles: Column, rules: QualityRules
) -> Column:
    """Return the larger of the group's IQR and the sampling error at its upper quartile.

    The error is that of a Poisson rate for a text of this length, so the group's IQR dominates for
    longer texts. Both the rate and the IQR are floored at the rate that could go unobserved in the
    group's shorter texts. Otherwise, a group in which most documents have no symbols would reject
    every document that has one. Quantiles beyond the quartiles are not used, because even a few
    low-quality documents would skew them.
    """
    unseen_rate = col("fences")[f"unseen_in_{signal.sample}"]["upper"]
    sample_size = col("counts")[signal.sample]
    rate = greatest(quartiles["upper"], unseen_rate, try_divide(lit(1), sample_size))
    std_error = sqrt(
        signal.burst * rate / greatest(sample_size, lit(max(rules.min_words, 1)))
    )
    return greatest(quartiles["upper"] - quartiles["lower"], unseen_rate, std_error)


def _rule_violation(signal: QualitySignal, rules: QualityRules) -> Column:
    quartiles = col("fences")[signal.name]
    n_words = col("counts.n_words")
    weight = try_divide(n_words, n_words + rules.prior_words)
    smoothed = quartiles["median"] + weight * (signal.value() - quartiles["median"])
    margin = rules.reach * _effective_iqr(signal, quartiles, rules)
    lower_fence = quartiles["lower"] - margin
    upper_fence = quartiles["upper"] + margin
    is_outlier = (smoothed > upper_fence) | (
        lit(signal.two_sided) & (smoothed < lower_fence)
    )
    return when(is_outlier, signal.name)


def evaluate_quality(
    docs: DataFrame,
    group_cols: Sequence[str] = ("lang", "source"),
    rules: QualityRules = QualityRules(),
    carry: Sequence[str] = ID_COLUMNS,
) -> DataFrame:
    """Return each row's text statistics, ``base_failed``, ``broken_rules`` and ``kept``.

    Reads ``doc_id``, ``text`` and ``group_cols``, ordered coarsest first. A null id, language or
    source is treated as an ordinary value. Null and empty texts have no words and fail the base
    rules; long texts are not truncated. Duplicate rows are each sketched and evaluated, and a value
    exactly on a fence is kept. Fences reflect a group's majority, so they widen if more than a
    quarter of the group is low quality.

    Texts are read once and never shuffled unless included in ``carry``.
    """
    aliases = {name: f"carried_{index}" for index, name in enumerate(carry)}
    input_df = docs.select(
        *(col(name).alias(alias) for name, alias in aliases.items()),
        array(*(col(name).cast("string") for name in group_cols))
        .cast("array<string>")
        .alias("peers"),
        F.hash("doc_id").alias("salt"),
        sanitize_text().alias("text"),
    )
    counts_df = materialize(_with_counts(input_df, rules.repeat_window))

    fences_df = materialize(_fit_outlier_fences(counts_df, rules))
    joined_df = join_salted(counts_df, fences_df, "peers", "members", "salt", "left")
    violations = array_compact(
        array(*(_rule_violation(signal, rules) for signal in rules.signals))
    )
    output_cols = {
        name: col("counts")[name] for name in counts_df.schema["counts"].dataType.names
    } | {
        "base_failed": _fails_base_rules(rules),
        "broken_rules": violations,
        "kept": ~_fails_base_rules(rules) & (F.size(violations) == 0),
    }
    return joined_df.select(
        *(
            col(aliases[name]).alias(name)
            for name in passthrough_columns(carry, output_cols)
        ),
        *(column.alias(name) for name, column in output_cols.items()),
    )


def filter_quality(
    docs: DataFrame,
    group_cols: Sequence[str] = ("lang", "source"),
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Return the rows that pass :func:`evaluate_quality`, with all columns unchanged."""
    packed_df = pack_rows(docs, "doc_id", "text", *group_cols)
    return (
        evaluate_quality(packed_df, group_cols, rules, carry=["row"])
        .filter("kept")
        .select("row.*")
    )
