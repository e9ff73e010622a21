"""Document quality filtering by heuristic text rules and per-host failure rates, using only built-in functions.

If most of a host's pages fail the rules, even those that pass are unlikely to be worth keeping. Failure rates from
small samples are unreliable, so each host's rate is shrunk towards a beta prior estimated from all hosts
(empirical Bayes).
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    avg,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    flatten,
    get,
    length,
    lit,
    lower,
    nullif,
    pmod,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sequence,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    trim,
    var_pop,
    when,
)

from starsift.functions.arrays import evaluated_once
from starsift.llm.staging import staged, text_or_empty
from starsift.operators.joins import MAX_BROADCAST_BYTES, join_lookup

WORD = r"[^\x20\x09-\x0D]+"
SYMBOL = r"[#*$%&|<>]"
REPEAT_WINDOW = 3
# Bounds on the prior's weight, measured in documents, so a large host's own data always outweighs the prior.
MIN_PRIOR_STRENGTH = 2.0
MAX_PRIOR_STRENGTH = 1000.0


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for the document-level and host-level quality rules."""

    min_words: int = 50
    max_repeat_percent: int = 50
    max_symbols_per_100_words: int = 25
    max_mean_word_length: int = 15
    max_host_failure_rate: float = 0.6

    def failures(self) -> Column:
        """Return an array of failed rule names, evaluated on the columns from :func:`compute_text_signals`."""
        n_words = col("n_words")
        conditions = {
            "too_short": n_words < self.min_words,
            "repetitive": 100 * col("n_repeat_words")
            > self.max_repeat_percent * n_words,
            "symbols": 100 * col("n_symbols")
            > self.max_symbols_per_100_words * n_words,
            "long_words": col("word_chars") > self.max_mean_word_length * n_words,
        }
        return array_compact(
            F.array(*[when(condition, name) for name, condition in conditions.items()])
        )


@dataclass(frozen=True)
class BetaPrior:
    """A beta prior over host failure rates, parameterised by ``mean`` and ``strength`` (alpha + beta)."""

    mean: float
    strength: float

    @classmethod
    def fit(cls, hosts: DataFrame) -> BetaPrior:
        """Fit the prior by the method of moments, correcting for the sampling variance of small hosts.

        Hosts are weighted equally, so a host that holds much of the corpus does not dominate the prior.
        """
        rate = col("host_failures") / col("host_documents")
        mean, variance, noise = hosts.agg(
            avg(rate), var_pop(rate), avg(1 / col("host_documents"))
        ).first()
        if not variance or noise == 1:
            return cls(mean or 0.0, MAX_PRIOR_STRENGTH)
        correlation = (variance / (mean * (1 - mean)) - noise) / (1 - noise)
        strength = 1 / correlation - 1 if correlation > 0 else MAX_PRIOR_STRENGTH
        return cls(mean, min(max(strength, MIN_PRIOR_STRENGTH), MAX_PRIOR_STRENGTH))

    def shrink(self, n_failures: Column, n_documents: Column) -> Column:
        """Return the posterior mean failure rate."""
        return (n_failures + self.mean * self.strength) / (n_documents + self.strength)


def domain_of(address: Column) -> Column:
    """Extract the lower-case host, without ``www.``, from a URL or bare host name. Return null if there is none."""
    host = regexp_extract(
        lower(trim(address)), r"^(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?([^/?#:]*)", 1
    )
    return nullif(regexp_replace(host, r"^www\.|\.$", ""), lit(""))


def _window_words(words: Column, start: Column) -> list[Column]:
    return [
        get(words, start + offset if offset else start)
        for offset in range(REPEAT_WINDOW)
    ]


def _adjacent_duplicates(
    array: Column, is_equal: Callable[[Column, Column], Column]
) -> Column:
    """Return the elements of a sorted array that match an adjacent element according to ``is_equal``."""
    return F.filter(
        array,
        lambda x, i: is_equal(x, get(array, i - 1)) | is_equal(x, get(array, i + 1)),
    )


def _hashed_windows(words: Column) -> Column:
    """Pack each word window's hash (high 32 bits) and start index (low 32 bits) into a long, and sort the result."""
    return sort_array(
        transform(
            words, lambda _, start: F.hash(*_window_words(words, start)) * 2**32 + start
        )
    )


def _candidate_windows(words: Column, window_hashes: Column) -> Column:
    """Return the windows with a duplicate hash, sorted by their words. Sorting all windows this way is much slower."""

    def unpack_window(packed: Column) -> Column:
        start = pmod(packed, lit(2**32)).cast("int")
        return struct(
            concat_ws(" ", *_window_words(words, start)).alias("words"),
            start.alias("start"),
        )

    candidates = _adjacent_duplicates(
        window_hashes, lambda left, right: shiftright(left.bitwiseXOR(right), 32) == 0
    )
    return sort_array(transform(candidates, unpack_window))


def _count_repeated_words(windows: Column) -> Column:
    starts = _adjacent_duplicates(
        windows, lambda left, right: left["words"] == right["words"]
    )["start"]
    return size(
        array_distinct(
            flatten(transform(starts, lambda i: sequence(i, i + REPEAT_WINDOW - 1)))
        )
    )


def compute_text_signals(documents: DataFrame, host_col: str = "source") -> DataFrame:
    """Return ``doc_id``, ``host`` and the counts used by the quality rules, computed without a shuffle.

    ``word_chars`` counts the characters in words, ``n_dup_lines`` the non-blank lines that duplicate an earlier
    line, and ``n_repeat_words`` the words covered by a trigram that occurs more than once in the text.
    """
    text = col("text")
    words = col("words")
    lines = col("lines")
    texts = documents.select(
        "doc_id", domain_of(col(host_col)).alias("host"), text_or_empty().alias("text")
    )
    texts = texts.withColumn(
        "words", evaluated_once(regexp_extract_all(text, lit(WORD), 0))
    )
    texts = texts.withColumn("hashed", evaluated_once(_hashed_windows(words)))
    texts = texts.withColumn(
        "windows", evaluated_once(_candidate_windows(words, col("hashed")))
    )
    texts = texts.withColumn(
        "lines", F.filter(split(text, "\n"), lambda line: line.rlike(WORD))
    )
    signals = {
        "n_words": size(words),
        "word_chars": length(concat_ws("", words)),
        "n_symbols": regexp_count(text, lit(SYMBOL)),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(col("windows")),
    }
    return texts.select(
        "doc_id",
        "host",
        *[value.cast("bigint").alias(name) for name, value in signals.items()],
    )


def score_hosts(rule_results: DataFrame, max_failure_rate: float) -> DataFrame:
    """Aggregate ``failed_rules`` by ``host`` into counts, a smoothed failure rate and a ``host_blocked`` flag."""
    counts = (
        count("*").alias("host_documents"),
        count_if(size("failed_rules") > 0).alias("host_failures"),
    )
    hosts = staged(
        rule_results.where(col("host").isNotNull()).groupBy("host").agg(*counts)
    )
    rate = F.round(
        BetaPrior.fit(hosts).shrink(col("host_failures"), col("host_documents")), 9
    )
    return hosts.withColumns(
        {"host_failure_rate": rate, "host_blocked": rate > max_failure_rate}
    )


def apply_quality_rules(
    documents: DataFrame,
    thresholds: QualityThresholds = QualityThresholds(),
    host_col: str = "source",
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Return each document's text signals, ``failed_rules``, host statistics and ``kept`` flag.

    ``host_col`` names a column of URLs or host names. A document is kept if it passes every rule and its host is not
    blocked. Documents without a host are evaluated on the rules alone, and those without text fail as too short.
    Duplicate rows each produce an output row and count towards their host, regardless of id. Long texts are not
    truncated. Other columns are ignored, and empty input produces empty output.
    """
    rule_results = staged(compute_text_signals(documents, host_col)).withColumn(
        "failed_rules", thresholds.failures()
    )
    hosts = score_hosts(rule_results, thresholds.max_host_failure_rate)
    joined = join_lookup(
        rule_results,
        hosts,
        "host",
        "left",
        struct("doc_id", "word_chars"),
        max_broadcast_bytes,
    )
    is_blocked = coalesce("host_blocked", lit(False))
    flags = {
        "host_blocked": is_blocked,
        "kept": (size("failed_rules") == 0) & ~is_blocked,
    }
    return joined.select(*rule_results.columns, *hosts.columns[1:]).withColumns(flags)
