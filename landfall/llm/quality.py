"""Quality rules for documents, and verdicts on the hosts they come from. Built-in functions only.

Each document is measured within its own row. Rule failures are then counted by domain, and each
domain's failure rate is shrunk towards a beta prior fitted to all domains, so that two bad pages
do not condemn a host while two thousand do. A rejected host loses even those of its documents
that slipped past the rules.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    arrays_zip,
    coalesce,
    col,
    concat_ws,
    count_if,
    flatten,
    get,
    greatest,
    isnotnull,
    length,
    lit,
    lower,
    nullif,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    replace,
    sequence,
    sort_array,
    sqrt,
    transform,
    trim,
    when,
)

from landfall.llm.corpus import row_key
from landfall.operators.joins import broadcast_if_small, join_group_aggregates
from landfall.storage.scratch import materialize

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_SYMBOLS = "#*$%&|<>"
_HOST_PATTERN = r"^(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?(?:www\.)?([^/?#:]*)"
_METRIC_COLS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


@dataclass(frozen=True)
class QualityRules:
    """Limits for a document and for a host. The first two are the base rules."""

    min_words: int = 50
    max_repeat_percent: int = 50
    max_symbols_per_word: float = 0.1
    # Of the characters in lines, so that a repeated heading or footer does not fail a page.
    max_duplicate_line_share: float = 0.4
    mean_word_length: tuple[float, float] = (2.0, 15.0)
    # A host is rejected if its shrunk failure rate is above both this and the prior's mean, the
    # latter by `host_deviations` standard deviations of its posterior.
    max_host_failure_rate: float = 0.5
    host_deviations: float = 2.0
    # The prior counts for at least and at most this many documents.
    prior_strength: tuple[float, float] = (5.0, 1000.0)

    def base_failures(self) -> dict[str, Column]:
        """Whether a measured document fails each base rule."""
        words = col("n_words")
        return {
            "short": words < self.min_words,
            "repetitive": 100 * col("n_repeat_words") > self.max_repeat_percent * words,
        }

    def failures(self) -> dict[str, Column]:
        """Whether a measured document fails each rule."""
        words, (shortest, longest) = col("n_words"), self.mean_word_length
        repeated = col("line_chars") - col("distinct_line_chars")
        return self.base_failures() | {
            "symbols": col("n_symbols") > self.max_symbols_per_word * words,
            "duplicate_lines": repeated
            > self.max_duplicate_line_share * col("line_chars"),
            "word_length": ~col("word_chars").between(
                shortest * words, longest * words
            ),
        }


def evaluate_documents(
    docs: DataFrame, rules: QualityRules = QualityRules(), host: str = "source"
) -> DataFrame:
    """Every row's measures, the rules it fails, its host's verdict, and whether it is `kept`.

    Words end at ASCII white space. `word_chars` counts their code points, `n_symbols` the
    characters `#*$%&|<>`, `n_dup_lines` the lines with a word that equal an earlier line, and
    `n_repeat_words` the words inside three-word windows that occur more than once. The column
    `host` holds a host name or a URL. A document is kept if it fails no rule and its host is not
    rejected.

    A null or empty text has no words and fails as short; texts of any length are read whole. A
    value exactly at a limit passes. Rows without a host are judged by their own text alone.
    Repeated rows and rows without an id are each counted and returned. Other columns are
    ignored, and an empty table gives no rows.
    """
    return _apply_quality_rules(docs, rules, host).drop("row")


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules(), host: str = "source"
) -> DataFrame:
    """The rows that `judge_documents` keeps, with all their columns."""
    rejected = materialize(
        _apply_quality_rules(docs, rules, host)
        .filter("NOT kept")
        .select("row")
        .distinct()
    )
    return docs.join(
        broadcast_if_small(rejected),
        _document_key(host) == rejected["row"],
        "left_anti",
    )


def evaluate_hosts(
    measured: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Per `domain`: its documents, their failures by rule, the shrunk rate and the verdict."""
    failures = rules.failures()
    hosts = materialize(
        measured.groupBy("domain").agg(
            F.count("*").alias("n_documents"),
            count_if(greatest(*failures.values())).alias("n_failed"),
            *(
                count_if(failed).alias(f"n_failed_{name}")
                for name, failed in failures.items()
            ),
        )
    ).filter(isnotnull("domain"))
    mean, strength = fit_beta_prior(hosts, *rules.prior_strength)
    evidence = col("n_documents") + strength
    rate = (col("n_failed") + mean * strength) / evidence
    deviation = sqrt(rate * (1 - rate) / (evidence + 1))
    stands_out = rate - rules.host_deviations * deviation > mean
    rejected = (rate > rules.max_host_failure_rate) & stands_out
    return hosts.withColumns({"host_failure_rate": rate, "host_rejected": rejected})


def fit_beta_prior(
    hosts: DataFrame, weakest: float, strongest: float
) -> tuple[float, float]:
    """The mean and the strength (alpha + beta) of the hosts' failure rates, by their moments.

    The rates' spread beyond what chance gives to hosts of these sizes is the correlation within
    a host, which is 1 / (strength + 1) (Kleinman, "Proportions with extraneous variance", 1973).
    """
    size = col("n_documents").cast("double")
    failed = col("n_failed").cast("double")
    sums = map(F.sum, (size, size * size, failed, failed * failed / size))
    n_hosts, total, total_squares, failures, weighted_squares = hosts.agg(
        F.count("*"), *sums
    ).first()
    if not n_hosts:
        return 0.0, strongest
    mean = failures / total
    variance = mean * (1 - mean)
    excess = weighted_squares - total * mean**2 - variance * (n_hosts - 1)
    room = variance * (total - total_squares / total - (n_hosts - 1))
    if excess <= 0 or room <= 0:
        return mean, strongest
    return mean, min(max(room / excess - 1, weakest), strongest)


def compute_document_metrics(docs: DataFrame, host: str = "source") -> DataFrame:
    """Each row's key `row`, its `domain`, and the figures that the rules look at."""
    text = coalesce(col("text").cast("string"), lit(""))
    split = docs.select(
        _document_key(host).alias("row"),
        _extract_domain(host).alias("domain"),
        sum(_count_occurrences(text, symbol) for symbol in _SYMBOLS).alias("n_symbols"),
        regexp_extract_all(text, lit(_WORD_PATTERN), 0).alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(_WORD_PATTERN)).alias(
            "lines"
        ),
    )
    figures = {
        "n_words": F.size("words"),
        "word_chars": length(concat_ws("", "words")),
        "n_symbols": col("n_symbols"),
        "n_dup_lines": F.size("lines") - F.size(array_distinct("lines")),
        "line_chars": length(concat_ws("", "lines")),
        "distinct_line_chars": length(concat_ws("", array_distinct("lines"))),
        "n_repeat_words": _count_repeated_trigram_words(col("windows")),
    }
    return split.withColumn("windows", _sorted_trigrams(col("words"))).select(
        "row",
        "domain",
        *(figure.cast("long").alias(name) for name, figure in figures.items()),
    )


def _apply_quality_rules(docs: DataFrame, rules: QualityRules, host: str) -> DataFrame:
    measured = materialize(compute_document_metrics(docs, host))
    verdict = ["host_failure_rate", "host_rejected"]
    hosts = evaluate_hosts(measured, rules).select("domain", "n_documents", *verdict)
    failures = rules.failures()
    host_rejected = coalesce("host_rejected", lit(False))
    named_failures = (when(failed, name) for name, failed in failures.items())
    return join_group_aggregates(
        measured, hosts, ["domain"], "left", size="n_documents"
    ).select(
        "row.doc_id",
        *_METRIC_COLS,
        greatest(*rules.base_failures().values()).alias("base_failed"),
        (~greatest(host_rejected, *failures.values())).alias("kept"),
        concat_ws(",", *named_failures).alias("failed_rules"),
        "domain",
        "host_failure_rate",
        host_rejected.alias("host_rejected"),
        "row",
    )


def _document_key(host: str) -> Column:
    return row_key("text", coalesce(_extract_domain(host), lit("")))


def _extract_domain(host: str) -> Column:
    address = lower(trim(col(host).cast("string")))
    return nullif(regexp_extract(address, _HOST_PATTERN, 1), lit(""))


def _count_occurrences(text: Column, symbol: str) -> Column:
    return octet_length(text) - octet_length(replace(text, lit(symbol)))


def _sorted_trigrams(words: Column) -> Column:
    """A text's three-word windows with their places, sorted so that equal ones are neighbours."""
    count = greatest(F.size(words) - 2, lit(0))
    shifted = (
        F.slice(words, shift, count).alias(name) for shift, name in enumerate("abc", 1)
    )
    places = F.slice(sequence(lit(0), count), 1, count).alias("at")
    return sort_array(arrays_zip(*shifted, places))


def _count_repeated_trigram_words(windows: Column) -> Column:
    def places_if_repeated(window: Column, index: Column) -> Column:
        following = get(windows, index + 1)
        same = [window[word] == following[word] for word in "cba"]
        covered = (
            one["at"] + shift for one in (window, following) for shift in range(3)
        )
        return when(same[0] & same[1] & same[2], array(*covered))

    places = flatten(array_compact(transform(windows, places_if_repeated)))
    return F.size(array_distinct(places))
