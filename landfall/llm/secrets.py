"""Credentials in documents, judged by who else holds them. Built-in functions only.

Patterns find candidates, and each candidate's value is hashed in the row where it was found, so
no credential is shuffled or stored. The hashes are then counted over the whole corpus by distinct
repositories and owners. A value that unrelated owners share was copied from documentation; one
that a single owner holds, and that does not read like a stand-in, is taken to be live.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_join,
    array_prepend,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    flatten,
    get,
    inline,
    isnotnull,
    length,
    lit,
    regexp_extract_all,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from landfall.llm.corpus import qualified_column, row_key
from landfall.operators.joins import broadcast_if_small, join_salting_hot_keys
from landfall.storage.scratch import Scratch, materialize


@dataclass(frozen=True)
class SecretKind:
    """Matches of `lead` and then `value`; one whose value is under `shortest` is dropped."""

    name: str
    value: str
    lead: str = ""
    shortest: int = 1

    @property
    def pattern(self) -> str:
        """The whole pattern, with the value as its only group."""
        return f"{self.lead}({self.value})"


# Generic shapes, which are reported whatever the verdict on them.
BASE_KINDS = (
    SecretKind(
        "assign",
        r"[A-Za-z0-9+/_.=-]+",
        lead=r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?""",
        shortest=6,
    ),
    SecretKind("access", r"AKIA[A-Z0-9]{16,}"),
    SecretKind("hex", r"[0-9a-f]{24,}"),
)
# The published formats of common credentials.
FORMAT_KINDS = (
    SecretKind("github", r"g(?:h[oprsu]_[A-Za-z0-9]{36,}|ithub_pat_[A-Za-z0-9_]{40,})"),
    SecretKind("slack", r"xox[abprs]-[A-Za-z0-9-]{20,}"),
    SecretKind("stripe", r"[rs]k_live_[A-Za-z0-9]{20,}"),
    SecretKind("google", r"AIza[A-Za-z0-9_-]{35}"),
    SecretKind("jwt", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{16,}"),
    SecretKind("url_password", r"[^\s/@]++(?=@)", lead=r"://[^\s/:@]++:", shortest=6),
    SecretKind(
        "private_key",
        r"[A-Za-z0-9+/=\r\n]{63,}[A-Za-z0-9+/=]",
        lead=r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----\s*+",
    ),
)
KINDS = BASE_KINDS + FORMAT_KINDS

# What people write where a real value belongs, and a run of one character.
_PLACEHOLDER_PATTERN = (
    r"(?i)example|change_?me|placeholder|redacted|dummy|^your[_-]|x{6}|^(.)\1*+$"
)


@dataclass(frozen=True)
class Ownership:
    """Who holds a document, as SQL over its columns, and how widely held an example is.

    By default `source` names the repository, as in `owner/name`, and its first part the owner.
    A value is an example if `example_owners` owners hold it, or if several owners hold it in
    `example_repositories` repositories. One owner's value is never an example.
    """

    repository: str = "source"
    owner: str = "substring_index(source, '/', 1)"
    example_owners: int = 3
    example_repositories: int = 10


def find_secrets(docs: DataFrame, ownership: Ownership = Ownership()) -> DataFrame:
    """`doc_id` and `findings` for every row, ordered by start and then as in `KINDS`.

    A finding has a `kind`, the `start` and `end` of its match and the `value_start` within it
    (code points from 0, the end excluded), the value's SHA-256 as `digest`, its `n_owners` and
    `n_repositories`, and the `verdict` 'example', 'placeholder' or 'live'. Matches of one kind are
    leftmost and do not overlap; those of different kinds may.

    Null and empty texts have no findings; texts of any length are searched whole. A null owner or
    repository is not counted, so it cannot make an example. Repeated rows and rows without an id
    are each returned. Other columns are ignored, and an empty table gives no rows.
    """
    joined, findings = _with_findings(docs, ownership)
    return joined.select(docs["doc_id"], findings.alias("findings"))


def redact_secrets(
    docs: DataFrame, ownership: Ownership = Ownership(), mask: str = "[REDACTED]"
) -> DataFrame:
    """All rows and columns of `docs`, with `mask` in place of each live value in `text`.

    Overlapping values share one mask. Examples, placeholders and null texts stay as they are.
    `n_chars`, if there is such a column, follows the texts that change.
    """
    joined, findings = _with_findings(docs, ownership)
    live = F.filter(findings, lambda found: found["verdict"] == "live")
    values = transform(live, lambda found: _span(found["value_start"], found["end"]))
    whole_row = struct([qualified_column(docs, name) for name in docs.columns]).alias(
        "row"
    )
    rows = joined.select(whole_row, sort_array(values).alias("values"))
    masked = when(size("values") > 0, _mask_spans(col("row.text"), col("values"), mask))
    changed = {"text": col("masked"), "n_chars": length("masked")}
    columns = {name: col("row")[name] for name in docs.columns}
    for name, kind in docs.dtypes:
        if name in changed:
            columns[name] = coalesce(changed[name].cast(kind), columns[name])
    return rows.withColumn("masked", masked).select(
        [c.alias(name) for name, c in columns.items()]
    )


def _with_findings(docs: DataFrame, ownership: Ownership) -> tuple[DataFrame, Column]:
    with Scratch(docs.sparkSession) as scratch:
        matches = scratch.keep(_extract_matches(docs, ownership))
        verdicts = scratch.keep(_classify_matches(matches, ownership))
        found = join_salting_hot_keys(
            _locate_matches(matches), verdicts, ["digest"], size="n_matches"
        )
        name = get(array(*(lit(kind.name) for kind in KINDS)), "rank").alias("kind")
        details = (
            "end",
            "value_start",
            "digest",
            "n_owners",
            "n_repositories",
            "verdict",
        )
        findings = sort_array(collect_list(struct("start", "rank", name, *details)))
        per_text = materialize(found.groupBy("row").agg(findings.alias("findings")))
    joined = docs.join(
        broadcast_if_small(per_text), row_key("text") == per_text["row"], "left"
    )
    return joined, coalesce(per_text["findings"], array())


def _extract_matches(docs: DataFrame, ownership: Ownership) -> DataFrame:
    """Every match, with the distance from the end of the one before it to its own end."""
    texts = docs.select(
        row_key("text").alias("row"),
        expr(ownership.owner).cast("string").alias("owner"),
        expr(ownership.repository).cast("string").alias("repository"),
        col("text").cast("string"),
    )

    def of_kind(rank: int, kind: SecretKind) -> Column:
        def describe(match: Column, number: Column) -> Column:
            value = match["value"]
            return struct(
                lit(rank).alias("rank"),
                number.alias("number"),
                (length(match["before"]) + length(match["whole"])).alias("advance"),
                length(match["whole"]).alias("length"),
                length(value).alias("value_length"),
                when(length(value) >= kind.shortest, sha2(value, 256)).alias("digest"),
                value.rlike(_PLACEHOLDER_PATTERN).alias("stand_in"),
            )

        parts = arrays_zip(
            split("text", kind.pattern).alias("before"),
            regexp_extract_all("text", lit(kind.pattern), 0).alias("whole"),
            regexp_extract_all("text", lit(kind.pattern), 1).alias("value"),
        )
        return when(col("text").rlike(kind.pattern), transform(parts, describe))

    found = flatten(
        array_compact(array(*(of_kind(*kind) for kind in enumerate(KINDS))))
    )
    # The text after a kind's last match leaves one entry without a match.
    return texts.select("row", "owner", "repository", inline(found)).filter(
        isnotnull("length")
    )


def _locate_matches(matches: DataFrame) -> DataFrame:
    """The long enough matches of each distinct row, with their places in its text."""
    end = F.sum("advance").over(Window.partitionBy("row", "rank").orderBy("number"))
    starts = {"start": expr("end - length"), "value_start": expr("end - value_length")}
    return (
        matches.drop("owner", "repository", "stand_in")
        .distinct()
        .withColumn("end", end)
        .withColumns(starts)
        .filter(isnotnull("digest"))
        .select("row", "rank", "start", "value_start", "end", "digest")
    )


def _classify_matches(matches: DataFrame, ownership: Ownership) -> DataFrame:
    """Count in three steps, so that a value found everywhere is never gathered in one task."""
    value = ["digest", "stand_in"]
    total = F.sum("n_matches").alias("n_matches")
    owners = col("n_owners")
    repositories = col("n_repositories")
    widely_copied = (owners > 1) & (
        (owners >= ownership.example_owners)
        | (repositories >= ownership.example_repositories)
    )
    verdict = when(widely_copied, "example").when(col("stand_in"), "placeholder")
    return (
        matches.filter(isnotnull("digest"))
        .groupBy(*value, "owner", "repository")
        .agg(count("*").alias("n_matches"))
        .groupBy(*value, "owner")
        .agg(total, count("repository").alias("n_repositories"))
        .groupBy(value)
        .agg(
            total,
            F.sum(repositories).alias("n_repositories"),
            count("owner").alias("n_owners"),
        )
        .withColumn("verdict", verdict.otherwise("live"))
    )


def _span(start: Column, end: Column) -> Column:
    return struct(start.alias("start"), end.alias("end"))


def _mask_spans(text: Column, spans: Column, mask: str) -> Column:
    """Join the stretches of a text outside the spans with the mask.

    With starts and ends sorted separately, text lies outside all spans exactly where a start
    comes after the previous end.
    """
    starts = array_append(spans["start"], length(text).cast("long"))
    ends = array_prepend(sort_array(spans["end"]), lit(0).cast("long"))
    outside = F.filter(
        zip_with(ends, starts, _span),
        lambda gap, at: (gap["end"] > gap["start"]) | (at == 0) | (at == size(spans)),
    )
    kept = transform(
        outside, lambda at: text.substr(at["start"] + 1, at["end"] - at["start"])
    )
    return array_join(kept, mask)
