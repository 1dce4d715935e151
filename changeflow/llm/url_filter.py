"""Allow or block URLs with pattern rules, using only built-in Spark functions.

Each rule is indexed by the rarest token that every matching URL must contain. Joining on a URL's
tokens yields a few candidate rules, and only their regular expressions are evaluated.

Patterns are matched against the lowercased host followed by the path and the query:

    ||    at the start: the host or any of its subdomains
    |     at the end: nothing may follow
    *     any sequence of characters
    ^     the start, the end, or one character that is neither an ASCII letter nor a digit
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    coalesce,
    col,
    concat,
    explode,
    explode_outer,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    replace,
    struct,
    when,
    zeroifnull,
)

from changeflow.llm.expressions import ascii_lower
from changeflow.llm.tables import broadcast_if_small, create_literal_table, store
from changeflow.operators.joins import join_null_safe

ALLOW, BLOCK = "allow", "block"

# Patterns for gambling, drug and adult spam, login forms and executables.
SPAM_PATTERNS = (
    "^casino^",
    "^bets^",
    "^betting^",
    "^pills^",
    "^viagra^",
    "^porn^",
    "^xxx^",
    "/wp-login.php^",
    ".exe|",
)

_TOKEN_PATTERN = "[A-Za-z0-9]+"
# Next to a wildcard or an unanchored end, a pattern token may match only part of a URL token.
_WHOLE_TOKEN_PATTERN = f"(?<=[^A-Za-z0-9*]){_TOKEN_PATTERN}(?=[^A-Za-z0-9*])"
# Added to every URL so that rules without a whole token are still evaluated.
_MATCH_ALL_TOKEN = ""


def create_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str, int]]
) -> DataFrame:
    """Create a rule table from `(pattern, verdict, priority)` tuples."""
    return create_literal_table(
        spark, "pattern string, verdict string, priority int", rules
    )


def classify_urls(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Return each row's `page_id`, `host`, `path`, best matching `pattern` (or null) and `verdict`.

    `rules` has `pattern`, `verdict` and `priority` columns. Among matching rules, the highest
    priority wins, then the longest pattern, then block over allow. Rules without a pattern or
    verdict are ignored, and a null priority ranks lowest. Unmatched URLs get the `default` verdict.

    A URL that is null or lacks `://` has an empty host and path. Long URLs are not truncated.
    Duplicate rows and null ids are classified like any others. Other columns are ignored, and
    empty input gives an empty result.
    """
    url = coalesce("url", lit(""))
    host, path, query = (
        regexp_extract(url, "://([^/?#]*)([^?#]*)([^#]*)", group) for group in (1, 2, 3)
    )
    parsed = pages.select(
        "page_id", ascii_lower(host).alias("host"), path.alias("path"), "url"
    )
    parsed = parsed.withColumn("address", concat("host", "path", query)).drop("url")

    tokens = array_union(
        regexp_extract_all("address", lit(_TOKEN_PATTERN), 0), lit([_MATCH_ALL_TOKEN])
    )
    postings = parsed.select("address", explode(tokens).alias("token"))
    candidates = postings.join(
        broadcast_if_small(index_rules(rules, postings)), "token"
    )
    precedence = struct(
        "priority", length("pattern").alias("length"), "verdict", "pattern"
    )
    best_matches = (
        candidates.filter(regexp_like("address", "regex"))
        .groupBy("address")
        .agg(F.max(precedence).alias("winner"))
    )
    verdict = coalesce("winner.verdict", lit(default))
    classified = join_null_safe(parsed, best_matches, ["address"])
    return classified.select(
        "page_id", "host", "path", "winner.pattern", verdict.alias("verdict")
    )


def index_rules(rules: DataFrame, postings: DataFrame) -> DataFrame:
    """Return each rule with its `regex` and its least frequent `token` in `postings`."""
    columns = ["pattern", "verdict", "priority"]
    tokens = regexp_extract_all("pattern", lit(_WHOLE_TOKEN_PATTERN), 0)
    valid_rules = rules.select(*columns).filter(
        (col("pattern") != "") & col("verdict").isNotNull()
    )
    rule_tokens = store(
        valid_rules.withColumn("token", explode_outer(tokens)).fillna(
            {"token": _MATCH_ALL_TOKEN}
        )
    )
    matched_postings = postings.join(
        broadcast_if_small(rule_tokens.select("token")), "token", "left_semi"
    )
    token_counts = join_null_safe(
        rule_tokens, matched_postings.groupBy("token").count(), ["token"]
    )
    rarest_token = F.min(struct(zeroifnull("count"), "token"))["token"]
    indexed = token_counts.groupBy(*columns).agg(rarest_token.alias("token"))
    return store(indexed.withColumn("regex", _to_regex(col("pattern"))))


def _to_regex(pattern: Column) -> Column:
    body = regexp_replace(pattern, r"^\|\||\|\z", "")
    body = regexp_replace(body, r"[\p{Punct}&&[^*^]]", r"\\$0")
    body = regexp_replace(body, r"\*+", ".*")
    body = replace(body, lit("^"), lit(r"(?:^|\z|[^A-Za-z0-9])"))
    prefix = when(pattern.startswith("||"), r"^(?:[^/?]*\.)?").otherwise("")
    suffix = when(pattern.endswith("|"), r"\z").otherwise("")
    return concat(lit("(?s)"), prefix, body, suffix)
