"""Licence detection by sentence matching (based on German, Manabe and Inoue, 2010).

A text is split into sentences, which are normalised and mapped to the ids of known licence
sentences. Ordered rules are then matched against the sequence of ids. The scan is a single
projection using built-in Spark functions, with no shuffle.
"""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_join,
    array_max,
    array_remove,
    coalesce,
    col,
    concat,
    flatten,
    get,
    lit,
    lower,
    map_from_arrays,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from changeflow.functions.predicates import any_of
from changeflow.llm.expressions import text_or_empty
from changeflow.llm.license_rules import (
    COMMON_LICENSES,
    LICENSE_CATEGORIES,
    UNKNOWN,
    UNKNOWN_GRANT_ID,
    LicenseCatalog,
    LicenseRule,
)

_SENTENCE_END = r"\.(?<!\bv\.)\s|\n\s*\n"
# Terminates each sentence in an id sequence, so rules can count the sentences between two matches.
_FULL_STOP = "."


def scan_licenses(
    documents: DataFrame, catalog: LicenseCatalog = COMMON_LICENSES
) -> DataFrame:
    """Return each row's `doc_id`, sorted `licenses`, most restrictive `terms` and `sentence_ids`.

    `sentence_ids` lists the recognised sentences in text order. `terms` is `unknown` if they match
    no rule or grant an unrecognised licence, and `none` if no sentence is recognised.

    Null text is treated as empty, and long texts are not truncated. Duplicate rows and null ids are
    scanned like any other row. Other columns are ignored, and empty input produces empty output.
    """
    sentences = split(lower(text_or_empty()), _SENTENCE_END)
    normalised = transform(
        sentences, lambda sentence: _normalise_sentence(sentence, catalog)
    )
    id_sequence = flatten(
        transform(normalised, lambda sentence: _identify_sentence(sentence, catalog))
    )
    sequences_df = documents.select("doc_id", id_sequence.alias("sequence"))

    sentence_ids = array_remove("sequence", _FULL_STOP)
    licenses = when(size(sentence_ids) > 0, _match_rules(col("sequence"), catalog))
    matched_df = sequences_df.select(
        "doc_id",
        coalesce(licenses, array()).alias("licenses"),
        sentence_ids.alias("sentence_ids"),
    )
    rank_by_license = {
        rule.license: LICENSE_CATEGORIES.index(rule.terms) for rule in catalog.rules
    }
    rank_map = map_from_arrays(
        lit(list(rank_by_license)), lit(list(rank_by_license.values()))
    )
    strictest_rank = array_max(transform("licenses", lambda name: rank_map[name]))
    fallback_category = when(size("sentence_ids") > 0, UNKNOWN).otherwise("none")
    category = coalesce(
        get(lit(list(LICENSE_CATEGORIES)), strictest_rank), fallback_category
    )
    return matched_df.select(
        "doc_id", "licenses", category.alias("terms"), "sentence_ids"
    )


def _normalise_sentence(sentence: Column, catalog: LicenseCatalog) -> Column:
    """Normalise to alphanumeric tokens surrounded by spaces; return null if no keyword matches."""
    words = regexp_replace(concat(lit(" "), sentence, lit(" ")), "[^a-z0-9]+", " ")
    has_keyword = any_of(*(sentence.contains(keyword) for keyword in catalog.cues))
    return when(has_keyword, replace(words, lit("licence"), lit("license")))


def _identify_sentence(sentence: Column, catalog: LicenseCatalog) -> Column:
    """Return the ids matched in a sentence, in order, followed by the sentence terminator.

    Matches are replaced with tags: `G` for a grant, `D` for a denial, and `N` (licence name) or `S`
    (standalone pattern) followed by the id's index. Each grant or denial applies to the names that
    follow it, up to the next grant or denial.
    """
    identifiers = [*catalog.names, *catalog.sentences, UNKNOWN_GRANT_ID]
    replacements = [
        *(
            (pattern, f"N{identifiers.index(name)}")
            for name, pattern in catalog.names.items()
        ),
        (catalog.denial, "D"),
        *(
            (pattern, f"S{identifiers.index(name)}")
            for name, pattern in catalog.sentences.items()
        ),
        (catalog.grant, "G"),
        ("G(?![^GDN]*N)", f"G N{len(identifiers) - 1}"),
    ]
    tagged = sentence
    for pattern, tag in replacements:
        tagged = regexp_replace(tagged, f" (?:{pattern})(?= )", f" {tag}")

    def extract_indices(scope: Column) -> Column:
        all_indices, standalone_indices = (
            regexp_extract_all(scope, lit(f"[{tags}]([0-9]+)")) for tags in ("NS", "S")
        )
        return when(scope.startswith("G"), all_indices).otherwise(standalone_indices)

    matched_indices = flatten(transform(split(tagged, "(?=[GD])"), extract_indices))
    matched_ids = transform(
        matched_indices, lambda index: lit(identifiers)[index.cast("int")]
    )
    terminated_ids = array_append(matched_ids, _FULL_STOP)
    return when(sentence.isNotNull(), terminated_ids).otherwise(lit([_FULL_STOP]))


def _rule_to_regex(rule: LicenseRule) -> str:
    terminator = re.escape(_FULL_STOP)
    gap_pattern = (
        f"[ {terminator}]* "
        if rule.gap is None
        else f"(?: {terminator}){{0,{rule.gap + 1}}} "
    )
    return f" {gap_pattern.join(map(re.escape, rule.sentences))}(?= )"


def _match_rules(id_sequence: Column, catalog: LicenseCatalog) -> Column:
    """Replace each rule's matches with `=<licence>`, in order; return the sorted, distinct licences."""
    rewrites = (
        struct(
            lit(_rule_to_regex(rule)).alias("pattern"),
            lit(f" ={rule.license}").alias("replacement"),
        )
        for rule in catalog.rules
    )
    rewritten = aggregate(
        array(*rewrites),
        concat(lit(" "), array_join(id_sequence, " ")),
        lambda text, rule: regexp_replace(text, rule["pattern"], rule["replacement"]),
    )
    return sort_array(array_distinct(regexp_extract_all(rewritten, lit(r"=(\S+)"), 1)))
