"""URL filtering with allow/block rules, falling back to boosted trees on lexical features.

Uses only DataFrame and SQL operations. Classification reads one column and needs no shuffle, so it
is unaffected by host skew.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_remove,
    arrays_overlap,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    greatest,
    length,
    lit,
    log2,
    map_from_arrays,
    pmod,
    regexp_count,
    regexp_extract,
    replace,
    split,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from wardflow.functions.labels import ascii_lower
from wardflow.llm.boosting import Booster, Ensemble
from wardflow.llm.sampling import sample_rows, uniform_hash
from wardflow.sources.scratch import materialize, materialize_and_count, release

HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"

# Suffixes that are target-encoded from the labelled URLs, as kind: (URL part, regex).
SUFFIX_PATTERNS = {
    "top_level": ("host", r"(?:^|\.)([^.]*)\z"),
    "domain": ("host", r"(?:^|\.)([^.]*\.[^.]*)\z"),
    "site": ("host", r"(?:^|\.)([^.]*\.[^.]*\.[^.]*)\z"),
    "extension": ("path", r"\.([^./]*)\z"),
}

# Words that mark a host as an advertising, gambling, adult, pharmacy or piracy site.
SPAM_WORDS = (
    "ads",
    "adult",
    "bet",
    "bets",
    "betting",
    "casino",
    "escort",
    "jackpot",
    "lottery",
    "payday",
    "pills",
    "poker",
    "porn",
    "slots",
    "spam",
    "viagra",
    "warez",
    "xxx",
)

# Folds for out-of-fold target encoding: each example's suffix statistics come from the other folds.
NUM_FOLDS = 5


class UrlRule(NamedTuple):
    """An allow/block rule for URLs on `host` or its subdomains whose path starts with `path`."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = ""


@dataclass(frozen=True)
class UrlModel:
    """A tree ensemble with `seen` and `blocked` example counts per `kind` and `suffix`."""

    trees: Ensemble
    suffix_counts: DataFrame


def extract_url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host between the first `://` and the next `/`, `?` or `#`.

    Returns an empty string if there is no host.
    """
    return ascii_lower(_extract_url_part(url, 1))


def extract_url_path(url: Column) -> Column:
    """Extract the path up to `?` or `#`, or an empty string if the URL is null or lacks `://`."""
    return _extract_url_part(url, 2)


def generate_seed_labels(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    spam_words: Sequence[str] = SPAM_WORDS,
    url_col: str = "url",
) -> DataFrame:
    """Generate heuristic labels (`url`, `blocked`) for an unlabelled crawl.

    A URL that matches a rule gets that rule's verdict. Any other URL is blocked if its host
    contains one of `spam_words` as a whole word, and allowed otherwise.
    """
    has_spam_word = arrays_overlap(
        split("host", "[^a-z]+"), lit(list(spam_words)).cast("array<string>")
    )
    is_blocked = coalesce(
        _match_longest_rule(rules)["verdict"] == "block", has_spam_word
    )
    return _parse_urls(pages.select(url_col).toDF("url")).select(
        "url", is_blocked.alias("blocked")
    )


def train_url_model(
    labelled_urls: DataFrame,
    url_col: str = "url",
    label_col: str = "blocked",
    max_examples: int = 20_000,
    booster: Booster = Booster(),
) -> UrlModel:
    """Fit a model on at most `max_examples` distinct (URL, boolean label) pairs.

    Rows with a null URL or label are ignored. A model trained on no examples blocks nothing.
    """
    pairs = labelled_urls.select(url_col, col(label_col).cast("int")).toDF(
        "url", "label"
    )
    pairs, num_pairs = materialize_and_count(pairs.dropna().distinct())
    sampled = sample_rows(pairs, uniform_hash("url", "label"), max_examples, num_pairs)
    sampled = materialize(
        _parse_urls(sampled).withColumn("fold", pmod(F.hash("url"), lit(NUM_FOLDS)))
    )

    suffix_map = map_from_arrays(
        lit(list(SUFFIX_PATTERNS)), array(*map(_extract_suffix, SUFFIX_PATTERNS))
    )
    suffixes = sampled.select(
        "fold", "label", explode(suffix_map).alias("kind", "suffix")
    )
    count_aggs = (count("*").alias("seen"), F.sum("label").alias("blocked"))
    other_folds = explode(array_remove(lit(list(range(NUM_FOLDS))), col("fold")))
    out_of_fold_counts = (
        suffixes.withColumn("fold", other_folds)
        .groupBy("fold", "kind", "suffix")
        .agg(*count_aggs)
    )
    examples, feature_cols = _add_features(sampled, materialize(out_of_fold_counts))
    examples = materialize(examples.select("label", *feature_cols))
    model = UrlModel(
        booster.fit(examples, feature_cols),
        materialize(suffixes.groupBy("kind", "suffix").agg(*count_aggs)),
    )
    release(pairs, sampled, examples)
    return model


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    model: UrlModel,
    id_col: str = "page_id",
    url_col: str = "url",
    max_score: float = 0.5,
) -> DataFrame:
    """Return the id, `host`, `path`, `rule`, `verdict` and `block_score` for each input row.

    The longest matching rule takes precedence, with ties resolved in favour of blocking. If no rule
    matches, `rule` is null and the URL is blocked if the model's score exceeds `max_score`. Null
    URLs are scored as empty strings, and long URLs are not truncated. Null and duplicate ids pass
    through, other columns are ignored, and empty input gives empty output.
    """
    parsed = _parse_urls(pages.select(id_col, url_col).toDF("id", "url"))
    features_df, _ = _add_features(parsed, model.suffix_counts)
    rule, score = col("rule"), col("block_score")
    model_verdict = when(score > max_score, "block").otherwise("allow")
    return features_df.withColumns(
        {"rule": _match_longest_rule(rules), "block_score": model.trees.probability()}
    ).select(
        col("id").alias(id_col),
        "host",
        "path",
        rule["name"].alias("rule"),
        coalesce(rule["verdict"], model_verdict).alias("verdict"),
        score,
    )


def _extract_url_part(url: Column, group: int) -> Column:
    return regexp_extract(coalesce(url, lit("")), HOST_AND_PATH_PATTERN, group)


def _parse_urls(df: DataFrame) -> DataFrame:
    url = col("url")
    return df.withColumns(
        {
            "url": coalesce(url, lit("")),
            "host": extract_url_host(url),
            "path": extract_url_path(url),
        }
    )


def _match_longest_rule(rules: Sequence[UrlRule]) -> Column:
    host, path = col("host"), col("path")
    sorted_rules = sorted(
        rules, key=lambda r: (-len(r.host + r.path), r.verdict != "block")
    )
    matches = [
        when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            struct(
                lit(rule.host + rule.path).alias("name"),
                lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted_rules
    ]
    return coalesce(*matches, lit(None).cast("struct<name: string, verdict: string>"))


def _extract_suffix(kind: str) -> Column:
    return regexp_extract(*SUFFIX_PATTERNS[kind], 1)


def _add_features(
    df: DataFrame, suffix_counts: DataFrame
) -> tuple[DataFrame, list[str]]:
    """Return `df` with feature columns added, along with the names of those columns.

    `suffix_counts` is broadcast. It has at most one row per kind, fold and training example.
    """
    features = _build_lexical_features()
    join_keys = suffix_counts.drop("kind", "seen", "blocked").columns
    for kind in SUFFIX_PATTERNS:
        counts = suffix_counts.filter(col("kind") == kind)
        counts = counts.select(*join_keys, struct("seen", "blocked").alias(kind))
        df = df.withColumn("suffix", _extract_suffix(kind)).join(
            broadcast(counts), join_keys, "left"
        )
        num_seen, num_blocked = (
            zeroifnull(col(kind)[name]) for name in ("seen", "blocked")
        )
        features[f"{kind}_block_rate"] = num_blocked / (num_seen + 1)
        features[f"{kind}_is_known"] = num_seen > 0
    numeric_features = {name: value.cast("double") for name, value in features.items()}
    return df.withColumns(numeric_features), list(features)


def _build_lexical_features() -> dict[str, Column]:
    def count_matches(text: Column | str, pattern: str) -> Column:
        return regexp_count(text, lit(pattern))

    def digit_ratio(col_name: str) -> Column:
        return count_matches(col_name, "[0-9]") / greatest(length(col_name), lit(1))

    return {
        "url_length": length("url"),
        "host_length": length("host"),
        "path_depth": count_matches("path", "[^/]+"),
        "host_depth": count_matches("host", "[^.]+"),
        "host_hyphens": count_matches("host", "-"),
        "url_digit_ratio": digit_ratio("url"),
        "host_digit_ratio": digit_ratio("host"),
        "url_entropy": _entropy(col("url")),
        "host_entropy": _entropy(col("host")),
        "parameters": count_matches(
            regexp_extract("url", r"^[^?#]*\?([^#]*)", 1), "[^&]+"
        ),
    }


def _entropy(text: Column) -> Column:
    """Compute the character-level Shannon entropy of `text`, in bits."""

    def add_term(acc: Column, character: Column) -> Column:
        probability = 1 - try_divide(length(replace(text, character)), length(text))
        return acc - zeroifnull(probability * log2(probability))

    return aggregate(array_distinct(split(text, "")), lit(0.0), add_term)
