"""Classify URLs with a rule list, falling back to two character n-gram models trained on rule-labelled URLs.

One Markov model is fitted to the allowed URLs and one to the blocked URLs. Both use Witten-Bell smoothing and
are variable-order: a context is used only if it meets a minimum count.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from holdfast.llm.frames import (
    typed_literal,
    digest,
    restore_columns,
    set_aside,
    text_or_empty,
)
from holdfast.operators.joins import lookup
from holdfast.session import materialize

ALLOW, BLOCK = VERDICTS = ("allow", "block")
# One in this many labelled URLs is held out of training for calibration.
CALIBRATION_FOLDS = 5
_START, _END = "\x02", "\x03"
_UNSEEN_PROBABILITY = 1 / 256
# Log-likelihoods are summed as fixed-point integers, so the result is independent of row order.
_SCALE = 1_000_000
_MIN_VARIANCE = 1e-4


class Rule(NamedTuple):
    """An allow or block rule for a host and all its subdomains, matching paths with the prefix `path`."""

    verdict: str
    host: str
    path: str = "/"


def classify_urls(
    pages: DataFrame,
    rules: Sequence[Rule] | DataFrame,
    order: int = 4,
    min_context: int = 3,
    threshold: float = 0.5,
    url: str = "url",
    reviewed: str | None = None,
) -> DataFrame:
    """Add `host`, `path`, the longest matching `rule`, `verdict`, `log_ratio` and `block_probability` columns.

    `log_ratio` is the mean per-character log-likelihood ratio of the block model to the allow model, using contexts
    of up to `order` preceding characters seen at least `min_context` times. A URL with no matching rule is
    blocked if its calibrated `block_probability` exceeds `threshold`. `reviewed` optionally names a column of
    manual verdicts, used as training labels where no rule matches. Pass large sets of `rules` as a DataFrame
    with the columns of `Rule`. A rule with a null host or path never matches.

    Null URLs are treated as empty strings. URLs without `://` get an empty host and path and are classified by the
    models. Block takes precedence between rules of equal length. Duplicate URLs are counted once. If no rule matches
    any URL, every probability is 0.5. Empty input produces empty output. Input columns are preserved unless an
    output column has the same name.
    """
    rules = (
        rules
        if isinstance(rules, DataFrame)
        else create_rule_table(pages.sparkSession, rules)
    )
    if (
        order < 0
        or min_context < 1
        or not rules.where(~F.col("verdict").isin(*VERDICTS).eqNullSafe(True)).isEmpty()
    ):
        raise ValueError(
            f"the order must not be negative, min_context must be positive and verdicts one of {VERDICTS}"
        )
    host, path = (
        F.regexp_extract("address", "://([^/?#]*)([^?#]*)", group) for group in (1, 2)
    )
    lower_host = F.translate(
        host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    )
    review = (
        F.when(F.col(reviewed).isin(*VERDICTS), F.col(reviewed))
        if reviewed
        else F.lit(None)
    )
    parsed = set_aside(pages, address=text_or_empty(url), review=review).withColumns(
        {"host": lower_host, "path": path}
    )
    parsed = parsed.withColumn("id", digest("address"))

    is_holdout = F.pmod(F.xxhash64("id"), F.lit(CALIBRATION_FOLDS)) == 0
    rule_matches = materialize(_match_longest_rules(parsed, rules))
    urls = (
        parsed.select("id", "address", "review")
        .distinct()
        .join(rule_matches, "id", "left")
    )
    label = F.coalesce("fit.verdict", "review").alias("ruled")
    urls = materialize(
        urls.select("id", "address", label, is_holdout.alias("calibrates")).distinct()
    )
    train_label = F.when(~F.col("calibrates"), F.col("ruled"))
    ngrams = urls.select(
        "id", train_label.alias("teaches"), _extract_ngrams(order).alias("gram")
    )
    ratios = materialize(_compute_log_ratios(ngrams, order, min_context))
    mean_ratio = F.sum("ratio") / F.count("*") / _SCALE
    scores = materialize(
        lookup(ngrams, ratios, "gram", "inner")
        .groupBy("id")
        .agg(mean_ratio.alias("log_ratio"))
    )

    slope, intercept = _fit_calibration(urls.join(scores, "id"))
    probability = 1 / (1 + F.exp(-(slope * F.col("log_ratio") + intercept)))
    verdict = F.coalesce(
        "fit.verdict", F.when(probability > threshold, BLOCK).otherwise(ALLOW)
    )
    output_columns = {
        "rule": F.col("fit.rule"),
        "verdict": verdict,
        "block_probability": probability,
    }
    classified = lookup(
        parsed, scores.join(rule_matches, "id", "left"), "id"
    ).withColumns(output_columns)
    return restore_columns(
        classified,
        pages,
        "host",
        "path",
        "rule",
        "verdict",
        "log_ratio",
        "block_probability",
    )


def create_rule_table(spark: SparkSession, rules: Sequence[Rule]) -> DataFrame:
    """Convert a list of rules to a DataFrame with `verdict`, `host` and `path` columns."""
    rule_array = typed_literal(
        [rule._asdict() for rule in rules],
        "array<struct<verdict: string, host: string, path: string>>",
    )
    return spark.range(1).select(F.inline(rule_array))


def _match_longest_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the longest rule (`fit`) for each matched URL `id`. Equi-joins keep per-URL cost flat as rules are added.

    The join keys are the host's domain suffixes and the path truncated to each rule prefix length for that domain.
    """
    match_struct = F.struct("verdict", F.concat("host", "path").alias("rule")).alias(
        "fit"
    )
    rules = rules.select(
        F.lower("host").alias("domain"), F.col("path").alias("prefix"), match_struct
    )
    prefix_lengths = rules.groupBy("domain").agg(
        F.collect_set(F.length("prefix")).alias("lengths")
    )
    max_depth = rules.agg(F.max(_count_host_labels("domain"))).first()[0] or 1
    depths = urls.withColumn(
        "depth",
        F.explode(
            F.sequence(F.lit(1), F.least(_count_host_labels("host"), F.lit(max_depth)))
        ),
    )
    domain = F.call_function(
        "substring_index", F.col("host"), F.lit("."), -F.col("depth")
    ).alias("domain")
    domain_matches = lookup(
        depths.select("id", "path", domain), prefix_lengths, "domain", "inner"
    )
    candidates = domain_matches.withColumn("cut", F.explode("lengths"))
    prefixes = candidates.select(
        "id", "domain", F.left("path", F.col("cut")).alias("prefix")
    )
    rank = F.struct(
        -F.length("fit.rule"), F.col("fit.verdict") != BLOCK, "domain", "fit.rule"
    )
    return (
        lookup(prefixes, rules, ["domain", "prefix"], "inner")
        .groupBy("id")
        .agg(F.min_by("fit", rank).alias("fit"))
    )


def _count_host_labels(host: str) -> Column:
    return F.regexp_count(host, F.lit(r"\.")) + 1


def _extract_ngrams(order: int) -> Column:
    """Explode a URL into character n-grams of length `order` + 1, dropping the scheme and adding boundary markers."""
    padded = F.concat(
        F.lit(_START * order),
        F.regexp_replace(F.lower("address"), "^[a-z]+://", ""),
        F.lit(_END),
    )
    return F.explode(
        F.regexp_extract_all(padded, F.lit(f"(?s)(?=(.{{{order + 1}}}))."))
    )


def _compute_log_ratios(ngrams: DataFrame, order: int, min_context: int) -> DataFrame:
    """Compute the block-to-allow log-likelihood ratio of the last character of each distinct n-gram."""
    count_exprs = [
        F.count_if(F.col("teaches") == verdict).alias(verdict) for verdict in VERDICTS
    ]
    counts = materialize(ngrams.groupBy("gram").agg(*count_exprs))
    suffixes = counts.withColumn("depth", F.explode(F.sequence(F.lit(0), F.lit(order))))
    suffixes = suffixes.withColumn("ending", F.right("gram", F.col("depth") + 1))

    context_window = Window.partitionBy(F.left("ending", F.length("ending") - 1))

    def build_context_stats(verdict: str) -> Column:
        total = F.sum(verdict).over(context_window)
        n_distinct = F.count_if(F.col(verdict) > 0).over(context_window)
        return F.struct(
            F.col(verdict).alias("seen"),
            total.alias("total"),
            n_distinct.alias("kinds"),
        ).alias(verdict)

    def interpolate(backoff_prob: Column, stats: Column) -> Column:
        smoothed = (stats.seen + stats.kinds * backoff_prob) / (
            stats.total + stats.kinds
        )
        return F.when(stats.total >= min_context, smoothed).otherwise(backoff_prob)

    suffix_counts = suffixes.groupBy("ending").agg(
        *[F.sum(verdict).alias(verdict) for verdict in VERDICTS]
    )
    ngram_stats = lookup(
        suffixes.drop(*VERDICTS),
        suffix_counts.select("ending", *map(build_context_stats, VERDICTS)),
        "ending",
        "inner",
    )
    ngram_stats = ngram_stats.groupBy("gram").agg(
        F.sort_array(F.collect_list(F.struct("depth", *VERDICTS))).alias("steps")
    )
    allow_logp, block_logp = (
        F.log(F.aggregate(f"steps.{verdict}", F.lit(_UNSEEN_PROBABILITY), interpolate))
        for verdict in VERDICTS
    )
    return ngram_stats.select(
        "gram",
        F.round((block_logp - allow_logp) * _SCALE).cast("bigint").alias("ratio"),
    )


def _fit_calibration(scored: DataFrame) -> tuple[float, float]:
    """Fit the slope and intercept from log ratio to log-odds, modelling holdout ratios as equal-variance Gaussians.

    Fall back to the identity if either class has fewer than two samples or the block mean is not above the allow mean.
    """
    holdout = scored.where("calibrates AND ruled IS NOT NULL").groupBy("ruled")
    summary = holdout.agg(
        F.count("*"), F.round(F.avg("log_ratio"), 9), F.round(F.var_pop("log_ratio"), 9)
    )
    class_stats = {verdict: moments for verdict, *moments in summary.collect()}
    (n_allow, allow_mean, allow_var), (n_block, block_mean, block_var) = (
        class_stats.get(verdict, (0, 0, 0)) for verdict in VERDICTS
    )
    if min(n_allow, n_block) < 2 or block_mean <= allow_mean:
        return 1.0, 0.0
    pooled_var = (n_allow * allow_var + n_block * block_var) / (n_allow + n_block - 2)
    slope = (block_mean - allow_mean) / max(pooled_var, _MIN_VARIANCE)
    return slope, math.log(n_block / n_allow) - slope * (allow_mean + block_mean) / 2
