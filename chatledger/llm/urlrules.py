"""URL filters: fixed host and path rules first, then association rules mined from labels.

FP-growth finds combinations of URL tokens (host labels, path words, query
keys) that occur with a label often enough and almost always with the same
one. Tokens that always occur together, like the words of a URL template, are
merged into one first: they tell the same, and their combinations would be
endless. A rule that a shorter rule already covers at equal confidence is dropped.
Rules are found for a URL by an inverted index: each rule is filed under its
rarest token, so a URL meets only rules filed under one of its own tokens.

Defined cases: a null URL, or one without ``://``, has an empty host and path
and no tokens and takes the default verdict; repeated URLs are judged alike;
without labels of both kinds nothing is mined; other columns are kept.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chatledger.llm.staging import staged

MIN_SUPPORT = 0.005
MIN_CONFIDENCE = 0.9
LABEL_PREFIX = "label="
DEFAULT_VERDICT = "allow"


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")


def host_of(url: Column) -> Column:
    """What stands between ``://`` and the next slash, question mark or hash, A-Z in lower case."""
    host = F.regexp_extract(_after_scheme(url), r"^([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to a question mark or hash."""
    return F.coalesce(F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1), F.lit(""))


def fixed_rule(host: Column, path: Column, rules: Sequence[str]) -> Column:
    """The longest of ``rules`` (written ``host/path``) that fits; null if none does."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):  # later tests win, so the longest comes last
        name, _, rest = rule.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(f"/{rest}")
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def url_tokens(url: Column) -> Column:
    """Distinct tokens of a URL; runs of digits count as one token."""
    after = F.coalesce(_after_scheme(url), F.lit(""))
    query = F.regexp_extract(after, r"\?([^#]*)", 1)

    def named(kind: str, parts: Column) -> Column:
        plain = F.transform(parts, lambda x: F.regexp_replace(F.lower(x), "[0-9]+", "0"))
        return F.transform(F.filter(plain, lambda x: x != ""), lambda x: F.concat(F.lit(f"{kind}:"), x))

    return F.array_distinct(
        F.concat(
            named("host", F.split(host_of(url), r"\.")),
            named("path", F.split(path_of(url), r"[/._-]")),
            named("query", F.regexp_extract_all(query, F.lit(r"(?:^|&)([^=&]*)"), 1)),
        )
    )


def token_classes(labelled: DataFrame, min_support: float = MIN_SUPPORT) -> DataFrame:
    """Frequent tokens (``token``), each with the first of those in exactly the same rows (``item``).

    There are at most as many as a row has tokens on average, divided by ``min_support``.
    """
    rows = staged(labelled.select("tokens", F.monotonically_increasing_id().alias("row")), "token_rows")
    # Two independent 64-bit sums of its rows stand for where a token occurs.
    found = (
        rows.select("row", F.explode("tokens").alias("token"))
        .groupBy("token")
        .agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("row")).alias("x"), F.bit_xor(F.xxhash64(F.lit(1), F.hash("row"), "row")).alias("y"))
        .where(F.col("n") >= min_support * rows.count())
    )
    same = Window.partitionBy("n", "x", "y")
    return staged(found.select("token", F.min("token").over(same).alias("item")), "token_classes")


def in_classes(rows: DataFrame, classes: DataFrame) -> DataFrame:
    """``rows`` with the classes of their ``tokens`` instead; tokens without a class go."""
    kept = [c for c in rows.columns if c != "tokens"]
    keyed = rows.withColumn("row", F.monotonically_increasing_id())
    found = (
        keyed.select("row", *kept, F.explode_outer("tokens").alias("token"))
        .join(classes, "token", "left")
        .groupBy("row", *kept)
        .agg(F.array_sort(F.collect_set("item")).alias("tokens"))  # no more than the URL's tokens
    )
    return found.drop("row")


def _covered_by(sets: DataFrame, rules: DataFrame) -> DataFrame:
    """Each row of ``sets`` (tokens, ...) with each rule whose tokens it holds all."""
    return (
        sets.withColumn("token", F.explode("tokens"))
        .join(rules, F.col("token") == F.col("filed_under"))
        .where(F.size(F.array_except("rule_tokens", "tokens")) == 0)
        .drop("token", "filed_under")
    )


def mine_rules(labelled: DataFrame, min_support: float = MIN_SUPPORT, min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """Rules from rows of ``tokens`` and ``label``: rule_tokens, rule_label, confidence, support, filed_under.

    How many rules there can be depends on ``min_support``, not on the rows.
    """
    baskets = staged(
        labelled.select(F.concat("tokens", F.array(F.concat(F.lit(LABEL_PREFIX), F.col("label")))).alias("items")), "baskets"
    )
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(baskets)
    single = model.freqItemsets.where(F.size("items") == 1).select(F.col("items")[0].alias("item"), "freq")
    rules = staged(
        model.associationRules.where(F.col("consequent")[0].startswith(LABEL_PREFIX)).select(
            F.array_sort("antecedent").alias("rule_tokens"),
            F.substring(F.col("consequent")[0], len(LABEL_PREFIX) + 1, 1_000_000).alias("rule_label"),
            "confidence",
            "support",
        ),
        "rules",
    )
    rarest = (
        rules.select("rule_tokens", "rule_label", F.explode("rule_tokens").alias("item"))
        .join(single, "item")
        .groupBy("rule_tokens", "rule_label")
        .agg(F.min_by("item", F.struct("freq", "item")).alias("filed_under"))
    )
    rules = staged(rules.join(rarest, ["rule_tokens", "rule_label"]), "filed_rules")
    longer = rules.select(
        F.col("rule_tokens").alias("tokens"), F.col("rule_label").alias("label"), F.col("confidence").alias("reached")
    )
    redundant = _covered_by(longer, rules).where(
        (F.size("rule_tokens") < F.size("tokens")) & (F.col("rule_label") == F.col("label")) & (F.col("confidence") >= F.col("reached"))
    )
    covered = redundant.select(F.col("tokens").alias("rule_tokens"), F.col("label").alias("rule_label")).distinct()
    return staged(rules.join(covered, ["rule_tokens", "rule_label"], "left_anti"), "kept_rules")


def mined_verdicts(urls: DataFrame, rules: DataFrame, classes: DataFrame) -> DataFrame:
    """For each distinct ``url`` that a rule covers, the label of its surest rule."""
    sets = in_classes(urls.select("url").distinct().withColumn("tokens", url_tokens(F.col("url"))), classes)
    rank = F.struct("confidence", "support", F.size("rule_tokens"), "rule_tokens", "rule_label")
    return _covered_by(sets, rules).groupBy("url").agg(F.max_by("rule_label", rank).alias("mined"))


def judge_urls(pages: DataFrame, block: Sequence[str], allow: Sequence[str], url: str = "url",
               min_support: float = MIN_SUPPORT, min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """``pages`` with host, path, rule and verdict.

    URLs that a fixed rule decides are the labelled examples from which the
    rules for all other URLs are mined.
    """
    host, path = host_of(F.col(url)), path_of(F.col(url))
    blocked = F.col("rule").isin(*block)
    judged = pages.withColumns({"host": host, "path": path}).withColumn(
        "rule", fixed_rule(F.col("host"), F.col("path"), [*block, *allow])
    ).withColumn("fixed", F.when(blocked, "block").when(F.col("rule").isNotNull(), "allow"))
    known = judged.where("fixed is not null")
    labelled = known.select(url_tokens(F.col(url)).alias("tokens"), F.col("fixed").alias("label"))
    classes = token_classes(labelled, min_support)
    rules = mine_rules(in_classes(labelled, classes), min_support, min_confidence)
    open_urls = judged.where(F.col("fixed").isNull() & F.col(url).isNotNull()).select(F.col(url).alias("url"))
    mined = staged(mined_verdicts(open_urls, rules, classes).withColumnRenamed("url", "__url"), "verdicts")
    return (
        judged.join(mined, F.col(url) == F.col("__url"), "left")
        .withColumn("verdict", F.coalesce("fixed", "mined", F.lit(DEFAULT_VERDICT)))
        .drop("fixed", "mined", "__url")
    )
