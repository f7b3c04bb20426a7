"""URL verdicts from a fixed rule list and from association rules mined on labelled pages."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"
# No token of a URL holds this sign, so label items cannot clash with tokens.
LABEL_SIGN = "#"


def url_host(url: Column) -> Column:
    """After the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; empty without ``://``."""
    host = F.regexp_extract(_after_scheme(url), r"^[^/?#]*", 0)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1)


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substring(url, at + F.lit(3), F.length(url))).otherwise("")


def url_tokens(host: Column, path: Column) -> Column:
    """Distinct sorted tokens: host labels, the host itself and path words; plain numbers say nothing."""
    labels = F.transform(F.split(host, r"\."), lambda x: F.concat(F.lit("host:"), x))
    words = F.transform(F.split(path, r"[/._#-]+"), lambda x: F.concat(F.lit("path:"), F.lower(x)))
    tokens = F.concat(F.array(F.concat(F.lit("site:"), host)), labels, words)
    return F.array_sort(F.array_distinct(F.filter(tokens, lambda x: ~x.rlike(r":[0-9]*$") & ~x.contains(LABEL_SIGN))))


def listed_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest of ``rules`` ("host/path" to verdict) that fits, as struct(length, rule, verdict), or null.

    A rule fits its host and all subdomains where the path starts with the rule's.
    """
    fitting = []
    for rule, verdict in rules.items():
        rule_host, _, rest = rule.partition("/")
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith("/" + rest)
        found = F.struct(F.lit(len(rule)).alias("length"), F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))
        fitting.append(F.when(fits, found))
    return F.array_max(F.array(*fitting))


def mine_rules(
    labelled: DataFrame,
    min_support: float = 0.002,
    min_confidence: float = 0.8,
    min_lift: float = 1.1,
    min_rows: int = 20,
) -> DataFrame:
    """Token combinations that foretell a verdict: (tokens, verdict, confidence, support).

    ``labelled`` has url tokens (or items, see ``merge_tokens``) and a verdict.
    FP-growth keeps combinations in at least ``min_support`` of the rows and in at
    least ``min_rows`` rows; rules must reach ``min_confidence`` and beat the
    verdict's overall share by ``min_lift``.
    """
    support = min(1.0, max(min_support, min_rows / labelled.count()))
    label = F.concat(F.lit(LABEL_SIGN), F.col("verdict"))
    baskets = labelled.select(F.array_append("tokens", label).alias("items"))
    model = FPGrowth(minSupport=support, minConfidence=min_confidence).fit(baskets)
    return model.associationRules.where(
        F.col("consequent")[0].startswith(LABEL_SIGN) & (F.col("lift") >= min_lift)
    ).select(
        F.col("antecedent").alias("tokens"),
        F.substring(F.col("consequent")[0], 2, 100).alias("verdict"),
        "confidence",
        "support",
    )


def merge_tokens(labelled: DataFrame) -> DataFrame:
    """(token, item): tokens that stand in exactly the same rows of ``labelled`` are one item.

    They foretell the same, and a long url that many rows repeat would else make
    every subset of its tokens frequent.  Items begin with their number of rows, so
    the first in order is the rarest.
    """
    rows = labelled.select(F.explode("tokens").alias("token"), F.xxhash64("tokens").cast("decimal(20,0)").alias("row"))
    places = rows.groupBy("token").agg(F.count("*").alias("n"), F.sum("row").alias("rows"))
    first = F.min("token").over(Window.partitionBy("n", "rows"))
    return places.select("token", F.format_string("%012d %s", "n", first).alias("item"))


def with_items(token_sets: DataFrame, items: DataFrame) -> DataFrame:
    """The distinct ``tokens`` of ``token_sets`` that hold any item, with their ``items``."""
    postings = token_sets.select("tokens").distinct().select("tokens", F.explode("tokens").alias("token"))
    return postings.join(items, "token").groupBy("tokens").agg(F.collect_set("item").alias("items"))


def match_rules(token_sets: DataFrame, rules: DataFrame) -> DataFrame:
    """The most confident rule for each distinct ``tokens`` that holds one: (tokens, mined).

    Rules are indexed by their first token in order, the rarest of merged ones, so
    a URL meets only rules that share it.  Ties go to the rule with more support, then to block.
    """
    index = rules.select(
        F.array_min("tokens").alias("token"),
        F.col("tokens").alias("needed"),
        F.struct("confidence", "support", "verdict", F.col("tokens").alias("by")).alias("m"),
    )
    postings = token_sets.select("tokens", F.explode("tokens").alias("token"))
    held = postings.join(index, "token").where(F.size(F.array_except("needed", "tokens")) == 0)
    return held.groupBy("tokens").agg(F.max("m").alias("mined"))


def judge_urls(pages: DataFrame, labels: DataFrame, rules: dict[str, str], **mining: float) -> DataFrame:
    """A verdict for the url of every row of ``pages`` (page_id, url).

    A fitting rule of the fixed list decides; otherwise the most confident mined
    rule; otherwise the page is allowed.  ``labels`` (page_id, verdict) says what
    is known of some pages; rows with nulls there teach nothing.

    Returns page_id, host, path, rule (of the list, or null), verdict, and
    mined_tokens (of the mined rule that decided, or null).  A null url has an
    empty host and path and is allowed.  Repeated rows each get a row.
    """
    url = F.coalesce(F.col("url").cast("string"), F.lit(""))
    parsed = pages.select("page_id", url_host(url).alias("host"), url_path(url).alias("path"))
    tokens = parsed.withColumn("tokens", url_tokens(F.col("host"), F.col("path")))
    known = labels.select(F.col("page_id").alias("labelled_id"), "verdict").where("verdict is not null")
    labelled = tokens.join(known, F.col("page_id") == F.col("labelled_id")).select("tokens", "verdict")

    listed = tokens.withColumn("listed", listed_rule(F.col("host"), F.col("path"), rules))
    if labelled.isEmpty():
        judged = listed.withColumn("mined", F.expr("cast(null as struct<verdict: string, by: array<string>>)"))
    else:
        items = merge_tokens(labelled)
        baskets = labelled.join(with_items(labelled, items), "tokens").select(F.col("items").alias("tokens"), "verdict")
        sets = with_items(tokens, items)
        mined = match_rules(sets.select(F.col("items").alias("tokens")).distinct(), mine_rules(baskets, **mining))
        mined = sets.join(mined.withColumnRenamed("tokens", "items"), "items").select("tokens", "mined")
        judged = listed.join(mined, "tokens", "left")
    return judged.select(
        "page_id",
        "host",
        "path",
        "listed.rule",
        F.coalesce("listed.verdict", "mined.verdict", F.lit(ALLOW)).alias("verdict"),
        F.when(F.col("listed").isNull(), F.transform("mined.by", lambda item: F.substring_index(item, " ", -1))).alias("mined_tokens"),
    )
