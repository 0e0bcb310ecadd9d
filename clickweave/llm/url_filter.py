"""URL filters: host and path rules first, then gradient-boosted trees on lexical features.

The trees see only the shape of a URL: lengths, depth, shares of digits and other signs,
entropy, parameter counts, and how often labelled URLs with the same host ending were
blocked.  Features are built-in functions, and training and scoring are Spark ML's.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickweave.llm.tables import stored

BLOCK, ALLOW = "block", "allow"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Labelled URLs used for training, at most about; chosen at random with a fixed seed.
TRAINING_URLS = 10_000

FEATURES = ("url_length", "host_length", "path_length", "host_labels", "depth", "digit_share", "sign_share", "entropy",
            "parameters", "longest_segment", "has_fragment", "ending_blocked")


def with_host_and_path(urls: DataFrame) -> DataFrame:
    """Adds ``host`` (A-Z lower-cased) and ``path``; both are empty for a null url or one without ``://``."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    url = F.coalesce(F.col("url"), F.lit(""))
    return urls.withColumns({"host": F.translate(F.regexp_extract(url, parts, 1), UPPER, LOWER),
                             "path": F.regexp_extract(url, parts, 2)})


def matching_rule(rules: Sequence[tuple[str, str]]) -> Column:
    """The longest rule that fits, as a struct (rule, verdict), or null.

    Rules are pairs such as ``("block", "example.net/en/")``.  The part before the first slash
    is a host, which covers its subdomains too; the rest must begin the URL's path.  Of rules
    of equal length, the one with the longer host wins.  Each rule becomes a condition, so
    lists should stay within some hundreds.
    """
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, rule in sorted(rules, key=lambda r: (len(r[1]), r[1].find("/"))):
        host, slash, rest = rule.partition("/")
        fits = ((F.col("host") == host) | F.col("host").endswith("." + host)) & F.col("path").startswith(slash + rest)
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def _host_ending() -> Column:
    return F.substring_index("host", ".", -1)


def ending_statistics(labelled: DataFrame, overall: float) -> DataFrame:
    """``ending`` and ``ending_blocked``, the share of blocked URLs smoothed towards ``overall``, for host endings with both labels.

    An ending with a single label has no share of its own.  Host rules label all of an ending's URLs
    alike, and the trees would then repeat that label for the whole ending instead of reading the URL.
    """
    counts = labelled.groupBy(_host_ending().alias("ending")).agg(F.count(F.lit(1)).alias("n"), F.sum("blocked").alias("blocked"))
    return counts.where((F.col("ending") != "") & F.col("blocked").between(1, F.col("n") - 1)).select(
        "ending", ((F.col("blocked") + 10 * overall) / (F.col("n") + 10)).alias("ending_blocked"))


def with_features(urls: DataFrame, endings: DataFrame, overall: float) -> DataFrame:
    """Adds the lexical features; an empty or null URL has zeros, and an ending not in ``endings`` the ``overall`` share."""
    url = F.coalesce(F.col("url"), F.lit(""))
    length = F.greatest(F.length(url), F.lit(1))
    # Shannon entropy of the characters, from the number of each distinct one.
    entropy = F.aggregate(F.array_distinct(F.split(url, "")), F.lit(0.0), lambda total, c: total - F.when(
        c != "", (F.length(url) - F.length(F.replace(url, c, F.lit("")))) / length * F.log2(
            (F.length(url) - F.length(F.replace(url, c, F.lit("")))) / length)).otherwise(0.0))
    query = F.when(F.contains(url, F.lit("?")), F.regexp_extract(url, r"(?s)\?([^#]*)", 1)).otherwise("")
    return urls.withColumn("ending", _host_ending()).join(endings, "ending", "left").withColumns({
        "url_length": F.length(url), "host_length": F.length("host"), "path_length": F.length("path"),
        "host_labels": F.size(F.split("host", r"\.")), "depth": F.size(F.split("path", "/")) - 1,
        "digit_share": F.regexp_count(url, F.lit("[0-9]")) / length,
        "sign_share": F.regexp_count(url, F.lit("[^0-9A-Za-z]")) / length, "entropy": entropy,
        "parameters": F.when(query != "", F.size(F.split(query, "&"))).otherwise(0),
        "longest_segment": F.array_max(F.transform(F.split("path", "/"), F.length)),
        "has_fragment": F.contains(url, F.lit("#")).cast("int"),
        "ending_blocked": F.coalesce("ending_blocked", F.lit(overall))})


class UrlModel:
    """Trained trees with the host statistics they need."""

    def __init__(self, endings: DataFrame | None, overall: float, trees: PipelineModel | None, only_label: str):
        self.endings, self.overall, self.trees, self.only_label = endings, overall, trees, only_label

    def verdicts(self, urls: DataFrame) -> DataFrame:
        """Adds ``predicted``, block or allow, to rows with url, host and path."""
        if self.trees is None:
            return urls.withColumn("predicted", F.lit(self.only_label))
        # A row's own columns travel in one struct, so none can clash with a feature.
        rows = urls.select(F.struct(*[F.col(f"`{c}`") for c in urls.columns]).alias("row"), "url", "host", "path")
        scored = self.trees.transform(with_features(rows, self.endings, self.overall))
        return scored.select(*[F.col("row").getField(c).alias(c) for c in urls.columns],
                             F.when(F.col("prediction") == 1, BLOCK).otherwise(ALLOW).alias("predicted"))


def learn_urls(labelled: DataFrame, training_urls: int = TRAINING_URLS, trees: int = 15, depth: int = 4) -> UrlModel:
    """Trains on ``labelled`` (url, host, path, blocked 0/1).

    Host statistics use all rows and the trees about ``training_urls`` of them.  With a single
    label, or none, there is nothing to tell apart: every URL gets that label, or ``allow``.
    """
    labelled = labelled.select("url", "host", "path", F.col("blocked").cast("int").alias("blocked")).where("blocked is not null")
    total, blocked = labelled.agg(F.count(F.lit(1)), F.coalesce(F.sum("blocked"), F.lit(0))).first()
    if blocked in (0, total):
        return UrlModel(None, 0.0, None, BLOCK if blocked else ALLOW)
    overall = blocked / total
    # Written once, since training and scoring both read it.
    endings = stored(ending_statistics(labelled, overall), "url-endings")
    share = min(1.0, training_urls / total)
    # Written first, so that only the chosen rows meet in one task.  A common URL is chosen as often as its rows are.
    chosen = stored(labelled.where(F.rand(5) < share), "url-sample")
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    rows = assembler.transform(with_features(chosen, endings, overall)).select("features", F.col("blocked").alias("label"))
    model = GBTClassifier(maxIter=trees, maxDepth=depth, seed=5, featuresCol="features", labelCol="label").fit(rows.coalesce(1))
    return UrlModel(endings, overall, PipelineModel([assembler, model]), "")


def filter_urls(urls: DataFrame, rules: Sequence[tuple[str, str]], model: UrlModel) -> DataFrame:
    """Adds host, path, rule and verdict: the rule's where one fits, else the model's."""
    # Columns of the input with these names give way.
    urls = urls.drop("host", "path", "rule", "verdict", "predicted")
    # The input's own columns travel in one struct, so none can clash with those made here.
    rows = urls.select(F.struct(*[F.col(f"`{c}`") for c in urls.columns]).alias("own"), "url")
    judged = model.verdicts(with_host_and_path(rows).withColumn("matched", matching_rule(rules)))
    return judged.select(*[F.col("own").getField(c).alias(c) for c in urls.columns], "host", "path", F.col("matched.rule").alias("rule"),
                         F.coalesce("matched.verdict", "predicted").alias("verdict"))
