"""Quality rules whose cutoffs come with a limit on falsely rejected documents.

Every rule compares one ratio of a document (symbols per character, repeated
lines, repeated words) with a cutoff.  The cutoffs are not set by hand: on labelled
documents, ``certify_cutoffs`` tests for each rule, each stratum of document
lengths and each candidate cutoff whether the share of good documents above it is
provably below a part of ``risk``.  The test is the exact binomial tail.  Candidates are
tested from the loosest to the strictest and testing stops at the first failure, so
only the number of rules, strata and parts needs a (Bonferroni) correction.  Of the certified
cutoffs, the one that rejects the most bad documents net of good ones is chosen.

A document goes when any rule rejects it, so the rules of a stratum share its risk: one rule
may use all of it, two rules half each, three a third each.  The division that rejects the
most is chosen.  With probability ``1 - error``, all rules together reject at most ``risk`` of
the good documents of every stratum.

Only built-in functions are used.  The labelled documents are summed up to one row
for each rule, stratum and cutoff before anything reaches the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickweave.llm.texts import whole_text, words_of

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
SYMBOLS = r"[#*$%&|<>]"
CANDIDATES = (0.9, 0.8, 0.7, 0.6, 0.5, 0.45, 0.4, 0.35, 0.3, 0.25, 0.2, 0.15, 0.1, 0.08, 0.06, 0.04, 0.02)
# Strata: documents with fewer words than each bound, then the rest.
LENGTH_BOUNDS = (200, 1000)

COUNTS = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")

RULES = {
    "symbols": "n_symbols / greatest(word_chars, 1)",
    "repeated_lines": "n_dup_lines / greatest(n_lines, 1)",
    "repeated_words": "n_repeat_words / greatest(n_words, 1)",
}


# Low bits of a window key that hold the window's position; a text has fewer words than this allows.
_POSITION_BITS = 30

# Words inside three-word windows that occur at least twice, from the array `w` of words.  Each step is
# a column of its own, so that it is computed once and the large sort runs on plain numbers.
_REPEATED_WORDS = (
    # Windows as (upper hash bits, position), sorted: equal windows become neighbours.
    ("keys", f"""CASE WHEN size(w) > 3 THEN sort_array(transform(sequence(0L, size(w) - 3L), i ->
        shiftleft(shiftrightunsigned(xxhash64(w[int(i)], w[int(i) + 1], w[int(i) + 2]), {_POSITION_BITS}), {_POSITION_BITS}) | i))
        ELSE array() END"""),
    ("near", f"""CASE WHEN size(keys) > 1 THEN filter(sequence(0, size(keys) - 2), k ->
        shiftrightunsigned(keys[k] ^ keys[k + 1], {_POSITION_BITS}) = 0) ELSE array() END"""),
    # The few candidates, now with their whole hash.
    ("windows", f"""sort_array(transform(
        array_distinct(flatten(transform(near, k -> array(keys[k], keys[k + 1])))),
        x -> named_struct('h', xxhash64(w[int(x & {(1 << _POSITION_BITS) - 1})], w[int(x & {(1 << _POSITION_BITS) - 1}) + 1],
                                        w[int(x & {(1 << _POSITION_BITS) - 1}) + 2]),
                          'i', int(x & {(1 << _POSITION_BITS) - 1}))))"""),
    ("starts", """sort_array(transform(filter(windows, (x, k) ->
        (k > 0 AND get(windows, k - 1).h = x.h) OR coalesce(get(windows, k + 1).h = x.h, false)), x -> x.i))"""),
    ("n_repeat_words", """aggregate(starts, named_struct('n', 0L, 'last', -3),
        (a, i) -> named_struct('n', a.n + least(3, i - a.last), 'last', i), a -> a.n)"""),
)


def with_text_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """Adds the counts the rules work on, all bigint.

    ``n_words``; ``word_chars``, the code points in words; ``n_symbols``; ``n_lines``,
    the lines with a word; ``n_dup_lines``, those equal to an earlier line;
    ``n_repeat_words``, the words in three-word windows found at least twice (windows
    are compared by a 64-bit hash).  Null and empty texts give zeros.  Columns of
    ``docs`` with these names are replaced.
    """
    # The steps' short column names must not meet columns of the input.
    counted = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), words_of(F.col(text)).alias("w"),
        F.filter(F.split(whole_text(F.col(text)), "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("lines"),
        F.regexp_count(whole_text(F.col(text)), F.lit(SYMBOLS)).cast("long").alias("n_symbols"))
    for name, step in _REPEATED_WORDS:
        counted = counted.withColumn(name, F.expr(step))
    counts = {
        "n_words": F.size("w").cast("long"), "word_chars": F.char_length(F.array_join("w", "")).cast("long"),
        "n_symbols": F.col("n_symbols"), "n_lines": F.size("lines").cast("long"),
        "n_dup_lines": (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long"),
        "n_repeat_words": F.col("n_repeat_words")}
    # Through a generator of one row, since a filter on a count would otherwise be moved below these
    # steps together with a copy of all their expressions.
    counts = F.inline(F.array(F.struct(*[column.alias(name) for name, column in counts.items()])))
    return counted.select(*[F.col("row").getField(c).alias(c) for c in docs.columns if c not in COUNTS], counts)


def fails_base_rules() -> Column:
    """Too short, or mostly repeated three-word windows."""
    return ((F.col("n_words") < MIN_WORDS)
            | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")))


def _stratum() -> Column:
    column = F.lit(len(LENGTH_BOUNDS))
    for i, bound in reversed(list(enumerate(LENGTH_BOUNDS))):
        column = F.when(F.col("n_words") < bound, i).otherwise(column)
    return column


def binomial_tail(k: Column, n: Column, p: Column | float) -> Column:
    """P(X <= k) for X ~ Binomial(n, p), summed term by term in logarithms."""
    first = n * F.log(F.lit(1.0 - p))
    start = F.struct(first.alias("term"), F.exp(first).alias("total"))

    def add(a, i):
        term = a["term"] + F.log((n - i + 1) / i) + F.log(F.lit(p / (1.0 - p)))
        return F.struct(term.alias("term"), (a["total"] + F.exp(term)).alias("total"))

    return F.when(k == 0, F.exp(first)).otherwise(
        F.aggregate(F.sequence(F.lit(1).cast("long"), F.greatest(k, F.lit(1))), start, add, lambda a: a["total"]))


def certify_cutoffs(labelled: DataFrame, risk: float = 0.05, error: float = 0.05,
                    candidates: Sequence[float] = CANDIDATES) -> DataFrame:
    """The chosen cutoff for each (rule, stratum) that has one.

    ``labelled`` has the text statistics and ``good`` (boolean; rows where it is null
    are left out).  Documents failing the base rules are not part of the test.  A
    stratum with too few labelled documents to prove the limit gets no cutoff, so its
    documents are judged by the base rules alone.

    Returns rule, stratum, cutoff, n_good, false_rejections, true_rejections.
    """
    rules = F.array(*[F.struct(F.lit(name).alias("rule"), F.expr(ratio).alias("ratio")) for name, ratio in RULES.items()])
    cutoffs = F.array(*[F.lit(float(c)) for c in sorted(candidates, reverse=True)])
    rows = (labelled.where(F.col("good").isNotNull() & ~fails_base_rules())
            .select("good", _stratum().alias("stratum"), F.inline(rules)))
    # One row for each rule, stratum and band between neighbouring cutoffs.
    banded = (rows.withColumn("passed", F.size(F.filter(cutoffs, lambda c: F.col("ratio") <= c)))
              .groupBy("rule", "stratum", "passed")
              .agg(F.count_if("good").alias("good"), F.count_if(~F.col("good")).alias("bad")))
    tested = (banded.groupBy("rule", "stratum")
              .agg(F.sum("good").alias("n_good"), F.collect_list(F.struct("passed", "good", "bad")).alias("bands"))
              .select("rule", "stratum", "n_good", "bands", F.posexplode(cutoffs).alias("step", "cutoff")))

    def above(field):
        # A document lies above the cutoff at position `step` when it passes at most `step` of them.
        return F.aggregate(F.filter("bands", lambda b: b["passed"] <= F.col("step")), F.lit(0).cast("long"),
                           lambda a, b: a + b[field])

    tested = tested.withColumns({"false_rejections": above("good"), "true_rejections": above("bad")})
    # `sharing` is the number of rules that divide the risk.
    tested = tested.withColumn("sharing", F.explode(F.sequence(F.lit(1), F.lit(len(RULES)))))
    strata, part = len(LENGTH_BOUNDS) + 1, F.lit(risk) / F.col("sharing")
    certified = (F.col("false_rejections") <= part * F.col("n_good")) & (
        binomial_tail(F.col("false_rejections"), F.col("n_good"), part) <= error / (len(RULES) ** 2 * strata))
    score = F.col("true_rejections") - F.col("false_rejections")
    steps = F.sort_array(F.collect_list(F.struct(
        "step", certified.alias("certified"), score.alias("score"), "cutoff", "false_rejections", "true_rejections")))
    best = (tested.where("n_good > 0").groupBy("rule", "stratum", "n_good", "sharing").agg(steps.alias("steps"))
            .withColumn("failed", F.array_min(F.transform(F.filter("steps", lambda s: ~s["certified"]), lambda s: s["step"])))
            .withColumn("best", F.array_max(F.transform(
                F.filter("steps", lambda s: (s["step"] < F.coalesce("failed", F.lit(len(candidates)))) & (s["score"] > 0)),
                lambda s: F.struct(s["score"], s["cutoff"], s["false_rejections"], s["true_rejections"]))))
            .where("best is not null")
            .select("stratum", "sharing", F.struct("best.score", "rule", "best.cutoff", "n_good", "best.false_rejections",
                                                   "best.true_rejections").alias("chosen")))
    divided = (best.groupBy("stratum", "sharing").agg(F.sort_array(F.collect_list("chosen"), asc=False).alias("chosen"))
               .withColumn("chosen", F.slice("chosen", F.lit(1), F.col("sharing")))
               .withColumn("total", F.aggregate("chosen", F.lit(0).cast("long"), lambda a, c: a + c["score"])))
    return (divided.groupBy("stratum").agg(F.max_by("chosen", F.struct("total", -F.col("sharing"))).alias("chosen"))
            .select("stratum", F.inline("chosen"))
            .select("rule", "stratum", "cutoff", "n_good", "false_rejections", "true_rejections"))


def judge(docs: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Adds ``base_failed`` and ``kept`` to documents with text statistics.

    ``cutoffs`` has at most one row for each rule and length stratum; it is read once
    and becomes part of the expression, so judging needs no join.
    """
    rejected = F.lit(False)
    for row in cutoffs.select("rule", "stratum", "cutoff").collect():
        rejected = rejected | ((_stratum() == row["stratum"]) & (F.expr(RULES[row["rule"]]) > row["cutoff"]))
    return docs.withColumn("base_failed", fails_base_rules()).withColumn("kept", ~F.col("base_failed") & ~rejected)


def label_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Statistics rows joined with their quality label as ``good``; repeated labels count once.

    Contradictory labels of one document leave it out.
    """
    known = (labels.where("doc_id is not null and quality is not null").groupBy("doc_id")
             .agg(F.min("quality").alias("low"), F.max("quality").alias("high"))
             .where("low = high").select("doc_id", (F.col("high") == 1).alias("good")))
    return docs.join(known, "doc_id")


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass the base rules and the cutoffs certified on ``labels``."""
    counted = with_text_statistics(docs.select("doc_id", "text")).drop("text")
    cutoffs = certify_cutoffs(label_quality(counted, labels))
    rows = docs.select("text", F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("document"))
    return judge(with_text_statistics(rows), cutoffs).where("kept").select("document.*")
