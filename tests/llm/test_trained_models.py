"""Rules, mixing and classifiers: exact results where they can be stated, held-out accuracy elsewhere."""

import math
import random
import re
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from clickweave.llm import language_id, quality_rules, source_mix, toxicity, url_filter

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def test_text_statistics(spark):
    texts = [None, "", " \n", "a b", "a b c", "a b c a b c", "a a a a a", "x#y | z\n\nx#y | z\nq", "é \U0001F600 é \U0001F600 é\u00a0é", "p q r s " * 500]
    docs = spark.createDataFrame([(i, t, 9) for i, t in enumerate(texts)], "doc_id int, text string, n_words int")
    for row in quality_rules.with_text_statistics(docs).where("n_words >= 0").collect():
        text = texts[row["doc_id"]] or ""
        words = WORD.findall(text)
        windows = Counter(zip(words, words[1:], words[2:]))
        repeated = {i + k for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if WORD.search(x)]
        assert [row[c] for c in quality_rules.COUNTS] == [
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines), len(lines) - len(set(lines)), len(repeated)], text


def test_binomial_tail(spark):
    for k, n, p in ((0, 10, 0.05), (3, 80, 0.05), (200, 5000, 0.05), (60, 20000, 0.01)):
        want = sum(math.exp(math.lgamma(n + 1) - math.lgamma(i + 1) - math.lgamma(n - i + 1) + i * math.log(p) + (n - i) * math.log(1 - p)) for i in range(k + 1))
        got = spark.range(1).select(quality_rules.binomial_tail(F.lit(k).cast("long"), F.lit(n).cast("long"), p)).first()[0]
        assert math.isclose(got, want, rel_tol=1e-6)


def test_cutoffs_need_enough_good_documents(spark):
    def labelled(n):
        rows = [(True, 300, 1500, 15)] * n + [(False, 300, 1500, 600)] * 20
        return spark.createDataFrame(rows, "good boolean, n_words long, word_chars long, n_symbols long").withColumns(
            {"n_lines": F.lit(5), "n_dup_lines": F.lit(0), "n_repeat_words": F.lit(0)})

    assert quality_rules.certify_cutoffs(labelled(60)).count() == 0
    [cutoff] = quality_rules.certify_cutoffs(labelled(200)).collect()
    assert (cutoff["rule"], cutoff["false_rejections"], cutoff["true_rejections"]) == ("symbols", 0, 20)
    assert 0.01 < cutoff["cutoff"] < 0.4


def test_rules_share_the_risk_of_a_stratum(spark):
    # Each rule alone would reject other 3 % of the good documents.
    odd = [(600, 0, 0), (15, 6, 0), (15, 0, 120)]
    rows = [(True, 15, 0, 0)] * 1820 + [(good, *o) for o in odd for good in [True] * 60 + [False] * 300]
    docs = spark.createDataFrame(rows, "good boolean, n_symbols long, n_dup_lines long, n_repeat_words long").withColumns(
        {"n_words": F.lit(300), "word_chars": F.lit(1500), "n_lines": F.lit(10)})
    judged = quality_rules.judge(docs, quality_rules.certify_cutoffs(docs)).where("NOT kept")
    assert 0 < judged.where("good").count() <= 0.05 * 2000


def test_mix_nears_its_targets(spark):
    rng = random.Random(2)
    rows = [(i, rng.choice(["a", "a", "a", "a", "b", "c", "é", None]), rng.randint(0, 300)) for i in range(6000)]
    planned = source_mix.plan_copies(spark.createDataFrame(rows, "doc_id long, source string, size long")).collect()
    sizes, taken = defaultdict(int), defaultdict(int)
    for r in planned:
        sizes[r["source"]] += r["size"]
        taken[r["source"]] += r["size"] * r["copies"]
        assert 0 <= r["copies"] <= 3
    targets = {r["source"]: r["target"] for r in planned}
    assert math.isclose(sum(targets.values()), sum(sizes.values()))
    for source in sizes:
        assert targets[source] <= 3 * sizes[source] + 1e-6
        assert abs(taken[source] - targets[source]) < 600
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long")
    assert source_mix.mix(docs).count() == sum(r["copies"] for r in planned)
    assert source_mix.plan_copies(docs.limit(0)).count() == 0


def test_mixing_keeps_clashing_columns_and_odd_rows(spark):
    names = ("target", "source_size", "copies", "position", "place", "part", "source_key", "own", "rate")
    schema = "doc_id long, source string, size long, " + ", ".join(f"{c} string" for c in names)
    rows = [(i % 90, ["a", "b", "", None][i % 4], i % 7, *[f"{c} {i}" for c in names]) for i in range(100)]
    rows += [(None, None, None, *names), (1, "empty", 0, *names), rows[5], rows[5]]
    docs = spark.createDataFrame(rows, schema)
    mixed = source_mix.mix(docs)
    assert mixed.columns == docs.columns and {tuple(r) for r in mixed.collect()} <= set(rows)
    planned = source_mix.plan_copies(docs)
    assert planned.count() == len(rows) and planned.where("copies is null").count() == 0
    assert planned.columns == ["doc_id", "source", "size", *names[3:], "source_size", "target", "copies"]


def test_url_rules_and_model(spark):
    rules = [("block", "net/"), ("allow", "example.net/en/"), ("block", "bad.org/x/")]
    cases = {"http://A.Example.NET/en/1": ("a.example.net", "/en/1", "example.net/en/", "allow"), "https://x.net/?q=1": ("x.net", "/", "net/", "block"),
             "http://notbad.org/x/": ("notbad.org", "/x/", None, None), "http://x.net": ("x.net", "", None, None), "no scheme": ("", "", None, None),
             None: ("", "", None, None), "": ("", "", None, None), "u://bad.org/x/#/y": ("bad.org", "/x/", "bad.org/x/", "block")}
    urls = spark.createDataFrame([(u, "clash") for u in cases], "url string, host string")
    labelled = [(f"http://site.com/{'7' * 20}{i}?a=1&b={i}", 1) for i in range(150)] + [(f"http://site.com/about/page{i % 10}", 0) for i in range(150)]
    rows = url_filter.with_host_and_path(spark.createDataFrame(labelled, "url string, blocked int"))
    model = url_filter.learn_urls(rows, trees=3)
    got = {r["url"]: tuple(r)[1:] for r in url_filter.filter_urls(urls, rules, model).collect()}
    for url, (host, path, rule, verdict) in cases.items():
        assert got[url][:3] == (host, path, rule)
        assert got[url][3] == verdict if verdict else got[url][3] in ("block", "allow")
    held_out = spark.createDataFrame([(f"http://site.com/{'8' * 21}{i}?a=2&b=3",) for i in range(5)] + [("http://site.com/about/page11",)], "url string")
    assert sorted(r["verdict"] for r in url_filter.filter_urls(held_out, [], model).collect()) == ["allow"] + ["block"] * 5
    assert url_filter.learn_urls(rows.limit(0)).verdicts(rows).where("predicted = 'allow'").count() == 300


def test_endings_with_one_label_do_not_decide(spark):
    # Made-up URLs: every .com one is blocked and every .org one allowed; nine in ten also differ in shape.
    shapes = ["http://site.{}/" + "7" * 20 + "{}?a=1&b=2", "http://site.{}/about/page{}"]
    labelled = [(shapes[(i % 10 == 0) ^ (ending == "org")].format(ending, i), int(ending == "com")) for i in range(300) for ending in ("com", "org")]
    model = url_filter.learn_urls(url_filter.with_host_and_path(spark.createDataFrame(labelled, "url string, blocked int")), trees=3)
    probes = spark.createDataFrame([(shape.format(ending, 555),) for shape in shapes for ending in ("com", "org")], "url string")
    assert [r["verdict"] for r in url_filter.filter_urls(probes, [], model).collect()] == ["block", "block", "allow", "allow"]


def test_rare_endings_keep_their_statistics(spark):
    # Made-up URLs of one shape under 600 endings: nine in ten are blocked under even endings, one in ten under odd ones.
    labelled = [(f"http://site.e{e}/page{i}", int((i == 0) == (e % 2 == 1))) for e in range(100, 700) for i in range(10)]
    model = url_filter.learn_urls(url_filter.with_host_and_path(spark.createDataFrame(labelled, "url string, blocked int")), trees=3)
    probes = spark.createDataFrame([(f"http://site.e{e}/page5",) for e in range(100, 700)], "url string")
    got = {r["host"]: r["verdict"] for r in url_filter.filter_urls(probes, [], model).collect()}
    assert got == {f"site.e{e}": "allow" if e % 2 else "block" for e in range(100, 700)}


def test_languages_on_held_out_documents(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    prototypes = language_id.learn_languages(docs.where("doc_id % 5 <> 0"))
    found = language_id.identify_languages(docs.where("doc_id % 5 = 0 AND length(text) > 40"), prototypes)
    assert found.select(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 !"), (4, "the " * 50000)], "doc_id long, text string")
    assert [r["lang_pred"] for r in language_id.identify_languages(odd, prototypes).orderBy("doc_id").collect()][:3] == ["und"] * 3
    assert language_id.identify_languages(odd, {}).where("lang_pred = 'und' AND score = 0").count() == 4


def test_identity_terms_do_not_raise_the_score(spark):
    # Made-up training texts in which one group is mentioned mostly in toxic ones.
    rng = random.Random(4)
    filler = ["word%d" % i for i in range(60)]
    rows = []
    for i in range(1200):
        toxic = i % 4 == 0
        words = rng.sample(filler, 12) + (["nastyword"] if toxic and rng.random() < 0.9 else [])
        if rng.random() < (0.7 if toxic else 0.05):
            words.append("muslim")
        if rng.random() < 0.1:
            words.append("christian")
        rows.append((i, " ".join(words), int(toxic)))
    labelled = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    probes = spark.createDataFrame([(1, "word1 muslim"), (2, "word1 christian"), (3, "NASTYWORD!"), (4, None)], "doc_id long, text string")

    def scores(**options):
        model = toxicity.learn_toxicity(labelled, **options)
        return [r["score"] for r in toxicity.score_toxicity(probes, model).orderBy("doc_id").collect()]

    plain, fair = scores(swap_penalty=0.0), scores(swap_penalty=20.0)
    assert abs(fair[0] - fair[1]) < 0.25 * abs(plain[0] - plain[1])
    assert fair[2] > 0.7 and 0 <= fair[3] < 0.5
    assert toxicity.score_toxicity(probes, toxicity.learn_toxicity(labelled.limit(0))).count() == 4
