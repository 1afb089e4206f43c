"""Unwanted pages by URL: rules first, then a model of character n-grams.

Everything runs in the JVM, with DataFrame functions and Spark ML.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Verdict and rule: a host, then the start of a path.  The longest that fits wins.
RULES = [
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
]

# Made-up hosts and paths, labelled by hand: pages to leave out and to keep.
UNWANTED = """
    casino-royal.test/slots  best-casino.test/bonus  online-casino-win.test/en  casino.test/roulette
    free-bets.test/odds  sports-betting.test/live  betting-tips.test/today  bets-online.test/join  win-big-bets.test/
    poker-room.test/tables  jackpot-slots.test/spin  lottery-winner.test/claim  bingo-cash.test/play
    adult-video.test/watch  adult-chat.test/live  adult-dating.test/join  xxx-movies.test/free  hot-sex-cams.test/
    porn-tube.test/video  nude-pics.test/gallery  escort-girls.test/city  adult-x.test/
    cheap-pills.test/order  viagra-shop.test/buy  pharmacy-discount.test/pills  weight-loss-pills.test/
    payday-loans.test/apply  fast-cash-loan.test/  get-rich-quick.test/  crypto-doubler.test/invest
    free-download-crack.test/keygen  warez-torrent.test/movies  torrent-crack.test/games  replica-watches.test/buy
    spam-links.test/seo  buy-followers.test/cheap  free-prizes-win.test/click  hack-tools.test/free
"""
WANTED = """
    www.university.test/research  library.test/books/history  museum.test/en/collection  school.test/teachers
    news.test/world/2024  daily-herald.test/politics  blog.gardener.test/roses  www.cooking.test/recipes/bread
    docs.python-guide.test/tutorial  wiki.test/en/physics  encyclopedia.test/article/12  forum.test/thread/884
    www.weather.test/fr/paris  travel.test/es/madrid  health.test/advice/sleep  hospital.test/departments
    government.test/services/tax  city-council.test/minutes  science.test/journal/14  nature.test/birds
    m.shop.test/en/shoes  store.test/product/882.html  electronics.test/parts/resistor  www.maker.test/de/about
    blog.travel.test/en/12.html  music.test/albums  theatre.test/programme  film.test/reviews  sports.test/results
    www.company.test/careers  bank.test/help/accounts  insurance.test/en/contact  code.test/projects/parser
    www.language.test/fr/grammar  farm.test/seasons  energy.test/reports  railway.test/timetable  m.news.test/en/9
"""
# Beginnings and paths that say nothing; every host is also seen with them.
NEUTRAL = [("", "/"), ("www.", "/en/12"), ("m.", "/fr/9481.html"), ("blog.", "/de/307/"), ("", "/es/25033"), ("www.", "/en/48276")]


def labelled_urls(spark: SparkSession) -> DataFrame:
    """The labelled examples above, each also with its host among neutral
    parts: ``url`` and ``label``, 1 for unwanted."""
    rows = []
    for label, urls in ((1.0, UNWANTED), (0.0, WANTED)):
        for url in urls.split():
            host = url.partition("/")[0].removeprefix("www.")
            rows += [(f"https://{before}{host}{path}", label) for before, path in NEUTRAL] + [(f"https://{url}", label)]
    return spark.createDataFrame(rows, "url string, label double")


def split_url(url: Column) -> tuple[Column, Column]:
    """Host with A-Z lower-cased, and path.  Both are empty without ``://``."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    url = F.coalesce(url, F.lit(""))
    host = F.translate(F.regexp_extract(url, parts, 1), ascii_uppercase, ascii_lowercase)
    return host, F.regexp_extract(url, parts, 2)


def _grams(text: str, mark: str) -> Column:
    """Marked runs of 3 to 5 characters of a column, its ends included."""
    ends = F.concat(F.lit("^"), F.lower(text), F.lit("$"))
    runs = [F.when(F.length(ends) >= n, F.transform(
        F.sequence(F.lit(1), F.length(ends) - n + 1), lambda i, n=n: F.concat(F.lit(mark), F.substring(ends, i, F.lit(n)))))
        .otherwise(F.array().cast("array<string>")) for n in (3, 4, 5)]
    return F.concat(*runs)


def _with_grams(urls: DataFrame, url_col: str) -> DataFrame:
    host, path = split_url(F.col(url_col))
    return (urls.withColumn("host", host).withColumn("path", path)
            .withColumn("_grams", F.concat(_grams("host", "h"), _grams("path", "p"))))


def fit_url_model(labelled: DataFrame) -> PipelineModel:
    """Logistic regression on hashed n-grams of host and path; ``labelled``
    holds ``url`` and ``label`` (1.0 for unwanted).  It is meant to be small."""
    return Pipeline(stages=[
        HashingTF(inputCol="_grams", outputCol="_hashed", numFeatures=1 << 14, binary=True),
        LogisticRegression(featuresCol="_hashed", probabilityCol="_chance", predictionCol="_verdict",
                           rawPredictionCol="_raw", regParam=0.02, maxIter=50),
    ]).fit(_with_grams(labelled.dropna(), "url"))


def _rule(rules: list[tuple[str, str]]) -> Column:
    """Place in ``rules``, longest first, of the first that fits."""
    fits = []
    for i, (_, rule) in enumerate(rules):
        host, slash, path = rule.partition("/")
        on_host = (F.col("host") == host) | F.col("host").endswith("." + host)
        fits.append(F.when(on_host & F.col("path").startswith(slash + path), F.lit(i)))
    return F.coalesce(*fits) if fits else F.lit(None).cast("int")


def filter_urls(pages: DataFrame, model: PipelineModel, rules: list[tuple[str, str]] = RULES,
                id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """Verdict on every page's URL.

    Returns one row per input row: the id, ``host``, ``path``, the ``rule`` that
    decides (null if none fits), ``verdict`` (``allow`` or ``block``) and
    ``unwanted``, the model's probability.  A rule fits its host and all
    subdomains when the path starts with the rule's.  Where none fits, the model
    blocks what is more likely unwanted than not.  A URL that is null or has no
    ``://`` has neither host nor path and is allowed.
    """
    rules = sorted(rules, key=lambda rule: -len(rule[1]))
    names = F.array(*[F.lit(rule) for _, rule in rules]).cast("array<string>")
    verdicts = F.array(*[F.lit(verdict) for verdict, _ in rules]).cast("array<string>")
    urls = _with_grams(pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url")), "url")
    judged = model.transform(urls).withColumn("unwanted", vector_to_array("_chance")[1]).withColumn("_rule", _rule(rules))
    guess = F.when((F.col("host") != "") & (F.col("unwanted") > 0.5), "block").otherwise("allow")
    return judged.select("page_id", "host", "path", F.get(names, "_rule").alias("rule"),
                         F.coalesce(F.get(verdicts, "_rule"), guess).alias("verdict"), "unwanted")
