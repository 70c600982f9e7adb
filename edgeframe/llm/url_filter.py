"""Judge URLs by host rules and by gradient-boosted trees on lexical features.

Rules come first: the longest one that fits a URL's host and path decides. Other
URLs are judged by a classifier that sees only how a URL is spelled: lengths,
path depth, digits, entropy, parameters, how often the host's suffix was blocked
among the training URLs, and whether the host has a word that nearly always was.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgeframe import runtime

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: Host words that mark sites of the kinds that public blocklists cover.
BLOCKED_WORDS = tuple(
    # adult
    "adult adults cam cams camgirls erotic erotica escort escorts fetish hentai hookup milf naked nsfw nude nudes porn porno sex sexcam sexy "
    "webcams xxx "
    # gambling
    "baccarat bet bets betting bingo blackjack bookie bookmaker casino casinos gamble gambling jackpot lottery lotto poker roulette slot slots "
    "sportsbook wager "
    # pharmacy
    "cialis levitra pharma pharmacy pills steroids tramadol valium viagra xanax "
    # spam, fraud and malware
    "botnet clickbait doorway exploit keylogger linkfarm malware payday phish phishing ransomware scam scams spam spammer spammy spyware "
    "trojan virus "
    # pirated goods
    "crack cracked cracks keygen pirate pirated replica torrent torrents warez "
    # advertising and tracking
    "ad ads adserver adservice adserving advert adverts adtech banner banners beacon clicktrack doubleclick popads popunder popup telemetry "
    "track tracker trackers tracking".split()
)
FOLDS = 10
FEATURES = (
    "url_length", "host_length", "path_length", "path_depth", "host_labels", "digit_ratio", "blocked_word", "parameters",
    "entropy", "suffix_rate", "suffix_count",
)


def with_parts(urls: DataFrame, url: str = "url") -> DataFrame:
    """Add ``host`` (A-Z in lower case) and ``path``; both are empty without ``://``."""
    found = F.coalesce(F.col(url), F.lit(""))
    host = F.regexp_extract(found, r"(?s)^.*?://([^/?#]*)", 1)
    path = F.regexp_extract(found, r"(?s)^.*?://[^/?#]*([^?#]*)", 1)
    return urls.withColumns({"host": F.translate(host, UPPER, LOWER), "path": path})


def matching_rule(rules: dict[str, str], host: Column, path: Column) -> Column:
    """The longest of ``rules`` (like ``example.org/en/`` to a verdict) that fits, as (rule, verdict); null if none does.

    A rule fits its host and all subdomains when the path starts with its own.
    The rules are compared one by one, so the list should stay in the thousands.
    """
    out = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule, verdict in sorted(rules.items(), key=lambda r: len(r[0])):
        name, slash, rest = rule.partition("/")
        fits = ((host == name) | F.endswith(host, F.lit("." + name))) & F.startswith(path, F.lit(slash + rest))
        out = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(out)
    return out


def suffix_of(host: Column) -> Column:
    return F.substring_index(host, ".", -2)


def _suffix_features(bad: Column, seen: Column) -> list[Column]:
    return [((bad + 1) / (seen + 2)).alias("suffix_rate"), F.log1p(seen.cast("double")).alias("suffix_count")]


def words_of(host: Column) -> Column:
    """Different parts of a host between dots and hyphens."""
    return F.array_distinct(F.filter(F.split(host, r"[.\-]"), lambda w: w != ""))


def telling_words(rows: DataFrame, most: int = 1000) -> list[list[str]]:
    """Host words that nearly always meant "block" among labelled URLs (host, label, fold).

    One list for each fold, counted without it, and a last one over all URLs. A
    word needs five URLs and a smoothed rate of three quarters. The ``most``
    frequent ones are used, so that the lists stay small.
    """
    found = rows.select(F.explode(words_of(F.col("host"))).alias("word"), "fold", "label").groupBy("word", "fold").agg(F.sum("label").alias("bad"), F.count("*").alias("seen"))
    per_fold = F.map_from_entries(F.collect_list(F.struct("fold", F.struct("bad", "seen"))))
    words = found.groupBy("word").agg(F.sum("bad").alias("bad"), F.sum("seen").alias("seen"), per_fold.alias("folds"))
    frequent = words.where("seen >= 5 AND (bad + 1) / (seen + 2) >= 0.75").orderBy(F.desc("seen"), "word").limit(most).collect()
    out = []
    for fold in range(FOLDS + 1):
        own = [w.folds.get(fold) or (0, 0) for w in frequent]
        left = [(w.word, w.bad - bad, w.seen - seen) for w, (bad, seen) in zip(frequent, own)]
        out.append([word for word, bad, seen in left if seen >= 5 and (bad + 1) / (seen + 2) >= 0.75])
    return out


def _holds_one(words: list[str]) -> Column:
    """1 if one of the words is in the host, else 0; how many there are says little more."""
    return F.arrays_overlap(words_of(F.col("host")), F.array(*map(F.lit, words)).cast("array<string>")).cast("int")


def with_features(urls: DataFrame, blocked_word: Column, suffixes: DataFrame | None = None) -> DataFrame:
    """Add the lexical features to ``urls`` (url, host, path); ``suffixes`` has the training statistics."""
    url = F.coalesce("url", F.lit(""))
    size = F.length(url)
    counts = F.transform(F.array_distinct(F.split(url, "")), lambda c: (size - F.length(F.replace(url, c, F.lit("")))) / size)
    entropy = F.aggregate(F.filter(counts, lambda p: p > 0), F.lit(0.0), lambda total, p: total - p * F.log2(p))
    urls = urls.withColumns(
        {
            "url_length": size, "host_length": F.length("host"), "path_length": F.length("path"),
            "path_depth": F.size(F.filter(F.split("path", "/"), lambda x: x != "")),
            "host_labels": F.size(F.split("host", r"\.")),
            "digit_ratio": F.coalesce(F.try_divide(F.regexp_count(url, F.lit("[0-9]")), size), F.lit(0.0)),
            "blocked_word": blocked_word,
            "parameters": F.regexp_count(url, F.lit(r"[?&][^=&#]+=")),
            "entropy": F.when(size > 0, entropy).otherwise(0.0),
            "suffix": suffix_of(F.col("host")),
        }
    )
    if suffixes is None:
        return urls
    urls = urls.join(suffixes, "suffix", "left")
    return urls.withColumns({"suffix_rate": F.coalesce("suffix_rate", F.lit(0.5)), "suffix_count": F.coalesce("suffix_count", F.lit(0.0))})


def has_word(host: Column, words: tuple[str, ...]) -> Column:
    return F.arrays_overlap(F.split(host, r"[.\-]"), F.array(*map(F.lit, words)))


def label_by_words(urls: DataFrame, words: tuple[str, ...] = BLOCKED_WORDS, held_out: tuple[str, ...] = ()) -> DataFrame:
    """Training labels from host words: 1 if the host has one of ``words``, 0 if not; URLs without a host get none.

    Hosts with a word of ``held_out`` get none either, so that a model can be measured on them.
    """
    parts = with_parts(urls.select("url")).where("host != ''")
    if held_out:
        parts = parts.where(~has_word(F.col("host"), held_out))
    return parts.select("url", has_word(F.col("host"), words).cast("double").alias("label"))


class UrlFilter:
    """Gradient-boosted trees over lexical features, with the suffix statistics of their training URLs."""

    def __init__(self, suffixes: DataFrame, words: list[str], model: PipelineModel | None, constant: float):
        self.suffixes, self.words, self.model, self.constant = suffixes, words, model, constant

    @staticmethod
    def fit(labelled: DataFrame, most_rows: int = 20_000, trees: int = 10, depth: int = 3) -> UrlFilter:
        """Train on ``labelled`` (url, label 0 or 1; null labels are left out).

        Suffix and word statistics count all distinct URLs; the trees see at most
        about ``most_rows`` of them, chosen by hash. A row's own label stays out of
        its statistics: they come from the other folds. (Leaving out that one
        label alone would give it away, as the rate then drops with it.) With
        labels of one kind only, or none, every URL gets that label's score (0
        without labels).
        """
        rows = labelled.where("label IS NOT NULL").groupBy("url").agg(F.max("label").alias("label"))
        fold = F.pmod(F.xxhash64("url"), F.lit(FOLDS)).alias("fold")
        rows = runtime.checkpoint(with_parts(rows).select("*", suffix_of(F.col("host")).alias("suffix"), fold))
        folds = runtime.checkpoint(rows.groupBy("suffix", "fold").agg(F.sum("label").alias("bad"), F.count("*").alias("seen")))
        sums = folds.groupBy("suffix").agg(F.sum("bad").alias("all_bad"), F.sum("seen").alias("all_seen"))
        suffixes = runtime.checkpoint(sums.select("suffix", *_suffix_features(F.col("all_bad"), F.col("all_seen"))))
        words = telling_words(rows)
        total = folds.agg(F.sum("seen")).first()[0] or 0
        share = min(1.0, most_rows / max(total, 1))
        rows = rows.where(F.shiftrightunsigned(F.xxhash64("url"), 11) < int(share * (1 << 53)))
        low, high = rows.agg(F.min("label"), F.max("label")).first()
        if low == high:
            return UrlFilter(suffixes, words[-1], None, low or 0.0)
        others = _suffix_features(F.col("all_bad") - F.col("bad"), F.col("all_seen") - F.col("seen"))
        known = reduce(lambda out, k: F.when(F.col("fold") == k, _holds_one(words[k])).otherwise(out), range(FOLDS), F.lit(0))
        rows = with_features(rows, known).join(folds.join(sums, "suffix").select("suffix", "fold", *others), ["suffix", "fold"])
        vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
        boosted = GBTClassifier(maxIter=trees, maxDepth=depth, seed=1, cacheNodeIds=False)
        train = vectors.transform(rows).select("features", "label")
        return UrlFilter(suffixes, words[-1], PipelineModel([vectors, boosted.fit(train)]), 0.0)

    def score(self, urls: DataFrame) -> DataFrame:
        """Add ``score``, the probability that a URL is to be blocked, to ``urls`` (url, host, path)."""
        if self.model is None:
            return urls.withColumn("score", F.lit(float(self.constant)))
        kept = urls.columns
        scored = self.model.transform(with_features(urls, _holds_one(self.words), self.suffixes))
        return scored.select(*kept, vector_to_array("probability")[1].alias("score"))


def judge_urls(urls: DataFrame, rules: dict[str, str], model: UrlFilter, threshold: float = 0.5) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``score`` for every row of ``urls`` (page_id, url).

    ``verdict`` is ``allow`` or ``block``. Null URLs have an empty host and path
    and are judged by the model like any other, and so are repeated rows.
    """
    scored = model.score(with_parts(urls.select("page_id", "url")))
    chosen = scored.withColumn("chosen", matching_rule(rules, F.col("host"), F.col("path")))
    own = F.when(F.col("score") >= threshold, "block").otherwise("allow")
    return chosen.select("page_id", "host", "path", "chosen.rule", F.coalesce("chosen.verdict", own).alias("verdict"), "score")
