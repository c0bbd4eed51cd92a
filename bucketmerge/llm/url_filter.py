"""Allow or block web addresses: rules first, a classifier for the rest."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Words that make up the hosts a text corpus should leave out, by kind.
UNWANTED_WORDS = {
    "advertising": "ads banner click tracker popup sponsor affiliate pixel",
    "adult": "adult sex porn xxx cams nude escort singles",
    "gambling": "casino poker slots betting jackpot roulette bonus spins",
    "medicines": "pills viagra meds pharma cialis dosage discount steroid",
    "spam": "spam backlinks seo linkfarm bulkmail followers traffic spinner",
    "fraud": "prize loans payday replica giftcard crypto reward cheap",
    "piracy": "warez crack serial keygen torrent nulled cracked download",
}

#: Words that make up hosts it can use.
USEFUL_WORDS = {
    "knowledge": "library museum science history physics archive wiki atlas",
    "news": "news herald gazette tribune evening chronicle observer post",
    "organisations": "foundation association education institution council federation station nation",
    "places": "oak bridge river hart berg stadt ville monte",
    "families": "thorn keller moreau fernandez lehmann whitaker ortega brandt",
    "trades": "bakery garden books pottery tailor timber vineyard clock",
    "pastimes": "recipes travel chess hiking birds choir theatre knitting",
    "services": "school health transport maps courses clinic parks weather",
}

_PREFIXES = ("", "www.", "m.", "blog.")
_ENDINGS = ("com", "net", "org")
_PATHS = ("/", "/en/12", "/de/803/", "/fr/176.html", "/es/2540", "", "/about", "/2024/05/post.html", "/shop/item/7", "/page/31")


def labelled_urls() -> list[tuple[int, str]]:
    """Invented addresses to learn from, as (1: leave out or 0: use, address).

    A host joins two words of one kind, as such hosts mostly do, so each word occurs in
    four of them. Prefixes, endings and paths go round in the same way for both labels:
    only the hosts tell them apart.
    """
    rows = []
    for label, kinds in ((1, UNWANTED_WORDS), (0, USEFUL_WORDS)):
        for words in map(str.split, kinds.values()):
            for i, word in enumerate(words):
                for step, joint in ((1, "-"), (3, "")):
                    n = len(rows)
                    host = f"{_PREFIXES[n % 4]}{word}{joint}{words[(i + step) % len(words)]}.example.{_ENDINGS[n % 3]}"
                    rows.append((label, f"https://{host}{_PATHS[n % 10]}"))
    return rows


def _grams(host: Column, path: Column, sizes: tuple[int, ...]) -> Column:
    """All pieces of ``sizes`` characters of host and path, told apart by a mark."""

    def pieces(mark: str, text: Column, size: int) -> Column:
        text = F.concat(F.lit("^"), text, F.lit("$"))
        starts = F.when(F.length(text) >= size, F.sequence(F.lit(1), F.length(text) - size + 1)).otherwise(F.array().cast("array<int>"))
        return F.transform(starts, lambda i: F.concat(F.lit(mark), F.substr(text, i, F.lit(size))))

    return F.concat(*[pieces(mark, text, size) for mark, text in (("h", host), ("p", path)) for size in sizes])


def _parts(pages: DataFrame, url: str) -> DataFrame:
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    part = lambda i: F.coalesce(F.regexp_extract(url, pattern, i), F.lit(""))
    host = F.translate(part(1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return pages.withColumns({"host": host, "path": part(2)})


def judge_urls(pages: DataFrame, rules: list[tuple[str, str, str]], labelled: DataFrame, *, id_column: str = "page_id", url_column: str = "url", features: int = 1 << 14) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` (allow or block) for every page.

    The host is what follows the first ``://`` up to ``/``, ``?`` or ``#``, in
    lower case; the path goes on to ``?`` or ``#``. A rule (host, path, verdict)
    fits its host and all subdomains if the path starts with the rule's; the
    longest one wins, and ``rule`` is its host and path. Where none fits, a
    logistic regression over hashed character pieces of host and path decides. It
    learns from ``labelled`` (``url``, ``label``, 1: block).

    Null addresses and those without ``://`` have an empty host and path and go to
    the regression. Repeated pages each get a row; other columns are ignored. An
    empty table gives no rows. All steps are DataFrame expressions.
    """
    rows = _parts(pages.select(F.col(id_column).alias("page_id"), F.col(url_column).cast("string").alias("url")), "url")
    grams = _grams(F.col("host"), F.col("path"), (3, 4))
    hashed = HashingTF(numFeatures=features, inputCol="grams", outputCol="features", binary=True)
    known = hashed.transform(_parts(labelled, "url").withColumn("grams", grams))
    model = LogisticRegression(regParam=0.05, maxIter=50).fit(known.select("features", F.col("label").cast("double").alias("label")))
    guess = F.when(vector_to_array("probability")[1] >= 0.5, "block").otherwise("allow")
    rule, verdict = F.lit(None).cast("string"), guess
    for host, path, then in sorted(rules, key=lambda r: (len(r[0] + r[1]), r)):  # the last that fits stands
        fits = ((F.col("host") == host) | F.col("host").endswith(f".{host}")) & F.col("path").startswith(path)
        rule, verdict = F.when(fits, host + path).otherwise(rule), F.when(fits, then).otherwise(verdict)
    return model.transform(hashed.transform(rows.withColumn("grams", grams))).select("page_id", "host", "path", rule.alias("rule"), verdict.alias("verdict"))
