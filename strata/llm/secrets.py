"""Finding credentials in whole texts with DataFrame functions only.

Three patterns name secrets outright: assignments to a password-like name, cloud access keys and
long hexadecimal runs.  Further long tokens are secrets when they look random.  Their encoding is
inferred from the characters used, and three tests ask whether the token could be uniform random
in that encoding: chi-squared over the alphabet, runs above and below its middle, and serial
correlation.  Fisher's method joins the p-values.  Tokens are then dismissed as ordinary text
under false-discovery control (Benjamini-Hochberg), within classes of length, as the tests see less in
short tokens: of the dismissed tokens, at most the given share is expected to be random after all.

Only a histogram of p-values per class of length, of bounded size, reaches the driver.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.frames import free_name, read_table

ASSIGN = (
    r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
ACCESS = r"AKIA[A-Z0-9]{12,}"
HEX = r"[0-9a-f]{32,}"
#: A run of 20 or more characters of the common encodings.
TOKEN = r"[A-Za-z0-9+/_=-]{20,}"
ASSIGNED_LENGTH = 8
KINDS = ("assign", "access", "hex", "random")
HEX_DIGITS = "0123456789abcdef"
BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
BASE64 = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"
LENGTH_CLASSES = (20, 24, 32, 48, 64, 128)
FALSE_DISMISSALS = 0.05
BINS_PER_DECADE, LAST_BIN = 20, 2000
PLACEHOLDER = "[REDACTED]"
_BLOCK = 256
_NONE = "array<struct<start:int,rank:int,end:int,kind:string>>"


def _total(values: Column, kind: str = "double") -> Column:
    return F.aggregate(values, F.lit(0).cast(kind), lambda total, x: total + x)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is worked out once, however often the body uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _running(values: Column, join: Callable[[Column], Column]) -> Column:
    """``join`` (a sum or maximum) of an integer array up to each place, over blocks so that many elements stay cheap."""
    def over_blocks(all_: Column) -> Column:
        blocks = F.transform(
            F.sequence(F.lit(0), F.floor((F.size(all_) - 1) / _BLOCK).cast("int")),
            lambda b: join(F.slice(all_, b * _BLOCK + 1, F.lit(_BLOCK))),
        )

        def up_to(done: Column, i: Column) -> Column:
            block = F.floor(i / _BLOCK).cast("int")
            own = join(F.slice(all_, block * _BLOCK + 1, i - block * _BLOCK + 1))
            return join(F.array(join(F.slice(done, F.lit(1), block)), own))

        return _let(blocks, lambda done: F.transform(all_, lambda _, i: up_to(done, i)))

    return _let(values, over_blocks)


def _sum(values: Column) -> Column:
    return _total(values, "int")


def _most(values: Column) -> Column:
    """The greatest of some places in a text, 0 if there are none."""
    return F.coalesce(F.array_max(values), F.lit(0))


def _spans(text: Column, pattern: str, kind: str, keep: Callable[[Column], Column] | None = None) -> Column:
    """The spans (code points, end exclusive) of a pattern's leftmost matches that ``keep`` accepts.

    Splitting at the pattern gives the text between the matches, whose lengths place them.
    """
    pieces = F.struct(
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("found"),
        F.transform(F.split(text, pattern, -1), F.char_length).alias("between"),
    )

    def steps(p: Column) -> Column:
        return F.transform(
            p["found"],
            lambda _, i: F.get(p["between"], i) + F.coalesce(F.char_length(F.get(p["found"], i - 1)), F.lit(0)),
        )

    def placed(p: Column) -> Column:
        return _let(steps(p), lambda s: F.arrays_zip(p["found"].alias("match"), _running(s, _sum).alias("start")))

    matches = _let(pieces, placed)
    kept = F.filter(matches, lambda m: keep(m["match"])) if keep else matches
    spans = F.transform(
        kept,
        lambda m: F.struct(
            m["start"].alias("start"), F.lit(KINDS.index(kind)).alias("rank"),
            (m["start"] + F.char_length(m["match"])).alias("end"), F.lit(kind).alias("kind"),
        ),
    )
    return F.when(text.rlike(pattern), spans).otherwise(F.array()).cast(_NONE)


def _normal_tail(z: Column) -> Column:
    """The chance of a standard normal value above ``z`` (logistic approximation, error under 0.0002)."""
    return _let(z, lambda x: F.lit(1.0) / (F.exp(x * 1.5976 + x * x * x * 0.070566) + 1))


def _encoded(token: Column) -> Column:
    """(codes, size): the token's characters as positions from 1 in the alphabet of its inferred encoding."""
    is_hex, is_one_case = token.rlike("^[0-9a-fA-F]+$"), token.rlike("^([A-Z]+|[a-z]+)$")
    is_letters, is_base32 = token.rlike("^[A-Za-z]+$"), token.rlike("^[A-Z2-7]+$")
    alphabet = (
        F.when(is_hex, F.lit(HEX_DIGITS)).when(is_one_case, F.lit(BASE64[:26])).when(is_letters, F.lit(BASE64[:52]))
        .when(is_base32, F.lit(BASE32)).otherwise(F.lit(BASE64))
    )
    plain = (
        F.when(is_hex, F.lower(token)).when(is_one_case, F.upper(token)).otherwise(F.translate(token, "-_=", "+/+"))
    )
    codes = F.transform(
        F.sequence(F.lit(1), F.char_length(token)), lambda i: F.position(F.substr(plain, i, F.lit(1)), alphabet)
    )
    return F.struct(codes.alias("codes"), F.char_length(alphabet).cast("double").alias("size"))


def _uniformity(codes: Column, size: Column, n: Column) -> Column:
    """Chi-squared over the alphabet as a normal score (Wilson-Hilferty)."""
    squares = F.aggregate(
        F.array_distinct(codes), F.lit(0.0),
        lambda total, c: total + F.pow(F.size(F.filter(codes, lambda x: x == c)).cast("double"), F.lit(2.0)),
    )
    freedom = size - 1
    spread = F.lit(2.0) / (freedom * 9)
    return (F.pow((squares * size / n - n) / freedom, F.lit(1 / 3)) - 1 + spread) / F.sqrt(spread)


def _runs(high: Column, n: Column) -> Column:
    """How far the number of runs of high and low characters is from that of random order, as a normal score."""
    turns = _total(F.transform(high, lambda x, i: F.when(F.get(high, i - 1) != x, 1).otherwise(0))) + 1

    def score(above: Column) -> Column:
        expected = above * (n - above) * 2 / n + 1
        variance = (expected - 1) * (expected - 2) / (n - 1)
        return F.when(variance > 0, F.abs(turns - expected) / F.sqrt(variance)).otherwise(F.lit(8.0))

    return _let(_total(high), score)


def _serial_correlation(off: Column, n: Column) -> Column:
    """The correlation of neighbouring characters, given as distances from the mean, as a normal score."""
    power = _total(F.transform(off, lambda x: x * x))
    lagged = _total(F.transform(off, lambda x, i: F.coalesce(x * F.get(off, i - 1), F.lit(0.0))))
    return F.when(power > 0, F.abs(lagged / power * F.sqrt(n) + 1 / F.sqrt(n))).otherwise(F.lit(8.0))


def _p_value(codes: Column, size: Column) -> Column:
    """Fisher's joint p-value of the three tests over the alphabet positions (from 1) of a token's characters."""
    n = F.size(codes).cast("double")
    high = F.transform(codes, lambda c: (c * 2 > size).cast("int"))
    off = _let(_total(codes) / n, lambda mean: F.transform(codes, lambda c: c - mean))
    tails = F.array(
        _normal_tail(_uniformity(codes, size, n)),
        _normal_tail(_let(high, lambda h: _runs(h, n))) * 2,
        _normal_tail(_let(off, lambda o: _serial_correlation(o, n))) * 2,
    )
    half = _total(F.transform(tails, lambda p: -F.log(F.greatest(F.least(p, F.lit(1.0)), F.lit(1e-60)))))
    return _let(half, lambda h: F.exp(-h) * (h * h / 2 + h + 1))


def randomness(tokens: Column) -> Column:
    """The joint p-value of each token of an array: how well the tests bear with uniform random text."""
    return F.transform(F.transform(tokens, _encoded), lambda t: _p_value(t["codes"], t["size"]))


def _bin(p_value: Column) -> Column:
    return F.least(F.floor(-F.log10(F.greatest(p_value, F.lit(1e-100))) * BINS_PER_DECADE), F.lit(LAST_BIN)).cast("int")


def _length_class(length: Column) -> Column:
    return F.coalesce(*[F.when(length >= n, F.lit(n)) for n in reversed(LENGTH_CLASSES)])


def dismissal_bounds(docs: DataFrame, text: str = "text", share: float = FALSE_DISMISSALS) -> dict[int, int]:
    """For each class of length, the p-value bin from which on tokens are dismissed as ordinary text."""
    tokens = docs.select(F.regexp_extract_all(F.col(text), F.lit(TOKEN), F.lit(0)).alias("tokens"))
    judged = tokens.where(F.size("tokens") > 0).select(
        F.explode(F.arrays_zip("tokens", randomness(F.col("tokens")).alias("p"))).alias("t")
    )
    histogram = (
        judged.groupBy(_length_class(F.char_length("t.tokens")).alias("length"), _bin(F.col("t.p")).alias("bin"))
        .count().collect()  # at most (length classes) x (bins) rows
    )
    bounds = {}
    for length in LENGTH_CLASSES:
        own = sorted(((r["bin"], r["count"]) for r in histogram if r["length"] == length), reverse=True)
        total, dismissed = sum(n for _, n in own), 0
        for at, n in own:
            dismissed += n
            if total * 10 ** (-at / BINS_PER_DECADE) <= share * dismissed:
                bounds[length] = at
    return bounds


def find_secrets(docs: DataFrame, text: str = "text", share: float = FALSE_DISMISSALS) -> DataFrame:
    """Add ``secrets``: an array of (start, rank, end, kind) spans in code points, by start, then kind.

    Kinds are ``assign`` (a password-like name with a value of 8 or more characters), ``access``,
    ``hex`` and ``random`` (other tokens that look random; those that touch a span of the first three
    are left to it).  A NULL or empty text has no spans.  Equal rows get equal spans.  An existing
    column ``secrets`` is replaced; other columns stay as they are.
    """
    bounds = dismissal_bounds(docs, text, share)
    column = F.col(text)
    base, likely = free_name(docs, "base"), free_name(docs, "likely")
    long_enough = lambda m: F.char_length(F.regexp_extract(m, ASSIGN, 2)) >= ASSIGNED_LENGTH
    named = F.concat(
        _spans(column, ASSIGN, "assign", long_enough), _spans(column, ACCESS, "access"), _spans(column, HEX, "hex")
    )

    def looks_random(token: Column) -> Column:
        length = _length_class(F.char_length(token))
        bound = F.coalesce(*[F.when(length == n, F.lit(b)) for n, b in bounds.items()], F.lit(LAST_BIN + 1))
        return _let(randomness(F.array(token)), lambda p: _bin(F.get(p, F.lit(0)))) < bound

    def apart(spans: Column) -> Column:
        """The sorted spans without random ones that touch others; random ones never touch each other."""
        ends = _running(F.transform(spans, lambda s: F.when(s["kind"] == "random", 0).otherwise(s["end"])), _most)
        free = lambda done, s, i: (F.get(done, i) <= s["start"]) & (
            F.coalesce(F.get(spans, i + 1)["start"], s["end"]) >= s["end"]
        )
        return _let(ends, lambda done: F.filter(spans, lambda s, i: (s["kind"] != "random") | free(done, s, i)))

    return (
        docs.withColumn(base, F.coalesce(named, F.array().cast(_NONE)))
        .withColumn(likely, F.coalesce(_spans(column, TOKEN, "random", looks_random), F.array().cast(_NONE)))
        .withColumn("secrets", _let(F.array_sort(F.concat(F.col(base), F.col(likely))), apart))
        .drop(base, likely)
    )


def redact(docs: DataFrame, text: str = "text", placeholder: str = PLACEHOLDER) -> DataFrame:
    """Replace every span of ``secrets`` in the text, overlapping ones together; rows without spans keep theirs."""
    column, placed = F.col(text), free_name(docs, "placed")
    ends = _running(F.transform("secrets", lambda s: s["end"]), _most)
    gaps = _let(ends, lambda done: F.transform(  # what lies between the end of all spans before and each span
        "secrets", lambda s, i: F.struct(F.coalesce(F.get(done, i - 1), F.lit(0)).alias("start"), s["start"].alias("end"))
    ))

    def joined(block: Column) -> Column:
        """The gaps of a block, each with its placeholder, cut from the block's own stretch of text."""
        first = F.get(block, F.lit(0))["start"]
        size = F.greatest(F.array_max(F.transform(block, lambda g: g["end"])) - first, F.lit(0))
        return _let(F.substr(column, first + 1, size), lambda stretch: F.array_join(F.transform(block, lambda g: F.when(
            g["end"] >= g["start"],
            F.concat(F.substr(stretch, g["start"] - first + 1, g["end"] - g["start"]), F.lit(placeholder)),
        ).otherwise(F.lit(""))), ""))

    blocks = F.sequence(F.lit(0), F.floor((F.size(placed) - 1) / _BLOCK).cast("int"))
    pieces = F.transform(blocks, lambda b: _let(F.slice(placed, b * _BLOCK + 1, F.lit(_BLOCK)), joined))
    rest = F.substr(column, F.array_max(F.transform("secrets", lambda s: s["end"])) + 1)
    clean = F.when(F.size("secrets") > 0, F.concat(F.array_join(pieces, ""), rest)).otherwise(column)
    return docs.withColumn(placed, gaps).withColumn(text, clean).drop(placed)


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def scan_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its secret spans, their counts by kind and a digest of the named ones."""
    found = find_secrets(read_table(spark, data_dir, "documents").select("doc_id", "text")).select("doc_id", "secrets")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id",
        *[count(kind) for kind in KINDS if kind != "random"],
        F.sha2(_listed(F.filter("secrets", lambda s: s["kind"] != "random")), 256).alias("base_sha256"),
        _listed(F.col("secrets")).alias("spans"),
        count("random"),
    )
