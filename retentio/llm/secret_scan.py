"""Find credentials in text, by their form and by how random they look.

Fixed forms (assignments to names such as ``password``, access keys and long hex strings) are
always reported. Other long tokens are reported if they look like random bytes in the encoding
that their characters suggest. All work is done by SQL functions.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Kinds of findings with fixed forms, in the order in which equal starts are listed.
ASSIGN = r"""((?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?)([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
KINDS = ("assign", "access", "hex", "random")
#: Characters of an assigned value from which it counts.
LEAST_VALUE = 6

#: Long tokens that are tested for randomness.
TOKEN = r"[A-Za-z0-9+/_-]{20,}"
_DIGITS, _LOWER, _UPPER = "0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Encodings by the characters that a token has only, and must have, with their alphabets. Longer
#: lower-case hex strings have a kind of their own, and long words without digits are left out.
ENCODINGS = (
    (r"^(?=.*[0-9])(?=.*[A-F])[0-9A-F]+$", _DIGITS + "ABCDEF"),
    (r"^(?=.*[2-7])(?=.*[A-Z])[A-Z2-7]+$", _UPPER + "234567"),
    (r"^(?=.*[0-9])(?=.*[a-f])[0-9a-f]{20,23}$", _DIGITS + "abcdef"),
    (r"^(?=.*[0-9])(?=.*[g-z])[a-z0-9]+$", _LOWER + _DIGITS),
    (r"^(?=.*[A-Z])(?=.*[a-z])[A-Za-z0-9]+$", _UPPER + _LOWER + _DIGITS),
    (r"^(?=.*[A-Z])(?=.*[a-z])[A-Za-z0-9+/]+$", _UPPER + _LOWER + _DIGITS + "+/"),
    (r"^(?=.*[A-Z])(?=.*[a-z])[A-Za-z0-9_-]+$", _UPPER + _LOWER + _DIGITS + "-_"),
)
#: Letters that make up most of a word, but few of a random token's symbols.
COMMON = "aeilnorst"
#: Share of truly random tokens among those that are set aside as not random.
FALSE_REJECTIONS = 0.05
#: Steps of -log10(p) in which p-values are counted; beyond the last they count as one.
STEPS_PER_DECADE, LAST_STEP = 10, 120

REDACTED = "[redacted]"


def _running_sum(lengths: Column) -> Column:
    """Sums up to each element, doubling the reach in each pass."""
    passes = F.sequence(F.lit(0), F.ceil(F.log2(F.size(lengths) + F.lit(1))).cast("int"))
    reach = lambda k: F.pow(F.lit(2), k).cast("int")
    add = lambda sums, k: F.transform(sums, lambda x, i: x + F.when(i >= reach(k), F.get(sums, i - reach(k))).otherwise(0))
    return F.aggregate(passes, lengths, add)


def _locate(text: str, pattern: str, name: str, df: DataFrame) -> DataFrame:
    """Add ``name``: the start, end and text of each match of ``pattern``, by character."""
    found = df.withColumn("_matches", F.when(F.col(text).rlike(pattern), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))))
    gaps = F.when(F.col("_matches").isNotNull(), F.split(text, pattern, -1))
    ends = F.zip_with(F.slice(gaps, F.lit(1), F.size("_matches")), "_matches", lambda gap, match: F.length(gap) + F.length(match))
    found = found.withColumn("_ends", ends).withColumn("_ends", F.when(F.col("_ends").isNotNull(), _running_sum(F.col("_ends"))))
    spans = F.zip_with("_matches", "_ends", lambda m, end: F.struct((end - F.length(m)).alias("start"), end.alias("end"), m.alias("match")))
    empty = F.array().cast("array<struct<start:int,end:int,match:string>>")
    return found.withColumn(name, F.coalesce(spans, empty)).drop("_matches", "_ends")


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value worked out once however often it is used."""
    return F.get(F.transform(F.array(value), use), 0)


def _upper_tail(z: Column) -> Column:
    """Share of the normal distribution above ``z``, by a logistic approximation."""
    return _once(z, lambda z: 1 / (1 + F.exp(F.lit(1.5976) * z + F.lit(0.07056) * z * z * z)))


def _p_value(token: Column, alphabet: Column) -> Column:
    """How likely random symbols of the alphabet pass the weakest of four tests as badly as the token."""
    size, n = F.length(alphabet).cast("double"), F.length(token).cast("double")
    symbols = F.split(token, "")
    times = lambda c: (F.length(token) - F.length(F.replace(token, c, F.lit("")))).cast("double")
    squares = F.aggregate(F.array_distinct(symbols), F.lit(0.0), lambda total, c: total + times(c) * times(c))
    freedom = size - 1
    chi = (squares * size / n - n) / freedom
    uniform = _upper_tail((F.pow(chi, F.lit(1 / 3)) - (1 - 2 / (9 * freedom))) / F.sqrt(2 / (9 * freedom)))
    # Runs of symbols in the lower and in the upper half of the alphabet.
    half = F.floor(size / 2).cast("int")
    marks = F.concat(F.repeat(F.lit("0"), half), F.repeat(F.lit("1"), F.length(alphabet) - half))

    def steadiness(halves: Column) -> Column:
        runs = F.length(F.regexp_replace(halves, r"(.)\1+", "$1"))
        low = F.length(F.replace(halves, F.lit("1"), F.lit(""))).cast("double")
        spread = lambda pairs: F.sqrt(F.greatest(pairs * (pairs - n) / (n * n * (n - 1)), F.lit(1e-9)))
        return _once(2 * low * (n - low), lambda pairs: F.abs(runs - pairs / n - 1) / spread(pairs))

    steady = 2 * _upper_tail(_once(F.call_function("translate", token, alphabet, marks), steadiness))
    # Correlation of each symbol's place in the alphabet with the next one's.
    places = F.transform(symbols, lambda c: F.call_function("instr", alphabet, c) - (size + 1) / 2)
    total = lambda values: F.aggregate(values, F.lit(0.0), lambda a, x: a + F.coalesce(x, F.lit(0.0)))
    linked = lambda p: total(F.zip_with(p, F.slice(p, F.lit(2), F.size(p)), lambda a, b: a * b)) / F.greatest(total(F.transform(p, lambda a: a * a)), F.lit(1e-9))
    unlinked = 2 * _upper_tail(F.abs(_once(places, linked)) * F.sqrt(n))
    # Share of letters that are common in words.
    common = F.when(F.contains(alphabet, F.lit("a")), F.lit(COMMON)).otherwise(F.lit(COMMON.upper()))
    share = lambda text: 1 - F.length(F.call_function("translate", text, common, F.lit(""))) / F.length(text)
    plain = _upper_tail(2 * F.sqrt(n) * (F.asin(F.sqrt(share(token))) - F.asin(F.sqrt(share(alphabet)))))
    return F.least(4 * F.least(uniform, steady, unlinked, plain), F.lit(1.0))


def _tokens(df: DataFrame, text: str) -> DataFrame:
    """Add ``tokens``: long tokens of a known encoding with their length class and step of -log10(p)."""
    located = _locate(text, TOKEN, "_tokens", df)

    def test(t: Column) -> Column:
        alphabet = F.coalesce(*(F.when(t["match"].rlike(form), F.lit(symbols)) for form, symbols in ENCODINGS))
        p = _once(alphabet, lambda a: F.when(a.isNotNull(), _p_value(t["match"], a)))
        step = _once(p, lambda p: F.when(p.isNotNull(), F.least(F.floor(-F.log10(F.greatest(p, F.lit(1e-300))) * STEPS_PER_DECADE), F.lit(LAST_STEP))))
        return F.struct(t["start"], t["end"], t["match"], F.floor(F.log2(F.length(t["match"]))).cast("int").alias("lengths"), step.cast("int").alias("step"))

    tested = F.filter(F.transform("_tokens", test), lambda t: t["step"].isNotNull())
    return located.withColumn("tokens", tested).drop("_tokens")


def _step(p: float) -> int:
    """The first step whose tokens are all as unlikely as ``p``."""
    return math.ceil(-math.log10(p) * STEPS_PER_DECADE)


def rejection_steps(docs: DataFrame, text: str = "text") -> dict[int, int]:
    """For each length class (powers of two), the step of -log10(p) from which tokens aren't random.

    Benjamini and Hochberg's rule over the p-values of all tokens of the class, counted in steps,
    so the driver gets at most one small row for each class and step.
    """
    tokens = _tokens(docs.select(F.coalesce(F.col(text), F.lit("")).alias("text")), "text").select(F.explode("tokens").alias("t"))
    counted = tokens.groupBy("t.lengths", "t.step").count().collect()
    limits = {}
    for lengths in {row["lengths"] for row in counted}:
        own = sorted(((row["step"], row["count"]) for row in counted if row["lengths"] == lengths), reverse=True)
        total, beyond = sum(n for _, n in own), 0
        # Where the class has no token to set aside, one more would have to be this unlikely.
        limit = min(_step(FALSE_REJECTIONS / (total + 1)), LAST_STEP + 1)
        for step, n in own:
            beyond += n
            if 10 ** (-step / STEPS_PER_DECADE) * total <= FALSE_REJECTIONS * beyond:
                limit = step
        limits[lengths] = limit
    return limits


def _random_tokens(limits: dict[int, int]) -> Column:
    """Tokens below the limit of their length class, or of the nearest class that has one."""
    nearest = lambda lengths: min(limits, key=lambda known: (abs(known - lengths), known))
    table = F.create_map(*(F.lit(x) for c in range(32) for x in (c, limits[nearest(c)] if limits else _step(FALSE_REJECTIONS))))
    return F.filter("tokens", lambda t: t["step"] < F.element_at(table, t["lengths"]))


def find_secrets(docs: DataFrame, limits: dict[int, int] | None = None, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document row: counts of each kind and all ``findings`` with their place.

    Null texts are empty. Matches of one kind never overlap; those of different kinds may, but a
    random token is reported only where no other kind is. ``limits`` are those of
    :func:`rejection_steps`, by default taken from these documents.
    """
    limits = rejection_steps(docs, text) if limits is None else limits
    df = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    for name, pattern in zip(KINDS, (ASSIGN, ACCESS, HEX), strict=False):
        df = _locate("text", pattern, name, df)
    value = lambda m: F.length(F.regexp_extract(m["match"], ASSIGN, 2))
    df = df.withColumn("assign", F.filter("assign", lambda m: value(m) >= LEAST_VALUE))
    row = lambda kind: lambda m: F.struct(m["start"].alias("start"), F.lit(KINDS.index(kind)).alias("kind"), m["end"].alias("end"))
    df = df.withColumn("base", F.sort_array(F.concat(*(F.transform(kind, row(kind)) for kind in KINDS[:3]))))
    df = _tokens(df, "text")
    apart = lambda t: ~F.exists("base", lambda b: (b["start"] < t["end"]) & (t["start"] < b["end"]))
    df = df.withColumn("random", F.transform(F.filter(_random_tokens(limits), apart), row("random")))
    return df.select("doc_id", *KINDS[:3], "base", F.sort_array(F.concat("base", "random")).alias("findings"))


def _listed(spans: str) -> Column:
    name = lambda s: F.get(F.array(*map(F.lit, KINDS)), s["kind"])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", name(s), s["start"].cast("string"), s["end"].cast("string"))), ",")


def redact_secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """The documents with every secret's value replaced by a mark; all else stays as it is."""
    limits = rejection_steps(docs, text)
    df = _tokens(docs.select(F.struct("*").alias("doc"), F.col(text).alias("text")), "text")
    clean = F.regexp_replace("text", ASSIGN.removesuffix("+)") + f"{{{LEAST_VALUE},}})", "$1" + REDACTED.replace("$", r"\$"))
    for pattern in (ACCESS, HEX):
        clean = F.regexp_replace(clean, pattern, REDACTED)
    hidden = F.aggregate(_random_tokens(limits), clean, lambda t, token: F.replace(t, token["match"], F.lit(REDACTED)))
    df = df.withColumn("clean", hidden)
    return df.select(*(F.col("clean").alias(c) if c == text else F.col("doc")[c].alias(c) for c in docs.columns))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document holds passwords, keys and other random tokens."""
    found = find_secrets(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return found.select(
        "doc_id",
        *(F.size(kind).cast("long").alias(f"n_{kind}") for kind in KINDS[:3]),
        F.sha2(_listed("base"), 256).alias("base_sha256"),
        _listed("findings").alias("spans"),
    )
