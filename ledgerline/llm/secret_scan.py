"""Secrets in documents: key formats, and strings that pass tests of randomness."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.components import saved

ASSIGNMENT = (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
#: name, pattern, least length of a find
KINDS = [("assign", ASSIGNMENT, 0), ("access", "AKIA[A-Z0-9]+", 20), ("hex", "[0-9a-f]+", 24)]
LEAST_VALUE = 6
BLOCK = 256
#: Strings to test: 20 or more letters, digits and signs of common encodings.
ENCODED = r"[A-Za-z0-9+/_-]{20,}={0,2}"
#: Expected share of ordinary strings among those reported as random, at most.
RATE = 0.05
#: Chance of setting a random string aside, at most.
MISSED = 0.01
#: In names, paths and words run together: how many letters are common ones, how many neighbours differ in
#: kind (lower case, upper case, digit, sign), and how many neighbouring letters are a vowel and a consonant.
COMMON_LETTERS, COMMON, CHANGING, ALTERNATING = "etaoinsrhl", 0.65, 1 / 3, 0.58


def _let(value: Column, body) -> Column:
    """``body`` of ``value``, which is computed once."""
    return F.transform(F.array(value), body)[0]


def spans(text: Column, pattern: str, kind: str) -> Column:
    """Every match from left to right as (kind, start, end, found), in code
    points: each starts where the text between matches and the matches before it
    end. Matches are numbered in blocks, so that the time grows with their number."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    empty = F.array().cast("array<struct<kind:string,start:int,end:int,found:string>>")

    def add(state: Column, pair: Column) -> Column:
        begin = state["at"] + F.length(pair["gap"])
        end = begin + F.length(pair["found"])
        span = F.struct(F.lit(kind).alias("kind"), begin.alias("start"), end.alias("end"), pair["found"].alias("found"))
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

    def add_block(state: Column, block: Column) -> Column:
        own = F.aggregate(block, F.struct(state["at"].alias("at"), empty.alias("spans")), add)
        return _let(own, lambda o: F.struct(o["at"].alias("at"), F.concat(state["blocks"], F.array(o["spans"])).alias("blocks")))

    def placed(pairs: Column) -> Column:
        blocks = F.transform(F.sequence(F.lit(0), F.floor((F.size(pairs) - 1) / BLOCK).cast("int")),
                             lambda b: F.slice(pairs, b * BLOCK + 1, BLOCK))
        start = F.struct(F.lit(0).alias("at"), F.array().cast(
            "array<array<struct<kind:string,start:int,end:int,found:string>>>").alias("blocks"))
        return F.aggregate(blocks, start, add_block, lambda state: F.flatten(state["blocks"]))

    def paired(matches: Column) -> Column:
        return F.zip_with(F.slice(F.split(text, pattern, -1), 1, F.size(matches)), matches,
                          lambda gap, match: F.struct(gap.alias("gap"), match.alias("found")))

    return F.when(text.rlike(pattern), _let(_let(found, paired), placed)).otherwise(empty)


def known_formats(text: Column) -> Column:
    """Spans of the known formats; a find that is too short is dropped after
    matching, so it still uses up its characters."""
    def kept(kind: str, pattern: str, least: int) -> Column:
        if kind == "assign":
            long_enough = lambda s: F.length(F.regexp_extract(s["found"], pattern, 2)) >= LEAST_VALUE
        else:
            # A run of one class of characters is matched whole, so its length can be part of the pattern.
            pattern = pattern[:-1] + f"{{{least - (4 if kind == 'access' else 0)},}}"
            long_enough = lambda s: s["end"] - s["start"] >= least
        return F.filter(spans(text, pattern, kind), long_enough)
    return F.concat(*[kept(*k) for k in KINDS])


def _two_sided(z: Column) -> Column:
    """Chance that a normal variable lies at least as far out as z."""
    z = F.least(F.abs(z), F.lit(30.0))
    return F.least(F.lit(1.0), F.exp(-0.717 * z - 0.416 * z * z))


def _ordinary(text: Column) -> Column:
    """Chance that an ordinary string has as few common letters, as many changes between
    kinds of characters and as few vowels beside consonants as ``text``, taken together."""
    count = lambda pattern: F.regexp_count(text, F.lit(pattern)).cast("double")
    vowel, consonant = "[aeiouy]", "[b-df-hj-np-tv-xz]"

    def above(hits: Column, of: Column, share: float) -> Column:
        return F.when(of > 0, (hits - share * of) / F.sqrt(of * share * (1 - share))).otherwise(0.0)

    z = (above(count("[a-z]+|[A-Z]+|[0-9]+|[^A-Za-z0-9]+") - 1, F.length(text) - 1.0, CHANGING)
         - above(count(f"(?i)[{COMMON_LETTERS}]"), count("[A-Za-z]"), COMMON)
         - above(count(f"(?i){vowel}(?={consonant})|{consonant}(?={vowel})"), count("[A-Za-z](?=[A-Za-z])"), ALTERNATING)
         ) / 3**0.5
    return F.when(z > 0, _two_sided(z) / 2).otherwise(1.0)


def _uneven(chi: Column, free: Column) -> Column:
    """Chance of a chi-squared sum so large; the cube root of one over its degrees of
    freedom is nearly normal."""
    z = (F.pow(F.greatest(chi, F.lit(0.0)) / free, F.lit(1 / 3)) - (1 - 2 / (9 * free))) / F.sqrt(2 / (9 * free))
    return F.when(z > 0, _two_sided(z) / 2).otherwise(1.0)


def randomness(strings: DataFrame) -> DataFrame:
    """(found, stratum, p, ordinary) for distinct strings ``found``: p is the chance that a
    random string of the same encoding looks at least as regular, ``ordinary`` the chance that an
    ordinary string looks at least as random.

    The encoding, of 16, 32, 36 or 64 characters, follows from those used. Four tests count for p:
    chi-squared of the character counts and, as most counts of a short string are 0 or 1, of the
    kinds of characters against a uniform alphabet, the number of runs above and below the alphabet's
    middle, and the correlation of neighbouring characters. p is four times the least
    chance. A stratum holds strings of one encoding and similar length.
    """
    found = F.col("found")
    digits, large, small = "0123456789", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    alphabet = (F.when(found.rlike("^[0-9a-fA-F]+$"), F.lit(digits + small[:6]))
                .when(found.rlike("^[A-Z2-7]+=*$"), F.lit(digits[2:8] + large))
                .when(found.rlike("^[a-z0-9]+$"), F.lit(digits + small)).when(found.rlike("^[A-Z0-9]+$"), F.lit(digits + large))
                .otherwise(F.lit("+/" + digits + large + small)))
    plain = F.translate(F.regexp_replace(found, "=+$", ""), "-_", "+/")
    rows = strings.select("found", alphabet.alias("alphabet"), plain.alias("plain")).select(
        "found", _ordinary(F.col("plain")).alias("ordinary"), F.length("alphabet").cast("double").alias("m"), "alphabet",
        F.when(F.length("alphabet") == 16, F.lower("plain")).otherwise(F.col("plain")).alias("plain"))
    rows = rows.withColumn("x", F.transform(F.filter(F.split("plain", ""), lambda c: c != ""),
                                            lambda c: F.position(c, F.col("alphabet")).cast("double")))
    x, m, n = F.col("x"), F.col("m"), F.size("x").cast("double")
    add = lambda values: F.aggregate(values, F.lit(0.0), lambda a, b: a + b)
    square = lambda v: v * v
    counts = F.transform(F.array_distinct(x), lambda v: F.size(F.filter(x, lambda w: w == v)).cast("double"))
    # Kinds: small letters, large ones, others; an alphabet may lack one.
    kinds = F.filter(F.array(*[F.struct(F.regexp_count(F.col("plain"), F.lit(k)).alias("has"),
                                        (F.regexp_count(F.col("alphabet"), F.lit(k)) * n / m).alias("due"))
                               for k in ("[a-z]", "[A-Z]", "[^A-Za-z]")]), lambda k: k["due"] > 0)
    middle = (m + 1) / 2
    pairs = F.zip_with(F.slice(x, 1, F.size(x) - 1), F.slice(x, 2, F.size(x) - 1),
                       lambda a, b: F.struct((a - middle).alias("a"), (b - middle).alias("b")))
    rows = rows.where(F.size("x") >= 2).select(
        "found", "ordinary", "m", n.alias("n"), (add(F.transform(counts, square)) * m / n - n).alias("chi"),
        add(F.transform(kinds, lambda k: square(k["has"] - k["due"]) / k["due"])).alias("kinds_chi"),
        (F.size(kinds) - 1.0).alias("kinds_free"),
        (1 + add(F.transform(pairs, lambda p: (p["a"] * p["b"] < 0).cast("double")))).alias("runs"),
        add(F.transform(pairs, lambda p: p["a"] * p["b"])).alias("serial"))
    n = F.col("n")
    wide = (F.col("m") * F.col("m") - 1) / 12
    chance = F.least(_uneven(F.col("chi"), F.col("m") - 1), _uneven(F.col("kinds_chi"), F.col("kinds_free")),
                     _two_sided((F.col("runs") - (n + 1) / 2) / F.sqrt((n - 1) / 4)),
                     _two_sided(F.col("serial") / (wide * F.sqrt(n - 1))))
    length = F.floor(F.log2(n)).cast("int")
    return rows.select("found", F.struct(F.col("m").cast("int").alias("m"), length.alias("length")).alias("stratum"),
                       F.least(F.lit(1.0), 4 * chance).alias("p"), "ordinary")


def random_strings(strings: DataFrame) -> DataFrame:
    """The distinct ``found`` that no test tells from random ones, and that few
    ordinary strings resemble.

    Strings with a p below ``MISSED`` are set aside. Of the others, each stratum reports as many as the
    Benjamini-Hochberg rule allows, those least like ordinary strings first: at most ``RATE`` of them
    are expected to be ordinary after all. Chances are counted in steps of a tenth of a power of
    ten, so the rule needs a small table whatever the number of strings.
    """
    step = F.least(F.floor(-10 * F.log10(F.greatest(F.col("ordinary"), F.lit(1e-40)))), F.lit(400)).cast("int")
    tested = saved(randomness(strings).select("found", "stratum", step.alias("step"), (F.col("p") >= MISSED).alias("random")))
    steps = tested.groupBy("stratum", "step").agg(F.count("*").alias("n"), F.count_if("random").alias("reported"))
    stratum = Window.partitionBy("stratum")
    reported = F.sum("reported").over(stratum.orderBy(F.desc("step")))
    allowed = F.pow(F.lit(10.0), -F.col("step") / 10) * F.sum("n").over(stratum) <= RATE * reported
    limits = (steps.withColumn("allowed", allowed).where("allowed").groupBy("stratum").agg(F.min("step").alias("limit")))
    return tested.join(limits, "stratum").where("random and step >= limit").select("found")


def secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: (id, known, random), two arrays of spans
    (kind, start, end, found) in code points, the end exclusive.

    ``known`` holds values assigned to names such as ``password``, cloud access
    keys and long hexadecimal strings. ``random`` holds other strings of 20 or
    more characters, with both letters and digits, that look random; see ``random_strings``. A NULL or empty text has none.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    encoded = F.filter(spans(text, ENCODED, "random"),
                       lambda s: s["found"].rlike("[0-9]") & s["found"].rlike("[A-Za-z]"))
    rows = saved(docs.select(F.col(id_col).alias("id"), known_formats(text).alias("known"), encoded.alias("encoded")))
    passed = random_strings(rows.select(F.explode("encoded.found").alias("found")).distinct())
    spots = rows.where(F.size("encoded") > 0).select("id", F.explode(F.array_distinct("encoded")).alias("span"))
    random = (spots.withColumn("found", F.col("span.found")).join(passed, "found")
              .groupBy("id").agg(F.sort_array(F.collect_set("span")).alias("random")))
    overlap = lambda s: F.exists("known", lambda k: (k["start"] < s["end"]) & (s["start"] < k["end"]))
    return rows.join(random, "id", "left").select(
        F.col("id").alias(id_col), "known",
        F.filter(F.coalesce("random", F.slice("known", 1, 0)), lambda s: ~overlap(s)).alias("random"))
