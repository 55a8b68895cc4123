"""Find credentials in texts, as plain column expressions.

Known shapes (assignments, access keys, hexadecimal keys) are taken as they
stand. Other long strings of letters and digits count as secrets unless a
battery of randomness tests shows that they are not random. Within a text the
tests are judged together: the Benjamini-Hochberg procedure, with weights by
length because short strings carry little evidence, bounds the share of true
random strings among those dismissed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pegwatch.llm.native import let, running

# kind: (pattern, group that holds the secret, its least length), in the order in which equal starts are listed
SHAPES = {
    "assign": (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 12),
    "access": (r"AKIA[A-Z0-9]+", 0, 18),
    "hex": (r"[0-9a-f]{16,}", 0, 16),
}
# A whole run of these characters; possessive, so a run is read once.
CANDIDATE = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}+"
RANDOM = "random"
LEAST_RANDOM = 20  # characters of a string that is judged by its randomness
SPANS = "array<struct<start:int,rank:int,stop:int,kind:string,value:string>>"
FALSE_DISMISSALS = 0.05

# Encodings from the narrowest alphabet to the widest; a string belongs to the first that has all its characters.
DIGITS, CAPITALS, SMALL = "0123456789", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
ALPHABETS = {
    r"^[0-9A-F]+$": DIGITS + "ABCDEF",
    r"^[A-Z2-7]+$": CAPITALS + "234567",
    r"^[0-9A-Z]+$": DIGITS + CAPITALS,
    r"^[0-9a-z]+$": DIGITS + SMALL,
    r"^[A-Za-z]+$": CAPITALS + SMALL,
    r"^[0-9A-Za-z]+$": DIGITS + CAPITALS + SMALL,
    r"^": DIGITS + CAPITALS + SMALL + "+/_-",
}


def _spans(text: Column, kind: str, rank: int, pattern: str, group: int, least: int) -> Column:
    """Leftmost matches whose secret is long enough, with places in code points."""

    def placed(matches: Column) -> Column:
        before = F.transform(F.split(text, pattern, -1), lambda part: F.length(part))
        sizes = F.transform(F.arrays_zip(before.alias("before"), matches.alias("match")), lambda part: part["before"] + F.coalesce(F.length(part["match"]), F.lit(0)))
        parts = F.arrays_zip(matches.alias("match"), F.regexp_extract_all(text, F.lit(pattern), group).alias("value"), running(sizes, lambda a, b: a + b).alias("stop"))
        spans = F.transform(F.filter(parts, lambda part: F.length(part["value"]) >= least), lambda part: F.struct(
            (part["stop"] - F.length(part["match"])).alias("start"), F.lit(rank).alias("rank"), part["stop"].alias("stop"),
            F.lit(kind).alias("kind"), part["value"].alias("value"),
        ))
        return F.when(F.size(matches) > 0, spans.cast(SPANS))

    found = let(F.regexp_extract_all(text, F.lit(pattern), 0), placed)
    return F.coalesce(found, F.array().cast(SPANS))


def _tail(z: Column) -> Column:
    """Chance that a standard normal value exceeds ``z``, by a logistic approximation (error below 0.0002)."""
    z = F.greatest(F.least(z, F.lit(12.0)), F.lit(-12.0))
    return 1 / (1 + F.exp(0.07056 * z * z * z + 1.5976 * z))


def randomness(value: Column) -> Column:
    """Chance that a random string of the inferred encoding looks as uneven as ``value``, from three tests.

    Chi-squared uniformity over the alphabet, runs above and below its middle, and correlation of neighbours; the
    smallest of the three chances counts three times.
    """
    alphabet = F.coalesce(*[F.when(value.rlike(shape), F.lit(signs)) for shape, signs in ALPHABETS.items()])

    def battery(signs: Column, codes: Column) -> Column:
        n, k = F.size(codes).cast("double"), F.length(signs).cast("double")
        total = lambda values: F.aggregate(values, F.lit(0.0), lambda a, x: a + x)
        squares = total(F.transform(F.array_distinct(codes), lambda c: F.pow(F.size(F.filter(codes, lambda x: x == c)).cast("double"), 2.0)))
        uneven = (k / n * squares - n - (k - 1)) / F.sqrt(2 * (k - 1) * (n - 1) / n)
        high = F.size(F.filter(codes, lambda c: c >= k / 2)).cast("double")
        pairs = F.arrays_zip(codes.alias("a"), F.slice(codes, F.lit(2), F.size(codes)).alias("b"))
        pairs = F.filter(pairs, lambda p: p["b"].isNotNull())
        runs = 1 + F.size(F.filter(pairs, lambda p: (p["a"] >= k / 2) != (p["b"] >= k / 2))).cast("double")
        mean_runs = 2 * high * (n - high) / n + 1
        spread = F.greatest((mean_runs - 1) * (mean_runs - 2) / (n - 1), F.lit(1e-9))

        def chance(mean: Column) -> Column:
            variance = F.greatest(total(F.transform(codes, lambda c: F.pow(c - mean, 2.0))), F.lit(1e-9))
            serial = total(F.transform(pairs, lambda p: (p["a"] - mean) * (p["b"] - mean))) / variance * F.sqrt(n)
            chances = [_tail(uneven), 2 * _tail(F.abs(runs - mean_runs) / F.sqrt(spread)), 2 * _tail(F.abs(serial))]
            return F.least(F.lit(1.0), 3 * F.least(*chances))

        return let(total(F.transform(codes, lambda c: c.cast("double"))) / n, chance)

    return let(
        alphabet, lambda signs: let(F.transform(F.split(value, "(?!^)"), lambda c: F.instr(signs, c) - 1), lambda codes: battery(signs, codes))
    )


def _undismissed(candidates: Column) -> Column:
    """The candidates that the tests, judged together, leave as random."""
    scored = F.transform(
        candidates, lambda c: F.struct((randomness(c["value"]) / F.length(c["value"])).alias("weighed"), c["start"].alias("start"), c.alias("span"))
    )

    def judge(scored: Column) -> Column:
        m = F.size(scored)
        mean = F.aggregate(scored, F.lit(0.0), lambda a, s: a + F.length(s["span"]["value"])) / m
        passing = let(mean, lambda mean: F.transform(scored, lambda s, i: F.when(s["weighed"] * mean <= (i + 1) * FALSE_DISMISSALS / m, s["weighed"])))
        limit = F.coalesce(F.array_max(passing), F.lit(-1.0))
        return let(limit, lambda limit: F.transform(F.filter(scored, lambda s: s["weighed"] > limit), lambda s: s["span"]))

    return F.when(F.size(candidates) > 0, let(F.array_sort(scored), judge)).otherwise(candidates)


def _reaches(spans: Column, counted: Callable[[Column], Column]) -> Column:
    """For each of the sorted spans, how far the counted ones up to it reach."""
    return running(F.transform(spans, lambda s: F.when(counted(s), s["stop"]).otherwise(0)), lambda a, b: F.greatest(a, b))


def _beyond(spans: Column) -> Column:
    """The random strings among sorted spans: the part beyond known shapes that begin no later, or all if that is too short."""

    def part(span: Column, reach: Column) -> Column:
        left = span["stop"] - reach
        rest = F.struct(
            reach.alias("start"), span["rank"].alias("rank"), span["stop"].alias("stop"), span["kind"].alias("kind"),
            F.right(span["value"], left).alias("value"),
        )
        return F.when((reach > span["start"]) & (left >= LEAST_RANDOM), rest).otherwise(span)

    def judged(reaches: Column) -> Column:
        return F.filter(F.transform(spans, lambda s, i: part(s, reaches[i])), lambda s: s["kind"] == RANDOM)

    return let(_reaches(spans, lambda s: s["kind"] != RANDOM), judged)


def _uncovered(spans: Column) -> Column:
    """Leave out random strings that earlier spans cover to their end; known shapes all stay."""

    def kept(reaches: Column) -> Column:
        return F.filter(spans, lambda s, i: (s["kind"] != RANDOM) | (i == 0) | (s["stop"] > reaches[F.greatest(i - 1, F.lit(0))]))

    return let(_reaches(spans, lambda s: F.lit(True)), kept)


def _plausible(value: Column) -> Column:
    """Letters with digits, or capitals and small letters in a mix that names do not have."""
    capitals = F.length(F.regexp_replace(value, "[^A-Z]", "")) / F.length(value)
    known = value.rlike("^([0-9a-f]{16,}|AKIA[A-Z0-9]{14,})$")
    return value.rlike("[A-Za-z]") & ~known & (value.rlike("[0-9]") | value.rlike("^[A-Za-z]+$") & capitals.between(0.25, 0.75))


def secret_spans(text: Column) -> Column:
    """Spans by start with ``kind``, ``start`` and ``stop`` in code points, and ``value``. NULL texts hold none."""
    source = F.coalesce(text, F.lit(""))
    known = [_spans(source, kind, rank, *shape) for rank, (kind, shape) in enumerate(SHAPES.items())]
    others = F.filter(_spans(source, RANDOM, len(SHAPES), CANDIDATE, 0, LEAST_RANDOM), lambda s: _plausible(s["value"]))

    def joined(known: Column) -> Column:
        judged = let(let(F.array_sort(F.concat(known, others)), _beyond), _undismissed)
        return let(F.array_sort(F.concat(known, judged)), _uncovered)

    return let(F.concat(*known), joined)


def scan_secrets(documents: DataFrame, text: str = "text") -> DataFrame:
    """Add ``secrets``, the spans of each text; a column of that name is replaced."""
    return documents.withColumn("secrets", secret_spans(F.col(text)))


def redact_secrets(documents: DataFrame, text: str = "text", mask: str = "[secret]") -> DataFrame:
    """Put ``mask`` in the place of every secret, wherever its value stands in the text. Rows and columns stay.

    Secrets that overlap or touch share one mask.
    """
    source = F.col(text)

    def masked(spans: Column) -> Column:
        places = F.transform(spans, lambda s: F.struct((s["stop"] - F.length(s["value"])).alias("start"), s["stop"].alias("stop")))

        def add(state: Column, place: Column) -> Column:
            done = F.greatest(state["at"], F.lit(0))
            longer = F.concat(state["text"], F.substring(source, done + 1, place["start"] - done), F.lit(mask))
            return F.struct(
                F.greatest(state["at"], place["stop"]).alias("at"), F.when(place["start"] > state["at"], longer).otherwise(state["text"]).alias("text")
            )

        none = F.struct(F.lit(-1).alias("at"), F.lit("").alias("text"))
        return F.aggregate(F.array_sort(places), none, add, lambda state: F.concat(state["text"], F.substring(source, state["at"] + 1, F.length(source))))

    def clean(spans: Column) -> Column:
        longest_first = F.transform(spans, lambda s: F.struct((-F.length(s["value"])).alias("n"), s["value"].alias("value")))
        values = F.array_sort(F.array_distinct(longest_first))
        elsewhere = F.aggregate(values, masked(spans), lambda left, secret: F.replace(left, secret["value"], F.lit(mask)))
        return F.when(F.size(spans) > 0, elsewhere).otherwise(source)

    return documents.withColumn(text, let(secret_spans(source), clean))
