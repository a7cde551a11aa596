"""Secrets in texts: known forms, and strings whose characters look random.

Assignments to password-like names, access keys and long hexadecimal strings are found
by pattern. Other candidates, unbroken strings with letters and digits, are judged by
the Shannon entropy of a window that slides over them; a step only changes the counts
of the character that leaves and the one that enters. How much entropy is suspicious
depends on the characters the string uses. An allow-list spares identifiers,
placeholders and paths. Everything runs as built-in expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{14,}"
HEX = r"[0-9a-f]{16,}"
LEAST_VALUE = 12  # characters of an assigned value
KINDS = ("assign", "access", "hex", "entropy")

WINDOW = 20
CANDIDATE = r"[A-Za-z0-9+/_=-]{20,}"
# Least entropy in bits of a window by the characters of the string; 20 different ones have 4.32.
LEAST_ENTROPY = {r"^[0-9a-fA-F]+$": 3.0, r"^[a-z0-9_-]+$": 3.6, r"^[A-Z0-9_-]+$": 3.6, r"": 3.8}
ALLOWED = (
    r"(?i)^[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}$"  # UUID
    r"|example|sample|placeholder|changeme|dummy|xxxx|0{8}|12345678"
    r"|^sha(1|256|384|512)-"  # published checksums
    r"|^[a-z]*(/[a-z0-9_.-]{0,15})+$"  # paths
    r"|^[a-z]+([-_][a-z]+)*[-_=]*[0-9]{0,6}$"  # words with a number
)


def spans(text: Column, pattern: str, kind: str) -> Column:
    """All matches from the left as structs of start, end (code points), kind number and matched text.

    Splitting by the same pattern gives what lies between the matches, so running
    lengths give the places. Texts without a match skip the work.
    """
    order = F.lit(KINDS.index(kind))
    empty = F.array().cast("array<struct<start:int,end:int,kind:int,match:string>>")
    pieces = F.arrays_zip(
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"), F.split(text, pattern, -1).alias("gap")
    )

    def add(state: Column, piece: Column) -> Column:
        start = state["at"] + F.length(piece["gap"])
        end = start + F.coalesce(F.length(piece["match"]), F.lit(0))
        found = F.struct(start.alias("start"), end.alias("end"), order.alias("kind"), piece["match"].alias("match"))
        return F.struct(end.alias("at"), F.concat(state["found"], F.array(found)).alias("found"))

    walked = F.aggregate(pieces, F.struct(F.lit(0).alias("at"), empty.alias("found")), add, lambda s: s["found"])
    return F.when(text.rlike(pattern), F.filter(walked, lambda s: s["match"].isNotNull())).otherwise(empty)


def highest_entropy(string: Column) -> Column:
    """The highest Shannon entropy, in bits, of any window of 20 characters of the string.

    With counts c, it is log2(20) - sum(c log2 c) / 20. The sum is carried from window
    to window and changed for two characters only.
    """

    def weight(count: Column) -> Column:
        return F.when(count > 1, count * F.log2(count)).otherwise(0.0)

    def step(state: Column, at: Column) -> Column:
        held = F.substring(string, F.greatest(at - WINDOW, F.lit(1)), F.least(at - 1, F.lit(WINDOW)))
        count = lambda part, letter: F.length(part) - F.length(F.replace(part, letter, F.lit("")))
        leaves, enters = F.substring(held, 1, 1), F.substring(string, at, F.lit(1))
        full = at > WINDOW
        out = count(held, leaves)
        rest = F.when(full, F.substring(held, 2, WINDOW)).otherwise(held)
        into = count(rest, enters)
        total = state["sum"] + F.when(full, weight(out - 1) - weight(out)).otherwise(0.0) + weight(into + 1) - weight(into)
        least = F.when(at >= WINDOW, F.least(state["least"], total)).otherwise(state["least"])
        return F.struct(total.alias("sum"), least.alias("least"))

    start = F.struct(F.lit(0.0).alias("sum"), F.lit(1e9).alias("least"))
    return F.aggregate(F.sequence(F.lit(1), F.length(string)), start, step, lambda s: F.log2(F.lit(WINDOW)) - s["least"] / WINDOW)


def looks_random(string: Column) -> Column:
    """Whether a candidate mixes letters and digits, isn't allowed, and has a window with enough entropy."""
    needed = F.lit(None).cast("double")
    for form, bits in reversed(LEAST_ENTROPY.items()):
        needed = F.when(string.rlike(form), F.lit(bits)).otherwise(needed)
    mixed = string.rlike("[0-9]") & string.rlike("[A-Za-z]") & ~string.rlike(ALLOWED)
    return F.when(mixed, highest_entropy(string) >= needed).otherwise(False)


def find_secrets(docs: DataFrame) -> DataFrame:
    """doc_id and secrets: an array of structs of start, end and kind, by start, then kind.

    Starts and ends count code points, the end exclusive; kinds are assign, access,
    hex and entropy. A random-looking string that overlaps a known form isn't reported again. A
    null or empty text has none. Repeated rows are scanned one by one, an empty table
    gives an empty result and extra columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    value = lambda s: F.length(F.regexp_extract(s["match"], ASSIGN, 2)) >= LEAST_VALUE
    known = F.concat(
        F.filter(spans(text, ASSIGN, "assign"), value), spans(text, ACCESS, "access"), spans(text, HEX, "hex")
    )
    found = docs.select("doc_id", known.alias("known"), spans(text, CANDIDATE, "entropy").alias("candidates"))
    apart = lambda c: ~F.exists("known", lambda k: (k["start"] < c["end"]) & (c["start"] < k["end"]))
    more = F.filter("candidates", lambda c: apart(c) & looks_random(c["match"]))
    ordered = F.array_sort(F.transform(F.concat("known", more), lambda s: F.struct(s["start"], s["kind"], s["end"])))
    names = F.array(*map(F.lit, KINDS))
    return found.select("doc_id", ordered.alias("ordered")).select(
        "doc_id",
        F.transform(
            "ordered", lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), F.get(names, s["kind"]).alias("kind"))
        ).alias("secrets"),
    )
