"""Find credentials in texts: named secrets, access keys, hex digests and strings of high entropy.

All work is done in column expressions. A match's position is the summed length
of what ``split`` leaves before it, so texts without a match cost one search.
Time grows with a text's length, however many matches it has.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from firedamp.session import read_table

#: Kind: pattern, group whose length counts, and its least length. Shorter matches use up their text all the same.
PATTERNS = {
    "assign": (r"""([Pp](?i:assword|asswd)|[Ss](?i:ecret)|[Tt](?i:oken)|[Aa](?i:pi_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    "access": (r"AKIA[A-Z0-9]+", 0, 18),
    "hex": (r"[0-9a-f]{16,}", 0, 16),
}
KINDS = [*PATTERNS, "entropy"]
SPANS = "array<struct<start:int,rank:int,kind:string,end:int>>"
WINDOW = 20
#: Strings long enough for one window, taken whole.
CANDIDATE = rf"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{{{WINDOW},}}"
#: Least entropy, in bits, of some window of a candidate: digits only, hex, letters and digits, and base64 with its signs.
LEAST_BITS = {"^[0-9]+$": 99.0, "^[0-9A-Fa-f]+$": 3.0, "^[A-Za-z0-9]+$": 3.6, "": 3.7}
#: Harmless strings that look random, each as a whole: UUIDs, filler and named placeholders.
ALLOWED = (r"(?i)^[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}$|^[0x_=-]+$|^(?:example|sample|placeholder)[a-z_=-]*[0-9]{0,4}$")
#: Paths and words joined by signs begin with a word of letters alone, and no later part is longer than 12.
WORDY, LONG_PART = r"^[/_=-]*+[A-Za-z]++(?![0-9+])", r"\+|[A-Za-z0-9][/_=-]++[A-Za-z0-9]{13}"
#: Begins a text in UTF-32, and is taken off again when it is decoded.
ORDER_MARK = b"\x00\x00\xfe\xff"


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """An expression that uses a value several times but computes it once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _running(values: Column, join: Callable[[Column, Column], Column]) -> Column:
    """Running sum, maximum or the like of an array, in steps that double their reach."""

    def scan(start: Column) -> Column:
        hops = F.transform(F.sequence(F.lit(0), F.ceil(F.log2(F.size(start) + 1)).cast("int")), lambda k: F.pow(F.lit(2), k).cast("int"))
        return F.aggregate(hops, start, lambda v, hop: F.transform(v, lambda x, i: F.when(i >= hop, join(x, F.get(v, i - hop))).otherwise(x)))

    return _with(values, scan)


def _term(n: Column) -> Column:
    """n * log2(n), 0 for none."""
    return F.when(n > 1, n * F.log2(n)).otherwise(0.0)


def window_entropy(candidate: Column) -> Column:
    """Highest Shannon entropy of any window of a string of ASCII characters.

    The state holds how often each character stands in the window. Each step lets one
    character in and one out, and changes the sum of n * log2(n) by those two counts only.
    """

    def changed(counts: Column, at: Column, by: int) -> Column:
        return F.concat(F.slice(counts, F.lit(1), at - 1), F.array((F.get(counts, at - 1) + by).cast("int")), F.slice(counts, at + 1, F.lit(128)))

    def moved(counts: Column, came: Column, went: Column) -> Column:
        low, high = F.least(came, went), F.greatest(came, went)
        one = lambda at: F.array((F.get(counts, at - 1) + F.when(at == came, 1).otherwise(-1)).cast("int"))
        return F.concat(F.slice(counts, F.lit(1), low - 1), one(low), F.slice(counts, low + 1, high - low - 1), one(high), F.slice(counts, high + 1, F.lit(128)))

    def walk(codes: Column) -> Column:
        def step(state: Column, i: Column) -> Column:
            came, went, full = F.get(codes, i), F.get(codes, i - WINDOW), i >= WINDOW
            n_went = F.get(state["counts"], went - 1)
            n_came = F.get(state["counts"], came - 1) - F.when(full & (came == went), 1).otherwise(0)
            total = state["total"] - F.when(full, _term(n_went) - _term(n_went - 1)).otherwise(0.0) + _term(n_came + 1) - _term(n_came)
            least = F.when(i >= WINDOW - 1, F.least(state["least"], total)).otherwise(state["least"])
            # Where the same character comes and goes, the counts stay as they are.
            counts = F.when(full & (came == went), state["counts"]).when(full, moved(state["counts"], came, went)).otherwise(changed(state["counts"], came, 1))
            return F.struct(counts.alias("counts"), total.alias("total"), least.alias("least"))

        start = F.struct(F.array_repeat(F.lit(0), 128).alias("counts"), F.lit(0.0).alias("total"), F.lit(float("inf")).alias("least"))
        return F.aggregate(F.sequence(F.lit(0), F.size(codes) - 1), start, step, lambda s: F.log2(F.lit(float(WINDOW))) - s["least"] / WINDOW)

    return _with(F.transform(F.split(candidate, ""), F.ascii), walk)


def suspicious(candidate: Column) -> Column:
    """Whether a candidate is random enough for its character class and not on the allow-list."""
    least = F.coalesce(*[F.when(candidate.rlike(p), F.lit(bits)) for p, bits in LEAST_BITS.items()])
    # Small hex strings of this length are base spans already.
    harmless = candidate.rlike("^[0-9a-f]+$") | candidate.rlike(ALLOWED) | (candidate.rlike(WORDY) & ~candidate.rlike(LONG_PART))
    return F.when(candidate.rlike("[0-9]") & candidate.rlike("[A-Za-z]") & ~harmless, window_entropy(candidate) >= least).otherwise(False)


def _spans(text: Column, kind: str, pattern: str, keep: Callable[[Column], Column], group: int) -> Column:
    """Array of (start, rank, kind, end) of the matches that stay, in code points."""
    whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    steps = F.arrays_zip(F.split(text, pattern, -1).alias("before"), F.concat(F.array(F.lit("")), whole).alias("last"))
    starts = _running(F.transform(steps, lambda m: F.length(m["before"]) + F.length(m["last"])), lambda a, b: a + b)
    found = F.arrays_zip(starts.alias("start"), whole.alias("whole"), F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("value"))
    kept = F.filter(found, lambda m: m["whole"].isNotNull() & keep(m["value"]))
    spans = F.transform(kept, lambda m: F.struct(m["start"].alias("start"), F.lit(KINDS.index(kind)).alias("rank"), F.lit(kind).alias("kind"),
                                                 (m["start"] + F.length(m["whole"])).alias("end")))
    return F.when(text.rlike(pattern), spans).otherwise(F.array().cast(SPANS))


def _gaps(spans: Column) -> Column:
    """What sorted spans leave free: (before, start) from the end of one covered stretch to the start of the next.

    The first gap begins at -1, the last has no end.
    """
    ends = _running(F.transform(spans, lambda s: s["end"]), F.greatest)
    edges = F.arrays_zip(F.concat(F.array(F.lit(-1)), ends).alias("before"), F.transform(spans, lambda s: s["start"]).alias("start"))
    return F.filter(edges, lambda e: F.coalesce(e["start"] > e["before"], F.lit(True)))


def _uncovered(spans: Column, base: Column) -> Column:
    """The spans that reach beyond the stretch of base spans in which they begin."""

    def stretches(gaps: Column) -> Column:
        ends = F.arrays_zip(F.transform(gaps, lambda g: g["start"]).alias("start"), F.slice(F.transform(gaps, lambda g: g["before"]), F.lit(2), F.size(gaps)).alias("end"))
        return F.transform(F.filter(ends, lambda g: g["start"].isNotNull()), lambda g: F.struct(
            g["start"].alias("start"), F.lit(-1).alias("rank"), F.lit("").alias("kind"), g["end"].alias("end")))

    def beyond(both: Column) -> Column:
        reach = _running(F.transform(both, lambda s: F.when(s["rank"] < 0, s["end"]).otherwise(-1)), F.greatest)
        rows = F.arrays_zip(both.alias("span"), reach.alias("reach"))
        return F.transform(F.filter(rows, lambda r: (r["span"]["rank"] >= 0) & (r["reach"] < r["span"]["end"])), lambda r: r["span"])

    return _with(F.array_sort(F.concat(_with(_gaps(base), stretches), spans)), beyond)


def _digest(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def find_secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``base_spans`` and ``secret_spans`` to each row: arrays of (start, rank, kind, end), sorted.

    Base spans come from the patterns. Entropy adds strings that base spans do
    not cover completely. Null texts have no spans. Existing columns of these names are replaced.
    """
    t = F.coalesce(F.col(text), F.lit(""))
    base = F.concat(*[_spans(t, kind, p, lambda v, n=n: F.length(v) >= n, g) for kind, (p, g, n) in PATTERNS.items()])
    rows = docs.withColumn("base_spans", F.array_sort(base)).withColumn("secret_spans", _spans(t, "entropy", CANDIDATE, suspicious, 0))
    more = F.when((F.size("base_spans") > 0) & (F.size("secret_spans") > 0), _uncovered(F.col("secret_spans"), F.col("base_spans"))).otherwise(F.col("secret_spans"))
    return rows.withColumn("secret_spans", F.array_sort(F.concat("base_spans", more)))


def redact(docs: DataFrame, text: str = "text", mark: str = "[secret]") -> DataFrame:
    """Replace every secret in the text by a mark; secrets that touch become one. Other columns stay."""

    def clean(wide: Column) -> Column:
        # Four bytes a character: each piece is found by its place, not by counting from the start.
        def piece(gap: Column) -> Column:
            start = F.greatest(gap["before"], F.lit(0))
            size = F.coalesce(gap["start"], F.lit(2**29 - 1)) - start
            return F.decode(F.concat(F.lit(ORDER_MARK), F.substring(wide, 4 * start + 1, 4 * size)), "UTF-32")

        return F.array_join(F.transform(_gaps(F.col("secret_spans")), piece), mark)

    return (find_secrets(docs, text).withColumn(text, F.when(F.size("secret_spans") > 0, _with(F.encode(text, "UTF-32"), clean)).otherwise(F.col(text)))
            .drop("base_spans", "secret_spans"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts by pattern, a digest of the pattern matches, and all spans."""
    found = find_secrets(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    kinds = F.transform("base_spans", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in PATTERNS]
    return found.select("doc_id", *counts, F.sha2(_digest(F.col("base_spans")), 256).alias("base_sha256"),
                        _digest(F.col("secret_spans")).alias("spans"))
