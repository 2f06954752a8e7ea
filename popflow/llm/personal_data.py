"""Find personal data by form, and further identifiers by the words that come before them.

Some identifiers can be told by their form: e-mail and IP addresses, card and
phone numbers.  They are the seeds, and so are long random strings, which are
keys and tokens if what comes before them says so.  The text just before an identifier, such as
``e-mail: ``, is a lexical pattern.  A pattern is trusted as far as what follows
it is known to be personal; an identifier of unknown form is trusted as far as
the best pattern it follows.  A few rounds over this graph of patterns and
identifiers spread trust from the seeds, and what follows the patterns trusted
most is personal data too, whatever its form.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from popflow.llm.arrays import let, running
from popflow.sources.staging import staged
from popflow.sources.tables import table_path

# Each kind's form.  Possessive quantifiers and the conditions on what comes
# before a match keep the search linear in texts of any length.
FORMS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){11,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
KINDS = [*FORMS, "secret"]
# Letters and digits mixed, too long for a word or a number.
SECRET = r"^(?=.*[0-9].*[0-9])(?=.*[A-Za-z].*[A-Za-z])[A-Za-z0-9_+/-]{20,}$"
# A word with a digit or an @ may be an identifier of unknown form.
_BREAKS = r"\s=:\"'<>()\[\]{},;|"
IDENTIFIER = rf"(?<![^{_BREAKS}])[^{_BREAKS}0-9@]*+[0-9@](?:[^{_BREAKS}]*[\p{{L}}0-9])?"
# The word before an identifier, with the marks and blanks between them.
PATTERN = r"\p{L}+[^\p{L}\p{N}]{1,4}"

ROUNDS = 3
SUPPORT = 3  # different trusted identifiers that a pattern must precede
TRUSTED = 0.8
BROADCAST_PATTERNS = 200_000  # up to so many patterns are sent to every executor

_SPAN = "struct<kind:int,start:int,end:int,found:string,pattern:string>"


def _matches(text: Column, form: str, kind: int | None) -> Column:
    """Matches of ``form`` in order: kind, start, end (exclusive), the match and the pattern before it."""
    between = F.split(text, form, -1)

    def spans(found: Column, gaps: Column) -> Column:
        ends = running(F.transform(found, lambda m, i: F.char_length(F.get(gaps, i)) + F.char_length(m)), lambda a, b: a + F.coalesce(b, F.lit(0)))
        pattern = lambda i: F.regexp_extract(F.lower(F.right(F.get(gaps, i), F.lit(40))), PATTERN + "$", 0)
        span = lambda m, i, end: F.struct(F.lit(kind).cast("int").alias("kind"), (end - F.char_length(m)).alias("start"), end.alias("end"), m.alias("found"), pattern(i).alias("pattern"))
        return let(ends, lambda e: F.transform(found, lambda m, i: span(m, i, F.get(e, i))))

    several = lambda found: F.when(F.size(found) > 0, let(between, lambda gaps: spans(found, gaps)))
    return F.coalesce(let(F.regexp_extract_all(text, F.lit(form), F.lit(0)), several), F.array().cast(f"array<{_SPAN}>"))


def _is_card(digits: Column) -> Column:
    """The Luhn checksum: from the right, every second digit counts double."""
    digit = lambda i: F.substring(digits, F.char_length(digits) - i, F.lit(1)).cast("int") * (1 + i % 2)
    total = F.aggregate(F.sequence(F.lit(0), F.char_length(digits) - 1), F.lit(0), lambda sum_, i: sum_ + F.when(digit(i) > 9, digit(i) - 9).otherwise(digit(i)))
    return F.char_length(digits).between(12, 19) & (total % 10 == 0)


def _is_valid(kind: str) -> Callable[[Column], Column]:
    """Test of a span that has the form of ``kind``."""
    digits = lambda s: F.regexp_replace(s["found"], "[^0-9]", "")
    return {
        "email": lambda s: F.lit(True),
        "ip": lambda s: F.forall(F.split(s["found"], r"\."), lambda part: F.coalesce(part.try_cast("int") <= 255, F.lit(False))),
        "card": lambda s: let(digits(s), lambda d: F.when(F.char_length(d) <= 19, _is_card(d)).otherwise(F.lit(False))),
        "phone": lambda s: F.char_length(digits(s)).between(9, 15),
    }[kind]


def _by_form(text: Column) -> Column:
    """Spans of personal data with a known form, by start, then kind."""
    needs = {"email": text.contains("@"), "phone": text.contains("+")}
    found = []
    for number, (kind, form) in enumerate(FORMS.items()):
        valid = F.filter(_matches(text, form, number), _is_valid(kind))
        found.append(F.when(needs[kind], valid).otherwise(F.array()) if kind in needs else valid)
    return _in_order(F.concat(*found))


def _in_order(spans: Column) -> Column:
    keyed = F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["kind"].alias("kind"), s.alias("span")))
    return F.transform(F.array_sort(keyed), lambda s: s["span"])


def trusted_patterns(docs: DataFrame, seen: DataFrame) -> DataFrame:
    """``pattern, kind`` of the patterns that personal data follows nearly always.

    ``seen`` has the identifiers of all documents: ``pattern, found, kind``,
    with a null kind where the form is unknown.  A pattern's score is the trust
    in what follows it, summed, over how often it occurs in ``docs.text``.
    """
    edges = seen.where("pattern != ''").groupBy("pattern", "found", "kind").agg(F.count("*").alias("n"))
    edges = staged(edges, "identifiers")
    patterns = staged(edges.groupBy("pattern").agg(F.count_distinct("found").alias("different")).where(F.col("different") >= SUPPORT).select("pattern"), "patterns")
    few = F.broadcast(patterns) if patterns.count() <= BROADCAST_PATTERNS else patterns
    words = docs.select(F.explode(F.regexp_extract_all(F.lower("text"), F.lit(PATTERN), F.lit(0))).alias("pattern"))
    times = words.join(few, "pattern").groupBy("pattern").agg(F.count("*").alias("times"))
    # What identifiers of any kind follow too seldom can never be trusted.
    likely = edges.groupBy("pattern").agg(F.sum("n").alias("n")).join(times, "pattern").where(F.col("n") >= TRUSTED * F.col("times"))
    edges = staged(edges.join(likely.select("pattern", "times"), "pattern"), "edges")
    trust = edges.where("kind IS NOT NULL").select("found", "kind", F.lit(1.0).alias("trust")).distinct()
    for _ in range(ROUNDS):
        weighed = edges.drop("kind").join(trust, "found")
        scores = weighed.groupBy("pattern", "kind").agg((F.sum(F.col("n") * F.col("trust")) / F.max("times")).alias("score"), F.count_distinct("found").alias("different"))
        scores = staged(scores.where(F.col("different") >= SUPPORT), "scores")
        passed_on = edges.where("kind IS NULL").drop("kind").join(scores, "pattern").select("found", "kind", F.col("score").alias("trust"))
        trust = staged(trust.union(passed_on).groupBy("found", "kind").agg(F.least(F.lit(1.0), F.max("trust")).alias("trust")), "trust")
    best = scores.groupBy("pattern").agg(F.max(F.struct("score", -F.col("kind"))).alias("best"))
    return best.where(F.col("best.score") >= TRUSTED).select("pattern", (-F.col("best")["col2"]).alias("kind"))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id, known, inferred`` for every row of ``docs`` (``doc_id, text``).

    ``known`` holds the spans with a known form, ``inferred`` those that follow
    a trusted pattern and overlap no known one: arrays of ``kind`` (index in
    :data:`KINDS`), ``start``, ``end`` (exclusive, in characters) and the text
    ``found``, by start.  A null text counts as empty.  Rows that share a
    ``doc_id`` and text are alike.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    apart = lambda known: lambda s: ~F.exists(known, lambda k: (k["start"] < s["end"]) & (s["start"] < k["end"]))
    others = F.when(F.col("text").rlike("[0-9@]"), _matches(F.col("text"), IDENTIFIER, None)).otherwise(F.array())
    both = let(_by_form(F.col("text")), lambda known: F.struct(known.alias("known"), F.filter(others, apart(known)).alias("others")))
    spans = staged(docs.select("doc_id", F.monotonically_increasing_id().alias("row"), both.alias("spans")).select("doc_id", "row", "spans.*"), "spans")
    kind = F.coalesce("s.kind", F.when(F.col("s.found").rlike(SECRET), KINDS.index("secret")))
    seen = spans.select(F.explode(F.concat("known", "others")).alias("s")).select("s.pattern", "s.found", kind.alias("kind"))
    trusted = trusted_patterns(docs, seen)
    follows = spans.select("row", F.explode("others").alias("s")).select("row", "s.pattern", "s.start", "s.end", "s.found").join(trusted, "pattern")
    inferred = follows.groupBy("row").agg(F.sort_array(F.collect_list(F.struct("start", "end", "kind", "found"))).alias("inferred"))
    plain = lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"), s["found"].alias("found"))
    nothing = F.array().cast("array<struct<kind:int,start:int,end:int,found:string>>")
    return spans.join(inferred, "row", "left").select("doc_id", F.transform("known", plain).alias("known"), F.coalesce(F.transform("inferred", plain), nothing).alias("inferred"))


def written(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["kind"]), s["start"], s["end"])), ",")


def personal_data(spark: SparkSession, location: str) -> DataFrame:
    """Personal data in every document: how much of each known form, and where all of it is."""
    found = find_personal_data(spark.read.parquet(table_path(location, "documents")))
    kinds = F.transform("known", lambda s: s["kind"])
    counts = [(F.size("known") - F.size(F.array_remove(kinds, i))).cast("long").alias(f"n_{kind}") for i, kind in enumerate(FORMS)]
    everything = written(_in_order(F.concat("known", "inferred")))
    return found.select("doc_id", *counts, F.sha2(written(F.col("known")), 256).alias("base_sha256"), everything.alias("spans"), F.size("inferred").cast("long").alias("n_inferred"))
