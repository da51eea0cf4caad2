"""Personal data: fixed forms first, then identifiers that appear where such data usually stand.

Emails, IP addresses, card numbers and phone numbers in their fixed forms are seeds, and so are long strings in which
letters and digits alternate as in keys and passwords. What surrounds a seed forms lexical patterns: the word or name
before it, the word after it and the characters it begins with, each with the seed's shape. Patterns and the strings
found in their place make up a graph that is scored in turns: a pattern is worth the mean of its strings, a
string that is no seed what its patterns are worth. Strings of patterns with a high score are then reported too, as
``id``: a mistyped card number where card numbers stand, or a password that has no form of its own.

Everything is expressed in column functions. Places are found by cutting a text at the matches of a
pattern and adding up the lengths of the pieces.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareband.llm.tables import stored

#: Kinds in the order in which equal starts are listed. The patterns never go back over what they
#: have matched, so very long runs of digits or letters take linear time.
KINDS = ["email", "ip", "card", "phone"]
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Groups of digits joined by spaces, brackets or hyphens, or else a string of up to 256 characters with a digit among the
#: first 60; before it the word that it follows, after it at most punctuation.
CLOSING = r".,;:!?)\]'\x22#$%&*"
PLACED = (r"(?<!\S)(?:[^\s0-9]{1,60}+[\x20\t]{1,3}+)?"
          r"(?:[+(]{0,2}+[0-9]{1,30}+(?:[\x20()-]{1,3}+[0-9]{1,30}+){0,9}|(?=[^\s0-9]{0,60}+[0-9])\S{3,255}?[^\s" + CLOSING + "])"
          r"(?=[" + CLOSING + r"]{0,60}+(?!\S))")
WORD_BEFORE = r"(?<!\S)([^\s0-9]{1,60}+)[\x20\t]{1,3}+"
#: A name with = or :, and opening quotes and brackets, at the start of a string. A ( belongs to a phone number.
LEAD = r"((?:[^\s0-9=:]{1,60}+[=:])?+[\x22'<\[]{0,3}+)"
WORD_AFTER = r"^([" + CLOSING + r"]{0,3}[\x20\t]{0,3}\p{L}{0,30})"
#: A key or password: letters and digits that take turns at least twice.
SECRET = r"^(?=.{16})(?:[A-Za-z_+/-]*+[0-9]++[A-Za-z_+/-]++){2,}[0-9]*+$"
BLOCK = 256


def _sums(values: Column) -> Column:
    """0 and the running sums of an array of longs."""
    start = F.array(F.lit(0).cast("long")).cast("array<bigint>")
    return F.aggregate(values, start, lambda sums, x: F.concat(sums, F.array(F.element_at(sums, -1) + x)))


def bind(value: Column, body) -> Column:
    """``body(value)`` with the value computed once, however often the body uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def running_sums(values: Column) -> Column:
    """For each element the sum of those before it; long arrays are summed block by block."""
    def summed(blocks: Column) -> Column:
        before = _sums(F.transform(blocks, lambda b: F.aggregate(b, F.lit(0).cast("long"), lambda s, x: s + x)))
        return F.flatten(F.zip_with(blocks, F.slice(before, F.lit(1), F.size(blocks)), lambda b, at: F.transform(
            F.slice(_sums(b), F.lit(1), F.size(b)), lambda s: s + at)))

    return bind(F.transform(F.sequence(F.lit(0), F.floor(F.size(values) / BLOCK).cast("int")),
                            lambda b: F.slice(values, b * BLOCK + 1, F.lit(BLOCK))), summed)


def places(text: Column, pattern: str) -> Column:
    """Array of (start, end, found, ahead, behind) for every match of a pattern, left to right: its place in code
    points, the match, and up to 64 characters between it and the matches before and after."""
    def located(pieces: Column) -> Column:
        return bind(running_sums(F.transform(pieces, lambda p: p["gap"] + p["size"])), lambda sums: F.zip_with(
            pieces, sums, lambda p, s: F.struct((s + p["gap"]).alias("start"), (s + p["gap"] + p["size"]).alias("end"),
                                                *[p[c].alias(c) for c in ("found", "ahead", "behind")])))

    def pieces(found: Column) -> Column:
        return bind(F.split(text, pattern, -1), lambda gaps: F.transform(found, lambda m, i: F.struct(
            F.char_length(F.get(gaps, i)).cast("long").alias("gap"), F.char_length(m).cast("long").alias("size"), m.alias("found"),
            F.right(F.get(gaps, i), F.lit(64)).alias("ahead"), F.left(F.get(gaps, i + 1), F.lit(64)).alias("behind"))))

    return bind(bind(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), pieces), located)


def _holds(kind: str, found: Column) -> Column:
    """Whether a match is what its kind says."""
    digits = F.regexp_replace(found, "[^0-9]", "")
    if kind == "ip":
        part = lambda p: (F.char_length(F.ltrim(p, F.lit("0"))) <= 3) & (F.lpad(F.ltrim(p, F.lit("0")), 3, "0") <= "255")
        return F.forall(F.split(found, r"\."), part)
    if kind == "card":
        return F.char_length(digits).between(12, 19) & F.call_function("luhn_check", digits)
    return F.char_length(digits).between(9, 15) if kind == "phone" else F.lit(True)


def fixed_forms(text: Column) -> Column:
    """Array of (start, kind number, end, found, ahead, behind) of all data in their fixed forms, in order."""
    may = {"email": text.contains("@"), "phone": text.contains("+"), "ip": text.rlike(r"[0-9]\.[0-9]"),
           "card": text.rlike("[0-9][ -]?[0-9]")}

    def spans(number: int, kind: str) -> Column:
        all_places = places(F.when(may[kind], text).otherwise(""), PATTERNS[kind])
        return F.transform(F.filter(all_places, lambda s: _holds(kind, s["found"])), lambda s: F.struct(
            s["start"].alias("start"), F.lit(number).alias("kind"), s["end"].alias("end"), *[s[c].alias(c) for c in ("found", "ahead", "behind")]))

    return F.array_sort(F.concat(*[spans(number, kind) for number, kind in enumerate(KINDS)]))


def listed(spans: Column) -> Column:
    """``kind:start:end`` of all spans, comma-joined."""
    names = F.array(*[F.lit(k) for k in [*KINDS, "id"]])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def shape(found: Column) -> Column:
    """A string's form: 9 for a digit, a for a run of letters. How groups of digits are joined doesn't count. Of a
    long string of letters and digits only the length does."""
    joined = F.when(found.rlike(r"^[+\x20()0-9-]+$"), F.regexp_replace(found, "[^0-9]", "")).otherwise(found)
    form = F.regexp_replace(F.regexp_replace(joined, "[0-9]", "9"), r"\p{L}+", "a")
    return F.when(found.rlike(r"^(?=.*[A-Za-z])[A-Za-z0-9_+/-]{16,}$"), F.concat(F.lit("x"), F.char_length(found))).otherwise(form)


def seed_shapes(found: Column) -> Column:
    """A seed's form, and for a phone number also the form without the country's prefix."""
    return F.array_distinct(F.array(shape(found), shape(F.regexp_replace(found, r"^\+[0-9]{1,3}[\x20-]+(?=[(0-9])", ""))))


def clues(word: Column, lead: Column, behind: Column, found: Column) -> Column:
    """The patterns a string stands in, but for its shape: what is before it, what is after it, how it begins.
    Where a name leads to the string, the word before the name doesn't count."""
    before = F.when(lead.rlike("[=:]"), lead).otherwise(F.concat_ws(" ", word, lead))
    start = F.when(found.rlike(r"^\p{L}{3}"), F.left(found, F.lit(4)))
    return F.filter(F.array(F.concat(F.lit("before "), F.lower(before)), F.concat(F.lit("after "), F.lower(F.regexp_extract(behind, WORD_AFTER, 1))),
                            F.concat(F.lit("start "), start)), lambda c: c.isNotNull() & ~c.rlike("^(before|after) *$"))


def confident_patterns(occurrences: DataFrame, rounds: int = 3, least: float = 0.6, support: int = 5) -> DataFrame:
    """(clue, shape) of the patterns to trust. ``occurrences``: clue, shape, found, seed (boolean).

    A pattern's score is the mean over its distinct strings, with two worthless ones added; it needs
    ``support`` distinct seeds and a score of ``least``."""
    edges = stored(occurrences.groupBy("clue", "shape", "found").agg(F.max("seed").alias("seed")), "pii-graph")
    strings = edges.groupBy("found").agg(F.max(F.col("seed").cast("double")).alias("worth"))
    patterns = None
    for turn in range(rounds):
        scored = edges.join(strings, "found")
        patterns = scored.groupBy("clue", "shape").agg(
            (F.sum("worth") / (F.count("*") + 2)).alias("score"), F.count_if("seed").alias("seeds"))
        if turn < rounds - 1:
            patterns = stored(patterns, "pii-patterns")
            strings = (edges.join(patterns, ["clue", "shape"]).groupBy("found")
                       .agg(F.max(F.when(F.col("seed"), 1.0).otherwise(F.col("score") / 2)).alias("worth")))
    return patterns.where((F.col("score") >= least) & (F.col("seeds") >= support)).select("clue", "shape")


def personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, base, spans) for every row: arrays of (start, kind, end) in code points, end exclusive.

    ``base`` has the fixed forms, ``spans`` also the strings found by their context. ``kind`` is a place in
    ``KINDS``, or 4 for the latter. NULL and empty texts have none; repeated rows are returned as
    often as they occur; an empty table gives an empty result. Other columns are not read.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    read = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    found = stored(read.select(
        "row", "id", fixed_forms(text).alias("base"),
        places(F.when(text.rlike("[0-9]"), text).otherwise(""), PLACED).alias("placed")), "pii")
    # A name with = and opening quotes belong to what is before a string.
    whole = F.regexp_replace("p.found", "^" + WORD_BEFORE, "")
    lead = F.regexp_extract("whole", "^" + LEAD, 1)
    string = F.expr("substring(whole, char_length(lead) + 1)")
    start = F.col("p.end") - F.char_length("found")
    overlaps = F.exists("base", lambda b: (b["start"] < F.col("p.end")) & (b["end"] > start))
    word = F.regexp_extract("p.found", "^" + WORD_BEFORE, 1)
    others = (found.where(F.size("placed") > 0).select("row", "base", F.explode("placed").alias("p")).withColumn("whole", whole)
              .withColumn("lead", lead).withColumn("found", string).where(~overlaps & (F.char_length("found") >= 4))
              .select("row", start.alias("start"), F.col("p.end").alias("end"), "found", shape(F.col("found")).alias("shape"),
                      clues(word, F.col("lead"), F.col("p.behind"), F.col("found")).alias("clues"), F.col("found").rlike(SECRET).alias("seed"), F.lit(True).alias("new")))
    ahead = lambda group: F.regexp_extract("b.ahead", r"(?<!\S)(?:" + WORD_BEFORE + ")?" + LEAD + "$", group)
    seeds = (found.where(F.size("base") > 0).select("row", F.explode("base").alias("b"))
             .select("row", "b.start", "b.end", "b.found", F.explode(seed_shapes(F.col("b.found"))).alias("shape"),
                     clues(ahead(1), ahead(2), F.col("b.behind"), F.col("b.found")).alias("clues"),
                     F.lit(True).alias("seed"), F.lit(False).alias("new")))
    occurrences = stored(others.unionByName(seeds).withColumn("clue", F.explode("clues")).drop("clues"), "pii-strings")
    trusted = confident_patterns(occurrences.select("clue", "shape", "found", "seed"))
    more = (occurrences.where("new").join(trusted, ["clue", "shape"], "left_semi").groupBy("row")
            .agg(F.collect_set(F.struct("start", F.lit(len(KINDS)).alias("kind"), "end")).alias("more")))
    plain = lambda spans: F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end")))
    none = F.array().cast("array<struct<start:bigint,kind:int,end:bigint>>")
    return (found.select("row", "id", plain(F.col("base")).alias("base")).join(more, "row", "left")
            .select(F.col("id").alias(id_col), "base", F.array_sort(F.concat("base", F.coalesce("more", none))).alias("spans")))
