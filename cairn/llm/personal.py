"""Find personal data by fixed formats and by the wording around them, with DataFrame functions only.

Formats find the seeds: e-mail and IP addresses, card and phone numbers. The word in front of a whole seed is a
pattern, whatever the seed looks like. Patterns and the identifiers they occur with form a bipartite graph; in
each round a pattern is worth the mean score of its identifiers and an identifier the best of its patterns.
Patterns that stay near certain then mark identifiers of any shape that no format covers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cairn.session import scratch_path

# The kinds in the order in which spans with the same start are listed. The quantifiers are possessive and
# the patterns begin only where a run of their characters begins (or the last match ended), which changes no
# match but keeps long texts linear and off the stack.
FORMATS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
_BYTE = r"0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"
# Ends with its last letter or digit, so not with the full stop of a sentence.
_IDENTIFIER = r"(?<![A-Za-z0-9@._%+-])(?=[A-Za-z@._%+-]*+[0-9])(?:[@._%+-]*+[A-Za-z0-9]++)++"
_SHORTEST = 5
_FOUND = "array<struct<start:int,end:int,token:string,left:string>>"


# Arrays are worked on in blocks of this size, as a growing one is copied for every element.
_BLOCK = 128


def _blocks(array: Column) -> Column:
    """``array`` as an array of blocks; empty if it is."""
    def cut(whole):
        count = F.ceil(F.size(whole) / _BLOCK).cast("int")
        starts = F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array().cast("array<int>"))
        return F.transform(starts, lambda i: F.slice(whole, i * _BLOCK + 1, F.lit(_BLOCK)))

    return F.transform(F.array(array), cut)[0]  # so that the array is worked out once, not for every block


def _matches(text: Column, pattern: str) -> Column:
    """All matches with their character positions and the last 40 characters in front of each.

    Splitting by the pattern gives the text between the matches, whose lengths place them.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pairs = F.zip_with(found, F.slice(F.split(text, pattern, -1), F.lit(1), F.size(found)),
                       lambda m, gap: F.struct(m.alias("m"), F.right(gap, F.lit(40)).alias("left"), F.length(gap).alias("gap")))

    def place(state, x):
        start = state["at"] + x["gap"]
        end = start + F.length(x["m"])
        span = F.struct(start.alias("start"), end.alias("end"), x["m"].alias("token"), x["left"].alias("left"))
        return F.struct(end.alias("at"), F.concat(state["found"], F.array(span)).alias("found"))

    def follow(state, block):
        size = F.aggregate(block, F.lit(0), lambda total, x: total + x["gap"] + F.length(x["m"]))
        begun = F.struct(state["at"].alias("at"), block.alias("block"))
        return F.struct((state["at"] + size).alias("at"), F.concat(state["blocks"], F.array(begun)).alias("blocks"))

    pair = "array<struct<m:string,left:string,gap:int>>"
    nothing = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<struct<at:int,block:{pair}>>").alias("blocks"))
    begun = F.aggregate(_blocks(pairs), nothing, follow, lambda state: state["blocks"])
    return F.flatten(F.transform(begun, lambda part: F.aggregate(
        part["block"], F.struct(part["at"].alias("at"), F.array().cast(_FOUND).alias("found")), place, lambda state: state["found"])))


def _apart(identifiers: str, seeds: str) -> Column:
    """The identifiers that overlap no seed. Both are in order, so a block meets only the seeds in its own stretch of text."""
    def overlaps(s, x):
        return (s["start"] < x["end"]) & (s["end"] > x["start"])

    def check(block):
        stretch = F.struct(block[0]["start"].alias("start"), F.element_at(block, -1)["end"].alias("end"))
        near = F.array(F.filter(seeds, lambda s: overlaps(s, stretch)))
        return F.flatten(F.transform(near, lambda some: F.filter(block, lambda x: ~F.exists(some, lambda s: overlaps(s, x)))))

    return F.flatten(F.transform(_blocks(F.col(identifiers)), check))


def _luhn(digits: Column) -> Column:
    """Whether the check digit fits: every second digit from the right counts double, less 9 above 9."""
    def value(i):
        digit = F.substring(F.reverse(digits), i, F.lit(1)).cast("int")
        double = digit * 2
        return F.when(i % 2 == 1, digit).otherwise(F.when(double > 9, double - 9).otherwise(double))

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), lambda total, i: total + value(i)) % 10 == 0


def _valid(kind: str, token: Column) -> Column:
    digits = F.regexp_replace(token, "[^0-9]", "")
    if kind == "ip":
        return token.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$")
    if kind == "card":
        return F.when(F.length(digits).between(12, 19), _luhn(digits)).otherwise(False)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return F.lit(True)


def _pattern(left: Column) -> Column:
    """The word in front, in lower case; empty if there is none."""
    return F.lower(F.regexp_extract(left, r"([^\s]+)\s*[^\s\p{L}0-9]*$", 1))


def _seeds(number: int, kind: str) -> Column:
    """The valid matches in the column ``kind`` as (start, kind number, end, token, left)."""
    return F.transform(F.filter(kind, lambda x: _valid(kind, x["token"])),
                       lambda x: F.struct(x["start"].alias("start"), F.lit(number).alias("kind"), x["end"].alias("end"),
                                          x["token"].alias("token"), x["left"].alias("left")))


def count_kind(spans: str, kind: str) -> Column:
    number = list(FORMATS).index(kind)
    return F.size(F.filter(spans, lambda s: s["kind"] == number)).cast("long")


def format_seeds(documents: DataFrame) -> DataFrame:
    """Per row doc_id, seeds (all valid format matches in order), and identifiers, which may overlap them."""
    text = F.coalesce("text", F.lit(""))
    some = {"email": text.contains("@"), "phone": text.contains("+")}
    digit, none = text.rlike("[0-9]"), F.array().cast(_FOUND)
    raw = documents.select("doc_id", F.when(digit, _matches(text, _IDENTIFIER)).otherwise(none).alias("identifiers"), *(
        F.when(some.get(kind, digit), _matches(text, pattern)).otherwise(none).alias(kind) for kind, pattern in FORMATS.items()))
    seeds = [_seeds(i, kind) for i, kind in enumerate(FORMATS)]
    return raw.select("doc_id", F.array_sort(F.concat(*seeds)).alias("seeds"), "identifiers")


def bootstrap(identifiers: DataFrame, rounds: int = 3, min_score: float = 0.9, min_identifiers: int = 5) -> DataFrame:
    """Patterns that nearly always stand before personal data: pattern and kind.

    ``identifiers`` (pattern, token, kind, null where no format matched) is a stored table. A pattern needs at
    least ``min_identifiers`` different identifiers and a final score of at least ``min_score``; seeds of every
    kind count for it, and its kind is the most frequent one among them.
    """
    spark, root = identifiers.sparkSession, scratch_path(identifiers.sparkSession, "patterns")
    edges = identifiers.groupBy("pattern", "token").agg(F.min("kind").alias("seed"))
    edges.write.parquet(f"{root}/edges")
    edges = spark.read.parquet(f"{root}/edges")
    kinds = edges.where("seed is not null").groupBy("pattern", F.col("seed").alias("kind")).count()
    best = kinds.groupBy("pattern").agg(F.max_by("kind", F.struct("count", -F.col("kind"))).alias("kind"))
    graph = edges.join(best.select("pattern"), "pattern").withColumn("score", F.when(F.col("seed").isNull(), 0.0).otherwise(1.0))
    for turn in range(rounds):
        graph.write.parquet(f"{root}/{turn}")
        graph = spark.read.parquet(f"{root}/{turn}")
        patterns = graph.groupBy("pattern").agg(F.avg("score").alias("worth"), F.count("*").alias("size"))
        if turn == rounds - 1:
            known = patterns.where((F.col("worth") >= min_score) & (F.col("size") >= min_identifiers))
            return known.join(best, "pattern").select("pattern", "kind")
        tokens = (graph.join(patterns.where(F.col("size") >= min_identifiers), "pattern")
                  .where("seed is null").groupBy("token").agg(F.max("worth").alias("worth")))
        graph = (graph.join(tokens, "token", "left")
                 .withColumn("score", F.when(F.col("seed").isNull(), F.coalesce("worth", "score")).otherwise(1.0)).drop("worth"))


def find_personal_data(documents: DataFrame) -> DataFrame:
    """Spans of personal data in every row of ``documents`` (doc_id, text).

    Returns doc_id, base (spans found by format) and spans (those and the ones found by wording), both arrays
    of (start, kind, end) in order, with kind as a position in ``FORMATS``, positions in characters and the end
    exclusive. Null and empty texts have no spans; repeated rows are returned each. The time for a text of any
    length grows about as its length does.
    """
    spark, root = documents.sparkSession, scratch_path(documents.sparkSession, "personal-data")
    format_seeds(documents).withColumn("row", F.monotonically_increasing_id()).write.parquet(f"{root}/rows")
    stored = spark.read.parquet(f"{root}/rows")
    rows = stored.select("doc_id", "row", F.transform("seeds", lambda s: F.struct(s["start"], s["kind"], s["end"])).alias("spans"))

    def entry(x, kind):
        return F.struct(x["start"].alias("start"), x["end"].alias("end"), x["token"].alias("token"),
                        _pattern(x["left"]).alias("pattern"), kind.cast("int").alias("kind"))

    others = F.filter(_apart("identifiers", "seeds"), lambda x: F.length(x["token"]) >= _SHORTEST)
    entries = F.concat(F.transform("seeds", lambda s: entry(s, s["kind"])), F.transform(others, lambda x: entry(x, F.lit(None))))
    (stored.select("row", F.explode(entries).alias("x")).select("row", "x.*").where("pattern <> ''")
     .write.parquet(f"{root}/identifiers"))
    identifiers = spark.read.parquet(f"{root}/identifiers")
    bootstrap(identifiers).write.parquet(f"{root}/known")
    unseen = identifiers.where("kind is null").drop("kind").join(spark.read.parquet(f"{root}/known"), "pattern")
    added = unseen.groupBy("row").agg(F.collect_list(F.struct("start", "kind", "end")).alias("added"))
    every = F.when(F.col("added").isNull(), F.col("spans")).otherwise(F.array_sort(F.concat("spans", "added")))
    return rows.join(added, "row", "left").select("doc_id", F.col("spans").alias("base"), every.alias("spans"))


def span_text(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    names = F.array(*(F.lit(kind) for kind in FORMATS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")
