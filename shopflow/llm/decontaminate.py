"""Benchmark decontamination by templates, to catch questions with new names and numbers.

Numbers, names and units become typed placeholders. Windows of template words
are hashed and joined between texts and benchmark items. Where they meet, the
words behind the placeholders are compared: a re-parameterised copy mostly puts
the same new value wherever the item repeats an old one. Windows of the words themselves
are joined as well: they find copies in any case, and items that are short or
mostly numbers. Everything is built from DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopflow.llm.frames import small_side, stored

#: Units that count as a placeholder after a number.
UNITS = ("mm", "cm", "m", "km", "inches", "feet", "miles", "g", "kg", "lb", "pounds", "ml", "l", "litres",
         "liters", "gallons", "s", "seconds", "minutes", "hours", "days", "weeks", "months", "years",
         "dollars", "euros", "cents", "percent", "degrees", "mph")
MARK = "§"


#: Signs and white space between words, written as ranges because these are read fastest.
_BETWEEN = r"[\x00-/:-@\[-`{-\u00A6\u00A8\u00A9\u00AB-\u00B4\u00B6-\u00B9\u00BB-\u00BF\u00D7\u00F7\u2000-\u206F\u3000-\u303F]+"
_NAME = r"([A-Z\u00C0-\u00DE\u0386-\u03AB\u0400-\u042F](?<!\p{L}.)\p{Ll}+)"


def template_words(text: Column, values: bool = False) -> Column:
    """The words without punctuation; names, numbers and units as placeholders.

    Every capitalised word counts as a name, so that a name is one at the start of
    a sentence too. With ``values`` each
    placeholder is followed by the word it stands for, in the same position.
    """
    value = "$1" if values else ""
    text = F.regexp_replace(F.replace(F.coalesce(text, F.lit("")), F.lit(MARK), F.lit(" ")), _NAME, f"{MARK}n{value}")
    units = F.regexp_replace(text, rf"(?<=\p{{Nd}}) ?({'|'.join(UNITS)})(?!\p{{L}})", f" {MARK}u{value} ")
    numbers = F.regexp_replace(units, r"(\p{Nd}+)", f" {MARK}d{value} ")
    return F.split(F.when(text.rlike(r"\p{Nd}"), numbers).otherwise(text), _BETWEEN)


def _value(word: Column) -> Column:
    """A word in lower case, without the mark of a placeholder."""
    return F.lower(F.when(word.startswith(MARK), F.substring(word, 3, 2**30)).otherwise(word))


def _kind(word: Column) -> Column:
    """The placeholder of a marked word, or the word in lower case."""
    return F.when(word.startswith(MARK), F.substring(word, 1, 2)).otherwise(F.lower(word))


def _run_hash(words: Column, start: Column, width: Column) -> Column:
    """The hash of ``width`` words from ``start`` (1 is the first) on."""
    return F.xxhash64(F.array_join(F.slice(words, start, width), " "))


def _benchmark_runs(items: DataFrame) -> DataFrame:
    """Every run of an item: its place ``at``, its hash, and its longest plain word with that word's place.

    Each run comes with its values (``exact``). It also comes with placeholders if it
    has some, unless it is mostly placeholders and says nothing without their values.
    """
    starts = F.explode(F.sequence(F.lit(0), F.size("words") - F.col("width"))).alias("at")
    run = F.slice("words", F.col("at") + 1, F.col("width"))
    runs = items.select("item", "words", "width", starts).withColumn("run", run)

    def longest(words: Column) -> Column:
        return F.array_max(F.transform(words, lambda w: F.struct(F.length(w["word"]), w["word"], w["place"])))

    each = F.transform("run", lambda w, i: F.struct(
        _value(w).alias("word"), i.alias("place"), w.startswith(MARK).alias("open")))
    runs = runs.withColumn("each", each).withColumn("plain", F.filter("each", lambda w: ~w["open"]))
    begin = F.col("at") + 1
    exact = runs.select("item", "width", "at", F.lit(True).alias("exact"), longest(F.col("each")).alias("rare"),
                        _run_hash(F.transform("words", _value), begin, F.col("width")).alias("hash"))
    typed = runs.where((F.size("plain") < F.size("run")) & (F.size("plain") * 2 >= F.col("width"))) \
        .select("item", "width", "at", F.lit(False).alias("exact"), longest(F.col("plain")).alias("rare"),
                _run_hash(F.transform("words", _kind), begin, F.col("width")).alias("hash"))
    return exact.union(typed).select("item", "width", "at", "exact", "hash", F.xxhash64("rare.word").alias("rare_word"),
                                     F.col("rare.place").alias("rare_place"))


def _matching_runs(texts: DataFrame, known: DataFrame) -> DataFrame:
    """The places (id, place, item, width, at, exact) where a text has a run of an item.

    Few benchmark runs are looked up by their longest word, and the whole run is
    hashed only where that word stands. Too many to be broadcast are joined with
    every run of every text.
    """
    # Made before the words are spread out: a transform within the join would keep all rows of a text in memory.
    texts = texts.select("id", template_words(F.col("text"), values=True).alias("words")) \
        .select("id", F.transform("words", _value).alias("values"), F.transform("words", _kind).alias("kinds"))
    small, values, typed = small_side(known), F.col("values"), F.col("kinds")
    found = ["id", "place", "item", "width", "at", "exact"]
    if small is known:
        kinds = known.select("width", "exact").distinct().collect()  # two for each width up to the window's
        places = texts.select("id", "values", "kinds", F.explode(F.sequence(F.lit(0), F.size("values") - 1)).alias("place"))
        hashes = [F.when(F.col("place") + k.width <= F.size("values"),
                         _run_hash(values if k.exact else typed, F.col("place") + 1, F.lit(k.width))) for k in kinds]
        runs = places.select("id", "place", F.explode(F.array(*hashes) if hashes else F.array().cast("array<bigint>"))
                             .alias("hash"))
        return runs.join(known, "hash").select(found)
    begin = F.col("spot") - F.col("rare_place")
    run_hash = F.when(F.col("exact"), _run_hash(values, begin + 1, F.col("width"))) \
        .otherwise(_run_hash(typed, begin + 1, F.col("width")))
    return texts.select("id", "values", "kinds", F.posexplode("values").alias("spot", "word")).join(
        small, (F.xxhash64("word") == F.col("rare_word"))
        & F.when(begin >= 0, run_hash == F.col("hash"))).withColumn("place", begin).select(found)


def _consistent(pairs: Column, least: float) -> Column:
    """Whether at least the share ``least`` of an item's repeated values stand against their usual new value.

    A number can play two parts in a question, so one that gets two new values
    doesn't speak against a copy whose other slots agree. Without repeated
    values nothing disagrees.
    """
    slots = F.filter(pairs, lambda p: p["was"].startswith(MARK))

    def count(value: Column) -> Column:
        same = F.filter(slots, lambda p: p["was"] == value)
        usual = F.array_max(F.transform(same, lambda p: F.size(F.filter(same, lambda q: q["now"] == p["now"]))))
        return F.struct(F.size(same).alias("all"), usual.alias("usual"))

    repeated = F.filter(F.transform(F.array_distinct(F.transform(slots, lambda p: p["was"])), count),
                        lambda c: c["all"] > 1)

    def total(name: str) -> Column:
        return F.aggregate(repeated, F.lit(0), lambda n, c: n + c[name])

    return total("usual") >= least * total("all")


def find_leaks(df: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text",
               item: str = "item_id", width: int = 6, least: float = 0.6, agreeing: float = 0.6) -> DataFrame:
    """``key``, items and coverage of every text that holds a benchmark item, as it is or re-parameterised.

    An item counts when windows of ``width`` words cover at least the share ``least``
    of its words: windows of equal words, and those of template words in copies where
    at least the share ``agreeing`` of the repeated values are replaced alike. An item shorter than a window counts where all its words
    stand in a row; one of a single word says nothing and is left out. Null and empty
    texts hold no item. Rows that share a key count as one text.
    """
    items = benchmark.select(F.col(item).alias("item"),
                             F.array_remove(template_words(F.col(text), values=True), "").alias("words"))
    items = stored(items.where(F.size("words") > 1).withColumn("width", F.least(F.lit(width), F.size("words"))))
    known = stored(_benchmark_runs(items))
    texts = df.select(F.col(key).alias("id"), F.col(text).alias("text"))

    def covered(exact: bool) -> Column:
        at = F.collect_set(F.when(F.col("exact") == exact, F.col("at")))
        return F.array_distinct(F.flatten(F.transform(at, lambda i: F.sequence(i, i + F.col("width") - 1))))

    # Matches of an item at the same distance belong to one copy of it.
    shift = (F.col("place") - F.col("at")).alias("shift")
    runs = stored(_matching_runs(texts, known).groupBy("id", "item", "width", shift)
                  .agg(covered(True).alias("equal"), covered(False).alias("typed")))
    size = F.size("words")
    likely = runs.groupBy("id", "item").agg(
        F.array_distinct(F.flatten(F.collect_list(F.array_union("equal", "typed")))).alias("all")) \
        .join(items.select("item", "words"), "item").where(F.size("all") >= least * size).select("id", "item")
    likely = stored(likely)
    new = texts.join(small_side(likely.select("id").distinct()), "id") \
        .select("id", template_words(F.col("text"), values=True).alias("new"))
    pairs = F.transform("typed", lambda i: F.struct(
        F.get("words", i).alias("was"), F.get("new", i + F.col("shift")).alias("now")))
    agreed = runs.join(likely, ["id", "item"]).join(items.drop("width"), "item").join(new, "id").withColumn(
        "covered", F.when(_consistent(pairs, agreeing), F.array_union("equal", "typed")).otherwise(F.col("equal")))
    share = F.size(F.array_distinct(F.flatten(F.collect_list("covered")))) / F.first(size)
    return agreed.groupBy("id", "item").agg(share.alias("share")).where(F.col("share") >= least) \
        .groupBy(F.col("id").alias(key)) \
        .agg(F.sort_array(F.collect_set("item")).alias("items"), F.max("share").alias("coverage"))
