"""Benchmark decontamination that also finds re-parameterised questions.

Numbers, units and names of documents and benchmark items become typed
placeholders.  Windows of the resulting templates are joined by hash.  Matches of
neighbouring shifts between document and item form a chain, so words added or left
out do not hide a copy; around them runs of a few words count as well.  The values in a
document's slots should replace the item's values consistently, the same value by
the same value: each further counterpart of a value takes a word off the match.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from offerlens.llm.tables import read_table, stage

WINDOW = 8
# Literal words that a window needs to match by template; with fewer it matches word for word.
MIN_LITERALS = 4
# Items of fewer words turn up in clean text by chance and are not sought.
MIN_ITEM = 3
# An item none of whose windows has that many is matched by its whole template, from
# this many words on.
MIN_SPARSE = 6
# A match covers this many words of an item, or half of them and EXTRA more.
LONG_MATCH, EXTRA = 20, 3
# Matches whose shifts differ by at most GAP belong together.  Near them, runs of
# RUN words count whose shift differs by at most DRIFT.
GAP, RUN, DRIFT = 16, 3, 3
# Codes of numbers, names and units in a template; words have their hash.
NUMBER, PERSON, UNIT = 0, 1, 2

# Words that are units where they follow a number.
UNITS = (
    "mm cm m km inch inches foot feet mile miles mg g kg ton tons ml l liter liters litre litres "
    "second seconds minute minutes hour hours day days week weeks month months year years "
    "percent degree degrees dollar dollars euro euros cent cents pound pounds"
).split()

# A run of capitalised words is one token, wherever it stands.  Groups repeat possessively
# (*+), as a plain repeat takes more of the stack with each word of a run.
NAME = r"\p{Lu}\p{Ll}\p{L}*"
TOKEN = rf"{NAME}(?:\s+{NAME})*+|\p{{L}}+|\p{{N}}+(?:[.,]\p{{N}}+)*+"


def tokens(text: str) -> Column:
    """Words, numbers and names of a text; a name may have several words."""
    return F.regexp_extract_all(F.coalesce(F.col(text), F.lit("")), F.lit(TOKEN), F.lit(0))


def is_name(word: Column) -> Column:
    first, second = F.substring(word, 1, 1), F.substring(word, 2, 1)
    return (first != F.lower(first)) & (second != F.upper(second))


def plain(word: Column) -> Column:
    """A token in lower case, the words of a name one space apart."""
    return F.lower(F.when(is_name(word), F.regexp_replace(word, r"\s+", " ")).otherwise(word))


def is_slot(code: Column) -> Column:
    return code.between(NUMBER, UNIT)


def template(words: str) -> Column:
    """Hashes of the words, with one code each for all numbers, names and units."""
    numeric = lambda w: F.substring(w, 1, 1).between("0", "9")

    def code(word: Column, i: Column) -> Column:
        after_number = F.coalesce(numeric(F.get(F.col(words), i - 1)), F.lit(False))
        return (
            F.when(numeric(word), F.lit(NUMBER).cast("long"))
            .when(is_name(word), F.lit(PERSON).cast("long"))
            .when(word.isin(UNITS) & after_number, F.lit(UNIT).cast("long"))
            .otherwise(F.xxhash64(F.lower(word)))
        )

    return F.transform(words, code)


def window_words(n: Column) -> Column:
    """Length of the windows of an item with ``n`` words: one stays whole when a word is added or left out."""
    return F.when(n >= 2 * WINDOW, WINDOW).when(n >= 12, 6).when(n >= WINDOW, 4).otherwise(n)


def n_literals(codes: Column) -> Column:
    return F.size(F.filter(codes, lambda c: ~is_slot(c)))


def is_telling(codes: Column) -> Column:
    """Whether the template of a whole item says enough: a literal word, and another or a name."""
    return (n_literals(codes) > 0) & (F.size(F.filter(codes, lambda c: ~c.isin(NUMBER, UNIT))) > 1)


def is_sparse(slots: str) -> Column:
    """Whether an item is made mostly of numbers, units or names, so that only its whole template tells it apart."""
    n = F.size(slots)
    length = window_words(n)
    enough = lambda at: n_literals(F.slice(slots, at + 1, length)) >= F.least(F.lit(MIN_LITERALS), length)
    return (n >= MIN_SPARSE) & is_telling(F.col(slots)) & ~F.exists(F.sequence(F.lit(0), n - length), enough)


def windows(texts: DataFrame, lengths: Column, whole: bool = False) -> DataFrame:
    """Add the place ``__at`` and the hash of every window with one of the lengths.

    ``texts`` has ``__codes``, the template, and ``__exact``, the hashes of the words.
    With ``whole``, windows are those of whole items with few literal words.
    """
    placed = texts.withColumn("__length", F.explode(lengths)).where(F.size("__codes") >= F.col("__length"))
    placed = placed.withColumn("__at", F.explode(F.sequence(F.lit(0), F.size("__codes") - F.col("__length"))))
    window = lambda of: F.slice(of, F.col("__at") + 1, F.col("__length"))
    if whole:
        return placed.where(is_telling(window("__codes"))).withColumn("__hash", F.xxhash64(F.lit("whole"), window("__codes")))
    literals = window("__codes")
    for slot in (NUMBER, PERSON, UNIT):
        literals = F.array_remove(literals, F.lit(slot).cast("long"))
    by_template = F.size(literals) >= F.least(F.lit(MIN_LITERALS), "__length")
    return placed.withColumn("__hash", F.when(by_template, F.xxhash64(window("__codes"))).otherwise(F.xxhash64(window("__exact"))))


def aligned(pairs: DataFrame) -> DataFrame:
    """Add ``__shift``: for each item word its distance to the same word of the document, or null.

    A word counts where a run of RUN words agrees at one of ``__shifts``, word for
    word or else by template with at least one literal word.
    """
    run = F.least(F.lit(RUN), F.size("__item"))

    def agree(ours: str, theirs: str, i: Column) -> Column:
        same = lambda s: (i + s >= 0) & (F.slice(ours, F.greatest(i + s, F.lit(0)) + 1, run) == F.slice(theirs, i + 1, run))
        return F.get(F.filter("__shifts", same), F.lit(0))

    literal = lambda i: F.exists(F.slice("__slots", i + 1, run), lambda c: ~is_slot(c))
    runs = F.transform(
        F.sequence(F.lit(0), F.size("__item") - run),
        lambda i: F.coalesce(agree("__words", "__item", i), F.when(literal(i), agree("__codes", "__slots", i))),
    )
    covering = lambda i: F.coalesce(*[F.get("__runs", i - k) for k in reversed(range(RUN))])
    # All words of an item with few literal ones count where its whole template is found.
    same = lambda s: (s >= 0) & (F.slice("__codes", F.greatest(s, F.lit(0)) + 1, F.size("__slots")) == F.col("__slots"))
    whole = F.when(F.col("__sparse"), F.get(F.filter("__shifts", same), F.lit(0)))
    return pairs.withColumn("__runs", runs).withColumn("__shift", F.transform("__item", lambda _, i: F.coalesce(covering(i), whole)))


def find_leaks(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Documents that hold a benchmark item, also with other numbers, units or names.

    ``benchmark`` has item_id and text.  Returns one row for each document and
    item: key, item_id, first_word (where the passage starts), coverage (share
    of the item's words found, a name being one), n_slots, changed_slots and verbatim (no slot
    changed).  Null or empty texts hold nothing.  An item of fewer than WINDOW words
    must be there as a whole; one of fewer than MIN_ITEM is not sought.  Without documents or
    items there is no row.
    Items with equal texts are each reported; of repeated document ids the best
    match is reported once.
    """
    # Texts without capitals have no names, so each item is sought in lower case as well.
    items = benchmark.select("item_id", F.explode(F.array("text", F.lower("text"))).alias("__text")).select("item_id", tokens("__text").alias("__item"))
    items = items.select("item_id", F.transform("__item", plain).alias("__item"), template("__item").alias("__slots")).where(F.size("__item") >= MIN_ITEM)
    items = items.distinct().withColumns({"__version": F.xxhash64("__item", "__slots"), "__sparse": is_sparse("__slots")})
    items = stage(items, "benchmark-templates")
    length = window_words(F.size("__slots"))
    lengths = sorted(r[0] for r in items.select(length).distinct().collect()) or [WINDOW]
    exact = F.transform("__item", lambda w: F.xxhash64(w)).alias("__exact")
    sparse_lengths = sorted(r[0] for r in items.where("__sparse").select(F.size("__slots")).distinct().collect())
    templates = items.select("*", F.col("__slots").alias("__codes"), exact)
    wanted = windows(templates, F.array(length)).union(windows(templates.where("__sparse"), F.array(F.size("__slots")), whole=True))
    wanted = stage(wanted.select("item_id", "__version", F.col("__at").alias("__from"), "__hash"), "benchmark-windows")

    coded = docs.select(F.col(key).alias("__key"), tokens(text).alias("__words"))
    coded = coded.select("__key", template("__words").alias("__codes"), F.transform("__words", lambda w: F.xxhash64(plain(w))).alias("__exact"))
    by_shift = Window.partitionBy("__key", "item_id", "__version").orderBy("__s")
    apart = F.coalesce(F.col("__s") - F.lag("__s").over(by_shift) > GAP, F.lit(False)).cast("int")
    drifts = F.array(*[F.lit(d) for k in range(1, DRIFT + 1) for d in (k, -k)])
    near = F.flatten(F.transform(drifts, lambda d: F.transform("__seeds", lambda s: s + d)))
    places = windows(coded, F.array(*map(F.lit, lengths)))
    if sparse_lengths:
        places = places.union(windows(coded, F.array(*map(F.lit, sparse_lengths)), whole=True))
    found = (
        places.select("__key", "__at", "__hash")
        .join(wanted, "__hash")
        .groupBy("__key", "item_id", "__version", (F.col("__at") - F.col("__from")).alias("__s"))
        .agg(F.count("*").alias("__n"))
        .withColumn("__apart", apart)
        .withColumn("__chain", F.sum("__apart").over(by_shift))
        .groupBy("__key", "item_id", "__version", "__chain")
        .agg(F.sort_array(F.collect_list(F.struct(-F.col("__n"), "__s")))["__s"].alias("__seeds"))
        .select("__key", "item_id", "__version", F.array_distinct(F.concat("__seeds", near)).alias("__shifts"))
    )
    found = stage(found, "template-matches")

    pairs = (
        docs.select(F.col(key).alias("__key"), F.col(text).alias("__text"))
        .join(found, "__key")
        .withColumn("__words", tokens("__text"))
        .withColumns({"__codes": template("__words"), "__words": F.transform("__words", plain)})
        .join(items, ["item_id", "__version"])
    )
    places = F.sequence(F.lit(0), F.size("__item") - 1)
    slots = F.filter(places, lambda i: F.get("__shift", i).isNotNull() & is_slot(F.get("__slots", i)))
    filled = F.transform(slots, lambda i: F.struct(F.get("__item", i).alias("item"), F.get("__words", i + F.get("__shift", i)).alias("doc")))
    starts = F.filter(F.transform("__shift", lambda s, i: s + i), lambda at: at.isNotNull())
    further = F.size(F.array_distinct("__filled")) - F.size(F.array_distinct(F.col("__filled.item")))
    # A name at the edge of a longer run of capitalised words is unchanged.
    kept = lambda s: F.contains(F.concat(F.lit(" "), s["doc"], F.lit(" ")), F.concat(F.lit(" "), s["item"], F.lit(" ")))
    changed = F.size(F.filter("__filled", lambda s: ~kept(s)))
    before = F.array_join(F.slice("__words", 1, F.array_min(starts)), " ")
    first_word = F.when(before == "", 0).otherwise(F.regexp_count(before, F.lit(" ")) + 1)
    matches = aligned(pairs).withColumn("__filled", filled).select(
        F.col("__key").alias(key), "item_id", first_word.alias("first_word"), F.size("__item").alias("__of"),
        (F.size(starts) - further).alias("__n"), F.size("__filled").alias("n_slots"), changed.alias("changed_slots"),
    )
    # Written first: a condition on the counts would be computed anew inside them.
    matches = stage(matches, "aligned-matches")
    enough = F.least(F.col("__of"), F.lit(LONG_MATCH), F.ceil(F.col("__of") / 2) + EXTRA)
    best = F.max(F.struct((F.col("__n") / F.col("__of")).alias("coverage"), -F.col("changed_slots"), -F.col("first_word"), "n_slots"))
    return (
        matches.where(F.col("__n") >= enough)
        .groupBy(key, "item_id")
        .agg(best.alias("__best"))
        .select(
            key, "item_id", (-F.col("__best.col3")).alias("first_word"), "__best.coverage", "__best.n_slots",
            (-F.col("__best.col2")).alias("changed_slots"), (F.col("__best.col2") == 0).alias("verbatim"),
        )
    )


def benchmark_leaks_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every benchmark item found in any document."""
    return find_leaks(read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "benchmark"))
