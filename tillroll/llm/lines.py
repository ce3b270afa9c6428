"""Removal of lines that repeat an earlier line, up to a fifth of their words changed.

Only DataFrame functions are used. Lines that are near each other share triples
of neighbouring words, since every changed word breaks three at most. With all
triples in one fixed order, even the first part of both lines has several in
common. A line without that many triples that other lines have too repeats
nothing; the others are compared by their word edit distance.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.context import StepTables, shuffles_removed
from tillroll.operators.derive import assign_surrogate_keys
from tillroll.operators.skew import lookup

#: From so many words on, a line may differ from the one it repeats.
MIN_WORDS = 5
#: One word in so many may be changed, added or left out, counted in the longer line.
WORDS_PER_EDIT = 5

#: One more triple in so many words is a key, so that near lines share several.
SPARE_KEYS = 10

#: Bits of the map that tells which rows are wanted: 8 MB, whatever the size of the corpus.
MAP_BITS = 26


def _mapped(rows: DataFrame, wanted: DataFrame, name: str) -> DataFrame:
    """``rows`` with a boolean ``mapped``, true where ``wanted`` has the long ``name`` too.

    It is true for a few others by chance. Spares a shuffle of all the rows
    where it is false."""
    place = F.xxhash64(name).bitwiseAND(F.lit((1 << MAP_BITS) - 1))
    bits = wanted.groupBy(F.bitmap_bucket_number(place).alias("_part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("_bits"))
    at = F.bitmap_bit_position(place)
    byte = F.conv(F.hex(F.substring("_bits", (at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    found = rows.join(F.broadcast(bits), F.bitmap_bucket_number(place) == F.col("_part"), "left")
    is_set = byte.bitwiseAND(F.pow(F.lit(2), at % 8).cast("int")) != 0
    return found.withColumn("mapped", F.coalesce(is_set, F.lit(False))).drop("_part", "_bits")


def _most_broken(n_words: Column) -> Column:
    """How many triples of neighbouring words the edits between a line and any near one break.

    A changed or missing word breaks three, an added one two. The other line may be the longer one."""
    edits = F.floor(n_words / WORDS_PER_EDIT)
    return F.greatest(3 * edits, n_words - 2 * edits - 2)


def _keys() -> Column:
    """Keys of the first triples of neighbouring ``words``; any line that is near
    enough has at least ``_needed`` of them among its own.

    Long triples come first, as few lines share them. One changed word can break all
    triples of the shortest lines, so these also have a key for each word left out."""
    def key(word: Column, at: Column) -> Column:
        after, last = F.get("words", at + 1), F.get("words", at + 2)
        size = (F.octet_length(word) + F.octet_length(after) + F.octet_length(last)).cast("long")
        return F.shiftleft(size, 36).bitwiseXOR(F.shiftrightunsigned(F.xxhash64(word, after, last), 28))

    def without(word: Column, at: Column) -> Column:
        return F.xxhash64(at, F.slice("words", F.lit(1), at), F.slice("words", at + 2, F.lit(MIN_WORDS)))

    n = F.size("words")
    triples = F.array_distinct(F.transform(F.slice("words", F.lit(1), n - 2), key))
    first = F.slice(F.sort_array(triples, asc=False), F.lit(1), (_most_broken(n) + F.floor(n / SPARE_KEYS) + 1).cast("int"))
    return F.when(n == MIN_WORDS, F.array_union(triples, F.transform("words", without))).otherwise(first)


def _needed(n_words: Column, n_keys: Column) -> Column:
    """How many of its keys a line shares with any that is near enough.

    The other line may be a fifth shorter and have fewer keys. Lines that
    repeat their own triples have few different ones, and share one at least."""
    of_shorter = F.floor(n_words * (WORDS_PER_EDIT - 1) / (WORDS_PER_EDIT * SPARE_KEYS)) + 1
    return F.greatest(F.lit(1), F.least(of_shorter, n_keys - _most_broken(n_words))).cast("int")


def _as_characters(seed: int) -> Column:
    """``words`` as a string with one character for each word, by a hash."""
    def code(word: Column) -> Column:
        return F.lpad(F.hex(F.pmod(F.xxhash64(word, F.lit(seed)), F.lit(1 << 20)) + (1 << 16)), 8, "0")

    return F.decode(F.unhex(F.array_join(F.transform("words", code), "")), "UTF-32")


def _roughly() -> Column:
    """``words`` with one byte for each word, from the same hash as the first characters.

    Other words often have the same byte, so lines can only seem nearer than they are."""
    def code(word: Column) -> Column:
        return F.lpad(F.hex(F.pmod(F.xxhash64(word, F.lit(1)), F.lit(1 << 7))), 2, "0")

    return F.unhex(F.array_join(F.transform("words", code), "")).cast("string")


def _edits_allowed(a: str, b: str) -> Column:
    return F.floor(F.greatest(a, b) / WORDS_PER_EDIT).cast("int")


def _near(pairs: DataFrame, lines: DataFrame, *texts: str) -> DataFrame:
    """Those ``pairs`` (number, partner) of ``lines`` that are near enough in each column of ``texts``."""
    def of(name: str) -> DataFrame:
        wanted = _mapped(lines, pairs.select(F.col(name).alias("number")), "number").filter("mapped")
        return wanted.select("number", "n_words", *texts)

    others = of("partner").select(F.col("number").alias("partner"),
                                  *[F.col(name).alias(f"other_{name}") for name in ("n_words", *texts)])
    sizes = pairs.groupBy("partner").agg(F.count(F.lit(1)).alias("n"))
    both = lookup(pairs, others.join(sizes, "partner"), "partner", pairs.count()).join(of("number"), "number")
    both = both.withColumn("most", _edits_allowed("n_words", "other_n_words"))
    return both.filter(" AND ".join(f"levenshtein({name}, other_{name}, most) >= 0" for name in texts)).select("number", "partner")


def _numbers_of_near(pairs: DataFrame, lines: DataFrame, path: str) -> DataFrame:
    """``number`` of those ``pairs`` of ``lines`` that are near enough.

    Most pairs aren't, which their short ``rough`` texts tell; only for the rest,
    written to ``path``, the long ones are brought together. Words whose hashes
    are equal by chance could hide an edit, so both ``one`` and ``two`` must agree."""
    _near(pairs, lines, "rough").write.parquet(path)
    return _near(lines.sparkSession.read.parquet(path), lines, "one", "two").select("number").distinct()


def _keys_of_several(lines: DataFrame) -> DataFrame:
    """``id`` and those ``keys`` of each of the ``lines`` (id, keys) that another has too."""
    keys = lines.select("id", F.explode("keys").alias("key"))
    shared = keys.withColumn("n", F.count(F.lit(1)).over(Window.partitionBy("key"))).filter("n > 1")
    return shared.groupBy("id").agg(F.collect_list("key").alias("keys"))


def _with_shared_keys(lines: DataFrame, folder: str) -> DataFrame:
    """Those ``lines`` (number, place, n_words, needed, keys) that share enough keys with others.

    ``before`` has the keys that an earlier line has too, rarest first, and
    ``partner`` the line that is the first one of most of them."""
    same_key = Window.partitionBy("key")
    line = F.struct("number", "n_words")
    met = (lines.select("number", "n_words", F.explode("keys").alias("key"))
           .withColumns({"size": F.count(F.lit(1)).over(same_key), "first": F.min(line).over(same_key)}).filter("size > 1"))
    earlier = F.col("first.number") < F.col("number")
    close = F.abs(F.col("n_words") - F.col("first.n_words")) <= _edits_allowed("n_words", "first.n_words")
    # Dealt by line before they are grouped: half-built lists would take more room than the rows.
    met = met.repartition("number").groupBy("number").agg(
        F.collect_list("key").alias("keys"), F.sort_array(F.collect_list(F.when(earlier, F.struct("size", "key")))).alias("before"),
        F.mode(F.when(earlier & close, F.col("first.number"))).alias("partner"))
    lines.drop("keys").join(met, "number").filter(F.size("keys") >= F.col("needed")).write.option("compression", "zstd").parquet(f"{folder}/chosen")
    return lines.sparkSession.read.parquet(f"{folder}/chosen")


def near_repeats(chosen: DataFrame, lines: DataFrame, folder: str) -> DataFrame:
    """``number`` of those ``lines`` (number, n_words, rough, one, two) that are
    near a line with a smaller number; ``chosen`` has their keys.

    Each line is first compared with its ``partner``. That settles most lines
    of large groups. The others are compared with all earlier lines that have
    one of their keys. As a near line shares ``needed`` keys, all but one of
    that many can be left out: the commonest."""
    spark = lines.sparkSession
    tried = chosen.filter("partner IS NOT NULL").select("number", "partner")
    _numbers_of_near(tried, lines, f"{folder}/alike_partner").write.parquet(f"{folder}/near_partner")
    settled = spark.read.parquet(f"{folder}/near_partner")

    asking = chosen.filter(F.size("before") >= F.col("needed")).join(settled, "number", "left_anti")
    rarest = F.slice("before.key", F.lit(1), F.size("before") - F.col("needed") + 1)
    asking = asking.select("number", "n_words", F.explode(rarest).alias("key"))
    others = chosen.select(F.col("number").alias("partner"), F.col("n_words").alias("other_n_words"), F.explode("keys").alias("key"))
    close = F.abs(F.col("n_words") - F.col("other_n_words")) <= _edits_allowed("n_words", "other_n_words")
    (asking.join(others, "key").filter((F.col("partner") < F.col("number")) & close).select("number", "partner").distinct()
     .join(tried, ["number", "partner"], "left_anti").write.parquet(f"{folder}/pairs"))
    return settled.unionByName(_numbers_of_near(spark.read.parquet(f"{folder}/pairs"), lines, f"{folder}/alike"))


def _row() -> Column:
    return F.xxhash64("doc_id", "text")


def _flags(docs: DataFrame, steps: StepTables) -> DataFrame:
    """``row`` and, for each of its lines, whether it is ``gone``, of those ``docs`` that lose any."""
    words = F.array_remove(F.split("text", " "), "").alias("words")
    lines = docs.select(F.col("doc_id").cast("long"), _row().alias("row"), F.posexplode(F.split("text", "\n")).alias("at", "text"))
    lines = lines.select(F.struct("doc_id", "row", "at").alias("place"), "text")
    with_keys = steps.write(
        lines.select("place", F.when(F.trim("text") != "", F.unhex(F.md5("text"))).alias("line"), words)
        .select("place", "line", F.monotonically_increasing_id().alias("id"), F.size("words").alias("n_words"),
                F.when(F.size("words") >= MIN_WORDS, _keys()).alias("keys"))
        .withColumn("needed", _needed(F.col("n_words"), F.size("keys"))), "with_keys")
    first = with_keys.filter(F.col("line").isNotNull()).groupBy("line").agg(
        F.min(F.struct("place", "id", "n_words", "needed")).alias("first"), F.count(F.lit(1)).alias("n"))
    first = first.select("line", "n", F.col("first.place").alias("first"), "first.id", "first.n_words", "first.needed")
    first = steps.write(assign_surrogate_keys(first, ["first"], "number"), "first")

    keyed = first.filter(F.col("needed").isNotNull())
    shared = _keys_of_several(_mapped(with_keys.select("id", "keys"), keyed.select("id"), "id").filter("mapped"))
    keys = steps.write(
        shared.join(keyed.select("id", "number", F.col("first").alias("place"), "n_words", "needed"), "id")
        .filter(F.size("keys") >= F.col("needed")).drop("id"), "keys")
    places = steps.write(with_keys.select("place", "line"), "places")
    steps.remove("with_keys")
    chosen = _with_shared_keys(keys, steps.folder)
    steps.remove("keys")
    hashed = chosen.select("place", "number", F.xxhash64("place").alias("hash"))
    candidates = steps.write(
        _mapped(lines.withColumn("hash", F.xxhash64("place")), hashed, "hash").filter("mapped")
        .join(hashed.drop("hash"), "place").dropDuplicates(["place"]).select("number", words)
        .select("number", F.size("words").alias("n_words"), _roughly().alias("rough"),
                _as_characters(1).alias("one"), _as_characters(2).alias("two")),
        "candidates")
    near = steps.write(near_repeats(chosen, candidates, steps.folder), "near")
    steps.remove("candidates")
    near = first.join(near, "number").select("line", F.lit(True).alias("near"))
    first = first.select("line", "first", "n")

    total = places.count()
    judged = lookup(places.select("place", "line"), first.join(near, "line", "left"), "line", total)
    gone = F.coalesce((F.col("place") != F.col("first")) | F.col("near"), F.lit(False))
    flags = (judged.select("place.row", F.struct("place.at", gone.alias("gone")).alias("flag"))
             .groupBy("row").agg(F.array_sort(F.collect_set("flag")).alias("flags"), F.max("flag.gone").alias("any")))
    flags = steps.write(flags.filter("any").select("row", F.col("flags.gone").alias("gone")), "flags")
    steps.remove("first", "places", "near")
    return flags


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text and any others) without lines that repeat an
    earlier line of the same or another document; ``n_dropped`` counts them, in
    place of a column of that name.

    Documents come in order of doc_id, those without one first. A line repeats
    another if both have the same text, or, from five words on, if at most one
    word in five is changed, added or left out; words are separated by spaces. Lines without words stay. A
    text that loses all its lines becomes empty and keeps its row; a missing
    text stays missing. Rows with the same doc_id and text are one document,
    and each gets its result."""
    with shuffles_removed(docs.sparkSession):
        flags = _flags(docs, StepTables(docs.sparkSession, "lines"))
    kept = F.filter(F.split("doc.text", "\n"), lambda line, at: ~F.element_at("gone", at + 1))
    marked = _mapped(docs.select(F.struct("*").alias("doc"), _row().alias("row")), flags, "row")
    changed = marked.filter("mapped").join(flags, "row", "left").unionByName(
        marked.filter("NOT mapped").withColumn("gone", F.lit(None).cast("array<boolean>")))
    text = F.when(F.col("gone").isNull(), F.col("doc.text")).otherwise(F.array_join(kept, "\n")).alias("text")
    return changed.select(*[text if name == "text" else F.col(f"doc.`{name}`") for name in docs.columns if name != "n_dropped"],
                          F.coalesce(F.size(F.filter("gone", lambda gone: gone)), F.lit(0)).alias("n_dropped"))
