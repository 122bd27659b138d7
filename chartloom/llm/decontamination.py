"""Finding benchmark items in a corpus, also where their numbers, names or units were changed.

Texts become templates: lower-case words, with a typed placeholder for each *slot*. Windows of the
templates are hash-joined, and the matches of one document and item are lined up by their shift.
Neighbouring shifts count together, since a longer or shorter value moves all that follows it. An
alignment that is long enough is then checked slot by slot, because a real rewrite of a question
replaces a name, number or unit the same way wherever it occurs.

A template that is short, or mostly slots, also fits unrelated texts. Unchanged copies are therefore
found by their literal words as well, whatever the item's template. All of it is SQL.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartloom.llm.corpus import (
    MAX_BROADCAST_ROWS,
    broadcast_if_small,
    select_texts_with_id,
    materialize_and_clean_shuffles,
    text_or_empty,
    exclude_doc_ids,
)

NUMBER, NAME, UNIT, PRONOUN = SLOTS = ("<number>", "<name>", "<unit>", "<pronoun>")

_ONES = "one two three four five six seven eight nine".split()
_SCALES = "hundred thousand million billion dozen".split()
NUMBER_WORDS = """
    zero ten eleven twelve thirteen fourteen fifteen sixteen seventeen eighteen nineteen
    twenty thirty forty fifty sixty seventy eighty ninety
""".split() + [*_ONES, *_SCALES]
# Units of length, mass, volume, time, money and others, with their abbreviations and signs.
UNIT_WORDS = """
    mm cm m km meter meters metre metres centimeter centimeters kilometer kilometers kilometre
    kilometres inch inches ft foot feet yard yards mi mile miles
    mg g kg gram grams kilogram kilograms oz ounce ounces lb lbs pound pounds ton tons tonne tonnes
    ml l liter liters litre litres cup cups pint pints gallon gallons
    second seconds minute minutes hour hours day days week weeks month months year years
    $ € £ ¥ cent cents dollar dollars euro euros yen rupee rupees
    % percent ° degree degrees mph kph watt watts volt volts joule joules
""".split()
# These change along with a name.
PRONOUNS = "he she him her his hers himself herself".split()

# A name is up to three capitalised words. A sentence's first word looks the same and counts too.
_CAPITALISED = r"\p{Lu}\p{Ll}[\p{L}\p{M}]*+"
_DIGITS = r"[0-9]++(?:[.,][0-9]++){0,8}"
_WORD = rf"[\p{{L}}\p{{M}}]++|{_DIGITS}|[$€£¥%°]"


def _word_alternation(words: list[str]) -> str:
    """A pattern for these whole words, which rules out most others by their first letters."""
    initials = "".join(
        f"[{''.join(sorted({word[at] for word in words}))}]" for at in range(3)
    )
    return rf"(?={initials})(?:{'|'.join(words)})(?![\p{{L}}\p{{M}}])"


# Words that spell one number, such as "two hundred and twenty-five"; "one two" are two numbers.
_SEPARATOR_PATTERN = r"[\s\u00a0\u2010\u2011-]++"
_LONG_NUMBER = (
    rf"(?i:(?:{_DIGITS}|{_word_alternation(NUMBER_WORDS)})(?:{_SEPARATOR_PATTERN}{_word_alternation(_SCALES)}"
    rf"|(?<=ty){_SEPARATOR_PATTERN}{_word_alternation(_ONES)}"
    rf"|(?<={'|'.join(_SCALES)}){_SEPARATOR_PATTERN}(?:and{_SEPARATOR_PATTERN})?{_word_alternation(NUMBER_WORDS)})++)"
)
_TOKEN = rf"{_LONG_NUMBER}|{_CAPITALISED}(?: {_CAPITALISED}){{0,2}}|{_WORD}"

# The Bloom filter has two to this power cells of 64 bits, about 50 MB as a broadcast table. It lets
# about one window in a hundred pass by mistake if the benchmark has ten million.
_FILTER_CELL_BITS = 21


@dataclass(frozen=True)
class MatchConfig:
    """When a document holds an item.

    Windows have ``window`` tokens. Matching windows with one shift, alone or with those up to a
    window's length off it, must cover ``min_tokens`` of the item, or all of a shorter one. The
    telling ones, with ``min_words`` tokens that are no slots, must do so by themselves as far as
    the item has them. Unless that many tokens are also unchanged, ``min_consistency`` of the
    covered slots must be replaced consistently.

    ``min_tokens`` unchanged words in a row, or all of a shorter item, need no window. An item of a
    single word must be the document's only word, since using a word is not copying it.
    """

    window: int = 8
    min_words: int = 3
    min_tokens: int = 13
    min_consistency: float = 0.7


def tokens(text: Column | str) -> Column:
    """The words, names, numbers and unit signs of a text; all else only separates them."""
    return F.regexp_extract_all(text, F.lit(_TOKEN), 0)


def _tokenize_words(text: Column | str) -> Column:
    """The tokens in lower case and word by word, so that none depends on its neighbours."""
    return F.regexp_extract_all(F.lower(text), F.lit(_WORD), 0)


def to_template(text_tokens: Column | str) -> Column:
    """Each token in lower case or, if it is a slot, as the placeholder of its type."""

    def is_long_number(lower: Column) -> Column:
        # The first letters spare nearly all words the regular expression.
        may_be = F.substring(lower, 1, 3).isin([word[:3] for word in NUMBER_WORDS])
        return may_be & lower.rlike(f"^{_LONG_NUMBER}$")

    def canonical(token: Column, lower: Column) -> Column:
        listed = F.when(lower.isin(NUMBER_WORDS), NUMBER).when(
            lower.isin(UNIT_WORDS), UNIT
        )
        return (
            F.when(
                lower.isin(NUMBER_WORDS + UNIT_WORDS + PRONOUNS),
                listed.otherwise(PRONOUN),
            )
            .when((token < ":") | is_long_number(lower), NUMBER)
            .when((token != lower) & token.rlike(r"^\p{Lu}\p{Ll}"), NAME)
            .otherwise(lower)
        )

    return F.zip_with(text_tokens, F.transform(text_tokens, F.lower), canonical)


def _explode_windows(templates: DataFrame, width: int) -> DataFrame:
    """One row per window of each ``template``, with its ``start`` and its hash as ``key``."""
    last_start = F.size("template") - width
    starts = F.explode(F.when(last_start >= 0, F.sequence(F.lit(0), last_start)))
    key = F.xxhash64(
        *(F.get("template", F.col("start") + shift) for shift in range(width))
    )
    return templates.withColumn("start", starts).withColumn("key", key)


def _item_case_variants(benchmark: DataFrame) -> DataFrame:
    """Each distinct item as written and in lower case, which also finds copies in capitals."""
    written = F.explode(F.array(text_or_empty(), F.lower(text_or_empty()))).alias(
        "text"
    )
    forms = benchmark.select("item_id", written).groupBy(
        tokens("text").alias("item_tokens")
    )
    item = F.min(F.xxhash64(F.lower("text"))).alias("item")
    return forms.agg(F.min("item_id").alias("item_id"), item).withColumns(
        {"form": F.xxhash64("item_tokens"), "template": to_template("item_tokens")}
    )


def _covered_positions(starts: Column | str, width: Column | int) -> Column:
    """The positions in any of the windows that begin at ``starts``."""
    spans = F.transform(starts, lambda start: F.sequence(start, start + (width - 1)))
    return F.array_distinct(F.flatten(spans))


def _join_windows(
    windows: DataFrame, index: DataFrame, broadcast_rows: int
) -> DataFrame:
    """Join on ``key``. If the index is too large to broadcast, few windows are shuffled to it."""
    if index.count() <= broadcast_rows:
        return windows.join(F.broadcast(index), "key")
    cell = F.shiftrightunsigned("key", 64 - _FILTER_CELL_BITS).alias("cell")
    bits = F.expr(
        " | ".join(f"shiftleft(1L, int(shiftright(key, {n}) & 63))" for n in (0, 6, 12))
    )
    bloom_filter = index.groupBy(cell).agg(F.bit_or(bits).alias("set_bits"))
    probed = windows.select("*", cell).join(F.broadcast(bloom_filter), "cell")
    return probed.filter(F.col("set_bits").bitwiseAND(bits) == bits).join(index, "key")


def _find_template_alignments(
    texts: DataFrame, forms: DataFrame, matching: MatchConfig, broadcast_rows: int
) -> DataFrame:
    """Each document, item form and ``shifts`` at which enough of the telling windows match.

    A shift is tried alone as well, so that a stray neighbour cannot spoil its consistency.
    """
    own_tokens = F.slice("template", F.col("start") + 1, matching.window)
    n_words = F.size(F.filter(own_tokens, lambda token: ~token.isin(*SLOTS)))
    telling = _explode_windows(forms, matching.window).filter(
        n_words >= matching.min_words
    )
    entries = F.collect_list(F.struct("key", F.col("start").alias("item_start"))).alias(
        "entries"
    )
    by_form = telling.groupBy("form", F.size("template").alias("length")).agg(entries)
    coverable = F.size(_covered_positions("entries.item_start", matching.window))
    needed = F.least(coverable, F.lit(matching.min_tokens))
    by_form = by_form.withColumn("needed", needed)
    index = materialize_and_clean_shuffles(
        by_form.select("form", "length", "needed", F.inline("entries"))
    )

    split = texts.select("doc_id", tokens("text").alias("tokens"))
    templates = split.select("doc_id", to_template("tokens").alias("template"))
    windows = _explode_windows(templates, matching.window).drop("template")
    shift = (F.col("start") - F.col("item_start")).alias("shift")
    by_shift = (
        _join_windows(windows, index, broadcast_rows)
        .groupBy("doc_id", "form", "length", "needed", shift)
        .agg(
            _covered_positions(F.collect_set("item_start"), matching.window).alias(
                "covered"
            )
        )
    )
    own = F.struct(F.size("covered").alias("size"), "shift", "covered")
    in_order = Window.partitionBy("doc_id", "form").orderBy("shift")
    nearby = F.collect_list(own).over(
        in_order.rangeBetween(-matching.window, matching.window)
    )
    choices = F.array_distinct(F.array(F.array(own), F.sort_array("nearby", asc=False)))
    return (
        by_shift.withColumn("nearby", nearby)
        .withColumn("parts", F.explode(choices))
        .filter(F.size(F.array_distinct(F.flatten("parts.covered"))) >= F.col("needed"))
        .select("doc_id", "form", "length", F.col("parts.shift").alias("shifts"))
        .distinct()
    )


def _align_positions(fits: Callable[[Column, Column], Column], width: int) -> Column:
    """Each ``position`` of the item in a window that ``fits``, and where the stretch has it.

    Of the ``offsets`` at which a position fits, the first counts.
    """
    starts = F.sequence(F.lit(0), F.col("length") - width)

    def extend(pairs: Column, offset: Column) -> Column:
        def paired(position: Column) -> Column:
            return F.struct(position.alias("position"), (position + offset).alias("at"))

        covered = _covered_positions(
            F.filter(starts, lambda start: fits(start, start + offset)), width
        )
        return F.concat(
            pairs, F.transform(F.array_except(covered, pairs["position"]), paired)
        )

    return F.aggregate(
        "offsets", F.array().cast("array<struct<position: int, at: int>>"), extend
    )


def _token_pair(pair: Column) -> Column:
    """What the item and the document have at two places that line up."""
    return F.struct(
        F.get("template", pair["position"]).alias("kind"),
        F.lower(F.get("item_tokens", pair["position"])).alias("old"),
        F.lower(F.get("tokens", pair["at"])).alias("new"),
    )


def _slot_consistency(slots: str) -> Column:
    """The share of the slots whose value is replaced alike everywhere; names stay apart too."""

    def contradict(one: Column, other: Column) -> Column:
        same_old = one["old"] == other["old"]
        same_new = one["new"] == other["new"]
        merged_names = (one["kind"] == NAME) & same_new & ~same_old
        return (one["kind"] == other["kind"]) & ((same_old & ~same_new) | merged_names)

    broken = F.filter(
        slots, lambda one: F.exists(slots, lambda other: contradict(one, other))
    )
    return 1 - F.coalesce(F.try_divide(F.size(broken), F.size(slots)), F.lit(0.0))


def _compare_slots(aligned: DataFrame, width: int) -> DataFrame:
    """For each alignment, how much of it matches or is unchanged, and how slots were replaced."""

    def fits(start: Column, at: Column) -> Column:
        return F.slice("template", start + 1, width) == F.slice("found", at + 1, width)

    def is_verbatim(start: Column, at: Column) -> Column:
        old = F.slice("item_tokens", start + 1, width)
        new = F.slice("tokens", at + 1, width)
        return fits(start, at) & (
            F.transform(old, F.lower) == F.transform(new, F.lower)
        )

    def n_tokens(pairs: Column) -> Column:
        # An item that repeats itself may fit one token of the document at several shifts.
        return F.size(F.array_distinct(pairs["at"])).cast("bigint")

    pairs = F.transform("covered", _token_pair)
    slots = F.filter(pairs, lambda pair: pair["kind"].isin(NUMBER, NAME, UNIT))
    n_changed = F.size(F.filter("slots", lambda slot: slot["old"] != slot["new"]))
    matched = aligned.withColumn("covered", _align_positions(fits, width))
    return matched.withColumn("slots", slots).select(
        *("doc_id", "item_id", "item", "form", "length"),
        (F.array_min("shifts") + F.array_min("covered.at"))
        .cast("bigint")
        .alias("first_token"),
        (F.array_min("shifts") + F.array_max("covered.at")).alias("last_token"),
        n_tokens(F.col("covered")).alias("n_matched"),
        n_tokens(_align_positions(is_verbatim, width)).alias("n_verbatim"),
        n_changed.cast("bigint").alias("n_changed"),
        _slot_consistency("slots").alias("consistency"),
    )


def _tokenize_candidates(
    texts: DataFrame, matches: DataFrame, broadcast_rows: int
) -> DataFrame:
    """``all`` the tokens of each document that the stored table ``matches`` names."""
    suspects = broadcast_if_small(matches.select("doc_id"), broadcast_rows)
    suspect_texts = texts.join(suspects, "doc_id", "left_semi")
    return suspect_texts.withColumn("all", tokens("text")).drop("text")


def _find_template_leaks(
    texts: DataFrame, benchmark: DataFrame, matching: MatchConfig, broadcast_rows: int
) -> DataFrame:
    """The places that fit an item's template, with its own values or consistent new ones."""
    forms = materialize_and_clean_shuffles(_item_case_variants(benchmark))
    alignments = materialize_and_clean_shuffles(
        _find_template_alignments(texts, forms, matching, broadcast_rows)
    )
    aligned = alignments.join(
        _tokenize_candidates(texts, alignments, broadcast_rows), "doc_id"
    )
    # Only the stretch that lines up with the item travels on, not the whole document.
    first = F.array_min("shifts")
    stretch = F.sequence(first, F.array_max("shifts") + F.col("length") - 1)
    aligned = aligned.withColumn(
        "offsets", F.transform("shifts", lambda shift: shift - first)
    )
    aligned = aligned.withColumn(
        "tokens", F.transform(stretch, lambda at: F.get("all", at))
    )
    aligned = aligned.drop("all").withColumn("found", to_template("tokens"))
    compared = _compare_slots(aligned.join(forms, "form"), matching.window)

    # The lower-case form sees no names, so a rewrite is judged by the form that matches best.
    best = F.max(F.struct("n_matched", "form")).over(
        Window.partitionBy("doc_id", "item")
    )
    rewritten = (F.col("form") == best["form"]) & (
        F.col("consistency") >= matching.min_consistency
    )
    counted = F.when(rewritten, F.col("n_matched")).otherwise(F.col("n_verbatim"))
    needed = F.least("length", F.lit(matching.min_tokens))
    return compared.withColumn("leak", counted >= needed).filter("leak")


def _find_literal_alignments(
    texts: DataFrame, benchmark: DataFrame, min_tokens: int, broadcast_rows: int
) -> DataFrame:
    """The words ``covered`` by each copy of ``min_tokens`` words of an item, or a shorter item."""
    hashes = F.transform(
        _tokenize_words(text_or_empty()), lambda word: F.xxhash64(word)
    ).alias("words")
    start, n_words = F.col("start"), F.size("words")

    def key(width: int) -> Column:
        run = F.xxhash64(*(F.get("words", start + shift) for shift in range(width)))
        inside = start + width <= n_words
        return F.when(
            inside & (n_words == 1) if width == 1 < min_tokens else inside, run
        )

    def at_each_word(rows: DataFrame) -> DataFrame:
        return rows.withColumn("start", F.explode(F.sequence(F.lit(0), n_words)))

    items = (
        benchmark.groupBy(hashes)
        .agg(F.min("item_id").alias("item_id"))
        .filter(n_words > 0)
    )
    items = items.withColumn("form", F.xxhash64("words"))
    items = materialize_and_clean_shuffles(
        items.withColumn("width", F.least(n_words, F.lit(min_tokens)))
    )
    widths = [width for (width,) in items.select("width").distinct().collect()] or [
        min_tokens
    ]
    own_key = F.coalesce(
        *(F.when(F.col("width") == width, key(width)) for width in widths)
    )
    index = at_each_word(items).select(
        own_key.alias("key"), "form", "item_id", "width", start.alias("item_start")
    )
    index = materialize_and_clean_shuffles(index.filter(F.col("key").isNotNull()))

    keys = F.explode(F.array(*map(key, widths))).alias("key")
    runs = at_each_word(texts.select("doc_id", "digest", hashes))
    return (
        _join_windows(
            runs.select("doc_id", "digest", "start", keys), index, broadcast_rows
        )
        .groupBy(
            "doc_id", "digest", "form", "item_id", "width", start - F.col("item_start")
        )
        .agg(F.collect_set("start").alias("starts"))
        .select(
            "doc_id",
            "digest",
            "item_id",
            _covered_positions("starts", F.col("width")).alias("covered"),
        )
    )


def _find_literal_leaks(
    texts: DataFrame, benchmark: DataFrame, matching: MatchConfig, broadcast_rows: int
) -> DataFrame:
    """The places that hold an item's very words, measured in the document's tokens."""
    # The digest keeps different texts under one id apart.
    texts = texts.withColumn("digest", F.xxhash64("text"))
    copies = materialize_and_clean_shuffles(
        _find_literal_alignments(texts, benchmark, matching.min_tokens, broadcast_rows)
    )
    per_word = F.transform(
        "all", lambda token, at: F.array_repeat(at, F.size(_tokenize_words(token)))
    )
    split = _tokenize_candidates(texts, copies, broadcast_rows)
    owners = split.select(
        "doc_id", "digest", F.flatten(per_word).alias("token_of_word")
    )
    covered = F.transform("covered", lambda word: F.get("token_of_word", word))
    placed = copies.join(owners, ["doc_id", "digest"])
    return placed.withColumn("covered", F.array_distinct(covered)).select(
        *("doc_id", "item_id"),
        F.array_min("covered").cast("bigint").alias("first_token"),
        F.array_max("covered").alias("last_token"),
        F.size("covered").cast("bigint").alias("n_matched"),
        F.lit(0).cast("bigint").alias("n_changed"),
        F.lit(1.0).alias("consistency"),
    )


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    matching: MatchConfig = MatchConfig(),
    broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """One row for each place where a document holds an item of ``item_id`` and ``text``.

    Gives ``doc_id``, ``item_id``, the document's matching ``first_token``, ``n_matched`` tokens,
    ``n_changed`` slots and their ``consistency``. Items with equal tokens are reported by their
    lowest id. An item shorter than a window, or with hardly a word between its slots, is found with
    its own values only: with others it cannot be told from chance. Rows without a ``doc_id`` are
    not searched.

    The benchmark's windows are broadcast if they are at most ``broadcast_rows``. Otherwise a Bloom
    filter of fixed size is, and only the documents' windows that pass it are shuffled.
    """
    texts = select_texts_with_id(docs)
    copies = _find_literal_leaks(texts, benchmark, matching, broadcast_rows)
    fitting = _find_template_leaks(texts, benchmark, matching, broadcast_rows).select(
        copies.columns
    )

    # A match that lies within another of the same item is the same place.
    outermost_first = Window.partitionBy("doc_id", "item_id").orderBy(
        "first_token",
        F.desc("last_token"),
        F.desc("n_matched"),
        "n_changed",
        F.desc("consistency"),
    )
    reached = F.max("last_token").over(
        outermost_first.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        copies.union(fitting)
        .withColumn("reached", F.coalesce(reached, F.lit(-1)))
        .filter(F.col("last_token") > F.col("reached"))
        .drop("last_token", "reached")
    )


def contamination_report(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Each row's ``doc_id``, whether it is ``contaminated``, and with how many items.

    ``item_id``, ``n_matched`` and ``n_changed`` describe its longest match in :func:`find_leaks`;
    a tie goes to the fewest changes and then the lowest item. Rows with one id share their result,
    and a row without an id counts as clean.
    """
    best = F.min(
        F.struct(-F.col("n_matched"), "n_changed", "item_id", "n_matched")
    ).alias("best")
    leaks = find_leaks(docs, benchmark, matching).groupBy("doc_id")
    found = leaks.agg(F.count_distinct(F.struct("item_id")).alias("n_items"), best)
    ids = docs.select(F.col("doc_id").cast("bigint"))
    return ids.join(found, "doc_id", "left").select(
        "doc_id",
        F.col("n_items").isNotNull().alias("contaminated"),
        F.coalesce("n_items", F.lit(0)).alias("n_items"),
        "best.item_id",
        *(
            F.coalesce(f"best.{name}", F.lit(0)).alias(name)
            for name in ("n_matched", "n_changed")
        ),
    )


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """The rows of ``docs``, with all their columns, in which :func:`find_leaks` finds nothing."""
    return exclude_doc_ids(
        docs, find_leaks(docs, benchmark, matching).select("doc_id").distinct()
    )
