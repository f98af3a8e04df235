"""Rule-based quality filter: repetition limits and distance to what a language's texts look like.

Beside fixed rules on length and repetition, every document's histogram of
character classes and its histogram of common words are compared with those of
all texts of its language by Jensen-Shannon distance. Text made of symbols,
separators, capitals or word salad stands far from them. All of it runs as SQL
functions on the row, without moving any text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.plans.graph import ensure_checkpoint_dir

# Frequent function words by language code.
COMMON_WORDS = {
    "de": ["der", "die", "und", "in", "den", "von", "zu", "das", "mit", "sich", "ist", "ein"],
    "en": ["the", "of", "and", "to", "in", "a", "is", "that", "for", "it", "as", "with"],
    "es": ["de", "la", "que", "el", "en", "y", "a", "los", "se", "del", "un", "con"],
    "fr": ["de", "la", "le", "et", "les", "des", "en", "un", "du", "une", "que", "est"],
}
REPEAT_WORDS = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
BROADCAST_LANGUAGES = 10_000  # of some 200 bytes each
MIN_COMPARED_WORDS = 50  # shorter texts are too noisy for histograms
MAX_CLASS_DISTANCE = 0.28
MAX_WORD_DISTANCE = 0.29

_SPACE = r"[ \t\n\x0B\f\r]+"


def _words_repeated(windows: str) -> Column:
    """Words covered by windows of REPEAT_WORDS words that occur more than once."""
    ordered = f"array_sort(transform({windows}, (h, i) -> struct(h, i)))"
    return F.expr(f"""
        case when size(array_distinct({windows})) = size({windows}) then 0L else
        aggregate(
          transform(array({ordered}), o ->
            array_sort(transform(filter(o, (x, i) -> x.h <=> get(o, i - 1).h or x.h <=> get(o, i + 1).h), x -> x.i)))[0],
          struct(0L as covered, -{REPEAT_WORDS} as last),
          (a, p) -> struct(a.covered + least({REPEAT_WORDS}, p - a.last) as covered, p as last),
          a -> a.covered)
        end""")


def text_measures(docs: DataFrame) -> DataFrame:
    """Adds word counts, repetition counts and the two histograms of every whole text.

    ``n_words``; ``word_chars``, the code points in words; ``n_symbols``, the
    characters of ``#*$%&|<>``; ``n_dup_lines``, lines with a word that equal an
    earlier line; ``n_repeat_words``, words in 8-word windows found twice or
    more; ``char_classes`` and ``common_words``, arrays of counts. A null text
    counts as empty.
    """
    # transform(array(x), v -> ...)[0] evaluates x once for all uses of v in an inner function.
    lang = F.coalesce(F.col("lang"), F.lit(""))
    common = F.create_map(*(x for k, v in COMMON_WORDS.items() for x in (F.lit(k), F.array(*map(F.lit, v)))))
    every = sorted({w for words in COMMON_WORDS.values() for w in words})
    text = F.coalesce(F.col("text"), F.lit(""))

    def count(column: Column, characters: str) -> Column:
        return F.length(column) - F.length(F.regexp_replace(column, characters, ""))

    return (
        docs.withColumn("__words", F.array_remove(F.split(text, _SPACE), ""))
        .withColumn("__hashes", F.transform("__words", lambda w: F.xxhash64(w)))
        .withColumn(
            "__windows",
            F.expr(f"""transform(array(__hashes), w -> if(size(w) < {REPEAT_WORDS}, array(),
                transform(sequence(1, size(w) - {REPEAT_WORDS - 1}), i -> xxhash64(slice(w, i, {REPEAT_WORDS})))))[0]"""),
        )
        .withColumn("__lines", F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^ \t\n\x0B\f\r]")))
        .withColumn("__rest", F.regexp_replace(text, r"\p{L}+", ""))
        .withColumn("__marks", F.regexp_replace("__rest", _SPACE, ""))
        .withColumn("__frequent", F.filter("__words", lambda w: w.isin(every)))
        .withColumn("n_words", F.size("__words").cast("long"))
        .withColumn("word_chars", (F.length(text) - F.length("__rest") + F.length("__marks")).cast("long"))
        .withColumn("n_symbols", count(F.col("__marks"), r"[#*$%&|<>]+").cast("long"))
        .withColumn("n_dup_lines", (F.size("__lines") - F.size(F.array_distinct("__lines"))).cast("long"))
        .withColumn("n_repeat_words", _words_repeated("__windows").cast("long"))
        .withColumn("__capitals", count(text, r"\p{Lu}+"))
        .withColumn("__digits", count(F.col("__marks"), r"[0-9]+"))
        .withColumn("__stops", count(F.col("__marks"), r"[.,;:'\"?()-]+"))
        .withColumn(
            "char_classes",
            F.array(
                F.length(text) - F.length("__rest") - F.col("__capitals"), F.col("__capitals"),
                F.length("__rest") - F.length("__marks"), F.col("__digits"), F.col("__stops"),
                F.length("__marks") - F.col("__digits") - F.col("__stops"),
            ).cast("array<double>"),
        )
        .withColumn(
            "common_words",
            F.transform(
                F.array("__frequent"),
                lambda found: F.transform(
                    F.coalesce(common[lang], F.array().cast("array<string>")),
                    lambda c: F.size(F.filter(found, lambda w: w == c)),
                ),
            )[0].cast("array<double>"),
        )
        .withColumn(
            "common_words",
            F.array_append("common_words", F.col("n_words") - F.aggregate("common_words", F.lit(0.0), lambda a, x: a + x)),
        )
        .drop("__words", "__hashes", "__windows", "__lines", "__rest", "__marks", "__frequent", "__capitals", "__digits", "__stops")
    )


def jensen_shannon(p: str, q: str) -> Column:
    """Jensen-Shannon distance (0 to 1) of two arrays of counts; null if either has no counts."""
    p, q = (f"transform({c}, x -> x / nullif(aggregate({c}, 0D, (a, y) -> a + y), 0D))" for c in (p, q))
    term = "if(a > 0, a * log2(2 * a / (a + b)), 0D) + if(b > 0, b * log2(2 * b / (a + b)), 0D)"
    return F.expr(f"sqrt(greatest(0D, aggregate(zip_with({p}, {q}, (a, b) -> {term}), 0D, (s, x) -> s + x) / 2))")


def judge_quality(measured: DataFrame) -> DataFrame:
    """Adds ``base_failed``, both distances and the verdict ``kept`` to what ``text_measures`` gives.

    ``base_failed`` marks texts of under 20 words or with over 30 % of their
    words in repeated passages. Of the others, those with at least 50 words are
    rejected where a histogram is too far from its language's. The reference of
    a language sums the histograms of all its texts that pass the base rules, so
    it needs no outside data; a null ``lang`` is a language of its own, and one
    without a word list is judged by characters only. All rows and columns stay;
    drop the text first where only the verdict is needed.
    """
    ensure_checkpoint_dir(measured.sparkSession)
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    measured = measured.withColumn("base_failed", failed).withColumn("__lang", F.coalesce("lang", F.lit(""))).checkpoint()
    bins = {"char_classes": 6, "common_words": 13}
    sums = [F.sum(F.get(name, F.lit(i))).alias(f"{name}{i}") for name, n in bins.items() for i in range(n)]
    references = measured.where("not base_failed").groupBy("__lang").agg(*sums).select(
        "__lang", *(F.array_compact(F.array(*(f"{name}{i}" for i in range(n)))).alias(f"__{name}") for name, n in bins.items())
    ).checkpoint()
    if references.count() <= BROADCAST_LANGUAGES:  # then no text has to move
        references = F.broadcast(references)
    judged = (
        measured.join(references, "__lang", "left")
        .withColumn("class_distance", jensen_shannon("char_classes", "__char_classes"))
        .withColumn("word_distance", jensen_shannon("common_words", "__common_words"))
    )
    far = (F.col("class_distance") > MAX_CLASS_DISTANCE) | (F.col("word_distance") > MAX_WORD_DISTANCE)
    return judged.withColumn(
        "kept", ~F.col("base_failed") & ~((F.col("n_words") >= MIN_COMPARED_WORDS) & F.coalesce(far, F.lit(False)))
    ).drop("__lang", "__char_classes", "__common_words")
