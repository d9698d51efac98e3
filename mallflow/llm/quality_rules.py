"""Rules on the shape of a text whose limits follow from the corpus instead of being fixed.

What is usual differs between languages and sources. So each figure's distribution is kept in quantile sketches,
one per language and source, which merge into those of the language and of the corpus. A text fails where
it lies far outside of what its peers do. Everything here is DataFrame functions, so it runs inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mallflow.session import work_dir
from mallflow.sources.tables import write_parquet

SPACE = r"[ \t-\r]+"
SYMBOLS = r"[#*$%&|<>]"
WINDOW = 5

# Figure, which side is suspicious, and which share of a text's peers counts as usual on that side.
RULES = {
    "symbol_share": ("n_symbols / greatest(word_chars, 1)", "high", 0.85),
    "word_length": ("word_chars / greatest(n_words, 1)", "both", 0.9),
    "repeated_line_share": ("n_dup_lines / greatest(n_lines, 1)", "high", 0.99),
}


def text_counts(docs: DataFrame) -> DataFrame:
    """``docs(text, ...)`` with counts of words, characters, symbols and repeats; the text is left out.

    ``n_words`` and ``word_chars``: words (runs without ASCII white space) and their characters. ``n_symbols``:
    characters of ``#*$%&|<>``. ``n_dup_lines``: lines with a word that equal an earlier line. ``n_repeat_words``: words in
    windows of five that occur twice or more in the text. A null text counts as empty.
    """
    out = docs.withColumn("_text", F.coalesce("text", F.lit("")))
    out = out.withColumn("_words", F.array_remove(F.split("_text", SPACE), ""))
    out = out.withColumn("_lines", F.filter(F.split("_text", "\n"), lambda line: line.rlike(r"[^ \t-\r]")))
    out = out.select(
        *[c for c in docs.columns if c != "text"],
        F.size("_words").cast("long").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        (F.size(F.split("_text", SYMBOLS)) - 1).cast("long").alias("n_symbols"),
        F.size("_lines").cast("long").alias("n_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.transform("_words", lambda word: F.xxhash64(word)).alias("_codes"),
    )
    # Windows of five words, by hashing hashes of neighbours.
    rest = lambda column, k: F.slice(column, k + 1, F.size(column))
    both = lambda x, y: F.when(y.isNotNull(), F.xxhash64(x, y))
    out = out.withColumn("_twos", F.zip_with("_codes", rest("_codes", 1), both))
    out = out.withColumn("_fours", F.zip_with("_twos", rest("_twos", 2), both))
    out = out.withColumn("_windows", F.when(F.size("_codes") >= WINDOW, F.slice(F.zip_with("_fours", rest("_codes", WINDOW - 1), both), 1, F.greatest(F.size("_codes") - WINDOW + 1, F.lit(0)))))
    repeats = F.size(F.array_distinct("_windows")) < F.size("_windows")
    # Equal windows are neighbours once sorted; the places of those that have an equal neighbour are then put in order.
    out = out.withColumn("_sorted", F.when(repeats, F.sort_array(F.transform("_windows", lambda code, i: F.struct(code.alias("code"), i.alias("i"))))))
    same = lambda x, y: F.struct(F.coalesce(x.code == y.code, F.lit(False)).alias("same"), F.coalesce(y.i, F.lit(-1)).alias("next"), x.i.alias("i"))
    out = out.withColumn("_next", F.filter(F.zip_with("_sorted", rest("_sorted", 1), same), lambda x: x.same))
    places = F.array_union(F.transform("_next", lambda x: x.i), F.transform("_next", lambda x: x.next))
    out = out.withColumn("_places", F.sort_array(places))
    covered = F.zip_with("_places", rest("_places", 1), lambda a, b: F.least(F.coalesce(b - a, F.lit(WINDOW)), F.lit(WINDOW)))
    total = F.aggregate(covered, F.lit(0), lambda total, n: total + n)
    out = out.withColumn("n_repeat_words", F.coalesce(total, F.lit(0)).cast("long"))
    return out.select(*[c for c in out.columns if not c.startswith("_")])


def apply_quality_rules(docs: DataFrame, fewest_peers: int = 200, reach: float = 3.0) -> DataFrame:
    """Say of each text of ``docs(doc_id, text, lang, source)`` whether it keeps to the rules.

    Returns the counts of ``text_counts`` with ``base_failed`` (under 10 words, or over a fifth of the words in
    repeated windows) and ``kept``. A text that passes the base rules is kept unless one of ``RULES`` speaks
    against it: its figure lies further beyond the usual share of its peers than ``reach`` times the distance from
    their median to the end of that share. Peers are texts that pass the base rules and share language and source, or
    only the language, or nothing, whichever is the first group of at least ``fewest_peers`` texts. Null languages and sources are
    groups like others. Other columns of ``docs`` are left out.
    """
    folder = work_dir(docs.sparkSession, "quality-rules")
    counts = text_counts(docs.select("doc_id", "text", "lang", "source"))
    failed = F.expr("n_words < 10 OR 100 * n_repeat_words > 20 * n_words")
    counts = counts.withColumns({name: F.expr(rule[0]) for name, rule in RULES.items()}).withColumn("base_failed", failed)
    counts = write_parquet(counts, f"{folder}/counts")

    sketches = counts.where("NOT base_failed").groupBy("lang", "source").agg(F.count("*").alias("n"), *[F.kll_sketch_agg_double(F.col(name).cast("double")).alias(name) for name in RULES])
    sketches = write_parquet(sketches, f"{folder}/sketches")
    merged = [F.sum("n").alias("n"), *[F.kll_merge_agg_double(name).alias(name) for name in RULES]]

    def limits(groups: DataFrame, level: str) -> DataFrame:
        """The lowest and highest figure that each group lets pass."""
        quantile = lambda name, q: F.kll_sketch_get_quantile_double(name, F.lit(q))
        limit = lambda name, q: quantile(name, q) + (quantile(name, q) - quantile(name, 0.5)) * reach
        found = [F.struct(limit(name, round(1 - usual, 6)).alias("low"), limit(name, usual).alias("high")).alias(name) for name, (_, _, usual) in RULES.items()]
        keys = [c for c in ("lang", "source") if c in groups.columns]
        return groups.where(F.col("n") >= (fewest_peers if keys else 1)).select(*[F.col(c).alias(f"{level}_{c}") for c in keys], F.struct(*found).alias(level))

    own, by_lang, whole = limits(sketches, "own"), limits(sketches.groupBy("lang").agg(*merged), "by_lang"), limits(sketches.agg(*merged), "whole")
    groups = sketches.select("lang", "source")
    groups = groups.join(own, F.col("lang").eqNullSafe(F.col("own_lang")) & F.col("source").eqNullSafe(F.col("own_source")), "left")
    groups = groups.join(by_lang, F.col("lang").eqNullSafe(F.col("by_lang_lang")), "left")
    whole = whole.first()  # one row of six numbers
    fallback = F.struct(*[F.struct(F.lit(whole["whole"][name]["low"]).alias("low"), F.lit(whole["whole"][name]["high"]).alias("high")).alias(name) for name in RULES]) if whole else F.lit(None)
    groups = groups.select(F.col("lang").alias("_lang"), F.col("source").alias("_source"), F.coalesce("own", "by_lang", fallback).alias("limits"))
    # Written out, its size is known: Spark sends it to all tasks while it is small, so that a hot group is not one task.
    groups = write_parquet(groups, f"{folder}/limits")

    outside = F.lit(False)
    for name, (_, side, _) in RULES.items():
        outside = outside | (F.col(name) > F.col(f"limits.{name}.high")) | ((F.col(name) < F.col(f"limits.{name}.low")) if side == "both" else F.lit(False))
    out = counts.join(groups, F.col("lang").eqNullSafe(F.col("_lang")) & F.col("source").eqNullSafe(F.col("_source")), "left")
    kept = ~F.col("base_failed") & ~F.coalesce(outside, F.lit(False))
    return out.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", kept.alias("kept"), *RULES)


def rule_verdicts(spark, folder: str) -> DataFrame:
    """Which texts of the table ``documents`` keep to the quality rules, with the counts behind the verdict."""
    return apply_quality_rules(spark.read.parquet(f"{folder}/documents.parquet"))
