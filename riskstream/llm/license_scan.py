"""Scan documents for license statements with ordered signature rules.

One cheap pattern over the raw text lets through the few documents that name any
keyword; only these are normalised and tried with the rules whose own keyword
they contain.  All of it is built-in column expressions, and a document is
decided in its own row: nothing is shuffled.
"""

from __future__ import annotations

from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskstream.llm.license_rules import BASE_RULES, RULES, Rule

WORD = r"[0-9A-Za-z\x{80}-\x{10FFFF}]+"
NOT_WORD = r"[^0-9A-Za-z\x{80}-\x{10FFFF}]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Signs put around a match; neither can stand in normalised text.
OPEN, CLOSE = "\x01", "\x02"


def _gate(rules: list[Rule]) -> str:
    """A pattern over raw text that holds wherever the first word of a keyword stands."""
    first = {rule.keyword.split()[0] for rule in rules}
    # Words that are frequent in any text need the keyword's next word too.
    usual = {"in", "to", "mit", "isc", "license", "licensed", "cc", "the", "all", "do", "what", "under", "nor", "free", "this", "provided", "public", "open",
             "common", "permission", "server", "business", "advertising", "redistribution"}
    words = sorted((first - usual) | {rule.keyword for rule in rules if rule.keyword.split()[0] in usual})
    # Most words of a text are left at their first letter.
    letters = {letter: [x[1:].replace(" ", NOT_WORD) for x in own] for letter, own in groupby(words, key=lambda x: x[0])}
    either = "|".join(f"{letter}(?:{'|'.join(own)})" for letter, own in letters.items())
    starts = "".join(letters)
    return f"(?<![0-9A-Za-z])(?=[{starts}{starts.upper()}])(?i:{either})"


def _alone(rule: Column) -> Column:
    """The rule's pattern between blanks."""
    return F.concat(F.lit("(?<= )("), rule["pattern"], F.lit(")(?= )"))


def _found(words: Column, rule: Column) -> Column:
    """The word ranges a rule matches, as structs that sort by start, then longest, then priority."""
    marked = F.split(F.regexp_replace(words, _alone(rule), F.lit(f"{OPEN}$1{CLOSE}")), " ")
    starts = F.array_compact(F.transform(marked, lambda word, at: F.when(F.startswith(word, F.lit(OPEN)), at - 1)))
    ends = F.array_compact(F.transform(marked, lambda word, at: F.when(F.endswith(word, F.lit(CLOSE)), at - 1)))
    return F.transform(F.arrays_zip(starts.alias("start"), ends.alias("end")), lambda x: F.struct(
        x["start"].alias("start"), (-x["end"]).alias("minus_end"), rule["priority"].alias("priority"),
        rule["label"].alias("label")))


def _matches(words: Column, rules: list[Rule]) -> Column:
    table = F.array(*(F.struct(F.lit(i).alias("priority"), F.lit(x.label).alias("label"),
                               F.lit(f" {x.keyword}").alias("keyword"), F.lit(x.pattern).alias("pattern"))
                      for i, x in enumerate(rules)))
    # Places are looked up only for rules that match.
    matching = F.filter(table, lambda rule: F.contains(words, rule["keyword"]) & F.regexp_like(words, _alone(rule)))
    return F.flatten(F.transform(matching, lambda rule: _found(words, rule)))


def scan_licenses(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """License statements of every document, one row each.

    Returns ``id, n_words, n_base, first_word, last_word, base_labels, labels,
    score``.  The base statements are all reported.  Of the other rules' matches,
    one that lies inside a longer or equally long earlier-ranked match is
    suppressed; what is left gives further ``labels``.  ``score`` is the share of
    the text's words that lie in statements.  Null and empty texts have no words,
    empty labels and score 0.
    """
    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    gated = documents.select(
        F.col(id_column).alias("id"), F.regexp_count(text, F.lit(WORD)).cast("long").alias("n_words"),
        F.when(text.rlike(_gate(BASE_RULES + RULES)), text).alias("text"))
    normal = gated.select("id", "n_words", F.concat(F.lit(" "), F.trim(F.regexp_replace(
        F.translate("text", UPPER, LOWER), NOT_WORD, " ")), F.lit(" ")).alias("words"))
    matched = normal.select(
        "id", "n_words", _matches(F.col("words"), BASE_RULES).alias("base"),
        F.array_sort(_matches(F.col("words"), RULES)).alias("found"))

    nothing = F.struct(F.lit(-1).alias("reach"), F.lit(0).alias("covered"), F.array().cast("array<string>").alias("labels"))

    def keep(state: Column, match: Column) -> Column:
        # Matches come by start, the longest first: one that ends within reach lies inside an earlier one.
        end = -match["minus_end"]
        return F.when(end <= state["reach"], state).otherwise(F.struct(
            end.alias("reach"),
            (state["covered"] + end - F.greatest(match["start"] - 1, state["reach"])).alias("covered"),
            F.array_union(state["labels"], F.array(match["label"])).alias("labels")))

    decided = matched.select("id", "n_words", "base", F.aggregate("found", nothing, keep).alias("kept"),
                             F.array_sort(F.array_distinct(F.transform("base", lambda x: x["label"]))).alias("base_labels"))
    none = F.array().cast("array<string>")
    starts = F.transform("base", lambda x: x["start"])
    return decided.select(
        "id", "n_words", F.coalesce(F.size("base"), F.lit(0)).cast("long").alias("n_base"),
        F.array_min(starts).cast("long").alias("first_word"), F.array_max(starts).cast("long").alias("last_word"),
        F.concat_ws(",", F.coalesce("base_labels", none)).alias("base_labels"),
        F.concat_ws(",", F.array_sort(F.array_union(F.coalesce("base_labels", none),
                                                    F.coalesce("kept.labels", none)))).alias("labels"),
        F.least(F.coalesce(F.try_divide("kept.covered", "n_words"), F.lit(0.0)), F.lit(1.0)).alias("score"))
