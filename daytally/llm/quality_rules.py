"""Line-first quality rules.

Every line is judged alone, except that menus with one entry per line show only
as runs of lines. Lines that fail a punctuation, navigation or boilerplate rule
are taken out, and a document that loses too much of its text that way is
rejected. Documents of very few words and documents that mostly repeat
themselves are rejected whatever their lines look like.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daytally.llm.text import SPACE, bound, whole, window_hashes, word_count, words

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
REPEAT_WINDOW = 8
SYMBOLS = "#*$%&|<>"

# A line fails if more than this share of its words carry marks such as *** or !!.
MAX_MARKED_WORDS = 0.3
# A line fails as navigation if it has a separator for every so many words.
WORDS_PER_SEPARATOR = 4
# A document is rejected if its good lines hold less than this share of its characters.
MIN_KEPT_TEXT = 0.5

# From the first mark of a word to its end, so each marked word counts once.
MARKED_WORD = r"(?:[#*$%&<>]{2}|[!?]{2})[^\x20\x09-\x0D]*"
SEPARATOR = r"(?:^|[\x20\x09])(?:\||»|›|>|•|·|::)(?=[\x20\x09]|$)"
# Menus may also have one entry per line. An entry is short, holds words only and lacks closing punctuation.
MENU_LINES = 5
MAX_ENTRY_CHARS = 40
ENTRY = r"^\s*[\p{L}\p{M}\p{N}&'’/+()|»›>*•·–,.-]+(?:[\x20\x09]+[\p{L}\p{M}\p{N}&'’/+()|»›>*•·–,.-]+){0,5}(?<![.,])\s*$"
# Items of a list start with a mark or a number.
ITEM = r"^\s*(?:[*•·–-]|[0-9]+[.)]?|[a-z][.)])[\x20\x09]"
# What a line ends with, if it is longer than an entry and closes a sentence.
CLOSING = r"[.!?…。！？][\"'”’»)]*$"
# Phrases of site furniture: notices about cookies and scripts, page footers, filler text.
BOILERPLATE = (
    r"(?i)\b(?:enable javascript|javascript is (?:disabled|required)|cookie (?:policy|settings|preferences)|(?:we use|(?:web)?site uses) cookies"
    r"|use of cookies|accept (?:all )?cookies|privacy policy|terms of (?:use|service)|terms and conditions"
    r"|all rights reserved|lorem ipsum|click here|read more|sign up|subscribe to our newsletter|share on (?:facebook|twitter))\b"
)
# A word four times in a row is filler too, if such runs hold more than that share of the line.
STUTTER = r"(?:^|[\x20\x09])([^\x20\x09-\x0D]+)(?:\x20\1){3}(?=[\x20\x09]|$)"
# A line fails as boilerplate if it has a phrase for every so many words; prose may mention one now and then.
WORDS_PER_PHRASE = 25


def line_passes(line: Column) -> Column:
    """True if a line reads as prose by all three kinds of rule."""
    n_words = word_count(line)
    punctuation = F.regexp_count(line, F.lit(MARKED_WORD)) <= n_words * MAX_MARKED_WORDS
    separators = F.regexp_count(line, F.lit(SEPARATOR))
    navigation = (separators < 2) | (separators * WORDS_PER_SEPARATOR < n_words)
    stuttered = F.regexp_count(line, F.lit(STUTTER)) * 4
    phrases = F.regexp_count(line, F.lit(BOILERPLATE))
    boilerplate = ((phrases == 0) | (phrases * WORDS_PER_PHRASE < n_words)) & (stuttered <= n_words * MAX_MARKED_WORDS)
    return punctuation & navigation & boilerplate


def without_menus(lines: Column) -> Column:
    """The lines without runs of menu entries.

    Marked items, and entries after a line that ends with a colon, are a list
    if the text has sentences too; in a text without any they are a menu.
    """
    end = lambda line: F.right(F.rtrim(line, F.lit(" \t\r")), F.lit(4))
    kind = lambda line: (
        F.when((F.length(line) <= MAX_ENTRY_CHARS) & line.rlike(ENTRY), F.when(line.rlike(ITEM), "i").otherwise("e"))
        .when(end(line).endswith(":"), ":")
        .when((F.length(line) > MAX_ENTRY_CHARS) & end(line).rlike(CLOSING), "s")
        .otherwise("-")
    )
    # One letter per line. \G goes on where the last match ended, so a run changes letter by letter.
    listed = lambda kinds: F.regexp_replace(kinds, r"(?:(?<=:)|(?!^)\G)e", "i")
    in_run = lambda kinds, entry: F.regexp_replace(kinds, rf"(?:(?={entry}{{{MENU_LINES}}})|(?!^)\G){entry}", "x")
    menus = lambda kinds: F.when(kinds.contains("s"), in_run(listed(kinds), "e")).otherwise(in_run(kinds, "[ei]"))
    kept = lambda marks: F.filter(lines, lambda _, i: F.get(marks, i) != "x")
    return bound(
        F.array_join(F.transform(lines, kind), ""),
        lambda kinds: F.when(kinds.rlike(f"[ei]{{{MENU_LINES}}}"), bound(F.split(menus(kinds), ""), kept)).otherwise(lines),
    )


def repeated_words(hashes: Column, size: int = REPEAT_WINDOW) -> Column:
    """Words inside any ``size``-word window that the document holds twice or more.

    ``hashes`` has one entry per window, in text order. Sorting them with their
    positions brings equal windows together; the positions found, in order
    again, each add the words that the window before them didn't cover.
    """
    ordered = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

    def found(pairs: Column) -> Column:
        same = lambda x, j: F.coalesce(F.get(pairs, j)["h"] == x["h"], F.lit(False))
        return F.filter(pairs, lambda x, i: same(x, i - 1) | same(x, i + 1))

    positions = F.array_sort(F.transform(bound(ordered, found), lambda x: x["i"]))
    start = F.struct(F.lit(-size).alias("last"), F.lit(0).cast("long").alias("n"))
    return F.aggregate(
        positions,
        start,
        lambda acc, i: F.struct(i.alias("last"), (acc["n"] + F.least(i - acc["last"], F.lit(size))).alias("n")),
        lambda acc: acc["n"],
    )


def judge(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the measures and the verdict to every document.

    Adds ``n_words``, ``word_chars`` (characters in words), ``n_symbols``,
    ``n_dup_lines`` (lines equal to an earlier one), ``n_repeat_words``,
    ``base_failed``, ``clean_text`` (the lines that pass) and ``kept``. Columns
    of those names in ``docs`` are replaced. A NULL text counts as empty: it has
    no words and is rejected. Every row is judged alone, so repeated rows get
    equal results and an empty table gives an empty result.
    """
    body = whole(F.col(text))
    lines = F.filter(F.split(body, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    measured = (
        docs.withColumn("__words", F.transform(words(body), lambda w: F.xxhash64(w)))
        .withColumn("__lines", lines)
        .withColumn("n_words", F.size("__words").cast("long"))
        .withColumn("__windows", window_hashes(F.col("__words"), REPEAT_WINDOW))
        .withColumn("word_chars", F.length(F.regexp_replace(body, SPACE, "")).cast("long"))
        .withColumn("n_symbols", (F.length(body) - F.length(F.translate(body, SYMBOLS, ""))).cast("long"))
        .withColumn("n_dup_lines", (F.size("__lines") - F.size(F.array_distinct("__lines"))).cast("long"))
        .withColumn(
            "n_repeat_words",
            F.when(F.size(F.array_distinct("__windows")) == F.size("__windows"), F.lit(0).cast("long"))
            .otherwise(repeated_words(F.col("__windows"))),
        )
        .withColumn(
            "base_failed",
            (F.col("n_words") < MIN_WORDS) | (F.col("n_repeat_words") * 100 > F.col("n_words") * MAX_REPEATED_PERCENT),
        )
        .withColumn("__good", bound(F.filter("__lines", line_passes), without_menus))
        .withColumn("clean_text", F.array_join("__good", "\n"))
    )
    enough = F.length(F.regexp_replace("clean_text", SPACE, "")) >= F.col("word_chars") * MIN_KEPT_TEXT
    return measured.withColumn("kept", ~F.col("base_failed") & enough).drop("__words", "__lines", "__windows", "__good")
