"""Line-first cleaning: drop the lines that fail a rule, then reject documents that lose too much of their text.

Only DataFrame expressions are used, and each text is judged within its own row, so no rows are shuffled.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Phrases of page furniture in English, French, German and Spanish. Case doesn't matter.
BOILERPLATE = [
    "all rights reserved", "accept cookies", "cookie policy", "enable javascript", "log in", "privacy policy", "read more", "share this", "sign up",
    "skip to content", "subscribe to our newsletter", "terms of service", "terms of use",
    "accepter les cookies", "conditions d'utilisation", "en savoir plus", "mentions légales", "politique de confidentialité", "tous droits réservés",
    "alle rechte vorbehalten", "cookies akzeptieren", "datenschutzerklärung", "jetzt anmelden", "mehr erfahren", "nutzungsbedingungen",
    "aceptar cookies", "aviso legal", "iniciar sesión", "leer más", "política de privacidad", "todos los derechos reservados",
]
_SPACE = " \t\n\x0b\f\r"
_WORD = r"[^\x20\x09-\x0D]"
_END = r"""[.!?:;…。！？]["'”’»)\]]*(?:[\x20\x09-\x0D]|$)"""
#: Letters, digits and spaces; what is left of a line are its marks.
_NO_MARKS = r"[a-zA-Z0-9\x20\x09-\x0D\u00C0-\u1FFF\u2C00-\uFFFF]+"
_SEPARATORS = "|›>•·"
_PLACE_BITS = 28  # more words than a text of 2 GB can have


def clean_lines(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", most_lost: float = 0.5, heading: int = 80,
                most_marks: float = 0.15, boilerplate: list[str] | None = None) -> DataFrame:
    """Clean each text line by line and tell whether enough of it is left.

    A line is dropped for the first of these rules that it fails:

    - `navigation`: it has three separators or more (`|`, `›`, `>`, `•`, `·`), one for each 40 characters at least
    - `boilerplate`: it has a phrase of `boilerplate` (by default BOILERPLATE) and no more than 200 characters
    - `punctuation`: more than four and more than `most_marks` of its characters are punctuation or symbols, or it has more than `heading`
      characters and nowhere a mark that ends a clause

    A document is kept unless its text has fewer than 50 words, more than half of its words lie in repeated three-word
    sequences, or more than `most_lost` of its characters are in dropped lines.

    Returns one row for each input row: id, text (the lines that are left), n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, lost_chars (a map from rule to characters of the lines it dropped), base_failed and kept. Words are
    runs of visible characters. Null texts count as empty, and empty ones fail for want of words. Repeated rows and ids
    are judged each on its own; lines without words always stay. Other columns of `docs` are ignored."""
    text = F.coalesce(F.col(text_column), F.lit(""))
    phrases = "|".join(f"\\Q{p}\\E" for p in (BOILERPLATE if boilerplate is None else boilerplate)) or "(?!)"

    def failed(line: Column, marks: Column) -> Column:
        separators = F.length(marks) - F.length(F.translate(marks, _SEPARATORS, ""))
        return (F.when(~line.rlike(_WORD), F.lit(None).cast("string"))
                .when(_with(separators, lambda n: (n >= 3) & (40 * n >= F.length(line))), "navigation")
                .when((F.length(line) <= 200) & line.rlike(f"(?i)(?<![\\p{{L}}\\p{{N}}])(?:{phrases})(?![\\p{{L}}\\p{{N}}])"), "boilerplate")
                .when(F.length(marks) > F.greatest(F.lit(4), most_marks * F.length(line)), "punctuation")
                .when((F.length(line) > heading) & ~line.rlike(_END), "punctuation"))

    def judged(line: Column) -> Column:
        return F.struct(line.alias("line"), _with(F.regexp_replace(line, _NO_MARKS, ""), lambda marks: failed(line, marks)).alias("rule"))

    lost = lambda rule: F.aggregate(F.filter("lines", lambda x: x["rule"] == rule), F.lit(0).cast("long"), lambda n, x: n + F.length(x["line"]))
    rules = ("navigation", "boilerplate", "punctuation")
    texts = docs.select(F.col(id_column).alias("id"), text.alias("text"))
    found = texts.select("id", F.length("text").alias("chars"), _with(F.col("text"), lambda t: F.struct(
        F.transform(F.split(t, "\n"), judged).alias("lines"), _statistics(t).alias("own"))).alias("found")).select("id", "chars", "found.*")
    found = found.select(
        "id", F.array_join(F.transform(F.filter("lines", lambda x: x["rule"].isNull()), lambda x: x["line"]), "\n").alias("text"), "own.*",
        F.create_map(*(x for rule in rules for x in (F.lit(rule), lost(rule)))).alias("lost_chars"), "chars")
    failed_base = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    all_lost = sum((F.col("lost_chars")[rule] for rule in rules), F.lit(0))
    return found.withColumn("base_failed", failed_base).withColumn("kept", ~failed_base & (all_lost <= most_lost * F.col("chars"))).drop("chars")


def _with(value: Column, then: Callable[[Column], Column]) -> Column:
    """`then` of a value that is worked out once, however often `then` uses it."""
    return F.transform(F.array(value), then)[0]


def _statistics(text: Column) -> Column:
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(_WORD))
    return _with(_words(text), lambda words: F.struct(
        F.size(words).cast("long").alias("n_words"),
        F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
        F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        _with(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        _repeated_words(words).cast("long").alias("n_repeat_words")))


def _words(text: Column) -> Column:
    return _with(F.btrim(text, F.lit(_SPACE)), lambda t: F.when(t == "", F.array().cast("array<string>")).otherwise(F.split(t, r"[\x20\x09-\x0D]+")))


def _repeated_words(words: Column) -> Column:
    """How many words lie in three-word sequences that occur more than once.

    Numbers with the leading bits of a sequence's hash before its place are sorted, so sequences that may be equal become
    neighbours. Only those are then sorted by their whole hash; places with an equal neighbour count, once where they overlap."""
    place = F.lit((1 << _PLACE_BITS) - 1)
    hashed = lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2))
    near = lambda known, x, i: F.shiftright(F.get(known, i), _PLACE_BITS) == F.shiftright(x, _PLACE_BITS)
    same = lambda known, x, i: F.get(known, i)["hash"] == x["hash"]
    beside = lambda alike: lambda known: F.filter(known, lambda x, i: F.coalesce(alike(known, x, i + 1), F.lit(False)) | F.coalesce(alike(known, x, i - 1), F.lit(False)))
    exact = lambda known: F.transform(_with(F.sort_array(F.transform(beside(near)(known), lambda x: F.struct(
        hashed(x.bitwiseAND(place).cast("int")).alias("hash"), x.bitwiseAND(place).cast("int").alias("at")))), beside(same)), lambda x: x["at"])
    covered = lambda at: F.aggregate(F.transform(at, lambda x, i: F.least(F.coalesce(F.get(at, i + 1) - x, F.lit(3)), F.lit(3))), F.lit(0), lambda n, x: n + x)
    packed = F.transform(words, lambda w, i: F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)).bitwiseAND(~((1 << _PLACE_BITS) - 1)).bitwiseOR(i.cast("long")))
    return _with(F.sort_array(F.slice(packed, F.lit(1), F.greatest(F.size(words) - 2, F.lit(0)))), lambda known: F.when(
        F.exists(F.sequence(F.lit(0), F.size(known)), lambda i: near(known, F.get(known, i + 1), i)), _with(F.sort_array(exact(known)), covered)).otherwise(0))
