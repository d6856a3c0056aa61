"""Replacing personal data by surrogates, in DataFrame expressions.

E-mail addresses, phone numbers, IP addresses, card numbers, secrets and names are
found by pattern; names by what stands before them: a form of address, a greeting,
the end of a letter or an introduction.  Each is replaced by an invented one
of the same kind and format: digits stand for digits, letters keep their case, and
names their script and the gender that a form of address shows anywhere.  Surrogates
come from a keyed hash, so the same value gets the same surrogate everywhere, and
without the key nobody can tell which value it stands for.

Names are replaced word by word, so "Mrs. Anna Bell", "Anna Bell" and "Mr. Bell" stay
as related as they were.  A text in which a name was found loses its further mentions
too, whatever stands before them, unless it also writes the word in small letters.

Two values could draw the same surrogate, or one that is another person's real
value.  The distinct values of the whole corpus are therefore checked, and those
that clash draw again until none does.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.llm.expressions import let
from sluice.workspace import stage_table

#: Forms of address, lower-case, by the gender they show.
FEMALE = ["mrs.", "mrs", "ms.", "ms", "miss", "frau", "madame", "mme", "señora", "sra.", "signora", "госпожа", "г-жа"]
MALE = ["mr.", "mr", "herr", "monsieur", "señor", "sr.", "signor", "господин", "г-н"]

_ADDRESS = "|".join(x.replace(".", r"\.") for x in sorted(FEMALE + MALE, key=len, reverse=True))
#: What stands before a name: greetings, ends of letters and introductions.
_GREETINGS = (
    "dear|hello|hi|hey|liebe|lieber|hallo|guten tag|cher|chère|bonjour|salut|hola|estimado|estimada|querido|querida|"
    "привет|здравствуйте|уважаемый|уважаемая"
)
_CLOSINGS = (
    "regards|sincerely|yours truly|yours faithfully|best wishes|cheers|grüßen|grüße|cordialement|bien à vous|"
    "saludos|un saludo|atentamente|с уважением"
)
_INTRODUCTIONS = "my name is|signed by|mein name ist|ich heiße|je m'appelle|mon nom est|me llamo|mi nombre es|меня зовут"
#: Words in the place of a name that greet nobody by name.
_NOBODY = (
    "sir|sirs|madam|all|team|world|there|everyone|everybody|friend|friends|colleague|colleagues|customer|customers|reader|readers|"
    "editor|welt|zusammen|kunde|kunden|kollegen|freunde|damen|client|clients|amis|collègues|tous|cliente|clientes|amigos|todos|mundo"
)
_NAME = r"\p{Lu}[\p{L}'-]++(?:[ \t]+\p{Lu}(?:\.|[\p{L}'-]++)){0,2}"
_NAME_ENDS = r"(?=[ \t]*(?:[,!:;.\r\n]|$))"
_AFTER = r"(?<=(?<![\p{L}\p{N}])(?iu:%s)%s)"

#: Starts that show whose key or token a secret is; surrogates keep them.
_KEY_STARTS = (
    r"-----BEGIN (?:[A-Z]{1,9} ){0,2}PRIVATE KEY-----|AKIA|ASIA|gh[pousr]_|github_pat_|glpat-|sk-|[rsp]k_(?:live|test)_|xox[abeoprs]-|AIza|hf_|npm_|eyJ"
)
_H = "[0-9A-Fa-f]{1,4}"

#: A pattern for each kind.  None can start inside a run of its own characters, so a long run is read once.
PATTERNS = {
    "email": r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@[\p{L}\p{N}-]++(?:\.[\p{L}\p{N}-]++)+",
    "secret": (
        r"(?<![0-9A-Za-z])(?:[0-9A-Fa-f]{32,}+(?![0-9A-Za-z])|A[KS]IA[0-9A-Z]{16}(?![0-9A-Za-z])"
        r"|(?:gh[pousr]_|github_pat_|hf_|npm_|[rsp]k_(?:live|test)_)\w{16,}+|(?:glpat-|sk-|xox[abeoprs]-|AIza)(?=[A-Za-z_-]{0,99}\d)[\w-]{20,}+"
        r"|eyJ[\w-]{8,}+\.[\w-]{8,}+\.[\w-]{8,}+)"
        r"|-----BEGIN (?:[A-Z]{1,9} ){0,2}PRIVATE KEY-----[A-Za-z0-9+/=\s]++"
    ),
    "ip": (
        r"(?<![\d.])(?:\d{1,3}\.){3}\d{1,3}(?!\.?\d)"
        rf"|(?<![\w:.])[23Ff][0-9A-Fa-f]{{3}}(?:(?::{_H}){{7}}|(?::{_H}){{0,6}}::(?:{_H}(?::{_H}){{0,5}})?)(?![\w:])"
    ),
    "phone": (
        r"(?<![\d+])(?:\+|00(?=[1-9](?:[ .()-]{0,2}\d){8}))\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d{2,4}(?:[ .-]?\d{2,4}){1,4}(?!\d)"
        # Without a country code: three, three and four digits, or nine to twelve from a 0 on that are no date.
        r"|(?<![\w+.-])(?:1[ .-])?(?:\(\d{3}\)[ .-]?|[2-9]\d{2}[ .-])\d{3}[ .-]\d{4}(?![.-]?\w)"
        r"|(?<![\w+.-])(?!\d\d[./-]\d\d[./-]\d{4})(?=\(?0[1-9](?:[ ./()-]{0,3}\d){7,10}(?![ .-]?\d))"
        r"(?:\(0\d{1,4}\)[ ]?|0\d{1,4}[ ./-])\d{2,8}(?:[ .-]\d{2,4}){0,4}(?![.-]?\w)"
    ),
    "card": r"(?<!\d)(?:\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{4,5})(?!\d)",
    "person": rf"(?<![\p{{L}}\p{{N}}])(?iu:{_ADDRESS})[ \t]+\p{{Lu}}[\p{{L}}'-]++(?:[ \t]+\p{{Lu}}[\p{{L}}'-]++){{0,2}}"
    rf"|(?<![\p{{L}}\p{{N}}])(?=\p{{Lu}})(?!(?iu:{_NOBODY})(?!\p{{L}}))(?:"
    + _AFTER % (_GREETINGS, r"[ \t]{1,3}") + _NAME + _NAME_ENDS
    + "|" + _AFTER % (_CLOSINGS, r"(?:,[ \t]{1,3}|[,.]?[ \t]{0,3}\r?\n{1,2}[ \t]{0,3})") + _NAME + _NAME_ENDS
    + "|" + _AFTER % (_INTRODUCTIONS, r"[ \t]{1,3}") + _NAME + ")",
}
ANY = "|".join(PATTERNS.values())
#: A word with a capital initial, without the ending of a genitive.
_CAPITALISED = r"(?<!\p{L}|\p{L}['-])\p{Lu}[\p{L}'-]*?(?=(?:'s)?(?!\p{L}|['-]\p{L}))"
#: Kinds of words in a name: the given name of a woman or a man, or any other.
_NAMES = ["woman", "man", "name"]

#: Syllables of invented names, and the letters that write them in Cyrillic.
_SYLLABLES = ["ba", "de", "ka", "li", "mo", "na", "re", "sa", "ti", "vo", "lu", "mi", "no", "ra", "se", "tu"]
_LATIN, _CYRILLIC = "abdeiklmnorstuv", "абдеиклмнорстув"


def kind_of(value: Column) -> Column:
    """The kind of a value that ``ANY`` found."""
    kinds = F.lit("person")  # a name no longer shows what stood before it
    for kind, pattern in reversed([p for p in PATTERNS.items() if p[0] != "person"]):
        kinds = F.when(value.rlike(rf"^(?:{pattern})$"), kind).otherwise(kinds)
    return kinds


def _number(draw: Column, i: Column) -> Column:
    """The ``i``-th number from 0 to 255 of a drawn string of hexadecimal digits, over and over."""
    return F.conv(F.substr(draw, 2 * (i % 64) + 1, F.lit(2)), 16, 10).cast("int")


def _same_format(value: Column, draw: Column, letters: str = "abcdefghijklmnopqrstuvwxyz") -> Column:
    """``value`` with other digits for its digits and other ``letters`` for its letters."""

    def other(c: Column, i: Column) -> Column:
        letter = F.substr(F.lit(letters), _number(draw, i) % len(letters) + 1, F.lit(1))
        return F.when(c.rlike("[0-9]"), (_number(draw, i) % 10).cast("string")).when(c.rlike(r"\p{L}"), letter).otherwise(c)

    return F.array_join(F.transform(F.split(value, ""), other), "")


def _name(draw: Column, first: int, syllables: int, end: Column) -> Column:
    parts = [F.get(F.array(*map(F.lit, _SYLLABLES)), _number(draw, F.lit(first + k)) % len(_SYLLABLES)) for k in range(syllables)]
    return F.initcap(F.concat(*parts, end))


def _name_word(kind: Column, value: Column, draw: Column, again: Column) -> Column:
    """An invented word of a name, in the script of the value."""
    more = F.when(again > 2, F.lower(_name(draw, 20, 4, F.lit("")))).otherwise("")
    name = F.lower(_name(draw, 0, 4, F.concat(more, F.when(kind == "woman", "na").when(kind == "man", "n").otherwise("r"))))
    return F.when(value.rlike(r"\p{IsCyrillic}"), F.translate(name, _LATIN, _CYRILLIC)).otherwise(name)


def _surrogate(kind: Column, value: Column, draw: Column, again: Column) -> Column:
    """A lower-case surrogate for a lower-case value.

    From the fourth draw on it is longer than the value, so that short formats
    don't run out of surrogates.
    """
    more = F.when(again > 2, "00000000").otherwise("")
    after = lambda start: F.concat(
        F.regexp_extract(value, start, 0), _same_format(F.concat(F.regexp_replace(value, start, ""), more), draw, "abcdef")
    )
    labels = F.regexp_replace(value, r"\.[^.]*$", "")  # without the last one, such as com
    return (
        F.when(kind == "email", F.concat(_same_format(F.concat(more, labels), draw), F.lit(".example")))
        .when(kind == "secret", after(rf"^(?i:{_KEY_STARTS})"))
        .when((kind == "ip") & value.contains(":"), F.concat_ws(":", F.lit("2001:db8"), *(F.substr(draw, F.lit(4 * k + 1), F.lit(4)) for k in range(6))))
        .when(kind == "ip", F.concat_ws(".", *(_number(draw, F.lit(k)) % 254 + 1 for k in range(4))))
        .when(kind == "phone", after(r"^(?:(?:\+|00)\d{1,3}|\(?0)"))
        .when(kind == "card", _same_format(F.concat(value, more), draw))
        .otherwise(_name_word(kind, value, draw, again))
    )


def assign_surrogates(values: DataFrame, key: str) -> DataFrame:
    """``value, surrogate`` for the distinct ``kind, value`` rows of ``values``.

    No two values share a surrogate and no surrogate is itself one of the values.
    Of values that clash, the first in order keeps its draw and the others draw
    again; each round leaves only those, so few rounds are needed.
    """
    drawn, open_values = None, values.withColumn("again", F.lit(0))
    real = values.select(F.col("value").alias("surrogate"))
    while True:
        draw = F.sha2(F.concat_ws("\n", F.lit(key), "value", "again"), 512)
        fresh = open_values.withColumn("draw", draw).select(
            "kind", "value", "again", _surrogate(F.col("kind"), F.col("value"), F.col("draw"), F.col("again")).alias("surrogate")
        )
        both = stage_table(fresh if drawn is None else drawn.unionByName(fresh), "surrogates")
        # Draws of earlier rounds stand; `again` orders them first.
        owner = both.groupBy("surrogate").agg(F.min(F.struct("again", "value")).alias("owner"))
        clash = (
            both.join(owner, "surrogate").where(F.struct("again", "value") != F.col("owner")).select("value")
            .union(both.join(real, "surrogate", "left_semi").select("value")).distinct()
        )
        clash = stage_table(clash, "clashes")
        if clash.isEmpty():
            return both.select("value", "surrogate")
        open_values = both.join(clash, "value", "left_semi").select("kind", "value", (F.col("again") + 1).alias("again"))
        drawn = both.join(clash, "value", "left_anti")


def _as_written(kind: Column, written: Column, surrogate: Column) -> Column:
    """The lower-case surrogate with capitals where the value has them."""
    small, large = F.lower(written), F.upper(written)
    each = let(F.split(written, ""), lambda old: F.array_join(F.transform(
        F.split(surrogate, ""), lambda c, i: F.when(F.get(old, i).rlike(r"\p{Lu}"), F.upper(c)).otherwise(c)
    ), ""))
    return F.when((written == large) & (small != large), F.upper(surrogate)).when(
        kind.isin(_NAMES), F.initcap(surrogate)).when(written == small, surrogate).otherwise(each)


def _pieces(written: Column, kind: Column) -> Column:
    """What was found as ``kind, lead, word`` structs: a name word by word, with the spaces before each, and all else whole."""
    piece = lambda kind, lead, word: F.struct(kind.alias("kind"), lead.alias("lead"), word.alias("word"))

    def of_name(parts: Column) -> Column:
        first = F.lower(F.get(parts, F.lit(0)))
        given = F.when(F.size(parts) > 2, F.when(first.isin(FEMALE), "woman").when(first.isin(MALE), "man"))
        return F.transform(parts, lambda part, k: let(F.ltrim(F.translate(part, "\t", " ")), lambda word: piece(
            F.when((k == 0) & first.isin(FEMALE + MALE), "address").when(word.rlike(r"^\p{L}\.$"), "initial")
            .when(k == 1, F.coalesce(given, F.lit("name"))).otherwise("name"),
            F.regexp_extract(part, r"^[ \t]*", 0), word,
        )))

    name = let(F.regexp_extract_all(written, F.lit(r"[ \t]*[^ \t]+"), F.lit(0)), of_name)
    return F.when(kind == "person", name).otherwise(F.array(piece(kind, F.lit(""), written)))


def _further_mentions(part: Column, names: Column) -> Column:
    """``part`` with surrogates for its capitalised words that are keys of ``names``."""
    swap = lambda word: F.coalesce(_as_written(F.lit("name"), word, F.try_element_at(names, F.lower(word))), word, F.lit(""))
    return let(F.regexp_extract_all(part, F.lit(_CAPITALISED), F.lit(0)), lambda found: F.array_join(
        F.transform(F.split(part, _CAPITALISED, -1), lambda between, i: F.concat(between, swap(F.get(found, i)))), ""
    ))


def replace_personal_data(docs: DataFrame, key: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, n_replaced, text`` for every row of ``docs``.

    ``key`` decides the surrogates; keep it secret, and the same for texts whose
    references should still match.  Values that differ in case only are one.
    ``n_replaced`` counts what the patterns found, without further mentions of names.
    Null texts stay null.  Other columns are ignored.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).withColumn("print", F.xxhash64("text"))
    found = rows.withColumn("found", F.regexp_extract_all("text", F.lit(ANY), F.lit(0))).where(F.size("found") > 0).select(
        "id", "print", F.posexplode("found").alias("place", "written")
    )
    pieces = stage_table(
        found.select("id", "print", "place", F.posexplode(_pieces(F.col("written"), kind_of(F.col("written")))).alias("k", "piece"))
        .select("id", "print", "place", "k", "piece.*").withColumn("value", F.lower("word")), "personal-data",
    )
    kind, shown = F.col("kind"), lambda kind: F.max(F.col("kind") == kind)
    values = pieces.where(~kind.isin("address", "initial")).groupBy("value").agg(
        F.when(shown("woman") & ~shown("man"), "woman").when(shown("man") & ~shown("woman"), "man")
        .otherwise(F.min(F.when(kind.isin(_NAMES), "name").otherwise(kind))).alias("kind")
    )
    surrogates = assign_surrogates(values.select("kind", "value"), key)
    letter = _same_format(F.col("value"), F.sha2(F.concat_ws("\n", F.lit(key), "value"), 512))
    new_word = F.when(kind == "address", F.col("word")).when(kind == "initial", F.upper(letter)).otherwise(
        _as_written(kind, F.col("word"), F.col("surrogate"))
    )
    in_place = pieces.join(surrogates, "value", "left").groupBy("id", "print", "place").agg(
        F.sort_array(F.collect_set(F.struct("k", F.concat("lead", new_word).alias("text")))).alias("words"),
        F.collect_set(F.when(kind.isin(_NAMES), F.struct("value", "surrogate"))).alias("names"),
    )
    placed = in_place.groupBy("id", "print").agg(
        F.sort_array(F.collect_set(F.struct("place", F.array_join("words.text", "").alias("surrogate")))).alias("new"),
        F.map_from_entries(F.array_distinct(F.flatten(F.collect_list("names")))).alias("names"),
    )
    new = placed.withColumnsRenamed({"id": "new_id", "print": "new_print"})
    joined = rows.join(new, F.col("id").eqNullSafe(F.col("new_id")) & (F.col("print") == F.col("new_print")), "left")
    weave = lambda other: let(F.split("text", ANY, -1), lambda parts: F.array_join(F.transform(
        parts, lambda part, i: F.concat(other(part), F.coalesce(F.get(F.col("new"), i)["surrogate"], F.lit("")))
    ), ""))
    small = F.regexp_extract_all("text", F.lit(r"(?<!\p{L})\p{Ll}[\p{L}'-]*+"), F.lit(0))
    only_names = let(F.array_except(F.map_keys("names"), small), lambda keys: F.map_from_arrays(
        keys, F.transform(keys, lambda k: F.try_element_at(F.col("names"), k))
    ))
    with_names = let(only_names, lambda names: weave(lambda part: _further_mentions(part, names)))
    return joined.select(
        F.col("id").alias(id_col), F.coalesce(F.size("new"), F.lit(0)).alias("n_replaced"),
        F.when(F.col("new").isNull(), F.col("text")).when(F.size("names") > 0, with_names).otherwise(weave(lambda part: part)).alias("text"),
    )
