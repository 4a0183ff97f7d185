"""Replace personal data by surrogates of the same kind and format.

E-mail addresses, IP addresses, phone, card and identity numbers, secret tokens
and names of persons are found by patterns. A name is found after a listed first
name, a title or a phrase that introduces one; its words then count as names in
the whole text, so that a surname alone follows the full name. Every distinct
entity of the corpus gets one keyed surrogate: the same entity reads the same
everywhere, different ones stay different, and a surrogate keeps what the original
shows of itself (digit grouping, letter case, script, the gender of a listed
first name). Surrogates are derived from a keyed hash and checked against each
other and against the entities themselves; those that collide are derived again,
after some attempts in a longer form, so a format can never run out.

Everything is a DataFrame expression. Texts are searched once, and only the found
entities are shuffled, not the texts without any.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from prlens.llm.hot_values import join_facts
from prlens.llm.stored import stored

#: First names by gender and script; a surrogate comes from the list of the original.
FIRST_NAMES = {
    "female_latin": ["Alice", "Anna", "Carla", "Claire", "Elena", "Emma", "Eva", "Julia", "Laura", "Lucia", "Maria",
                     "Marie", "Mary", "Nina", "Olivia", "Sarah", "Sofia", "Susan"],
    "male_latin": ["Adam", "Anton", "Carlos", "David", "Felix", "George", "Hans", "James", "Jean", "John", "Luis",
                   "Marco", "Martin", "Michael", "Oliver", "Paul", "Peter", "Thomas"],
    "female_cyrillic": ["Анна", "Вера", "Дарья", "Елена", "Ирина", "Мария", "Нина", "Ольга"],
    "male_cyrillic": ["Андрей", "Борис", "Виктор", "Денис", "Иван", "Максим", "Олег", "Сергей"],
}
#: Syllables that surrogate surnames are made of.
SYLLABLES = {
    "latin": ["bar", "den", "fel", "gor", "hal", "kin", "lam", "mor", "nel", "pol", "rad", "sen", "tor", "vel", "wes", "zan"],
    "cyrillic": ["бар", "вел", "гор", "дан", "зор", "кар", "лин", "мал", "нев", "пол", "рад", "сол", "тар", "фел", "хом", "чер"],
}
#: What stands before a name: titles, and phrases that introduce one.
INTRODUCTIONS = ["Mr", "Mr.", "Mrs", "Mrs.", "Ms", "Ms.", "Miss", "Dr", "Dr.", "Prof.", "Herr", "Frau", "Monsieur", "Madame",
                 "Mme", "Señor", "Señora", "Sr.", "Sra.", "name is", "Name is", "named", "signed by", "Signed by"]
ATTEMPTS = 4               # derivations in the original's format before it grows
_NAME = r"\p{Lu}\p{Ll}++(?:-\p{Lu}\p{Ll}++)?"
_FIRST = "|".join(name for names in FIRST_NAMES.values() for name in names)
_HEX = "[0-9A-Fa-f]{1,4}"
#: Patterns by kind, tried in this order at each position.
PATTERNS = {
    "email": r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@[\p{L}\p{N}-]++(?:\.[\p{L}\p{N}-]++)+",
    "secret": r"(?<![0-9A-Za-z])(?=[0-9A-Fa-f]*+(?![0-9A-Za-z]))(?=[0-9]*+[A-Fa-f])[0-9A-Fa-f]{32,}+",
    "token": r"(?<![0-9A-Za-z])(?:AKIA[0-9A-Z]{12,}+|gh[a-z]_[0-9A-Za-z]{20,}+|xox[a-z]-[0-9A-Za-z-]{10,}+|sk-[0-9A-Za-z_-]{20,}+"
             r"|eyJ[0-9A-Za-z_-]++\.[0-9A-Za-z_-]++\.[0-9A-Za-z_-]++)",
    "ip": rf"(?<![\d.])\d{{1,3}}(?:\.\d{{1,3}}){{3}}(?!\.?\d)|(?<![\p{{L}}\d:])(?:(?:{_HEX}:){{7}}{_HEX}|(?:fe80|(?:{_HEX}:){{1,5}}{_HEX})"
          rf"::(?:{_HEX}:){{0,5}}{_HEX})(?![\p{{L}}\d:])",
    "identity": r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])",
    "phone": r"(?<![\d+])\+\d{1,3}(?:[ .-]?(?:\(\d{1,4}\)|\d{1,5})){2,6}(?!\d)|(?:\(\d{3}\)[ .-]?|(?<!\d)\d{3}[ .-])\d{3}[ .-]\d{4}(?!\d)"
             r"|(?<!\d)\d{3}-\d{4}(?!\d)|(?<=(?:[Pp]hone|[Tt]el|[Cc]all|[Mm]obile|[Ff]ax)[ .:]{1,3})\d{7,12}(?!\d)",
    "card": r"(?<!\d)\d{4}(?:(?:[ -]\d{4}){3}|[ -]\d{6}[ -]\d{5})(?!\d)|(?<!\d)\d{13,19}(?!\d)",
    "name": rf"(?<!\p{{L}})(?:{_FIRST}) {_NAME}(?!\p{{L}})|(?<=(?<!\p{{L}})(?:{'|'.join(x.replace('.', '[.]') for x in INTRODUCTIONS)}) )"
            rf"{_NAME}(?: {_NAME})?(?!\p{{L}})",
}
ANY = "|".join(f"(?:{pattern})" for pattern in PATTERNS.values())
_HINT = rf"[\d@]|(?:{_FIRST}|{'|'.join(x.replace('.', '[.]') for x in INTRODUCTIONS)}) \p{{Lu}}|eyJ"
_WORDS = rf"^{_NAME}(?: {_NAME})*$"


def _letters(value: Column) -> Column:
    return F.filter(F.split(value, ""), lambda x: x != "")


def _stream(seed: Column, length: Column) -> Column:
    """At least ``length`` hexadecimal digits that depend on the seed."""
    blocks = F.sequence(F.lit(0), F.floor(length / 64).cast("int"))
    return F.array_join(F.transform(blocks, lambda i: F.sha2(F.concat_ws("|", seed, i), 256)), "")


def _refill(value: Column, digits: Column) -> Column:
    """Put the given digits, in turn, in the place of the value's own."""
    letters = _letters(value)
    return F.array_join(F.transform(letters, lambda x, i: F.when(x.rlike(r"\d"), F.substring(
        digits, F.size(F.filter(F.slice(letters, F.lit(1), i + 1), lambda y: y.rlike(r"\d"))), F.lit(1))).otherwise(x)), "")


def entity(kind: Column, value: Column) -> Column:
    """What all spellings of an entity have in common."""
    return F.when(kind.isin("email", "secret"), F.lower(value)) \
        .when(kind.isin("phone", "card", "identity"), F.regexp_replace(value, r"\D", "")).otherwise(value)


def first_names(secret: str) -> dict[str, str]:
    """Surrogates of the listed first names: in each list the next one in a keyed order, so none stays or meets another."""
    out = {}
    for names in FIRST_NAMES.values():
        order = sorted(names, key=lambda name: hashlib.sha256(f"{secret}|{name}".encode()).digest())
        out |= dict(zip(order, order[1:] + order[:1]))
    return out


def surrogate(kind: Column, value: Column, attempt: Column, secret: str) -> Column:
    """Surrogate of an entity, of the same kind and, in the first attempts, of the same format."""
    seed = F.sha2(F.concat_ws("|", F.lit(secret), kind, entity(kind, value), attempt.cast("string")), 256)
    stream = _stream(seed, F.length(value))
    longer = F.greatest(attempt - (ATTEMPTS - 1), F.lit(0))
    digits = F.translate(stream, "abcdef", "012345")
    more = F.when(longer > 0, F.concat(F.lit("-"), F.substring(F.reverse(digits), F.lit(1), longer + 1))).otherwise("")
    letters = F.translate(stream, "0123456789", "ghijklmnop")
    email = F.concat(F.substring(letters, 1, 12), F.lit("@example."), F.regexp_extract(value, r"([\p{L}\p{N}-]+)$", 1))

    def cased(x: Column) -> Column:
        return F.when(value == F.upper(value), F.upper(x)).otherwise(x)

    token = F.concat(F.substring(value, 1, 4), F.array_join(F.zip_with(
        F.slice(_letters(value), F.lit(5), F.length(value)), F.slice(_letters(letters), F.lit(5), F.length(value) - 4),
        lambda x, y: F.when(x.rlike("[0-9]"), F.translate(y, "abcdefghijklmnop", "0123456789012345"))
        .when(x.rlike("[A-Z]"), F.upper(y)).when(x.rlike("[a-z]"), y).otherwise(x)), ""))

    def number(at: int, below: int) -> Column:
        return F.conv(F.substring(seed, at, 7), 16, 10).cast("long") % below

    four = F.concat_ws(".", *(number(1 + 8 * i, 254) + 1 for i in range(4)))
    six = F.concat(F.lit("2001:db8"), *(F.concat(F.lit(":"), F.substring(seed, 1 + 4 * i, 4)) for i in range(6)))
    ip = F.when(value.contains(":") | (longer > 0), six).otherwise(four)
    prefix = F.regexp_extract(value, r"^\+\d{1,3}", 0)
    phone = F.concat(prefix, _refill(F.substring(value, F.length(prefix) + 1, F.length(value)), digits), more)

    def name(script: str) -> Column:
        syllables = F.array(*map(F.lit, SYLLABLES[script]))
        return F.initcap(F.array_join(F.transform(F.sequence(F.lit(0), attempt + 2), lambda i: F.element_at(syllables, (
            F.conv(F.substring(F.sha2(F.concat_ws("|", seed, i), 256), 1, 7), 16, 10).cast("int") % 16 + 1))), ""))

    listed = F.create_map(*(F.lit(x) for pair in first_names(secret).items() for x in pair))
    return F.when(kind == "email", cased(email)).when(kind == "secret", cased(F.substring(stream, F.lit(1), F.length(value)))) \
        .when(kind == "token", token).when(kind == "ip", ip).when(kind == "phone", phone) \
        .when(kind == "first", listed[value]).when(kind == "word", F.when(value.rlike(r"\p{IsCyrillic}"), name("cyrillic"))
                                                   .otherwise(name("latin"))) \
        .otherwise(F.concat(_refill(value, digits), more))


def kind_of(value: Column) -> Column:
    """Kind of an entity; a name is taken word by word, a listed first name apart from all other words."""
    kind = F.when(value.rlike(f"^(?:{_FIRST})$"), "first").when(value.rlike(_WORDS), "word")
    for name, pattern in PATTERNS.items():
        kind = kind.when(value.rlike(f"^(?:{pattern})$"), name)
    return kind.otherwise("number")


def distinct_surrogates(values: DataFrame, secret: str) -> DataFrame:
    """(value, surrogate) for a table of distinct spellings.

    No surrogate stands for two entities or, but for listed first names, equals a
    spelling of the table. All spellings of an entity are derived alike.
    """
    table = values.select("value", kind_of(F.col("value")).alias("kind"), F.lit(0).alias("attempt")) \
        .withColumn("entity", entity(F.col("kind"), F.col("value")))
    while True:
        table = stored(table.withColumn("surrogate", surrogate(F.col("kind"), F.col("value"), F.col("attempt"), secret)))
        rank = F.dense_rank().over(Window.partitionBy("surrogate").orderBy("attempt", "kind", "entity"))
        taken = table.select(F.col("value").alias("surrogate"), F.lit(True).alias("taken"))
        judged = table.withColumn("rank", rank).join(taken, "surrogate", "left")
        again = (F.col("kind") != "first") & ((F.col("rank") > 1) | F.col("taken").isNotNull())
        if judged.filter(again).isEmpty():
            return table.select("value", "surrogate")
        every = F.max(again.cast("int")).over(Window.partitionBy("kind", "entity"))
        table = judged.select("value", "kind", "entity", (F.col("attempt") + every).alias("attempt"))


def with_surrogates(docs: DataFrame, secret: str, text: str = "text") -> DataFrame:
    """Replace the personal data in a text column; all other columns and all rows are kept.

    ``secret`` keys the surrogates: who knows it can tell which surrogate an entity gets.
    Adds ``n_entities``, the number of places replaced (replacing a column of that
    name). Null and empty texts stay as they are, repeated rows stay repeated, and an
    empty table stays empty.
    """
    docs = docs.drop("n_entities")
    columns = docs.columns
    found = F.when(F.col(text).rlike(_HINT), F.regexp_extract_all(F.col(text), F.lit(ANY), F.lit(0)))
    searched = stored(docs.select(F.struct(*(F.col(f"`{c}`") for c in columns)).alias("row"), found.alias("found"),
                                  F.monotonically_increasing_id().alias("number")))
    none = F.coalesce(F.size("found"), F.lit(0)) <= 0
    clean = searched.filter(none).select("row.*", F.lit(0).alias("n_entities"))
    # the words of a text's names are names wherever they stand in it
    names = F.array_distinct(F.flatten(F.transform(F.filter("found", lambda x: x.rlike(_WORDS)), lambda x: F.split(x, " "))))
    pattern = F.when(F.size(names) > 0, F.concat(
        F.lit(f"{ANY}|(?<!\\p{{L}})(?:"), F.array_join(names, "|"), F.lit(r")(?!\p{L})"))).otherwise(ANY)
    whole = F.col(f"row.`{text}`")
    marked = stored(searched.filter(~none).select("row", "number", pattern.alias("pattern")).withColumn(
        "found", F.regexp_extract_all(whole, F.col("pattern"), F.lit(0))))
    parts = F.when(F.col("entity").rlike(_WORDS), F.split("entity", " ")).otherwise(F.array("entity"))
    places = marked.select("number", F.posexplode("found").alias("place", "entity")) \
        .select("number", "place", F.posexplode(parts).alias("part", "value"))
    counts = stored(places.groupBy("value").agg(F.count("*").alias("held")))
    surrogates = stored(distinct_surrogates(counts.select("value"), secret).join(counts, "value"))
    new = join_facts(places, surrogates, "value", "held").groupBy("number", "place").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("part", "surrogate"))), lambda x: x["surrogate"]), " ")
        .alias("surrogate")).groupBy("number").agg(F.array_sort(F.collect_list(F.struct("place", "surrogate"))).alias("new"))
    between = F.split(whole, F.col("pattern"), -1)
    replaced = F.concat(F.array_join(F.zip_with(
        F.slice(between, F.lit(1), F.size("new")), "new", lambda gap, x: F.concat(gap, x["surrogate"])), ""),
        F.element_at(between, -1))
    changed = marked.join(new, "number").select(
        *(replaced.alias(c) if c == text else F.col(f"row.`{c}`").alias(c) for c in columns),
        F.size("new").alias("n_entities"))
    return clean.union(changed)
