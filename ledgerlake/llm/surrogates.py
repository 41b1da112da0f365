"""Replace personal data by keyed surrogates of the same kind and format, with Spark's own functions.

The same person, address or number gets the same surrogate everywhere, whatever its case or punctuation, and two
different ones never share one. A surrogate follows from a secret key and the value, so reruns agree; values whose
surrogates collide, with one another or with a value that really occurs, are drawn again until none do. A short format
may have too few values for that; those that occur in it are then exchanged among themselves.

Names are found by the title before them, which stays and decides the gender of the surrogate. Each part of a name has
a surrogate of its own, so that a person named in full is still the same one when only the last name follows later.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.session import work_dir
from ledgerlake.sources.sinks import materialize

# Titles by the gender they tell, and what a name is made of: capitalised parts, perhaps with particles before them.
TITLES = {
    "woman": "(?:Mrs|Ms|Miss|Frau|Madame|Mme|Mademoiselle|Mlle|Señora|Señorita|госпожа)",
    "man": "(?:Mr|Herrn?|Monsieur|Señor|господин)",
}
PARTICLE = r"(?:(?:van|von)(?: de[rnm]?)?|de(?: (?:la|las|los))?|del|della|di|da|dos|du|bin|ibn|al|ten|ter)"
NAME_PART = rf"(?: (?:{PARTICLE} )?(?:[dl]['’])?\p{{Lu}}(?:\.|[\p{{L}}\p{{M}}]*+(?:(?:-\p{{L}}|['’]\p{{Lu}})[\p{{L}}\p{{M}}]*+)*+))"

PHONES = [
    # International, in the usual three groups or in any others of at least eight digits.
    r"\+\d{1,3}[ .-]?\(?\d{2,4}\)?[ .-]?\d{3,4}[ .-]?\d{3,4}(?!\d)",
    r"(?:\+|(?<![\d.-])00)(?=(?:[ ./()-]{0,3}\d){8})\d{1,3}(?:[ ./-]?(?:\(\d{1,5}\) ?)?\d{1,8}){1,6}+",
    # National: area code in brackets, 3-3-4 digits, pairs after a zero, and area codes that begin with a zero.
    r"\(\d{2,5}\)[ .-]?\d{3,4}[ .-]?\d{3,4}(?!\d)",
    r"(?<![\d.-])\d{3}[ .-]\d{3}[ .-]\d{4}(?![\d-])",
    r"(?<![\d.-])0\d(?:[ .-]\d\d){4}(?!\d)",
    r"(?<![\d.-])0\d{2,4}(?:[ /-]\d{5,8}|[ /-]\d{3,4}[ -]\d{3,4})(?![ -]?\d)",
    # Any other digits after a word for telephone.
    r"(?=\d)(?<=(?i:phone|mobile|fax|tel|tél|telefon|téléphone|teléfono|móvil)[.:]{0,2} {0,2})\d(?:[ ./-]?\d){7,14}(?!\d)",
]
KEY = "[A-Za-z0-9_+/.=~-]"
SECRETS = [
    r"(?<![0-9A-Za-z])[0-9A-Fa-f]{32,128}(?![0-9A-Za-z])",
    # Keys of any letters with a digit, after a word that announces them or with a well-known beginning.
    rf"(?<!{KEY}{{2}})(?={KEY}{{16}})(?={KEY}*?\d)(?<=(?i:token|key|secret|password|bearer)[\"']?[ :=]{{1,4}}[\"']?){KEY}*+(?<![.])",
    rf"(?<![0-9A-Za-z])(?:AKIA|gh[pousr]_|sk[-_]|xox[abp]-|eyJ){KEY}{{16,}}(?<![.])",
]

# What counts as personal data: kind and pattern. The first kind that matches a whole mention is its kind.
KINDS = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64}@[A-Za-z0-9-]{1,63}(?:\.[A-Za-z0-9-]{1,63})+",
    "iban": r"(?<![0-9A-Za-z])[A-Z]{2}\d{2}(?=(?:[A-Z ]*+\d){8})(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![0-9A-Za-z])",
    "ipv6": r"(?<![0-9A-Za-z:.])(?=[0-9A-Fa-f:]{7})(?:(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}|(?=[0-9A-Fa-f:]*?::)(?=[A-Fa-f:]*\d)(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{0,4})(?![0-9A-Za-z:])",
    "phone": "|".join(PHONES),
    "ip": r"(?<![\d.])(?:\d{1,3}\.){3}\d{1,3}(?!\d|\.\d)",
    "ssn": r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])",
    "card": r"(?<![\d.-])\d{4}([ -]?)\d{4}\1\d{4}\1\d{1,7}(?!\d)",
    "secret": "|".join(SECRETS),
    **{gender: rf"(?<![\p{{L}}\p{{N}}]){title}\.?{NAME_PART}++" for gender, title in TITLES.items()},
}

# Kinds whose mentions may be grouped by other characters.
NUMBERS = ("phone", "card", "ssn", "iban")

# Given names by gender and script, from which names are put together.
NAMES = {
    ("woman", "latin"): ["Anna", "Clara", "Elena", "Julia", "Laura", "Maria", "Nora", "Paula", "Sara", "Vera"],
    ("man", "latin"): ["Adam", "Bruno", "David", "Felix", "Jonas", "Leon", "Martin", "Oscar", "Simon", "Victor"],
    ("woman", "cyrillic"): ["Анна", "Вера", "Елена", "Ирина", "Мария", "Нина", "Ольга", "Софья"],
    ("man", "cyrillic"): ["Антон", "Борис", "Виктор", "Иван", "Максим", "Олег", "Павел", "Роман"],
}

# The card pattern refers back to its first separator, whose group is the first of the whole pattern as well.
PATTERN = "|".join(KINDS.values())

# Draws before a format counts as full. Names and addresses grow with every draw and never run out.
MOST_TURNS = 12
GROWING = ("email", *TITLES)

# Mean number of values that are exchanged among themselves in a full format.
EXCHANGED = 1000

# Every mention needs one of these near it, so texts without them are not searched.
SIGNS = r"[0-9@]|M[rsailmo]|Frau|Herr|Señor|госп|[A-Fa-f]{32}"


def kind_of(mention: Column) -> Column:
    """Kind of a mention found by PATTERN."""
    out = F.when(mention.contains("@"), "email").when(mention.rlike(rf"^{TITLES['woman']}\.? "), "woman").when(mention.rlike(rf"^{TITLES['man']}\.? "), "man")
    out = out.when(mention.contains(":"), "ipv6").when(mention.rlike(rf"^(?:{KINDS['iban']})$"), "iban")
    out = out.when(mention.rlike(r"^(?:\d{1,3}\.){3}\d{1,3}$"), "ip").when(mention.rlike(r"^\d{3}-\d\d-\d{4}$"), "ssn")
    out = out.when(mention.rlike(r"^\d{4}([ -]?)\d{4}\1\d{4}\1\d{1,7}$"), "card").when(mention.rlike("^[0-9A-Fa-f]{32,}$"), "secret")
    return out.when(mention.rlike(r"^[\d +()./-]+$"), "phone").otherwise("secret")


def _pieces(kind: Column, mention: Column) -> Column:
    """The values of a mention, one for each part of a name, and what stands before each and is kept."""
    parts = F.when(kind.isin(*TITLES), F.regexp_extract_all(mention, F.lit(rf"(?:^[^ ]+)?{NAME_PART}"), F.lit(0))).otherwise(F.array(mention))

    def piece(part: Column) -> Column:
        kept = F.when(kind.isin(*TITLES), F.regexp_extract(part, r"^.* (?:[dl]['’])?", 0)).otherwise("")
        return F.struct(kept.alias("kept"), F.substring(part, F.length(kept) + 1, F.length(part)).alias("mention"))

    return F.transform(parts, piece)


def _canonical(kind: Column, mention: Column) -> Column:
    """What all mentions of one entity have in common: numbers without grouping, in lower case but for mixed secrets."""
    mixed = (kind == "secret") & mention.rlike("[A-Z]") & mention.rlike("[a-z]")
    return F.when(kind.isin(*NUMBERS), F.lower(F.regexp_replace(mention, "[^0-9A-Za-z]", ""))).when(mixed, mention).otherwise(F.lower(mention))


def _draw(kind: Column, value: Column, turn: Column, key: str) -> Column:
    """The surrogate of a canonical value at one turn: each letter and digit is replaced by a keyed one of its sort."""
    seed = F.sha2(F.concat_ws("|", F.lit(key), kind, value, turn.cast("string")), 256)

    def pick(choices: str, i: Column) -> Column:
        return F.substring(F.lit(choices), (F.pmod(F.xxhash64(seed, i), F.lit(len(choices))) + 1).cast("int"), F.lit(1))

    at_sign = F.instr(value, "@")

    def character(c: Column, i: Column) -> Column:
        before = F.substring(value, i, F.lit(1))
        opens = (kind == "ip") & ((i == 0) | (before == "."))
        triple = opens & F.substring(value, i + 1, F.lit(3)).rlike(r"^\d{3}$")
        out = F.when((kind == "email") & (i + 1 >= at_sign), c).when((kind == "phone") & (i == 0), c).when((kind == "iban") & (i < 2), c)
        out = out.when(triple, F.lit("1")).when(opens & c.rlike("[0-9]"), pick("123456789", i))
        out = out.when(kind.isin("secret", "ipv6") & c.rlike("[a-f]"), pick("abcdef", i)).when(c.rlike("[A-Z]"), pick("ABCDEFGHIJKLMNOPQRSTUVWXYZ", i))
        return out.when(c.rlike("[0-9]"), pick("0123456789", i)).when(c.rlike("[a-z]"), pick("abcdefghijklmnopqrstuvwxyz", i)).otherwise(c)

    masked = F.array_join(F.transform(F.split(value, ""), character), "")
    # Short local parts leave few choices, so that later turns make them longer.
    longer = F.when((kind == "email") & (turn > 3), F.concat(F.substring(seed, F.lit(1), turn.cast("int")), masked)).otherwise(masked)
    for (gender, script), names in NAMES.items():
        listed = F.array(*[F.lit(n) for n in names])
        one = F.element_at(listed, (F.pmod(F.xxhash64(seed), F.lit(len(names))) + 1).cast("int"))
        more = F.transform(F.sequence(F.lit(1), F.greatest(turn, F.lit(1))), lambda i: F.lower(F.element_at(listed, (F.pmod(F.xxhash64(seed, i), F.lit(len(names))) + 1).cast("int"))))
        name = F.when(turn == 0, one).otherwise(F.concat(one, F.array_join(more, "")))
        fits = value.rlike(r"\p{IsCyrillic}") if script == "cyrillic" else ~value.rlike(r"\p{IsCyrillic}")
        longer = F.when((kind == gender) & fits, name).otherwise(longer)
    return longer


def _format(kind: Column, value: Column) -> Column:
    """What a value and all surrogates that can be drawn for it have in common."""
    kept = F.when(kind == "iban", F.substring(value, 1, 2)).when(kind == "phone", F.substring(value, 1, 1)).otherwise("")
    return F.concat_ws("|", kept, F.regexp_replace(F.regexp_replace(F.regexp_replace(value, "[0-9]", "0"), "[a-z]", "a"), "[A-Z]", "A"))


def _exchange_in_full_formats(checked: DataFrame, key: str) -> DataFrame:
    """``kind``, ``value`` and ``surrogate``; in formats where draws still collide, each value gets the next one's place.

    The order is a keyed one, in rings of bounded size, so no value keeps its own place and no two get the same.
    """
    if checked.where("again").isEmpty():
        return checked.select("kind", "value", "surrogate")
    rows = checked.withColumn("format", _format(F.col("kind"), F.col("value")))
    full = rows.groupBy("kind", "format").agg(F.count(F.lit(1)).alias("n"), F.bool_or("again").alias("full")).where("full")
    order = F.sha2(F.concat_ws("|", F.lit(key), "value"), 256)
    inside = rows.join(full, ["kind", "format"]).withColumn("order", order)
    inside = inside.withColumn("ring", F.pmod(F.xxhash64("order"), F.ceil(F.col("n") / EXCHANGED)))
    ring = Window.partitionBy("kind", "format", "ring").orderBy("order")
    following = F.coalesce(F.lead("value").over(ring), F.first("value").over(ring))
    outside = rows.join(full, ["kind", "format"], "left_anti").select("kind", "value", "surrogate")
    return outside.unionByName(inside.select("kind", "value", following.alias("surrogate")))


def assign_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """A surrogate for each distinct ``kind`` and ``value``, no two alike within a kind and none the value itself.

    None is a value that occurs either, unless its format is so full that draws keep failing.
    """
    spark = entities.sparkSession
    drawn = entities.select("kind", "value", F.lit(0).alias("turn"))
    while True:
        drawn = drawn.select("kind", "value", "turn", _draw(F.col("kind"), F.col("value"), F.col("turn"), key).alias("surrogate"))
        drawn = materialize(drawn, work_dir(spark, "surrogates"))
        first = drawn.groupBy("kind", "surrogate").agg(F.min(F.struct("turn", "value")).alias("owner"), F.count(F.lit(1)).alias("n"))
        shared = first.where("n > 1").select("kind", "surrogate", F.col("owner.value").alias("keeper"))
        real = entities.select("kind", F.col("value").alias("surrogate")).distinct().withColumn("real", F.lit(True))
        checked = drawn.withColumn("_plain", F.when(F.col("kind") == "secret", F.col("surrogate")).otherwise(F.lower("surrogate"))).join(shared, ["kind", "surrogate"], "left")
        checked = checked.join(real.withColumnRenamed("surrogate", "_plain"), ["kind", "_plain"], "left")
        again = F.coalesce(F.col("keeper") != F.col("value"), F.lit(False)) | F.coalesce("real", F.lit(False))
        checked = materialize(checked.select("kind", "value", "turn", "surrogate", again.alias("again")), work_dir(spark, "surrogates"))
        more = F.col("again") & (F.col("kind").isin(*GROWING) | (F.col("turn") < MOST_TURNS))
        if checked.where(more).isEmpty():
            return _exchange_in_full_formats(checked, key)
        drawn = checked.select("kind", "value", (F.col("turn") + more.cast("int")).alias("turn"))


def _dress(kind: Column, mention: Column, surrogate: Column) -> Column:
    """The surrogate in the mention's own punctuation and case."""
    digits = F.transform(
        F.split(mention, ""),
        lambda c, i: F.when(
            c.rlike("[0-9A-Za-z]"),
            F.substring(F.upper(surrogate), F.length(F.regexp_replace(F.substring(mention, F.lit(1), i + 1), "[^0-9A-Za-z]", "")), F.lit(1)),
        ).otherwise(c),
    )
    # An initial is no shouting.
    shouted = (mention == F.upper(mention)) & (mention != F.lower(mention)) & (F.length(mention) > 2)
    return F.when(kind.isin(*NUMBERS), F.array_join(digits, "")).when(shouted, F.upper(surrogate)).otherwise(surrogate)


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """``doc_id``, ``text`` with every mention of personal data replaced, and ``n_replaced``.

    ``key`` keeps the replacement secret and repeatable. Other columns of ``docs`` are not read. A null text stays
    null and, like any text without personal data, has nothing replaced.
    """
    spark = docs.sparkSession
    rows = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("_row"))
    found = rows.where(F.col("text").rlike(SIGNS)).select("_row", F.posexplode(F.regexp_extract_all("text", F.lit(PATTERN), F.lit(0))).alias("at", "whole"))
    found = found.withColumn("kind", kind_of(F.col("whole")))
    found = found.select("_row", "at", "kind", F.posexplode(_pieces(F.col("kind"), F.col("whole"))).alias("part", "piece"))
    found = found.select("_row", "at", "kind", "part", "piece.*").withColumn("value", _canonical(F.col("kind"), F.col("mention")))
    found = materialize(found, work_dir(spark, "mentions"))
    assigned = assign_surrogates(found.select("kind", "value").distinct(), key)
    new = F.concat("kept", _dress(F.col("kind"), F.col("mention"), F.col("surrogate")))
    dressed = found.join(assigned, ["kind", "value"]).select("_row", F.struct("at", "part", new.alias("new")).alias("_new"))
    rows = rows.join(dressed.groupBy("_row").agg(F.collect_set("_new").alias("_new")), "_row", "left")
    # The text before each mention goes in front of the mention's parts.
    between = F.transform(F.split("text", PATTERN, -1), lambda t, i: F.struct(i.alias("at"), F.lit(-1).alias("part"), t.alias("new")))
    rebuilt = F.array_join(F.transform(F.array_sort(F.concat(between, "_new")), lambda x: x["new"]), "")
    mentions = F.size(F.filter("_new", lambda x: x["part"] == 0))
    return rows.select(
        "doc_id",
        F.when(F.col("_new").isNull(), F.col("text")).otherwise(rebuilt).alias("text"),
        F.when(F.col("_new").isNull(), 0).otherwise(mentions).cast("bigint").alias("n_replaced"),
    )


def pseudonymized_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All ``documents`` with their personal data replaced by surrogates, under a fixed key for repeatable output."""
    return replace_personal_data(spark.read.parquet(f"{folder}/documents.parquet"), key="documents")
